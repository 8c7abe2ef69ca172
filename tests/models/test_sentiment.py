import pytest
from pyspark.sql import functions as F

from starmart.models import queries, sentiment
from starmart.models.reporting import read_report
from starmart.plans.sql import STARS
from starmart.schemas import RAW_REVIEWS
from starmart.sources.datasets import read_datasets
from tests.support import assert_matches_sql, create_df, collect_tuples

LABELS_SQL = f"""
    SELECT review_id, CASE WHEN avg(stars) > 3 THEN 1 WHEN avg(stars) < 3 THEN 0 END AS label,
        review_id % 5 = 0 AS held_out
    FROM movie_review LEFT JOIN ({STARS}) ON review_id = log_id
    WHERE review_id IS NOT NULL GROUP BY review_id
"""


def test_model_beats_majority_and_keyword_baselines_on_holdout(
    spark, sample_dir, tmp_path
):
    scored_df = queries.review_sentiment_model(spark, sample_dir, str(tmp_path))
    assert_matches_sql(
        scored_df.select("review_id", "label", "held_out"), sample_dir, LABELS_SQL
    )
    holdout = scored_df.where("held_out AND label IS NOT NULL").toPandas()
    accuracy = (holdout.label == holdout.positive_review).mean()
    assert accuracy >= max(holdout.label.mean(), 1 - holdout.label.mean()) + 0.15

    report = read_report(spark, str(tmp_path))
    assert report["model_accuracy"] == pytest.approx(accuracy)
    assert report["model_accuracy"] > report["keyword_accuracy"]

    unseen_rows = [
        (1, 1, "A superb, gripping, lovely film."),
        (2, 1, "An awful, tedious, dull film."),
    ]
    predictions_df = sentiment.score_reviews(
        create_df(spark, RAW_REVIEWS, unseen_rows), str(tmp_path)
    )
    assert dict(
        collect_tuples(predictions_df.select("review_id", "positive_review"))
    ) == {1: 1, 2: 0}


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_every_review_id_gets_a_probability(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scored_df = queries.review_sentiment_model(spark, data_dir)
    assert_matches_sql(
        scored_df.select("review_id", "label", "held_out"), data_dir, LABELS_SQL
    )
    for *_, probability, is_positive in collect_tuples(scored_df):
        assert 0 <= probability <= 1 and is_positive == (probability > 0.5)


def test_holdout_ratings_do_not_leak_into_training(spark, odd_dir, tmp_path):
    reviews_df, ratings_df = read_datasets(spark, odd_dir, "movie_review", "rating_xml")

    def train_and_predict(input_ratings_df):
        scored_df = sentiment.train_and_score(
            reviews_df, input_ratings_df, str(tmp_path)
        )
        return dict(collect_tuples(scored_df.select("review_id", "probability")))

    assert train_and_predict(ratings_df) == pytest.approx(
        train_and_predict(ratings_df.where(F.col("log_id") % 5 != 0))
    )
