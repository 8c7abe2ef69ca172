import random

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA

from starmart import schemas
from starmart.models import queries, topics
from starmart.storage import checkpoint
from tests.support import (
    assert_matches_sql,
    create_df,
    get_physical_plan,
    setting,
    collect_tuples,
)


def test_preserves_all_reviews_and_assigns_topics_only_to_those_with_terms(
    spark, data_dir
):
    topics_df = queries.review_topics(spark, data_dir)
    expected_sql = r"""
        SELECT review_id, user_id, NOT list_has_all(stops, regexp_extract_all(
            regexp_replace(lower(coalesce(review_str, '')), '<br ?/?>', ' ', 'g'),
            '[\pL\pN]+(?:''\pL+)?')) AS has_topic
        FROM movie_review, (SELECT list(lower(word)) AS stops FROM stop_words)
    """
    has_topic_df = topics_df.selectExpr(
        "review_id", "user_id", "topic IS NOT NULL AS has_topic"
    )
    assert_matches_sql(has_topic_df, data_dir, expected_sql)
    for _, _, topic, weight, words in collect_tuples(topics_df):
        assert (topic, weight, words) == (None,) * 3 or (
            topic >= 0 and 0 < weight <= 1 and words
        )


def test_unseen_reviews_on_same_subject_get_same_topic(spark):
    rng, num_subjects = random.Random(2), 16

    def generate_text(subject):
        return " ".join(f"the s{subject}w{rng.randrange(8)}." for _ in range(12))

    rows = [
        (n, n % num_subjects, generate_text(n % num_subjects)) for n in range(2_000)
    ]
    stop_words_df = create_df(spark, schemas.STOP_WORDS, [("the",)])
    terms_df = topics.extract_review_terms(
        create_df(spark, schemas.RAW_REVIEWS, rows), stop_words_df
    )

    model = topics.train(terms_df.where("review_id < 1600"), topics=num_subjects)
    assignments = topics.assign_topics(
        model, terms_df.where("review_id >= 1600")
    ).toPandas()

    dominant_topic = assignments.groupby("user_id").topic.transform(
        lambda group: group.mode()[0]
    )
    assert (assignments.topic == dominant_topic).mean() > 0.95
    assert assignments.topic.nunique() >= num_subjects / 2


def test_batched_inference_matches_spark_lda(spark, tmp_path):
    rng = random.Random(3)

    def generate_text(subject, length):
        return " ".join(
            f"w{subject * 9 + rng.randrange(15 + length)}" for _ in range(length)
        )

    rows = [
        (n, 1, generate_text(n % 4, rng.choice([0, 1, 5, 30, 300]))) for n in range(400)
    ]
    reviews_df = create_df(spark, schemas.RAW_REVIEWS, rows).repartition(3)
    terms_df = checkpoint(
        topics.extract_review_terms(
            reviews_df, create_df(spark, schemas.STOP_WORDS, [("w0",)])
        )
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "100"):
        model = topics.train(terms_df, topics=4)
        topics_df = topics.assign_topics(model, terms_df)
        actual = {
            review_id: (topic, weight)
            for review_id, _, topic, weight, _ in collect_tuples(topics_df)
        }
    assert "ArrowEvalPython" in get_physical_plan(topics_df)

    model.pipeline.save(str(tmp_path / "model"))
    *feature_stages, saved_model = PipelineModel.load(str(tmp_path / "model")).stages
    features_df = PipelineModel(feature_stages).transform(
        terms_df.where("size(terms) > 0")
    )
    lda = LDA(
        k=4, maxIter=topics.NUM_EPOCHS, subsamplingRate=1.0, learningOffset=0.01, seed=1
    )
    reference_model = lda.fit(features_df)
    assert saved_model.getMaxIter() == topics.NUM_EPOCHS
    assert np.allclose(
        saved_model.topicsMatrix().toArray(),
        reference_model.topicsMatrix().toArray(),
        rtol=1e-6,
    )
    for review in reference_model.transform(features_df).collect():
        weights, (topic, weight) = (
            review.topicDistribution.toArray(),
            actual[review.review_id],
        )
        assert topic == weights.argmax() and abs(weight - weights.max()) < 1e-6
