import numpy as np
import pytest

from starmart.models import queries, segments
from starmart.reports.sql import CUSTOMER_PROFILE
from starmart.sources.datasets import read_datasets
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    collect_tuples,
)

CUSTOMER_FEATURES_SQL = f"""
    SELECT customer_id, coalesce(amount_spent, 0) AS amount_spent, purchase_rows, review_count,
        review_score
    FROM ({CUSTOMER_PROFILE}) WHERE purchase_rows > 0
"""


def test_finds_five_compact_clusters_and_saves_model(spark, sample_dir, tmp_path):
    segments_df = queries.customer_segments(spark, sample_dir, str(tmp_path))
    assert_matches_sql(segments_df.drop("segment"), sample_dir, CUSTOMER_FEATURES_SQL)

    customers = segments_df.toPandas()
    features = np.log1p(
        customers[list(segments.FEATURE_COLUMNS)].to_numpy(float).clip(0)
    )
    features = (features - features.mean(0)) / features.std(0)
    assert set(customers.segment) == set(range(5))
    centroids = np.stack(
        [features[customers.segment == segment].mean(0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == customers.segment).mean() >= 0.95
    assert ((features - centroids[customers.segment]) ** 2).sum() <= 0.5 * (
        features**2
    ).sum()

    inputs = read_datasets(spark, sample_dir, "user_purchase", "movie_review")
    assert_rows_equal(
        segments.assign_segments(*inputs, str(tmp_path)), collect_tuples(segments_df)
    )


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_segmentation_handles_small_and_empty_inputs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    segments_df = queries.customer_segments(spark, data_dir)
    assert_matches_sql(
        segments_df.where("segment BETWEEN 0 AND 4").drop("segment"),
        data_dir,
        CUSTOMER_FEATURES_SQL,
    )


def test_two_distinct_feature_vectors_produce_two_segments(spark):
    schema = ", ".join(f"{name} bigint" for name in segments.FEATURE_COLUMNS)
    features_df = create_df(spark, schema, [(0, 1, 0, 0), (90, 1, 0, 0)] * 10)
    assignments = set(
        collect_tuples(segments.assign(segments.train(features_df), features_df))
    )
    assert len(assignments) == len({row[-1] for row in assignments}) == 2
