from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from starmart import schemas
from starmart.jobs.increments import merge_fact_increment
from starmart.jobs.sql import FACT_MOVIE_ANALYTICS
from starmart.sources.datasets import read_datasets
from tests.support import assert_matches_sql, assert_rows_equal, create_df, stopping_at

MEASURES = ["customerid", "amount_spent", "review_score", "review_count"]


def test_incremental_merges_match_full_rebuild(spark, schema, sample_dir):
    purchases, reviews, logs = read_datasets(
        spark, sample_dir, "user_purchase", "movie_review", "log_reviews"
    )

    def select_hash_bucket(df, bucket):
        return df.filter(F.pmod(F.hash(*df.columns), 3) == bucket)

    for n in (0, 1, 1, 2, 0):
        inputs = select_hash_bucket(purchases, n), reviews, select_hash_bucket(logs, n)
        fact = merge_fact_increment(*inputs, f"{schema}.fact", f"part {n}")
    rebuild_sql = f"SELECT {', '.join(MEASURES)} FROM ({FACT_MOVIE_ANALYTICS})"
    assert_matches_sql(fact.select(MEASURES), sample_dir, rebuild_sql)


def test_resumed_increment_reports_change_type_per_row(spark, schema):
    reviews = create_df(
        spark, schemas.RAW_REVIEWS, [(n, n, "good") for n in range(1, 6)]
    )

    def merge(increment_id, customer_ids, log_ids):
        purchases = [
            (None, None, None, 1, None, Decimal(2), n, None) for n in customer_ids
        ]
        logs = [(n, date(2021, 1, 1), "d", "o", "l", "b", None, None) for n in log_ids]
        inputs = (
            create_df(spark, schemas.PURCHASES, purchases),
            reviews,
            create_df(spark, schemas.LOGS, logs),
        )
        return merge_fact_increment(*inputs, f"{schema}.fact", increment_id)

    merge("early", customer_ids=[1, 2, 3, 4], log_ids=[1, 2, 3, 5])
    with stopping_at("starmart.jobs.increments.join_spend"):
        merge("late", customer_ids=[2, 5], log_ids=[3, 4])
    assert_rows_equal(
        merge("late", customer_ids=[2, 5], log_ids=[3, 4]).select(
            *MEASURES, "change_type"
        ),
        [
            (1, 2, 1, 1, "kept"),
            (2, 4, 2, 2, "updated"),
            (3, 4, 2, 2, "updated"),
            (4, 2, 1, 1, "inserted"),
            (5, 2, 1, 1, "inserted"),
        ],
    )
