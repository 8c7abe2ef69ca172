"""Test each stream with the edge-case tables in two batches, forcing a batch replay in between."""

from collections import Counter
from pathlib import Path

import pytest

from starmart import schemas
from starmart.jobs.sql import FACT_MOVIE_ANALYTICS
from starmart.plans.dimensions import ATTRIBUTE_DIMENSIONS
from starmart.plans.sql import (
    AMOUNT,
    HIT_COUNT,
    IS_POSITIVE,
    REVIEW_LOG_PAIRS,
    PURCHASE_DAY,
)
from starmart.sinks import tables
from starmart.sources.datasets import read_datasets
from starmart.streaming import pairs, star, totals
from starmart.streaming.watch import Watch
from tests import made_up
from tests.support import (
    query_duckdb,
    assert_rows_equal,
    delete_last_commit,
    append_parquet_file,
    collect_tuples,
)


@pytest.fixture
def deliver(tmp_path):
    def run_in_two_batches(start_stream, *table_names):
        watch = Watch(f"{tmp_path}/progress")
        for batch_index in range(2):
            source_dirs = []
            for offset, name in enumerate(table_names):
                table_schema, rows = made_up.TABLES[name]
                source_dirs.append(
                    append_parquet_file(
                        tmp_path / name,
                        table_schema,
                        rows[(batch_index + offset) % 2 :: 2],
                    )
                )
            start_stream(*source_dirs, watch).awaitTermination()
            delete_last_commit(watch)

    return run_in_two_batches


@pytest.fixture
def table(schema):
    return f"{schema}.kept"


@pytest.fixture
def assert_table_holds(spark, table, odd_dir):
    def assert_table_matches_sql(sql):
        expected = query_duckdb(odd_dir, sql)
        assert_rows_equal(
            tables.read_table(spark, table).select(expected.column_names),
            collect_tuples(expected),
        )

    return assert_table_matches_sql


def test_review_scores_accumulate_per_user(spark, table, deliver, assert_table_holds):
    deliver(
        lambda raw_dir, watch: totals.maintain_review_scores(
            spark, raw_dir, table, watch
        ),
        "movie_review",
    )
    assert_table_holds(f"""
        SELECT user_id, count(*) AS review_count, sum({IS_POSITIVE}) AS review_score,
            sum({HIT_COUNT}) AS hits
        FROM movie_review GROUP BY user_id
        """)


def test_late_purchases_update_revenue_for_their_invoice_day(
    spark, table, deliver, assert_table_holds
):
    deliver(
        lambda raw_dir, watch: totals.maintain_daily_revenue(
            spark, raw_dir, table, watch
        ),
        "user_purchase",
    )
    assert_table_holds(f"""
        SELECT {PURCHASE_DAY} AS invoice_day, country, count(*) AS purchase_rows,
            {AMOUNT} AS amount_spent
        FROM user_purchase WHERE invoice_date IS NOT NULL GROUP BY ALL
        """)


def test_review_log_pair_is_written_once_regardless_of_arrival_order(
    spark, table, deliver, assert_table_holds
):
    def start_stream(reviews_dir, logs_dir, watch):
        return pairs.match_reviews_with_logs(spark, reviews_dir, logs_dir, table, watch)

    deliver(start_stream, "movie_review", "log_reviews")
    columns = (
        "review_id, user_id, positive_review, log_date, device, os, location, browser"
    )
    assert_table_holds(f"SELECT {columns} FROM ({REVIEW_LOG_PAIRS})")


def test_late_id_reads_only_its_own_arrivals_partition(spark, table, tmp_path):
    ids = [range_index * pairs.IDS_PER_RANGE for range_index in range(3)]

    def run_batch(review_ids, log_ids):
        reviews_dir = append_parquet_file(
            tmp_path / "reviews", schemas.RAW_REVIEWS, [(n, 1, "") for n in review_ids]
        )
        logs_dir = append_parquet_file(
            tmp_path / "logs", schemas.LOGS, [(n, *[None] * 7) for n in log_ids]
        )
        watch = Watch(f"{tmp_path}/progress")
        pairs.match_reviews_with_logs(
            spark, reviews_dir, logs_dir, table, watch
        ).awaitTermination()

    run_batch(ids[:2], [])
    arrivals_dir = Path(
        tables.get_table_location(spark, f"{table}_arrivals").removeprefix("file:")
    )
    (pruned_file,) = arrivals_dir.glob("id_range=1/*/*.parquet")
    pruned_file.write_text("made unreadable by the test")
    run_batch(ids[2:], ids[::2])
    assert_rows_equal(
        tables.read_table(spark, table).select("review_id"), zip(ids[::2])
    )


def test_streaming_fact_matches_batch_fact(
    spark, odd_dir, table, deliver, assert_table_holds
):
    static_dfs = read_datasets(spark, odd_dir, "movie_review", "log_reviews")
    deliver(
        lambda raw_dir, watch: star.keep_fact_current(
            raw_dir, *static_dfs, table, watch
        ),
        "user_purchase",
    )
    assert_table_holds(f"SELECT * EXCLUDE (insert_date) FROM ({FACT_MOVIE_ANALYTICS})")


def test_dimension_surrogate_keys_are_contiguous_across_batches(spark, schema, deliver):
    deliver(
        lambda raw_dir, watch: star.grow_dimensions(spark, raw_dir, schema, watch),
        "log_reviews",
    )

    expected = []
    for name, attribute in ATTRIBUTE_DIMENSIONS:
        values = [log[schemas.LOGS.names.index(attribute)] for log in made_up.LOGS]
        sorted_members = sorted(
            {(value not in values[::2], value is not None, value) for value in values}
        )
        usage_counts = Counter(values)
        expected += [
            (name, value, n, usage_counts[value])
            for n, (*_, value) in enumerate(sorted_members, 1)
        ]
    assert_rows_equal(star.read_members_with_usage(spark, schema), expected)
