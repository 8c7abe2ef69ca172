"""Check that each estimate is within its stated error bound of the exact result."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from starmart.plans.sql import AMOUNT, REVIEW_LOG_PAIRS
from starmart.reports import estimates, queries
from starmart.reports.sql import REVIEW_WORD_COUNTS
from tests.support import query_duckdb, collect_tuples

DISTINCT_USERS_SQL = f"""
    SELECT location, log_month, count(*), count(DISTINCT user_id)
    FROM (SELECT *, date_trunc('month', log_date)::DATE AS log_month FROM ({REVIEW_LOG_PAIRS}))
    WHERE user_id IS NOT NULL AND log_month IS NOT NULL AND location IS NOT NULL
    GROUP BY CUBE (location, log_month) HAVING count(*) > 0
"""
SORTED_TOTALS_SQL = f"""
    SELECT country, list(total ORDER BY total)
    FROM (SELECT country, invoice_number, {AMOUNT} AS total FROM user_purchase GROUP BY ALL)
    WHERE invoice_number IS NOT NULL AND total IS NOT NULL GROUP BY country
"""


def test_distinct_users_are_within_tolerance_and_review_counts_exact(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in collect_tuples(query_duckdb(data_dir, DISTINCT_USERS_SQL))
    }
    estimated = collect_tuples(queries.approx_distinct_reviewers(spark, data_dir))
    assert len(estimated) == len(exact)
    for grain, location, month, review_count, user_count in estimated:
        assert ("location" in grain, "month" in grain) == (
            location is not None,
            month is not None,
        )
        assert review_count == exact[location, month][0]
        assert user_count == pytest.approx(exact[location, month][1], rel=0.05, abs=2)


def test_sketches_stay_within_tolerance_at_high_cardinality(spark):
    ids_df = spark.range(240_000)
    reviews_df = ids_df.selectExpr(
        "id AS review_id", "id DIV 2 AS user_id", "'' AS review_str"
    )
    logs_df = ids_df.selectExpr("id AS log_id", "string(id % 2) AS location")
    sketches_df = estimates.build_reviewer_sketches(
        reviews_df, logs_df.withColumn("log_date", F.lit(date.max))
    )
    for *_, user_count in collect_tuples(
        estimates.merge_reviewer_sketches(sketches_df)
    ):
        assert user_count == pytest.approx(120_000, rel=0.03)


def test_quantiles_are_observed_totals_within_rank_error(spark, data_dir):
    exact = dict(collect_tuples(query_duckdb(data_dir, SORTED_TOTALS_SQL)))
    estimated = collect_tuples(queries.approx_invoice_quantiles(spark, data_dir))
    assert len(estimated) == len(exact)
    for country, invoice_count, *quantiles in estimated:
        totals = exact[country]
        tolerance = 0.001 * invoice_count + 1
        assert invoice_count == len(totals) and quantiles == sorted(quantiles)
        for probability, total in zip(estimates.QUANTILES.values(), quantiles):
            min_rank = bisect_left(totals, total) + 1
            max_rank = bisect_right(totals, total)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * invoice_count
                <= max_rank + tolerance
            )


def test_finds_all_frequent_words_and_excludes_rare_words(spark, data_dir):
    exact = {
        word: count
        for word, count, _ in collect_tuples(query_duckdb(data_dir, REVIEW_WORD_COUNTS))
    }
    total = sum(exact.values())
    estimated = collect_tuples(queries.approx_frequent_words(spark, data_dir))
    assert {row[0] for row in estimated} >= {
        word for word in exact if exact[word] >= 0.002 * total
    }
    for word, occurrences, total_words in estimated:
        assert total_words == total and exact[word] >= 0.001 * total
        assert occurrences == pytest.approx(exact[word], abs=0.0005 * total)
