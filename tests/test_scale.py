"""Test cluster-scale behavior: efficient physical plans and correct results under task retries."""

import re
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from starmart.jobs.warehouse import INPUT_TABLES
from starmart.operators.joins import salted_join
from starmart.operators.numbering import generate_surrogate_keys
from starmart.plans.dimensions import ATTRIBUTES, build_members
from starmart.plans.facts import build_customer_fact
from starmart.plans.reviews import measure_hits
from starmart.sinks import tables
from starmart.sources.datasets import read_datasets
from starmart.sources.lines import add_line_numbers, scan_lines
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    setting,
    force_small_splits,
    write_files,
)


def fail_first_task_attempt(df):
    """Wrap ``df`` so each task's first attempt fails after emitting its rows, forcing a retry."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_fact_prunes_columns_and_broadcasts_only_dimensions(spark, sample_dir):
    purchases, reviews, logs = read_datasets(spark, sample_dir, *INPUT_TABLES)
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.maxMetadataStringLength", "1000"),
        # Disable checkpointing so the purchases lineage also appears in the plan.
        mock.patch("starmart.plans.facts.checkpoint", lambda df: df),
    ):
        fact = build_customer_fact(
            purchases, measure_hits(reviews), logs, build_members(logs)
        )
        plan = get_physical_plan(fact)
    read_schemas = " ".join(re.findall(r"ReadSchema: .*", plan))
    assert (
        "struct<quantity:int,unit_price:decimal(8,3),customer_id:bigint>"
        in read_schemas
    )
    assert "phone_number" not in read_schemas
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan
    assert plan.count("BroadcastHashJoin") == 4
    assert not re.search("SinglePartition|Cartesian|NestedLoop|EvalPython", plan)


def test_fact_aggregates_large_join_fanout_without_materializing_it(spark):
    ids = spark.range(100_000)
    purchases = ids.selectExpr("7 AS customer_id", "1 AS quantity", "0.5 AS unit_price")
    reviews = ids.selectExpr("1 AS review_id", "7 AS user_id", "'good' AS review_str")
    attributes = [f"'x' AS {name}" for name in ("device", "os", "location", "browser")]
    logs = ids.selectExpr("1 AS log_id", "current_date() AS log_date", *attributes)
    fact = build_customer_fact(
        purchases, measure_hits(reviews), logs, build_members(logs)
    )
    assert_rows_equal(
        fact.drop("insert_date"), [(7, 1, 1, 1, 1, 10**15 // 2, 10**15, 10**15)]
    )


def test_fact_uses_skew_join_and_filters_zero_count_reviews_before_shuffle(spark):
    ids = spark.range(20_000, numPartitions=4)
    purchases = ids.selectExpr(
        "id AS customer_id", "1 AS quantity", "0.5 AS unit_price"
    )
    review_text_expr = "if(id % 5 = 0, 'bad', 'good') AS review_str"
    reviews = ids.selectExpr(
        "id AS review_id", "if(id % 3 = 0, id, 0) AS user_id", review_text_expr
    )
    attributes = [f"string(hash(id, '{name}') % 20) AS {name}" for name in ATTRIBUTES]
    logs = ids.selectExpr("id AS log_id", "current_date() AS log_date", *attributes)
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k"),
    ):
        fact = build_customer_fact(
            purchases, measure_hits(reviews), logs, build_members(logs)
        )
        fact.toArrow()
    plan = get_physical_plan(fact).partition("Initial Plan")[0]
    assert re.search(r"Join\(skew=true\) \[customer_id", plan)
    assert plan.count("regexp_extract_all") == 1
    pre_shuffle_plan = plan.partition("regexp_extract_all")[0].rpartition("Exchange")[2]
    assert re.search(r"Filter .*review_count#\d+ > 0", pre_shuffle_plan)


def test_rows_are_written_and_counted_once_under_task_retries(spark, schema):
    df = spark.range(30_000, numPartitions=2)
    assert (
        tables.overwrite_partition(
            fail_first_task_attempt(df), f"{schema}.t", "part", 1
        )
        == 30_000
    )
    assert tables.read_table(spark, f"{schema}.t").count() == 30_000


def test_line_numbers_are_correct_under_task_retries(spark, tmp_path):
    with force_small_splits(spark, 100):
        lines = scan_lines(spark, write_files(tmp_path, {"a": range(1, 101)}))
        numbered_lines = add_line_numbers(fail_first_task_attempt(lines))
    assert_rows_equal(
        numbered_lines.select("line_no", "line_text"),
        [(n, str(n)) for n in range(1, 101)],
    )


@pytest.mark.parametrize("hot", [{}, {0: 5}], ids=["plain", "salted"])
def test_surrogate_keys_and_joins_are_correct_under_task_retries(spark, hot):
    df = fail_first_task_attempt(
        spark.range(300).select((F.col("id") % 3).alias("key"))
    )
    joined = salted_join(df, generate_surrogate_keys(df, "key", "id"), "key", hot)
    assert_rows_equal(joined, [(0, 1), (1, 2), (2, 3)] * 100)
