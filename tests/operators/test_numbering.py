import random

from pyspark.sql import functions as F

from starmart.operators.numbering import (
    add_sequential_ids,
    number_occurrences,
    repeat_rows,
    generate_surrogate_keys,
    top_k_per_group,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan, setting


def disable_partition_coalescing(spark):
    return setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false")


def values():
    rng = random.Random(3)
    edge_cases = [None, None, "", " ", "\uff21", "\U0001f3ac"]
    return (
        edge_cases
        + ["common"] * 3_000
        + [str(rng.randrange(4_000)) for _ in range(5_000)]
    )


def sort_nulls_first(texts):
    return sorted(texts, key=lambda text: (text is not None, text or ""))


def test_distinct_values_are_numbered_in_code_point_order(spark):
    df = create_df(spark, "value string", [(value,) for value in values()])
    with disable_partition_coalescing(spark):
        keys_df = generate_surrogate_keys(df, "value", "id")
        assert "SinglePartition" not in get_physical_plan(keys_df)
        assert keys_df.select(F.spark_partition_id()).distinct().count() > 1
        assert_rows_equal(keys_df, enumerate(sort_nulls_first(set(values())), 1))


def test_duplicate_values_get_consecutive_ids(spark):
    df = create_df(spark, "value string", [(value,) for value in values()])
    with disable_partition_coalescing(spark):
        assert_rows_equal(
            number_occurrences(df, "value", "id"),
            enumerate(sort_nulls_first(values()), 1),
        )


def test_each_group_is_numbered_from_one(spark):
    group_sizes = {"a": 700, "b": 1, "c": 300}
    rows = [(group, n) for group, size in group_sizes.items() for n in range(size)]
    with disable_partition_coalescing(spark):
        numbered_df = add_sequential_ids(
            create_df(spark, "g string, n int", rows), [F.desc("n")], "id", "g"
        )
        assert_rows_equal(
            numbered_df, [(group_sizes[group] - n, group, n) for group, n in rows]
        )


def test_repeats_rows_by_count_column(spark):
    counts_df = create_df(spark, "times int", [(0,), (None,), (1,), (2_001,)])
    expected = [(times, copy) for times in (1, 2_001) for copy in range(1, times + 1)]
    assert_rows_equal(repeat_rows(counts_df, "times", "copy"), expected)


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("odd", F.col("id") % 2)
    top_k_df = top_k_per_group(df, ["odd"], [F.desc("id")], 2, "rank")
    assert "2, Partial" in get_physical_plan(top_k_df)
    assert_rows_equal(top_k_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])
