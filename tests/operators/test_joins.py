import pytest
from pyspark.sql import functions as F

from starmart.operators.joins import (
    broadcast_if_small,
    find_hot_keys,
    null_safe_join,
    prefilter_by_keys,
    salted_join,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    setting,
    collect_tuples,
)


def create_skewed_df(spark, hot_key, value_col, rows=6_000):
    """Create a DataFrame where a third of rows are hot-key duplicates; other keys are unique or null."""
    key = F.when(F.col("id") % 3 == 0, hot_key).when(
        F.col("id") % 100 != 10, F.col("id")
    )
    return spark.range(rows, numPartitions=1).select(
        key.alias("key"), (key % 7).alias(value_col)
    )


def test_finds_hot_keys_per_table(spark):
    uniform_df = spark.range(6_000).select(F.col("id").alias("key"))
    hot_keys = find_hot_keys(
        "key",
        create_skewed_df(spark, 1, "a"),
        uniform_df,
        create_skewed_df(spark, 2, "b"),
        uniform_df.limit(0),
    )
    assert [list(keys) for keys in hot_keys] == [[1], [], [2], []]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    left = create_skewed_df(spark, 1, "a")
    right = create_skewed_df(spark, 2, "b")
    salted_df = salted_join(
        left, right, "key", *find_hot_keys("key", left, right), how=how
    )
    assert_rows_equal(salted_df, collect_tuples(left.join(right, "key", how)))


def test_salted_join_keeps_all_pairs_when_key_is_hot_on_both_sides(spark):
    left = create_skewed_df(spark, 1, "a", rows=150)
    right = create_skewed_df(spark, 1, "b", rows=90)
    assert_rows_equal(
        salted_join(left, right, "key", {1: 3}, {1: 5}),
        collect_tuples(left.join(right, "key")),
    )


def test_salting_distributes_duplicate_rows_across_partitions(spark):
    left = create_skewed_df(spark, 1, "a")
    right = spark.range(6_000).select(F.col("id").alias("key"))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined_df = salted_join(left, right, "key", *find_hot_keys("key", left, right))
        hot_key_df = joined_df.withColumn("task", F.spark_partition_id()).filter(
            "key = 1"
        )
        row_counts = [
            count for _, count in collect_tuples(hot_key_df.groupBy("task").count())
        ]
    assert len(row_counts) > 2 and max(row_counts) <= 0.6 * sum(row_counts)


def test_partition_assignment_is_independent_of_input_order(spark):
    rows = [(1, n // 3) for n in range(300)]

    def join_with_partition_ids(input_rows):
        left = create_df(spark, "key bigint, a int", input_rows).coalesce(1)
        joined_df = salted_join(
            left, create_df(spark, "key bigint", [(1,)]), "key", {1: 16}
        )
        return joined_df.withColumn("task", F.spark_partition_id())

    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert_rows_equal(
            join_with_partition_ids(rows[::-1]),
            collect_tuples(join_with_partition_ids(rows)),
        )


def test_only_inner_and_left_joins_can_be_salted(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), "id", {}, how="full")


@pytest.mark.parametrize(
    "max_bytes, is_broadcast", [(1_000_000, True), (50_000, False)]
)
def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, max_bytes, is_broadcast
):
    lookup_df = spark.range(100).withColumn("text", F.repeat(F.lit("x"), 1_000))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined_df = spark.range(1_000).join(
            broadcast_if_small(lookup_df, max_bytes), "id"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
        assert joined_df.count() == 100


def test_prefilters_only_when_keys_can_be_broadcast(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (None, "c")]
    df = create_df(spark, "key bigint, value string", rows)
    keys_df = create_df(spark, "key int", [(1,), (1,), (None,), (9,)])
    assert_rows_equal(prefilter_by_keys(df, keys_df), [(1, "a"), (1, "a"), (None, "c")])
    assert_rows_equal(prefilter_by_keys(df, keys_df, max_bytes=8), rows)


def test_null_safe_join_matches_null_keys(spark):
    left = create_df(spark, "key string, a int", [(None, 1), ("", 2)])
    right = create_df(spark, "key string, b int", [(None, 3)])
    assert_rows_equal(
        null_safe_join(left, right, ["key"], "left"), [(None, 1, 3), ("", 2, None)]
    )
