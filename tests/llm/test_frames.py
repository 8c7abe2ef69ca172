from unittest import mock

import pytest
from pyspark.sql import functions as F

from starmart.llm.frames import join_lookup
from starmart.llm.jaccard_join import near_duplicate_classes
from starmart.llm.sentence_dedup import remove_repeated_spans
from starmart.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.made_up import TextGenerator, make_documents
from tests.support import assert_rows_equal, get_physical_plan, setting, collect_tuples
from tests.test_scale import fail_first_task_attempt


def make_rows_and_counts(spark):
    skewed_df = spark.range(3000).withColumn(
        "key", F.greatest(F.col("id") - 2000, F.lit(0))
    )
    counts_df = (
        skewed_df.filter("key < 500").groupBy("key").agg(F.count("*").alias("n_rows"))
    )
    return skewed_df, counts_df.withColumn("twice", 2 * F.col("key"))


def test_broadcasts_small_lookup_table(spark):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined_df = join_lookup(*make_rows_and_counts(spark), ["key"], "id")
        assert "Exchange hashpartitioning" not in get_physical_plan(joined_df)


def test_spreads_skewed_key_across_partitions_without_losing_rows(spark):
    skewed_df, counts_df = make_rows_and_counts(spark)
    with (
        mock.patch("starmart.llm.frames.BROADCAST_BYTES", -1),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined_df = join_lookup(skewed_df, counts_df, ["key"], "id", "left")
        assert (
            max(
                n
                for _, n in collect_tuples(
                    joined_df.groupBy(F.spark_partition_id()).count()
                )
            )
            < 1500
        )
        assert_rows_equal(
            joined_df,
            collect_tuples(skewed_df.join(counts_df.drop("n_rows"), "key", "left")),
        )


@pytest.mark.parametrize(
    "operator", [remove_repeated_bytes, remove_repeated_spans, near_duplicate_classes]
)
def test_results_are_deterministic_under_task_retries_and_row_reordering(
    spark, operator
):
    generator = TextGenerator(1)
    texts = [generator.prose(12) for _ in range(10)]
    rows = [(n, generator.edited(texts[n % 10], n % 3)) for n in range(60)]
    flaky_df = fail_first_task_attempt(make_documents(spark, rows[::-1]).repartition(3))
    actual, expected = (
        operator(df).toArrow().sort_by("doc_id")
        for df in (flaky_df, make_documents(spark, rows))
    )
    assert actual.to_pylist() == expected.to_pylist()
