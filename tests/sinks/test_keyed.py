from pyspark.sql import functions as F

from starmart.sinks.keyed import KeyedTable, Partitioning
from tests.support import assert_rows_equal, create_df, stopping_at

ROW_SCHEMA = "key string, n bigint"


def create_partitioned_table(spark, schema):
    partitioning = Partitioning("tens", F.floor(F.col("n") / 10), follows_key=False)
    return KeyedTable(spark, f"{schema}.t", ["key"], partitioning)


def test_upsert_replaces_all_rows_for_key_across_partitions(spark, schema):
    table = create_partitioned_table(spark, schema)
    existing_rows = [("a", 1), ("a", None), (None, 11), ("b", 21), ("b", 21)]
    table.append(create_df(spark, ROW_SCHEMA, existing_rows), "history")
    unaffected_files = {path for path in table.read().inputFiles() if "tens=2" in path}

    table.upsert(
        create_df(spark, ROW_SCHEMA, [("a", 31), (None, 12), ("c", 32)]), "change"
    )

    changed_rows = [("a", 31, "updated"), (None, 12, "updated"), ("c", 32, "inserted")]
    assert_rows_equal(
        table.read_after("change"),
        [*changed_rows, ("b", 21, "kept"), ("b", 21, "kept")],
    )
    assert unaffected_files and unaffected_files <= set(table.read().inputFiles())


def test_read_in_new_catalog_recovers_interrupted_cross_partition_upsert(spark, schema):
    table = create_partitioned_table(spark, schema)
    table.append(create_df(spark, ROW_SCHEMA, [("a", 1)]), "history")
    with stopping_at("starmart.sinks.tables.clear_partition"):
        table.upsert(create_df(spark, ROW_SCHEMA, [("a", 11)]), "move")
    spark.sql(f"DROP TABLE {table.name}")
    assert_rows_equal(table.read_after("move"), [("a", 11, "updated")])


def test_only_missing_rows_are_appended(spark, schema):
    table = create_partitioned_table(spark, schema)
    table.append(create_df(spark, ROW_SCHEMA, [("a", 1), (None, None)]), "history")
    incoming_df = create_df(
        spark, ROW_SCHEMA, [("a", 1), (None, None), ("a", 2), ("a", 2), ("", None)]
    )
    assert table.append_missing(incoming_df, "first") == 2
    assert table.append_missing(incoming_df, "second") == 0
    assert_rows_equal(
        table.read().select("key", "n"), [("a", 1), (None, None), ("a", 2), ("", None)]
    )


def test_append_missing_does_not_duplicate_rows_in_unregistered_partition(
    spark, schema
):
    table = create_partitioned_table(spark, schema)
    incoming_df = create_df(spark, ROW_SCHEMA, [("a", 11)])
    table.append_missing(incoming_df, "first")
    spark.sql(f"ALTER TABLE {table.name} DROP PARTITION (tens = 1)")
    table.append_missing(incoming_df, "again")
    assert_rows_equal(table.read().select("key", "n"), [("a", 11)])
