from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.jobs.loading import refill_table
from starmart.sinks import tables
from tests.support import assert_rows_equal, create_df, append_parquet_file


def create_failing_df(spark):
    return spark.range(8).filter(
        F.assert_true(F.col("id") < 7, "lost the input").isNull()
    )


def test_create_is_noop_when_table_exists(spark, schema):
    tables.create_table_from(spark, f"{schema}.t", lambda: spark.range(1))
    assert_rows_equal(
        tables.create_table_from(spark, f"{schema}.t", lambda: spark.range(5)), [(0,)]
    )


def test_failed_create_leaves_no_table(spark, schema):
    with pytest.raises(Exception, match="lost the input"):
        tables.create_table_from(spark, f"{schema}.t", lambda: create_failing_df(spark))
    assert not tables.table_exists(spark, f"{schema}.t")
    assert_rows_equal(
        tables.create_table_from(spark, f"{schema}.t", lambda: spark.range(1)), [(0,)]
    )


@pytest.mark.parametrize("replace", [tables.replace_table, refill_table])
def test_failed_replace_preserves_existing_rows(spark, schema, replace):
    table = f"{schema}.t"
    replace(spark.range(1), table)
    with pytest.raises(Exception, match="lost the input"):
        replace(create_failing_df(spark), table)
    assert_rows_equal(tables.read_table(spark, table), [(0,)])
    replace(tables.read_table(spark, table).selectExpr("id + 5 AS id"), table)
    assert [entry.name for entry in spark.catalog.listTables(schema)] == ["t"]
    spark.sql(f"DROP TABLE {table}")
    assert_rows_equal(tables.read_table(spark, table), [(5,)])


def test_read_recovers_tables_missing_from_catalog(spark, schema):
    tables.replace_table(spark.range(1), f"{schema}.flat")
    tables.overwrite_partition(spark.range(1), f"{schema}.by_number", "part", 7)
    tables.overwrite_partition(spark.range(1), f"{schema}.by_text", "part", "007")
    for name in ("flat", "by_number", "by_text"):
        spark.sql(f"DROP TABLE {schema}.{name}")
    assert_rows_equal(tables.read_table(spark, f"{schema}.flat"), [(0,)])
    assert_rows_equal(tables.read_table(spark, f"{schema}.by_number"), [(0, 7)])
    assert_rows_equal(tables.read_table(spark, f"{schema}.by_text"), [(0, "007")])


def test_insert_matches_columns_by_name_and_returns_row_count(spark, schema):
    table = f"{schema}.t"
    tables.create_table(spark, table, schemas.string_schema("a", "b"))
    df = create_df(spark, "b string, a string", [("2", "1")] * 3)
    assert tables.insert_rows(df, table) == 3
    assert tables.insert_rows(df.limit(0), table) == 0
    assert_rows_equal(tables.read_table(spark, table), [("1", "2")] * 3)
    assert tables.insert_rows(df.limit(1), table, overwrite=True) == 1
    assert_rows_equal(tables.read_table(spark, table), [("1", "2")])


def test_append_does_not_commit_temporary_files_from_killed_run(spark, schema):
    table = f"{schema}.t"
    tables.create_table(spark, table, spark.range(0).schema)
    table_dir = Path(tables.get_table_location(spark, table).removeprefix("file:"))
    append_parquet_file(
        table_dir / "_temporary/0/task_1_0001_m_000000", "id bigint", [(99,)]
    )
    tables.insert_rows(spark.range(1), table)
    assert_rows_equal(tables.read_table(spark, table), [(0,)])


def test_overwrite_replaces_only_target_partition(spark, schema):
    table = f"{schema}.t"
    for value, count in [("a", 1), ("b/'c'", 3), ("b/'c'", 2), ("d", 1), ("d", 0)]:
        assert (
            tables.overwrite_partition(spark.range(count), table, "part", value)
            == count
        )
    assert_rows_equal(
        tables.read_table(spark, table), [(0, "a"), (0, "b/'c'"), (1, "b/'c'")]
    )


def test_replace_partitions_raises_if_whole_table_would_be_overwritten(spark, schema):
    df = spark.range(2).withColumn("part", F.col("id"))
    df.write.partitionBy("part").saveAsTable(f"{schema}.t")
    with pytest.raises(ValueError, match="wiped"):
        tables.replace_partitions(df.limit(1), f"{schema}.t")


@pytest.mark.parametrize("name", ["bare", "a.b.c", "a.b; DROP TABLE c", "a./../b"])
def test_rejects_invalid_table_name(spark, name):
    with pytest.raises(ValueError, match="schema.table"):
        tables.get_table_location(spark, name)


def test_missing_table_error_includes_table_name(spark, schema):
    with pytest.raises(FileNotFoundError, match="nothing"):
        tables.read_table(spark, f"{schema}.nothing")
