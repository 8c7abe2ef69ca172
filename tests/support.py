"""Test helpers for building small inputs, comparing rows and injecting job failures."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.schemas import relax_schema


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_arrow_table(schema, rows):
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else relax_schema(schema)
    )
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples. ``schema`` is a StructType or a DDL string."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    return round(value, 9) if isinstance(value, float) else value


def collect_tuples(data):
    """Collect a DataFrame or an Arrow table into tuples normalized for comparison."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return [
        tuple(map(_normalize_value, row)) for row in zip(*table.to_pydict().values())
    ]


def assert_rows_equal(actual, expected):
    """Assert that ``actual`` matches the ``expected`` tuples in any order, including duplicates."""
    actual_counts = Counter(collect_tuples(actual))
    expected_counts = Counter(expected)
    surplus = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        actual_counts == expected_counts
    ), f"surplus {surplus[:5]}, missing {missing[:5]}"


def evaluate_column_function(spark, function, values, kind="string"):
    """Apply a column function to ``values`` of SQL type ``kind`` and return the results."""
    df = create_df(spark, f"value {kind}", [(value,) for value in values])
    return [
        result
        for (result,) in collect_tuples(df.select(function(df.value).alias("result")))
    ]


def query_duckdb(data_dir, sql):
    """Run ``sql`` in DuckDB over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(df, data_dir, sql):
    expected = query_duckdb(data_dir, sql)
    assert df.columns == expected.column_names
    assert_rows_equal(df, collect_tuples(expected))


def write_files(directory, files):
    """Write ``{name: lines}`` as text files in ``directory`` and return the directory path."""
    directory = Path(directory)
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(directory)


def append_parquet_file(directory, schema, rows):
    """Add one Parquet file to ``directory`` and return the directory path."""
    directory = Path(directory)
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(schema, rows),
        directory / f"{len(list_file_names(directory))}.parquet",
    )
    return str(directory)


def list_file_names(directory):
    """Return the sorted names of all non-hidden files under ``directory``, recursively."""
    return sorted(
        path.name for path in Path(directory).rglob("[!._]*") if path.is_file()
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def setting(spark, name, value):
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


@contextmanager
def jvm_default(spark, kind, value):
    """Temporarily override the JVM's default ``TimeZone`` or ``Locale``."""
    java_class = getattr(spark._jvm.java.util, kind)
    original_value = java_class.getDefault()
    java_class.setDefault(
        java_class.getTimeZone(value) if kind == "TimeZone" else java_class(value)
    )
    try:
        yield
    finally:
        java_class.setDefault(original_value)


def force_small_splits(spark, split_bytes=64):
    """Temporarily lower ``maxPartitionBytes`` so even small files are read as multiple splits."""
    return setting(spark, "spark.sql.files.maxPartitionBytes", str(split_bytes))


@contextmanager
def stopping_at(function):
    """Patch ``function`` (a dotted path) to raise, and expect the block to fail with that error."""
    injected_error = RuntimeError("stopped by the test")
    with mock.patch(function, side_effect=injected_error), pytest.raises(
        Exception, match=str(injected_error)
    ):
        yield


def delete_last_commit(watch):
    """Simulate a crash between writing and committing the last batch, so it replays on restart."""
    commits = Path(watch.checkpoint, "commits").glob("[0-9]*")
    last_commit = max(commits, key=lambda commit: int(commit.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
