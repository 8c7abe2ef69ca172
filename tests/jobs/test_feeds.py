from decimal import Decimal

import pytest

from starmart.jobs.feeds import land_feed, refresh_chart
from starmart.operators.validation import RejectedRowsError
from starmart.sinks import tables
from starmart.sinks.files import write_csv
from starmart.sources.datasets import read_dataset
from tests.support import assert_rows_equal, write_files

VALID_CHART = [
    (
        "Mar 2021",
        1,
        "Åsa",
        "One, two",
        Decimal("10.000000001"),
        1,
        None,
        None,
        None,
        None,
        2,
    ),
    (
        "Mar 2021",
        1,
        "Åsa",
        "One, two",
        Decimal("10.000000001"),
        1,
        None,
        None,
        None,
        None,
        2,
    ),
    ("May 2021", 7, "", 'Say "hi"\nagain', Decimal(-1), *[None] * 6),
    (None,) * 11,
]


@pytest.fixture
def chart_feed(spark, odd_dir, tmp_path):
    write_csv(read_dataset(spark, odd_dir, "chart_raw"), f"{tmp_path}/chart")
    return f"{tmp_path}/chart"


def test_chart_refresh_is_idempotent(spark, schema, chart_feed):
    for _ in range(2):
        assert refresh_chart(spark, chart_feed, f"{schema}.chart") == (4, 3)
        assert_rows_equal(tables.read_table(spark, f"{schema}.chart"), VALID_CHART)
    assert_rows_equal(
        tables.read_table(spark, f"{schema}.chart_quarantine").select(
            "position", "reason"
        ),
        [("3.0", "position"), ("2", "month"), ("4294967296", "position")],
    )


def test_failed_strict_chart_refresh_leaves_table_unchanged(spark, schema, chart_feed):
    refresh_chart(spark, chart_feed, f"{schema}.chart")
    original_files = tables.read_table(spark, f"{schema}.chart").inputFiles()
    with pytest.raises(RejectedRowsError):
        refresh_chart(spark, chart_feed, f"{schema}.chart", strict=True)
    assert tables.read_table(spark, f"{schema}.chart").inputFiles() == original_files


def test_land_feed_infers_schema_across_all_files(spark, schema, tmp_path):
    table = f"{schema}.sales"
    land_feed(
        spark, write_files(tmp_path, {"1.csv": ["ITEM CODE,cases,n", "01,1,1"]}), table
    )
    assert_rows_equal(tables.read_table(spark, table), [(1, 1, 1)])

    feed_dir = write_files(tmp_path, {"2.csv": ["ITEM CODE,cases,n", 'A,2.5,""', ",,"]})
    expected_profile = [
        ("ITEM CODE", "string", 3, 2),
        ("cases", "double", 3, 2),
        ("n", "bigint", 3, 1),
    ]
    assert_rows_equal(land_feed(spark, feed_dir, table), expected_profile)
    assert_rows_equal(
        tables.read_table(spark, table), [("01", 1.0, 1), ("A", 2.5, None), (None,) * 3]
    )
