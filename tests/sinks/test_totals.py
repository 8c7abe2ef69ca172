import pytest

from starmart.sinks import tables
from starmart.sinks.totals import RunningTotals, get_active_parts
from tests.support import assert_rows_equal, create_df, stopping_at

ROW_SCHEMA = "key string, n bigint"


@pytest.fixture
def totals(spark, schema):
    return RunningTotals(spark, f"{schema}.t", ["key"])


def test_add_is_idempotent_per_change_id(spark, totals):
    totals.add(create_df(spark, ROW_SCHEMA, [("a", 1), (None, None)]), "first")
    for change_id in ("second", "second", "first"):
        totals.add(create_df(spark, ROW_SCHEMA, [(None, 2), ("b", None)]), change_id)
    expected = [("a", 1, "kept"), (None, 2, "updated"), ("b", None, "inserted")]
    assert_rows_equal(totals.read_after("second"), expected)


@pytest.mark.parametrize(
    "step", ["starmart.storage.write_note", "starmart.sinks.tables.publish_view"]
)
def test_retry_applies_interrupted_change_exactly_once(spark, totals, step):
    increment_df = create_df(spark, ROW_SCHEMA, [("a", 1)])
    totals.add(increment_df, "first")
    with stopping_at(step):
        totals.add(increment_df, "second")
    assert_rows_equal(
        tables.read_table(spark, totals.name).select("key", "n"), [("a", 1)]
    )
    totals.add(increment_df, "second")
    totals.add(increment_df, "third")
    assert_rows_equal(
        tables.read_table(spark, totals.name).select("key", "n"), [("a", 3)]
    )


def test_writes_are_append_only_and_new_catalog_reads_compacted_parts(spark, totals):
    parts_table = f"{totals.name}_parts"
    current_files = set()
    for change in range(9):
        totals.add(
            create_df(spark, ROW_SCHEMA, [("all", 1), (f"own {change}", 1)]),
            str(change),
        )
        previous_files = current_files
        current_files = set(tables.read_table(spark, parts_table).inputFiles())
        assert previous_files < current_files
    spark.sql(f"DROP VIEW {totals.name}")
    spark.sql(f"DROP TABLE {parts_table}")
    expected = [("all", 9), *((f"own {change}", 1) for change in range(9))]
    assert_rows_equal(
        tables.read_table(spark, totals.name).select("key", "n"), expected
    )
    assert totals.unsummed().filter("key = 'all'").count() == 3


def test_active_parts_contain_each_change_exactly_once():
    changes_by_part = {}
    for version in range(1, 600):
        compacted_parts = set(get_active_parts(version - 1)) - set(
            get_active_parts(version)
        )
        changes_by_part[version] = [
            version,
            *(change for part in compacted_parts for change in changes_by_part[part]),
        ]
        active_changes = [
            change
            for part in get_active_parts(version)
            for change in changes_by_part[part]
        ]
        assert (
            sorted(active_changes) == list(range(1, version + 1))
            and len(get_active_parts(version)) <= 21
        )
