from datetime import date

import pytest

from starmart.jobs import dimensions
from starmart.plans import dimensions as plan
from starmart.schemas import LOGS
from starmart.sinks import tables
from tests.support import assert_rows_equal, create_df


def make_logs(spark, devices, log_date=date(2021, 3, 5)):
    return create_df(
        spark,
        LOGS,
        [(1, log_date, device, "o", "l", "b", None, None) for device in devices],
    )


@pytest.fixture(params=[0, plan.FEW_MEMBERS], ids=["many members", "few members"])
def either_numbering(request, monkeypatch):
    monkeypatch.setattr(plan, "FEW_MEMBERS", request.param)


def test_create_leaves_existing_dimension_unchanged(spark, schema, either_numbering):
    dimensions.create_dimensions(make_logs(spark, ["b", "a", "a", None]), schema)
    dimensions.create_dimensions(make_logs(spark, ["c"]), schema)
    assert_rows_equal(
        tables.read_table(spark, f"{schema}.dim_devices"),
        [(1, None), (2, "a"), (3, "b")],
    )
    assert_rows_equal(tables.read_table(spark, f"{schema}.dim_os"), [(1, "o")])


def test_incremental_loads_assign_surrogate_keys_only_to_new_values(
    spark, schema, either_numbering
):
    for load_no, devices in enumerate([["m"], ["z", "m", "", None], ["z", None]], 1):
        dimensions.extend_dimensions(make_logs(spark, devices), schema, load_no)
    expected = [(1, "m", 1), (2, None, 2), (3, "", 2), (4, "z", 2)]
    assert_rows_equal(tables.read_table(spark, f"{schema}.dim_devices"), expected)
    assert_rows_equal(tables.read_table(spark, f"{schema}.dim_os"), [(1, "o", 1)])


def test_created_dimension_can_be_extended(spark, schema):
    dimensions.create_dimensions(make_logs(spark, ["m"]), schema)
    dimensions.extend_dimensions(make_logs(spark, ["a"]), schema, load_no=2)
    assert_rows_equal(
        tables.read_table(spark, f"{schema}.dim_devices"), [(1, "m"), (2, "a")]
    )


def test_extend_date_dimension_inserts_each_date_once(spark, schema):
    for log_date in (None, date(2021, 3, 5), None, date(2021, 3, 5)):
        dimensions.extend_date_dimension(make_logs(spark, ["a", "b"], log_date), schema)
    assert_rows_equal(
        tables.read_table(spark, f"{schema}.dim_date"),
        [
            (*[None] * 5, "Fall"),
            (20210305, date(2021, 3, 5), "Friday", "March", "2021", "Spring"),
        ],
    )


def test_lookup_audit_reports_unmatched_and_null_values(spark, schema):
    initial_logs = make_logs(spark, ["a", None])
    later_date = date(2022, 1, 1)
    dimensions.create_date_dimension(initial_logs, schema)
    dimensions.create_dimensions(initial_logs, schema)
    failed_lookups = dimensions.audit_lookups(
        initial_logs.union(make_logs(spark, ["new"], later_date)), schema
    )
    assert_rows_equal(
        failed_lookups.drop("log_id"),
        [
            (date(2021, 3, 5), "dim_devices"),
            (later_date, "dim_devices"),
            (later_date, "dim_date"),
        ],
    )
