from datetime import date

import pytest

from starmart.jobs.logs import backfill_logs, import_log_history, upsert_logs
from starmart.schemas import LOGS
from starmart.sinks import tables
from tests import made_up
from tests.support import assert_rows_equal, create_df, stopping_at, write_files

NEW_LOG = (16, date(2023, 1, 2), "Phone", "nOS", "North", "Glim", None, None)
CORRECTED_LOG = (13, date(2023, 1, 3), "T&é", "", "N", "G", None, None)
BAD_LINES = [(5, "malformed"), (6, "log_id,log_date"), (3, "malformed")]


@pytest.fixture
def raw(tmp_path):
    return write_files(tmp_path, made_up.LOG_FILES)


def create_logs_table(spark, schema, rows):
    import_log_history(create_df(spark, LOGS, rows), f"{schema}.logs")
    return f"{schema}.logs"


def test_history_cannot_be_imported_twice(spark, schema):
    create_logs_table(spark, schema, made_up.LOGS)
    with pytest.raises(ValueError, match="already holds logs"):
        create_logs_table(spark, schema, made_up.LOGS)


def test_upsert_replaces_all_rows_for_id_with_last_received_log(spark, schema, raw):
    merged = upsert_logs(spark, raw, create_logs_table(spark, schema, made_up.LOGS))
    unchanged = [(*log, "kept") for log in made_up.LOGS if log[0] not in (10, 13)]
    changed = [
        (*made_up.LOGS[0], "updated"),
        (*CORRECTED_LOG, "updated"),
        (*NEW_LOG, "inserted"),
    ]
    assert_rows_equal(merged, unchanged + changed)


def test_upsert_updates_sole_log_with_null_date(spark, schema, raw):
    merged = upsert_logs(
        spark, raw, create_logs_table(spark, schema, [(13, *[None] * 7)])
    )
    assert_rows_equal(merged.filter("log_id = 13"), [(*CORRECTED_LOG, "updated")])


def test_interrupted_upsert_resumes_without_duplicates(spark, schema, raw):
    table = create_logs_table(spark, schema, made_up.LOGS[:3])
    with stopping_at("starmart.sinks.tables.replace_partitions"):
        upsert_logs(spark, raw, table)
    merged = upsert_logs(spark, raw, table)
    assert_rows_equal(
        merged.drop("change_type"), [made_up.LOGS[0], CORRECTED_LOG, NEW_LOG]
    )
    quarantine = tables.read_table(spark, f"{table}_quarantine")
    assert_rows_equal(quarantine.select("line_no", "reason"), BAD_LINES)


def test_backfill_is_idempotent_and_append_only(spark, schema, raw):
    write_files(raw, {"late.xml": ['<log id="5" date="2021-03-31"/>']})
    table = create_logs_table(
        spark, schema, [made_up.LOGS[0], made_up.LOGS[0], made_up.LOGS[4]]
    )
    original_files = set(tables.read_table(spark, table).inputFiles())
    monthly_counts = [
        (date(2021, 2, 1), 2, 0, 2),
        (date(2021, 3, 1), 1, 1, 2),
        (date(2023, 1, 1), 0, 2, 2),
    ]

    assert_rows_equal(backfill_logs(spark, raw, table), monthly_counts)
    assert original_files < set(tables.read_table(spark, table).inputFiles())
    assert_rows_equal(
        backfill_logs(spark, raw, table),
        [(month, n, 0, n) for month, _, _, n in monthly_counts],
    )
