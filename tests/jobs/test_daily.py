import uuid
from datetime import date
from unittest import mock

import pytest

from starmart.jobs.daily import run_day
from starmart.sinks import tables
from tests.made_up import LOG_FILES, PURCHASE_FILES
from tests.support import assert_rows_equal, stopping_at, write_files

MONDAY = date(2023, 5, 1)
TUESDAY = date(2023, 5, 2)
REVIEW_CSV_LINES = [
    "review_id,user_id,review_str",
    "10,1,good good",
    "16,1,GOOD",
    "13,2,so good",
    "14,2,no",
]
# Customer 1 has two purchases totalling 6 and four logged keyword hits; customer 2 has one of each.
EXPECTED_FACT_ROWS = [(1, 1, 2, 2, 2, 24.0, 8, 8), (2, 2, 1, 1, 1, 299999.997, 1, 1)]


@pytest.fixture
def schema():
    return f"daily_{uuid.uuid4().hex}"


@pytest.fixture
def run(spark, tmp_path, schema):
    write_files(tmp_path / "raw/user_purchase", PURCHASE_FILES)
    write_files(tmp_path / "raw/movie_review", {"a.csv": REVIEW_CSV_LINES})
    write_files(tmp_path / "raw/log_reviews", LOG_FILES)

    def run_for_date(run_date):
        dirs = (f"{tmp_path}/{name}" for name in ("raw", "stage", "ware house"))
        fact = run_day(spark, *dirs, run_date, schema)
        return fact.withColumn("amount_spent", fact.amount_spent.cast("double"))

    return run_for_date


def test_interrupted_run_resumes_in_new_catalog_and_skips_completed_steps(
    spark, schema, run
):
    with stopping_at("starmart.jobs.daily.fact_from_tables"):
        run(MONDAY)
    for table in spark.catalog.listTables(schema):
        spark.sql(f"DROP TABLE {schema}.{table.name}")

    with mock.patch("starmart.jobs.daily.read_purchase_files") as mock_read_purchases:
        assert_rows_equal(run(MONDAY), [(*row, MONDAY) for row in EXPECTED_FACT_ROWS])
    mock_read_purchases.assert_not_called()
    assert tables.read_table(spark, f"{schema}.user_purchase_quarantine").count() == 7
    assert tables.read_table(spark, f"{schema}.log_reviews_quarantine").count() == 1


def test_next_run_reads_only_new_files_and_preserves_surrogate_keys(tmp_path, run):
    run(MONDAY)
    log = '<log id="13" date="2023-05-02" device="Abacus" os="" location="N" browser="G"/>'
    write_files(tmp_path / "raw/log_reviews", {"third.xml": [log]})
    for file in tmp_path.glob(f"raw/days/{MONDAY}/*/*"):
        file.write_text("spoiled by the test, which no later day may notice")
    new_row = (2, 3, 1, 1, 1, 299999.997, 1, 1)
    assert_rows_equal(
        run(TUESDAY), [(*row, TUESDAY) for row in [*EXPECTED_FACT_ROWS, new_row]]
    )


def test_run_fails_if_previous_run_is_incomplete(run):
    with stopping_at("starmart.storage.write_note"):
        run(MONDAY)
    with pytest.raises(FileNotFoundError, match=str(MONDAY)):
        run(TUESDAY)


def test_missing_inputs_fail_before_any_write(spark, tmp_path):
    write_files(tmp_path / "raw/user_purchase", PURCHASE_FILES)
    with pytest.raises(FileNotFoundError, match="movie_review.*log_reviews"):
        run_day(
            spark,
            f"{tmp_path}/raw",
            f"{tmp_path}/stage",
            f"{tmp_path}/warehouse",
            MONDAY,
        )
    assert [path.name for path in tmp_path.iterdir()] == ["raw"]
