from datetime import UTC, datetime

import pytest

from starmart.jobs import dimensions, facts, warehouse
from starmart.jobs.queries import SNAPSHOT_DATE
from starmart.jobs.sql import FACT_MOVIE_ANALYTICS
from starmart.operators.validation import RejectedRowsError
from starmart.plans.dimensions import DEVICES
from starmart.plans.reviews import stage_keyword_occurrences
from starmart.sinks import tables
from starmart.sinks.files import write_csv
from starmart.sources.datasets import read_datasets
from tests.made_up import MAX_BIGINT, PURCHASE_HEADER
from tests.support import assert_rows_equal, collect_tuples, write_files


@pytest.fixture
def inputs(spark, odd_dir):
    return read_datasets(spark, odd_dir, *warehouse.INPUT_TABLES)


@pytest.fixture
def stage(inputs, tmp_path):
    purchases, reviews, logs = inputs
    for name, df in zip(
        warehouse.INPUT_TABLES, (purchases, stage_keyword_occurrences(reviews), logs)
    ):
        write_csv(df, f"{tmp_path}/stage/{name}")
    return f"{tmp_path}/stage"


def test_malformed_staged_row_leaves_loaded_table_unchanged(
    spark, inputs, stage, schema, tmp_path
):
    warehouse.build_warehouse(spark, stage, schema, f"{tmp_path}/export")
    write_files(
        f"{stage}/user_purchase", {"bad.csv": [PURCHASE_HEADER, "1,A,x,many,,,,"]}
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        warehouse.build_warehouse(spark, stage, schema, f"{tmp_path}/export")
    assert_rows_equal(
        tables.read_table(spark, f"{schema}.user_purchase"), collect_tuples(inputs[0])
    )


def test_load_overwrites_reviews_and_logs_and_appends_purchases(
    spark, inputs, stage, schema
):
    for _ in range(2):
        report = warehouse.load_warehouse(
            spark, stage, inputs[0], schema, file_format="csv"
        )
    overwrite_counts = [("movie_review", 12, 2, 10), ("log_reviews", 13, 2, 11)]
    assert_rows_equal(report, [*overwrite_counts, ("user_purchase", 12, 0, 12)])
    counts = [
        spark.table(f"{schema}.{name}").count() for name in warehouse.INPUT_TABLES
    ]
    assert counts == [24, 10, 11]
    assert_rows_equal(
        tables.read_table(spark, f"{schema}.log_reviews_quarantine").select(
            "log_id", "reason"
        ),
        [(18, "log_date"), (None, "log_id,log_date")],
    )


def test_strict_load_fails_before_modifying_any_table(spark, inputs, stage, schema):
    with pytest.raises(RejectedRowsError, match="user_id|review_id"):
        warehouse.load_warehouse(
            spark, stage, inputs[0], schema, strict=True, file_format="csv"
        )
    assert spark.catalog.listTables(schema) == []


def test_fact_defaults_to_current_date_and_is_created_only_once(inputs, schema):
    start_date = datetime.now(UTC).date()
    initial_rows = collect_tuples(facts.create_customer_fact(*inputs, f"{schema}.fact"))
    assert initial_rows and {row[-1] for row in initial_rows} <= {
        start_date,
        datetime.now(UTC).date(),
    }
    assert_rows_equal(
        facts.create_customer_fact(*inputs, f"{schema}.fact", SNAPSHOT_DATE),
        initial_rows,
    )


def test_fact_without_fanout_overwrites_existing_rows(inputs, schema):
    assert not facts.replace_fact_without_fanout(*inputs, f"{schema}.fact").isEmpty()
    assert facts.replace_fact_without_fanout(
        *inputs, f"{schema}.fact", keyword="unheard"
    ).isEmpty()


def test_fact_uses_surrogate_keys_from_existing_dimensions_in_schema(inputs, schema):
    _, reviews, logs = inputs
    dimensions.create_dimensions(logs.filter("device = 'Tablet'"), schema, [DEVICES])
    fact = facts.replace_review_fact(reviews, logs, f"{schema}.fact")
    assert_rows_equal(
        fact.select("review_id", "id_dim_devices", "id_dim_os"),
        [(13, 1, 3), (14, 1, 2)],
    )


def test_audit_reports_fact_drift(spark, inputs, stage, schema, tmp_path):
    def build_and_audit(purchases):
        write_csv(purchases, f"{stage}/user_purchase")
        warehouse.build_warehouse(spark, stage, schema, f"{tmp_path}/export")
        return (
            warehouse.audit_fact(spark, schema).select("customerid", "drift").distinct()
        )

    assert_rows_equal(build_and_audit(inputs[0].filter("customer_id <> 3")), [])
    drift_report = build_and_audit(
        inputs[0].filter("customer_id <> 1 AND NOT detail <=> 'NULL'")
    )
    assert_rows_equal(
        drift_report, [(1, "surplus"), (3, "missing"), (MAX_BIGINT, "outdated")]
    )
