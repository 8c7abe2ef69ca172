import pytest
from pyspark.sql.types import IntegerType, StructField, StructType, VarcharType

from starmart.operators.profiling import infer_types, cast_to_inferred_types
from starmart.operators.validation import (
    RejectedRowsError,
    check_lengths,
    cast_to_schema,
    split_rejects,
    split_by_required_columns,
)
from starmart.schemas import string_schema
from tests.support import assert_rows_equal, create_df

DECLARED_SCHEMA = StructType(
    [StructField("code", VarcharType(2), False), StructField("n", IntegerType(), False)]
)


def test_reject_reason_is_first_invalid_column(spark):
    raw_rows = [("ab", "1"), (None, None), ("abc", "x"), ("a", "")]
    valid_df, rejected_df = split_rejects(
        cast_to_schema(
            create_df(spark, "code string, n string", raw_rows), DECLARED_SCHEMA
        ),
        DECLARED_SCHEMA.names,
    )
    assert_rows_equal(valid_df, [("ab", 1), (None, None)])
    assert_rows_equal(rejected_df.select("reason"), [("code",), ("n",)])


def test_length_check_counts_trailing_spaces(spark):
    checked_df = check_lengths(
        create_df(spark, DECLARED_SCHEMA, [("🎬🎬", 1), ("ab ", 2)]), DECLARED_SCHEMA
    )
    assert_rows_equal(checked_df, [("🎬🎬", 1, None), ("ab ", 2, "code")])


def test_reject_reason_lists_all_null_required_columns(spark):
    result = split_by_required_columns(
        create_df(spark, DECLARED_SCHEMA, [("", 0), ("a", None), (None, None)]),
        DECLARED_SCHEMA,
    )
    assert_rows_equal(result.valid, [("", 0)])
    assert_rows_equal(result.rejected, [("a", None, "n"), (None, None, "code,n")])


def test_strict_validation_error_includes_target_and_column(spark):
    split_by_required_columns(
        create_df(spark, DECLARED_SCHEMA, [("a", 1)]), DECLARED_SCHEMA
    ).require_clean("codes")
    with pytest.raises(RejectedRowsError, match="Cannot load codes, bad code"):
        split_by_required_columns(
            create_df(spark, DECLARED_SCHEMA, [(None, 1)]), DECLARED_SCHEMA
        ).require_clean("codes")


def test_single_outlier_widens_inferred_type(spark):
    schema = string_schema("whole", "too.big", "one text", "padded", "absent")
    rows = [("1", "1", "1.5", "1", None)] * 999 + [("", "9" * 19, "n/a", " 1", "")]
    inferred_schema = infer_types(create_df(spark, schema, rows))
    assert [field.dataType.simpleString() for field in inferred_schema] == [
        *("bigint", "double", "string", "string", "string")
    ]


def test_cast_to_inferred_types_preserves_values(spark):
    df = create_df(spark, string_schema("a.b", "c"), [("+1", "1e2"), ("", None)])
    assert_rows_equal(cast_to_inferred_types(df), [(1, 100.0), (None, None)])
