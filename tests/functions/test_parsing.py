from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    TimestampType,
    VarcharType,
)

from starmart.functions.parsing import (
    split_csv_fields,
    parse_bounded_decimal,
    parse_strictly,
    unquote,
)
from tests.support import evaluate_column_function, setting, parse_utc

# Each case: data type, valid inputs mapped to expected values, and inputs that must be rejected.
PARSING_CASES = [
    (
        IntegerType(),
        {"+7": 7, "007": 7, "-2147483648": -(2**31)},
        ["2147483648", " 3", "3\n", "3.0", "1e3", "-", "", "٣"],
    ),
    (LongType(), {"9223372036854775807": 2**63 - 1}, ["9223372036854775808", "1L"]),
    (
        DecimalType(8, 3),
        {
            "1.2345": Decimal("1.235"),
            "-1.2345": Decimal("-1.235"),
            "99999.9994": Decimal("99999.999"),
            "0" * 50 + "1." + "0" * 50: Decimal(1),
        },
        ["99999.9995", ".5", "5.", "1e2", "1,5", "NaN"],
    ),
    (DoubleType(), {"1e3": 1000.0, "-0.5E-1": -0.05}, ["Infinity", "1d", "0x1p3"]),
    (
        DateType(),
        {"2020-02-29": date(2020, 2, 29)},
        [
            "2021-02-29",
            "2021-2-3",
            "2021",
            "2021-02-03 ",
            "0000-01-01",
            "2021-02-03T00",
        ],
    ),
    (
        TimestampType(),
        {"2021-03-14 02:30:00": parse_utc("2021-03-14 02:30:00")},
        ["2021-03-14 24:00:00", "2021-03-14 23:59:60", "2021-03-14", "12/1/2010 8:26"],
    ),
    (VarcharType(2), {"": "", "🎬🎬": "🎬🎬"}, ["abc", "ab "]),
]


@pytest.mark.parametrize(
    "kind, accepted, refused",
    PARSING_CASES,
    ids=[str(case[0]) for case in PARSING_CASES],
)
def test_parse_strictly_accepts_only_valid_literals(spark, kind, accepted, refused):
    with setting(spark, "spark.sql.session.timeZone", "America/New_York"):
        parsed = evaluate_column_function(
            spark, lambda text: parse_strictly(text, kind), [*accepted, *refused]
        )
    assert parsed == [*accepted.values(), *[None] * len(refused)]


def test_parse_bounded_decimal_rejects_values_too_large_to_sum(spark):
    inputs = ["9" * 18 + ".995", "000" + "9" * 18, "1" + "0" * 18, "-0.005"]
    expected = [Decimal(10**18), Decimal(10**18 - 1), None, Decimal("-0.01")]
    assert (
        evaluate_column_function(
            spark, lambda text: parse_bounded_decimal(text, 2), inputs
        )
        == expected
    )


def test_split_csv_fields_requires_exact_field_count_and_valid_quoting(spark):
    long_value = 'a"' * 50_000
    # The malformed lines are synthetic test data.
    cases = {
        "a, b ,c\\": ("a", " b ", "c\\"),
        ',"","x,""y"""': (None, "", 'x,"y"'),
        '1,2,"{}"'.format(long_value.replace('"', '""')): ("1", "2", long_value),
        "a,b": None,
        "a,b,c,": None,
        'a,b"c,d': None,
        'a,"b"c,d': None,
        'a,b,"c': None,
    }
    actual = evaluate_column_function(
        spark,
        lambda x: F.transform(split_csv_fields(x, 3), lambda f: unquote(f)),
        cases,
    )
    assert actual == list(cases.values())
