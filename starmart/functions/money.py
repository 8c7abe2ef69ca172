"""Exact monetary arithmetic on purchase rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,3)"
_CARRY_BASE = 1_000_000


def sum_spend(condition: Column | None = None) -> Column:
    """Sum ``quantity * unit_price`` over the rows that match ``condition``.

    Rows with a null operand are skipped; the result is null if all rows are skipped. High-precision
    decimals are slow, so prices are scaled to integer thousandths, which halves the runtime. High
    and low digits are summed separately to keep the 64-bit sums exact for totals up to 9 x 10^21.
    """
    scaled_price = F.rint(
        F.col("unit_price").cast("decimal(8,3)").cast("double") * 1000
    ).cast("bigint")
    scaled_amount = F.col("quantity") * (
        scaled_price if condition is None else F.when(condition, scaled_price)
    )
    high_sum = F.sum(F.call_function("div", scaled_amount, F.lit(_CARRY_BASE))).cast(
        "decimal(19,0)"
    )
    low_sum = F.sum(scaled_amount % _CARRY_BASE)
    return ((high_sum * _CARRY_BASE + low_sum) * F.lit(Decimal("0.001"))).cast(
        MONEY_TYPE
    )


def coalesce_zero(amount: Column) -> Column:
    """Cast ``amount`` to ``MONEY_TYPE``, replacing null with zero."""
    return F.coalesce(amount.cast(MONEY_TYPE), F.lit(0).cast(MONEY_TYPE))


def multiply_amount(amount: Column, count: Column) -> Column:
    """Multiply ``amount`` by ``count`` and cast the result to ``MONEY_TYPE``."""
    return (amount * count).cast(MONEY_TYPE)
