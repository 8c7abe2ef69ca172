"""Jobs that build a warehouse schema's fact tables directly from purchases, raw reviews and logs.

Attribute keys come from the schema's dimensions. For a missing dimension, keys are assigned as if
it were built from the same logs. ``run_date`` sets ``insert_date`` and defaults to today in UTC.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from starmart.functions.text import KEYWORD
from starmart.jobs.dimensions import get_members_for_fact
from starmart.plans.facts import build_customer_fact, build_review_fact
from starmart.plans.reviews import flag_reviews, measure_hits, measure_reviews
from starmart.sinks import tables


def create_customer_fact(
    purchases: DataFrame,
    reviews: DataFrame,
    logs: DataFrame,
    table: str,
    run_date: date | None = None,
    keyword: str = KEYWORD,
) -> DataFrame:
    """Create the customer fact table over all purchase and keyword hit pairs, unless it exists."""

    def build_fact() -> DataFrame:
        measures_df = measure_hits(reviews, keyword)
        members_df = get_members_for_fact(logs, table)
        return build_customer_fact(purchases, measures_df, logs, members_df, run_date)

    return tables.create_table_from(logs.sparkSession, table, build_fact)


def replace_fact_without_fanout(
    purchases: DataFrame,
    reviews: DataFrame,
    logs: DataFrame,
    table: str,
    run_date: date | None = None,
    keyword: str = KEYWORD,
    every_review: bool = False,
) -> DataFrame:
    """Overwrite the customer fact table, counting each purchase and keyword hit once.

    With ``every_review``, count all reviews instead of keyword hits, so that score divided by
    count is the fraction of positive reviews.
    """
    measures_df = (measure_reviews if every_review else measure_hits)(reviews, keyword)
    members_df = get_members_for_fact(logs, table)
    fact_df = build_customer_fact(
        purchases, measures_df, logs, members_df, run_date, multiply=False
    )
    return tables.replace_table(fact_df, table)


def replace_review_fact(
    reviews: DataFrame, logs: DataFrame, table: str, keyword: str = KEYWORD
) -> DataFrame:
    """Overwrite the review fact table with one row per logged review, for analysis by date."""
    fact_df = build_review_fact(
        flag_reviews(reviews, keyword), logs, get_members_for_fact(logs, table)
    )
    return tables.replace_table(fact_df, table)
