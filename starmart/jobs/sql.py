"""Reference DuckDB queries for the dimension and fact tables, used to verify results in tests."""

from starmart.plans.sql import (
    AMOUNT,
    KEYWORD_HITS,
    REVIEW_LOG_PAIRS,
    PURCHASE_LINES,
    SEASON,
    SPEND,
    dimension_joins,
    surrogate_keys_sql,
)

_DIMENSION_IDS = "id_dim_devices, id_dim_location, id_dim_os, id_dim_browser"
_REVIEW_MEASURES = (
    "sum(positive_review)::BIGINT AS review_score, count(review_id) AS review_count"
)
_INSERT_DATE = "DATE '2023-05-01' AS insert_date"

DIM_DATE = f"""
    SELECT DISTINCT strftime(log_date, '%Y%m%d')::BIGINT AS id_dim_date, log_date,
        dayname(log_date) AS day, monthname(log_date) AS month, strftime(log_date, '%Y') AS year,
        {SEASON} AS season
    FROM log_reviews
"""

DIM_DEVICES = surrogate_keys_sql("device", "id_dim_devices")
DIM_LOCATION = surrogate_keys_sql("location", "id_dim_location")
DIM_OS = surrogate_keys_sql("os", "id_dim_os")
DIM_BROWSER = surrogate_keys_sql("browser", "id_dim_browser")


def build_fact_sql(purchases: str, keyword_hits: str, logs: str) -> str:
    """Build the customer fact query, which joins all three tables before aggregating."""
    return f"""
        SELECT customer_id AS customerid, {_DIMENSION_IDS}, {AMOUNT} AS amount_spent, {_REVIEW_MEASURES},
            {_INSERT_DATE}
        FROM {logs} {dimension_joins(logs)}
        JOIN {keyword_hits} ON review_id = log_id
        JOIN {purchases} ON customer_id = user_id
        WHERE log_date IS NOT NULL
        GROUP BY ALL
    """


def _build_fact_sql_without_fanout(review_logs_sql: str) -> str:
    return f"""
        SELECT customer_id AS customerid, {_DIMENSION_IDS}, amount_spent, {_REVIEW_MEASURES}, {_INSERT_DATE}
        FROM ({review_logs_sql}) {dimension_joins()}
        JOIN ({SPEND}) ON customer_id = user_id
        WHERE log_date IS NOT NULL
        GROUP BY ALL
    """


FACT_MOVIE_ANALYTICS = build_fact_sql(
    "user_purchase", f"({KEYWORD_HITS})", "log_reviews"
)

FACT_MOVIE_ANALYTICS_SAFE = _build_fact_sql_without_fanout(
    f"SELECT * FROM ({KEYWORD_HITS}) JOIN log_reviews ON review_id = log_id"
)

FACT_MOVIE_ANALYTICS_ALL_REVIEWS = _build_fact_sql_without_fanout(REVIEW_LOG_PAIRS)

REVIEW_GRAIN_FACT = f"""
    SELECT review_id, user_id, strftime(log_date, '%Y%m%d')::BIGINT AS id_dim_date, {_DIMENSION_IDS},
        positive_review
    FROM ({REVIEW_LOG_PAIRS}) {dimension_joins()}
    WHERE log_date IS NOT NULL
"""

CUSTOMER_COUNTRY_HISTORY = """
    WITH instants AS (
        SELECT customer_id, invoice_date AS valid_from, min(country) AS country
        FROM user_purchase
        WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND country IS NOT NULL
        GROUP BY ALL
    ), changes AS (
        SELECT * FROM instants
        QUALIFY country IS DISTINCT FROM
            lag(country) OVER (PARTITION BY customer_id ORDER BY valid_from)
    )
    SELECT customer_id, row_number() OVER life AS version_no, country, valid_from,
        lead(valid_from) OVER life AS valid_to
    FROM changes WINDOW life AS (PARTITION BY customer_id ORDER BY valid_from)
"""

PURCHASE_LOAD_REJECTS = f"""
    SELECT file_name, line_no, line_text, reason FROM ({PURCHASE_LINES}) WHERE reason IS NOT NULL
"""
