"""Check that every exact (non-approximate) query returns the same rows as its reference SQL."""

import pytest

from starmart.jobs import queries as jobs
from starmart.jobs import sql as job_sql
from starmart.plans import queries as plans
from starmart.plans import sql as plan_sql
from starmart.reports import queries as reports
from starmart.reports import sql as report_sql
from tests.support import assert_matches_sql, setting

REVIEW_ID_JOIN_SQL_BY_JOB = {
    jobs.fact_movie_analytics: job_sql.FACT_MOVIE_ANALYTICS,
    jobs.fact_movie_analytics_safe: job_sql.FACT_MOVIE_ANALYTICS_SAFE,
    jobs.fact_movie_analytics_all_reviews: job_sql.FACT_MOVIE_ANALYTICS_ALL_REVIEWS,
    jobs.review_grain_fact: job_sql.REVIEW_GRAIN_FACT,
    reports.repeated_log_ids: report_sql.REPEATED_LOG_IDS,
    reports.fact_reconciliation: report_sql.FACT_RECONCILIATION,
    reports.word_rating_scores: report_sql.WORD_RATING_SCORES,
    reports.keyword_vs_rating: report_sql.KEYWORD_VS_RATING,
    reports.platform_sentiment_cube: report_sql.PLATFORM_SENTIMENT_CUBE,
    reports.sentiment_by_season: report_sql.SENTIMENT_BY_SEASON,
    reports.daily_sentiment_trend: report_sql.DAILY_SENTIMENT_TREND,
    reports.star_rollup_location_device: report_sql.STAR_ROLLUP_LOCATION_DEVICE,
    reports.customer_profile: report_sql.CUSTOMER_PROFILE,
    reports.top_spenders_per_location: report_sql.TOP_SPENDERS_PER_LOCATION,
    reports.spend_around_review: report_sql.SPEND_AROUND_REVIEW,
}
REFERENCE_SQL_BY_JOB = {
    **REVIEW_ID_JOIN_SQL_BY_JOB,
    jobs.dim_date: job_sql.DIM_DATE,
    jobs.dim_devices: job_sql.DIM_DEVICES,
    jobs.dim_location: job_sql.DIM_LOCATION,
    jobs.dim_os: job_sql.DIM_OS,
    jobs.dim_browser: job_sql.DIM_BROWSER,
    jobs.customer_country_history: job_sql.CUSTOMER_COUNTRY_HISTORY,
    jobs.purchase_load_rejects: job_sql.PURCHASE_LOAD_REJECTS,
    plans.review_clean_tokens: plan_sql.REVIEW_CLEAN_TOKENS,
    plans.keyword_reviews: plan_sql.KEYWORD_REVIEWS,
    plans.ip_surrogate_keys: plan_sql.IP_SURROGATE_KEYS,
    plans.number_log_rows: plan_sql.NUMBER_LOG_ROWS,
    plans.unmatched_logs: plan_sql.UNMATCHED_LOGS,
    reports.source_column_profile: report_sql.SOURCE_COLUMN_PROFILE,
    reports.required_field_violations: report_sql.REQUIRED_FIELD_VIOLATIONS,
    reports.join_fanout_report: report_sql.JOIN_FANOUT_REPORT,
    reports.review_word_counts: report_sql.REVIEW_WORD_COUNTS,
    reports.rating_counts_by_sql: report_sql.RATING_COUNTS_BY_SQL,
    reports.top_device_per_location: report_sql.TOP_DEVICE_PER_LOCATION,
    reports.monthly_country_revenue: report_sql.MONTHLY_COUNTRY_REVENUE,
    reports.top_products_per_country: report_sql.TOP_PRODUCTS_PER_COUNTRY,
    reports.customer_cohort_retention: report_sql.CUSTOMER_COHORT_RETENTION,
    reports.basket_association_rules: report_sql.BASKET_ASSOCIATION_RULES,
    reports.chart_artist_revenue: report_sql.CHART_ARTIST_REVENUE,
    reports.open_sales_monthly: report_sql.OPEN_SALES_MONTHLY,
}
UTC_DATE_JOBS = [
    jobs.dim_date,
    jobs.customer_country_history,
    reports.monthly_country_revenue,
    reports.customer_cohort_retention,
    reports.spend_around_review,
]


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_JOB)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL_BY_JOB[query])


@pytest.mark.parametrize("query", REVIEW_ID_JOIN_SQL_BY_JOB)
def test_skewed_join_key_does_not_drop_or_duplicate_rows(spark, crowded_dir, query):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert_matches_sql(
            query(spark, crowded_dir), crowded_dir, REFERENCE_SQL_BY_JOB[query]
        )


@pytest.mark.parametrize("query", UTC_DATE_JOBS)
def test_results_are_independent_of_session_time_zone(spark, odd_dir, query):
    with setting(spark, "spark.sql.session.timeZone", "Pacific/Auckland"):
        assert_matches_sql(query(spark, odd_dir), odd_dir, REFERENCE_SQL_BY_JOB[query])
