"""DuckDB reference queries for the exact reports, used by tests to compute expected results."""

from starmart import schemas
from starmart.plans.sql import (
    AMOUNT,
    HIT_COUNT,
    KEYWORD_HITS,
    IS_COMPLETE,
    IS_POSITIVE,
    REVIEW_LOG_PAIRS,
    PURCHASE_DAY,
    RATINGS,
    SEASON,
    SPEND,
    STARS,
    TOKENS,
    strict_cast,
)

_REVIEW_MEASURES = (
    "count(*) AS review_count, sum(positive_review)::BIGINT AS review_score"
)
_POSITIVE_SHARE = "avg(positive_review) AS positive_share"
_IS_WORD = "word <> '' AND word NOT IN (SELECT lower(word) FROM stop_words)"


def _sum_as_decimal(column: str, scale: int) -> str:
    value = strict_cast(column, f"DECIMAL(38, {scale})")
    return f"sum({value}) FILTER (length(ltrim(split_part({column}, '.', 1), '+-0')) <= 18)"


SOURCE_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
        count(*) - count({field.name}) AS null_count,
        count(DISTINCT {field.name}) AS distinct_count,
        max(if(typeof({field.name}) = 'VARCHAR', length({field.name}::VARCHAR), NULL))::INT
            AS max_length
    FROM {table}
    """
    for table, fields in (
        ("user_purchase", schemas.PURCHASES),
        ("movie_review", schemas.RAW_REVIEWS),
        ("log_reviews", schemas.LOGS),
    )
    for field in fields
)

REQUIRED_FIELD_VIOLATIONS = """
    SELECT 'movie_review' AS table_name, review_id AS record_id, user_id, NULL::DATE AS log_date,
        concat_ws(',', if(user_id IS NULL, 'user_id', NULL),
                       if(review_id IS NULL, 'review_id', NULL)) AS missing_columns
    FROM movie_review WHERE user_id IS NULL OR review_id IS NULL
    UNION ALL
    SELECT 'log_reviews', log_id, NULL, log_date,
        concat_ws(',', if(log_id IS NULL, 'log_id', NULL), if(log_date IS NULL, 'log_date', NULL))
    FROM log_reviews WHERE log_id IS NULL OR log_date IS NULL
"""

REPEATED_LOG_IDS = """
    SELECT log_id, count(*) AS log_rows,
        count(DISTINCT row(log_date, device, os, location, browser, ip, phone_number)) AS versions,
        min(log_date) AS first_date, max(log_date) AS last_date,
        (SELECT count(*) FROM movie_review WHERE review_id = log_id) AS review_rows
    FROM log_reviews WHERE log_id IS NOT NULL GROUP BY log_id HAVING count(*) > 1
"""

JOIN_FANOUT_REPORT = f"""
    SELECT customer_id, purchase_rows, staged_rows, purchase_rows * staged_rows AS joined_rows,
        joined_rows / sum(joined_rows) OVER () AS joined_share, amount_spent AS true_amount,
        (amount_spent * staged_rows)::DECIMAL(38, 3) AS joined_amount
    FROM ({SPEND})
    JOIN (SELECT user_id, count(*) AS staged_rows FROM ({KEYWORD_HITS}) GROUP BY user_id)
        ON customer_id = user_id
"""

FACT_RECONCILIATION = f"""
    WITH classified AS (
        SELECT {HIT_COUNT} AS hits,
            CASE WHEN hits = 0 THEN 'no_keyword'
                 WHEN NOT EXISTS (FROM user_purchase WHERE customer_id = user_id) THEN 'no_purchase'
                 WHEN NOT EXISTS (FROM log_reviews WHERE log_id = review_id) THEN 'no_log'
                 WHEN NOT EXISTS (FROM log_reviews WHERE log_id = review_id AND {IS_COMPLETE})
                     THEN 'incomplete_log'
                 ELSE 'in_fact' END AS outcome
        FROM movie_review
    )
    SELECT outcome, count(*) AS review_rows, sum(hits)::BIGINT AS hits
    FROM classified GROUP BY outcome
"""

REVIEW_WORD_COUNTS = f"""
    SELECT word, count(*) AS occurrences, count(DISTINCT row_no) AS review_rows
    FROM (SELECT row_number() OVER () AS row_no, unnest({TOKENS}) AS word FROM movie_review)
    WHERE {_IS_WORD} GROUP BY word
"""

WORD_RATING_SCORES = f"""
    WITH rated AS (SELECT * FROM movie_review JOIN ({STARS}) ON review_id = log_id)
    SELECT word, count(*) AS review_count, avg(stars) AS mean_stars,
        avg(stars) / (SELECT avg(stars) FROM rated) AS lift
    FROM (SELECT stars, unnest(list_distinct({TOKENS})) AS word FROM rated)
    WHERE {_IS_WORD} GROUP BY word
"""

RATING_COUNTS_BY_SQL = f"""
    SELECT rating, count(*) AS log_rows, count(DISTINCT log_id) AS distinct_logs
    FROM ({RATINGS}) GROUP BY rating
"""

KEYWORD_VS_RATING = f"""
    SELECT stars, {_REVIEW_MEASURES}, {_POSITIVE_SHARE}
    FROM (SELECT review_id, {IS_POSITIVE} AS positive_review FROM movie_review)
    JOIN ({STARS}) ON review_id = log_id
    GROUP BY stars
"""

PLATFORM_SENTIMENT_CUBE = f"""
    SELECT grouping(device, os, browser)::INT AS rolled_up, device, os, browser,
        {_REVIEW_MEASURES}, {_POSITIVE_SHARE}, count(DISTINCT user_id) AS reviewers
    FROM ({REVIEW_LOG_PAIRS}) GROUP BY CUBE (device, os, browser) HAVING count(*) > 0
"""

SENTIMENT_BY_SEASON = f"""
    SELECT strftime(log_date, '%Y') AS year, {SEASON} AS season, dayname(log_date) AS day,
        {_REVIEW_MEASURES}, {_POSITIVE_SHARE}
    FROM ({REVIEW_LOG_PAIRS}) WHERE log_date IS NOT NULL GROUP BY ALL
"""

DAILY_SENTIMENT_TREND = f"""
    WITH days AS (SELECT location, log_date, {_REVIEW_MEASURES} FROM ({REVIEW_LOG_PAIRS}) GROUP BY ALL)
    SELECT this.location, this.log_date, this.review_count, this.review_score,
        sum(past.review_count)::BIGINT AS week_count,
        sum(past.review_score) / sum(past.review_count) AS week_share
    FROM days AS this JOIN days AS past
        ON past.location = this.location AND this.log_date - past.log_date BETWEEN 0 AND 6
    GROUP BY ALL
"""

TOP_DEVICE_PER_LOCATION = """
    WITH devices AS (
        SELECT year(log_date)::INT AS log_year, location, device, count(*) AS logs
        FROM log_reviews WHERE log_date IS NOT NULL AND location IS NOT NULL AND device IS NOT NULL
        GROUP BY ALL
    )
    SELECT log_year, location, first(device ORDER BY logs DESC, device) AS device,
        max(logs) AS device_logs, sum(logs)::BIGINT AS location_logs,
        rank() OVER (PARTITION BY log_year ORDER BY sum(logs) DESC) AS location_rank
    FROM devices GROUP BY log_year, location
"""

STAR_ROLLUP_LOCATION_DEVICE = " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, location, device, sum(hits)::BIGINT AS review_count,
        count(*) AS customers, sum(amount_spent) AS amount_spent
    FROM (SELECT user_id, {location} AS location, {device} AS device, count(*) AS hits
          FROM ({KEYWORD_HITS}) JOIN log_reviews ON review_id = log_id
          WHERE {IS_COMPLETE} GROUP BY 1, 2, 3)
    JOIN ({SPEND}) ON customer_id = user_id
    GROUP BY location, device
    """
    for grain, location, device in (
        ("location_device", "location", "device"),
        ("location", "location", "NULL::VARCHAR"),
        ("total", "NULL::VARCHAR", "NULL::VARCHAR"),
    )
)

CUSTOMER_PROFILE = f"""
    WITH buying AS (
        SELECT customer_id, count(*) AS purchase_rows, count(DISTINCT invoice_number) AS invoices,
            {AMOUNT} AS amount_spent
        FROM user_purchase GROUP BY ALL
    ), reviewing AS (
        SELECT user_id AS customer_id, count(*) AS review_count, sum({IS_POSITIVE}) AS review_score
        FROM movie_review GROUP BY ALL
    ), logging AS (
        SELECT user_id AS customer_id, max(log_date) AS last_log_date FROM ({REVIEW_LOG_PAIRS}) GROUP BY ALL
    )
    SELECT customer_id, coalesce(purchase_rows, 0) AS purchase_rows,
        coalesce(invoices, 0) AS invoices, amount_spent, coalesce(review_count, 0) AS review_count,
        coalesce(review_score, 0)::BIGINT AS review_score, last_log_date
    FROM buying FULL JOIN reviewing USING (customer_id) LEFT JOIN logging USING (customer_id)
    WHERE customer_id IS NOT NULL
"""

TOP_SPENDERS_PER_LOCATION = f"""
    SELECT location,
        row_number() OVER (PARTITION BY location ORDER BY amount_spent DESC, customer_id)::INT
            AS spend_rank,
        customer_id, amount_spent, {_REVIEW_MEASURES}
    FROM ({REVIEW_LOG_PAIRS}) JOIN ({SPEND}) ON customer_id = user_id
    WHERE location IS NOT NULL AND amount_spent IS NOT NULL
    GROUP BY location, customer_id, amount_spent
    QUALIFY spend_rank <= 10
"""

SPEND_AROUND_REVIEW = f"""
    WITH review_days AS (
        SELECT user_id, log_date, max(positive_review) AS positive_review FROM ({REVIEW_LOG_PAIRS})
        WHERE user_id IS NOT NULL AND log_date IS NOT NULL GROUP BY ALL
    ), purchase_days AS (
        SELECT customer_id, {PURCHASE_DAY} AS bought, {AMOUNT} AS amount
        FROM user_purchase GROUP BY ALL
    )
    SELECT user_id, log_date, positive_review,
        coalesce(sum(amount) FILTER (log_date - bought BETWEEN 1 AND 30), 0) AS spend_before,
        coalesce(sum(amount) FILTER (bought - log_date BETWEEN 1 AND 30), 0) AS spend_after,
        max(bought) FILTER (bought < log_date) AS last_purchase_day
    FROM review_days LEFT JOIN purchase_days ON customer_id = user_id
    GROUP BY ALL
"""

MONTHLY_COUNTRY_REVENUE = f"""
    WITH months AS (
        SELECT date_trunc('month', {PURCHASE_DAY})::DATE AS invoice_month, country,
            coalesce({AMOUNT}, 0) AS amount_spent,
            coalesce(sum(quantity * unit_price::DECIMAL(20, 3)) FILTER (quantity < 0), 0)
                AS returned_amount,
            count(DISTINCT invoice_number) AS invoices, count(DISTINCT customer_id) AS customers
        FROM user_purchase WHERE invoice_date IS NOT NULL GROUP BY ALL
    )
    SELECT this.*, past.amount_spent AS previous_amount
    FROM months AS this LEFT JOIN months AS past
        ON past.country IS NOT DISTINCT FROM this.country
        AND past.invoice_month + INTERVAL 1 MONTH = this.invoice_month
"""

TOP_PRODUCTS_PER_COUNTRY = f"""
    SELECT country,
        row_number() OVER (PARTITION BY country ORDER BY {AMOUNT} DESC, stock_code)::INT
            AS revenue_rank,
        stock_code, {AMOUNT} AS amount_spent, sum(quantity)::BIGINT AS units,
        count(DISTINCT customer_id) AS customers
    FROM user_purchase
    WHERE country IS NOT NULL AND stock_code IS NOT NULL
        AND quantity IS NOT NULL AND unit_price IS NOT NULL
    GROUP BY country, stock_code
    QUALIFY revenue_rank <= 10
"""

CHART_ARTIST_REVENUE = f"""
    SELECT artist, count(*) AS entries, count(DISTINCT song) AS songs,
        count(DISTINCT month) AS months_charted,
        min({strict_cast("position", "INT")}) AS best_position,
        {_sum_as_decimal("indicative_revenue", 9)} AS revenue
    FROM chart_raw WHERE artist IS NOT NULL GROUP BY artist
"""

OPEN_SALES_MONTHLY = rf"""
    SELECT try_cast(report_year AS INT) AS report_year,
        try_cast(report_month AS INT) AS report_month, item_type, count(*) AS item_rows,
        {_sum_as_decimal("retail_sales", 2)} AS retail_sales,
        {_sum_as_decimal("retail_transfers", 2)} AS retail_transfers,
        {_sum_as_decimal("warehouse_sales", 2)} AS warehouse_sales
    FROM open_sales_raw
    WHERE regexp_full_match(report_year, '\d\d\d\d') AND regexp_full_match(report_month, '\d\d?')
        AND try_cast(report_month AS INT) BETWEEN 1 AND 12
    GROUP BY 1, 2, 3
"""

CUSTOMER_COHORT_RETENTION = f"""
    WITH used AS (
        SELECT *, date_trunc('month', {PURCHASE_DAY})::DATE AS month FROM user_purchase
        WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
    ), members AS (
        SELECT customer_id, min(month) AS cohort_month FROM used WHERE quantity > 0 GROUP BY ALL
    ), lives AS (
        SELECT *, unnest(generate_series(0, date_diff('month', cohort_month, latest))) AS age
        FROM members, (SELECT max(month) AS latest FROM used)
    ), cells AS (
        SELECT cohort_month, age::INT AS months_since,
            count(DISTINCT lives.customer_id) AS cohort_size,
            count(DISTINCT lives.customer_id) FILTER (quantity > 0) AS active_customers,
            active_customers / cohort_size AS retention, coalesce({AMOUNT}, 0) AS amount_spent
        FROM lives LEFT JOIN used
            ON used.customer_id = lives.customer_id AND month = cohort_month + to_months(age::INT)
        GROUP BY cohort_month, age
    )
    SELECT *,
        sum(amount_spent) OVER (PARTITION BY cohort_month ORDER BY months_since) AS amount_to_date
    FROM cells
"""

BASKET_ASSOCIATION_RULES = """
    WITH RECURSIVE lines AS (
        SELECT DISTINCT invoice_number, stock_code FROM user_purchase
        WHERE quantity > 0 AND invoice_number IS NOT NULL AND stock_code IS NOT NULL
    ), size AS (
        SELECT count(DISTINCT invoice_number) AS total FROM lines
    ), holders AS (
        SELECT invoice_number, [stock_code] AS items FROM lines, size
        QUALIFY count(*) OVER (PARTITION BY stock_code) >= greatest(20, total / 1000)
        UNION ALL
        SELECT invoice_number, list_append(items, stock_code)
        FROM holders JOIN lines USING (invoice_number), size WHERE stock_code > items[-1]
        QUALIFY count(*) OVER (PARTITION BY items, stock_code) >= greatest(20, total / 1000)
    ), sets AS (
        SELECT items, count(*) AS n FROM holders GROUP BY items
    ), rules AS (
        SELECT list_filter(items, lambda item: item <> consequent) AS antecedent, consequent, n
        FROM (SELECT *, unnest(items) AS consequent FROM sets WHERE len(items) > 1)
    )
    SELECT antecedent, consequent, rules.n AS baskets, rules.n / total AS support,
        rules.n / premise.n AS confidence, confidence / (outcome.n / total) AS lift
    FROM rules JOIN sets premise ON premise.items = antecedent
    JOIN sets outcome ON outcome.items = [consequent], size
"""
