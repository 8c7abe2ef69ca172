"""DuckDB reference queries for the plans, run against the tables in a data directory.

These are not used in production. They materialize the full two- and three-way joins that the plans
avoid, and the tests check that both implementations return the same results.
"""

TOKENS = r"string_split_regex(lower(review_str), '[ \t\n\x0B\f\r]')"
IS_POSITIVE = f"coalesce(list_contains({TOKENS}, 'good'), false)::INT"
HIT_COUNT = f"coalesce(len(list_filter({TOKENS}, lambda token: token = 'good')), 0)"
IS_COMPLETE = "(log_date::VARCHAR || device || location || os || browser) IS NOT NULL"
PURCHASE_DAY = "timezone('UTC', invoice_date)::DATE"
AMOUNT = "sum(quantity * unit_price::DECIMAL(20, 3))::DECIMAL(38, 3)"
SEASON = """
    CASE WHEN month(log_date) IN (12, 1, 2) THEN 'Winter'
         WHEN month(log_date) IN (3, 4, 5) THEN 'Spring'
         WHEN month(log_date) IN (6, 7, 8) THEN 'Summer'
         ELSE 'Fall' END
"""

KEYWORD_HITS = f"""
    SELECT user_id, 1 AS positive_review, review_id
    FROM (SELECT user_id, review_id, unnest({TOKENS}) AS token FROM movie_review)
    WHERE token = 'good'
"""

REVIEW_LOG_PAIRS = f"""
    SELECT *, {IS_POSITIVE} AS positive_review
    FROM movie_review JOIN log_reviews ON review_id = log_id
"""

SPEND = f"""
    SELECT customer_id, count(*) AS purchase_rows, {AMOUNT} AS amount_spent
    FROM user_purchase WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def strict_cast(expr: str, sql_type: str) -> str:
    """Return SQL that casts ``expr`` to ``sql_type``, or yields null if its format is invalid."""
    date_pattern = r"\d{4}-\d\d-\d\d"
    pattern = {
        "INT": r"[+-]?\d+",
        "BIGINT": r"[+-]?\d+",
        "DATE": date_pattern,
        "TIMESTAMP": rf"{date_pattern} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
    }.get(sql_type, r"[+-]?\d+(\.\d+)?")
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS {sql_type}), NULL)"


def surrogate_keys_sql(
    attribute: str, id_column: str, logs_table: str = "log_reviews"
) -> str:
    """Return SQL that assigns a surrogate key to each distinct value of a log attribute."""
    return f"""
        SELECT row_number() OVER (ORDER BY {attribute} NULLS FIRST) AS {id_column}, {attribute}
        FROM (SELECT DISTINCT {attribute} FROM {logs_table})
    """


def dimension_joins(logs_table: str = "log_reviews") -> str:
    """Return the JOIN clauses for the four attribute dimensions built from ``logs_table``."""
    return f"""
        JOIN ({surrogate_keys_sql("device", "id_dim_devices", logs_table)}) USING (device)
        JOIN ({surrogate_keys_sql("location", "id_dim_location", logs_table)}) USING (location)
        JOIN ({surrogate_keys_sql("os", "id_dim_os", logs_table)}) USING (os)
        JOIN ({surrogate_keys_sql("browser", "id_dim_browser", logs_table)}) USING (browser)
    """


def _unescape_xml(expr: str) -> str:
    return f"""
        array_to_string(list_transform(regexp_extract_all({expr}, '&[^;]+;|[^&]+'), lambda piece:
            CASE WHEN piece LIKE '&#x%' THEN chr(('0x' || piece[4:-2])::INT)
                 WHEN piece LIKE '&#%' THEN chr(piece[3:-2]::INT)
                 ELSE coalesce(MAP {{'&lt;': '<', '&gt;': '>', '&amp;': '&', '&quot;': '"',
                                     '&apos;': ''''}}[piece], piece) END), '')
    """


_CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'

# Parse each data line of the raw purchase files into typed values and a rejection reason, if any.
PURCHASE_LINES = f"""
    WITH split AS (
        SELECT *, regexp_full_match(line_text, '{_CSV_FIELD}(,{_CSV_FIELD}){{7}}') AS has_eight,
            list_transform(regexp_extract_all(line_text || ',', '{_CSV_FIELD},', 1), lambda field:
                CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"')
                     ELSE nullif(field, '') END) AS f
        FROM purchase_csv WHERE line_no <> 1 AND line_text <> ''
    )
    SELECT file_name, line_no, line_text,
        f[1] AS invoice_number, f[2] AS stock_code, f[3] AS detail,
        {strict_cast("f[4]", "INT")} AS quantity,
        timezone('UTC', {strict_cast("f[5]", "TIMESTAMP")}) AS invoice_date,
        {strict_cast("f[6]", "DECIMAL(8, 3)")} AS unit_price,
        {strict_cast("f[7]", "BIGINT")} AS customer_id,
        f[8] AS country,
        CASE WHEN NOT has_eight THEN 'malformed'
             WHEN length(f[1]) > 10 THEN 'invoice_number'
             WHEN length(f[2]) > 20 THEN 'stock_code'
             WHEN length(f[3]) > 1000 THEN 'detail'
             WHEN f[4] IS NOT NULL AND quantity IS NULL THEN 'quantity'
             WHEN f[5] IS NOT NULL AND invoice_date IS NULL THEN 'invoice_date'
             WHEN f[6] IS NOT NULL AND coalesce(abs(unit_price) >= 100000, true) THEN 'unit_price'
             WHEN f[7] IS NOT NULL AND customer_id IS NULL THEN 'customer_id'
             WHEN length(f[8]) > 20 THEN 'country' END AS reason
    FROM split
"""

_XML_ENTITY = r"&(?:lt|gt|amp|quot|apos|#\d+|#x[0-9a-fA-F]+);"
_QUOTED_VALUE = rf"""("(?:[^<&"]|{_XML_ENTITY})*"|''(?:[^<&'']|{_XML_ENTITY})*'')"""
_ATTRIBUTE = rf"\s+([A-Za-z_][\w.-]*)\s*=\s*{_QUOTED_VALUE}"

# Parse each line of the raw log files that consists of a single log element with no children.
LOG_LINES = rf"""
    WITH elements AS (
        SELECT file_name, line_no,
            regexp_extract_all(line_text, '{_ATTRIBUTE}', 1) AS names,
            regexp_extract_all(line_text, '{_ATTRIBUTE}', 2) AS quoted
        FROM log_xml
        WHERE regexp_full_match(line_text, '\s*<log(?:{_ATTRIBUTE})*\s*(/>|>[^<&]*</log\s*>)\s*')
    ), logs AS (
        SELECT file_name, line_no,
            map(names, list_transform(quoted, lambda text: {_unescape_xml("text[2:-2]")})) AS a
        FROM elements WHERE len(names) = len(list_distinct(names))
    )
    SELECT file_name, line_no,
        {strict_cast("a['id']", "BIGINT")} AS log_id, {strict_cast("a['date']", "DATE")} AS log_date,
        a['device'] AS device, a['os'] AS os, a['location'] AS location, a['browser'] AS browser,
        a['ip'] AS ip, a['phone_number'] AS phone_number
    FROM logs
"""

_MARKUP = (
    rf"(?s)<!--.*?-->|<\?.*?\?>|<!\[CDATA\[.*?\]\]>|</?[\w.-]+(?:{_ATTRIBUTE})*\s*/?>"
)

# Extract the rating for each row of the log export. Namespaces and DOCTYPEs are not supported.
RATINGS = rf"""
    WITH pieces AS (
        SELECT xml, unnest(found) AS part, generate_subscripts(found, 1) AS place
        FROM (SELECT DISTINCT xml,
                regexp_extract_all(xml, '{_MARKUP}|(?:[^<&]|{_XML_ENTITY})+|.') AS found
              FROM rating_xml)
    ), kinds AS (
        SELECT *, regexp_extract(part, '^</?([\w.-]+)', 1) AS tag,
            CASE WHEN part IN ('<', '&') THEN 'junk'
                 WHEN part NOT LIKE '<%' OR part LIKE '<![%' THEN 'text'
                 WHEN part LIKE '</%' THEN 'close'
                 WHEN part LIKE '%/>' THEN 'empty'
                 ELSE 'open' END AS kind
        FROM pieces WHERE part NOT LIKE '<!--%' AND part NOT LIKE '<?%'
    ), nested AS (
        SELECT *,
            count_if(kind = 'open') OVER so_far - count_if(kind = 'close') OVER so_far
                - (kind = 'open')::INT AS depth,
            max(CASE WHEN kind <> 'text' THEN place END) OVER so_far AS last_tag
        FROM kinds WINDOW so_far AS (PARTITION BY xml ORDER BY place)
    ), paired AS (
        SELECT *,
            lag(tag) OVER (PARTITION BY xml, depth ORDER BY place) AS opening_tag,
            min(CASE WHEN depth = 1 AND tag = 'rating' THEN place END)
                OVER (PARTITION BY xml) AS first_rating
        FROM nested
    ), well_formed AS (
        SELECT xml, nullif(string_agg(
                CASE WHEN part LIKE '<![%' THEN part[10:-4] ELSE {_unescape_xml("part")} END, ''
                ORDER BY place
            ) FILTER (kind = 'text' AND depth = 2 AND last_tag = first_rating), '') AS rating
        FROM paired GROUP BY xml
        HAVING count_if(kind = 'junk' OR (kind = 'close' AND tag IS DISTINCT FROM opening_tag)) = 0
            AND count_if(kind = 'open') = count_if(kind = 'close')
            AND count_if(depth = 0 AND kind <> 'close' AND regexp_matches(part, '\S')) = 1
    )
    SELECT log_id, rating FROM rating_xml LEFT JOIN well_formed USING (xml)
"""

STARS = f"""
    SELECT log_id, try_cast(rating AS INT) AS stars FROM ({RATINGS})
    WHERE rating IN ('1', '2', '3', '4', '5')
"""

REVIEW_CLEAN_TOKENS = f"""
    WITH split AS (
        SELECT *, {TOKENS} AS pieces,
            list_max(list_transform(pieces, lambda piece, i: if(piece = '', 0, i))) AS last_word,
            (SELECT coalesce(list(lower(word)), []) FROM stop_words) AS stops
        FROM movie_review
    )
    SELECT review_id, user_id, if(review_str = '', [''], pieces[1:last_word]) AS review_token,
        list_filter(review_token, lambda token: NOT list_contains(stops, token)) AS review_clean
    FROM split
"""

KEYWORD_REVIEWS = f"""
    SELECT user_id, 1 AS positive_review, review_id FROM movie_review WHERE {IS_POSITIVE} = 1
"""

IP_SURROGATE_KEYS = surrogate_keys_sql("ip", "id_dim_ip")

NUMBER_LOG_ROWS = """
    SELECT row_number() OVER (ORDER BY device NULLS FIRST) AS id_dim_devices, device
    FROM log_reviews
"""

UNMATCHED_LOGS = """
    SELECT log_id, log_date, 'dim_date' AS dim_name FROM log_reviews WHERE log_date IS NULL
    UNION ALL SELECT log_id, log_date, 'dim_devices' FROM log_reviews WHERE device IS NULL
    UNION ALL SELECT log_id, log_date, 'dim_location' FROM log_reviews WHERE location IS NULL
    UNION ALL SELECT log_id, log_date, 'dim_os' FROM log_reviews WHERE os IS NULL
    UNION ALL SELECT log_id, log_date, 'dim_browser' FROM log_reviews WHERE browser IS NULL
"""
