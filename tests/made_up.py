"""Small tables of odd rows. All values, addresses and broken lines are made up for the tests."""

import shutil
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from starmart import schemas
from tests.support import create_arrow_table, query_duckdb, collect_tuples, parse_utc

MAX_BIGINT = 2**63 - 1
MAX_UNIT_PRICE = Decimal("99999.999")

PURCHASES = [
    (
        "1",
        "A",
        "plain",
        2,
        parse_utc("2021-01-05 10:00:00"),
        Decimal("1.500"),
        1,
        "Aland",
    ),
    (
        "1",
        "A",
        "plain",
        2,
        parse_utc("2021-01-05 10:00:00"),
        Decimal("1.500"),
        1,
        "Aland",
    ),
    (
        "1",
        "0A",
        'a "b", c\\',
        1,
        parse_utc("2021-01-05 10:00:00"),
        Decimal("0.001"),
        1,
        "aland",
    ),
    (
        "C2",
        "A",
        "two\nlines",
        -1,
        parse_utc("2021-01-31 23:59:59.999999"),
        Decimal("1.500"),
        1,
        "Bland",
    ),
    (
        "3",
        "a",
        " padded ",
        3,
        parse_utc("2021-02-01 00:00:00"),
        Decimal("-2.000"),
        1,
        "Aland",
    ),
    (
        "4",
        "B",
        "",
        2**31 - 1,
        parse_utc("2021-04-04 12:00:00"),
        MAX_UNIT_PRICE,
        MAX_BIGINT,
        "Aland",
    ),
    (
        "4",
        "B",
        "NULL",
        2**31 - 1,
        parse_utc("2022-10-01 00:00:00"),
        MAX_UNIT_PRICE,
        MAX_BIGINT,
        "Aland ",
    ),
    (
        "5",
        "B",
        "crème 🎬\r\n",
        -(2**31),
        parse_utc("2022-11-11 11:11:11"),
        MAX_UNIT_PRICE,
        -5,
        "",
    ),
    ("6", "C", None, None, parse_utc("2021-03-05 08:00:00"), Decimal("3.000"), 2, None),
    (
        "7",
        "C",
        "guest",
        1,
        parse_utc("2021-03-06 08:00:00"),
        Decimal("3.000"),
        None,
        None,
    ),
    (None, None, "\\N", 4, None, Decimal("0.000"), 3, "Aland"),
    (None, None, None, None, None, None, None, None),
]

REVIEWS = [
    (10, 1, "Good good\tfilm"),
    (10, 1, "Good good\tfilm"),
    (10, 2, 'the "other" text,\nGOOD'),
    (11, 1, "not good. goodness good\u00a0enough"),
    (12, MAX_BIGINT, " leading  and trailing good \r\n"),
    (13, 3, "ÉCRAN\x0bgood\x0c"),
    (14, 4, "good but never bought"),
    (15, -5, "good with an incomplete log"),
    (16, 1, "good without a log"),
    (17, None, "good from nobody"),
    (None, 1, "good without an id"),
    (18, 2, ""),
    (19, 6, " \t "),
    (20, 7, None),
    (None, None, None),
]

LOGS = [
    (10, date(2021, 2, 4), "Phone", "nOS", "North", "Glim", "192.0.2.10", "+999-1"),
    (10, date(2021, 2, 4), "Phone", "nOS", "North", "Glim", "192.0.2.10", "+999-1"),
    (10, date(2022, 12, 31), "phone", "nOS", "North ", "Glim", "192.0.2.9", None),
    (11, date(2021, 2, 10), "Phone", "nOS", "North", "Glim", "", ""),
    (12, date(2021, 3, 5), "", "\U0001f3ac", "North", "Élan", "+999-1", ""),
    (13, date(2021, 2, 11), "Tablet", "\uff21", "North", "Glim", "", "+999-2"),
    (14, date(2021, 7, 1), "Tablet", "nOS", "South", "Glim", "192.0.2.4", "+999-2"),
    (15, date(2021, 10, 1), None, "nOS", "South", None, "192.0.2.4", None),
    (17, date(2022, 1, 1), "Phone", "nOS", "South", "Glim", "192.0.2.4", "+999-1"),
    (18, None, "Phone", None, None, "Glim", None, None),
    (20, date(2021, 2, 4), "Phone", "nOS", "North", "Glim", None, None),
    (99, date(2022, 6, 1), "Watch", "nOS", "West", "Glim", "192.0.2.10", "+999-2"),
    (None, None, None, None, None, None, None, None),
]

RATINGS = [
    (10, "<entry><rating>5</rating></entry>"),
    (10, "<entry><rating>5</rating></entry>"),
    (10, "<entry>\n<rating>&#52;</rating><rating>1</rating></entry>"),
    (11, "<entry><rating><![CDATA[1]]></rating></entry>"),
    (12, "<entry><rating> 4</rating></entry>"),
    (13, "<entry><deep><rating>2</rating></deep></entry>"),
    (14, "<entry><rating>3</rating>"),
    (15, "<entry><rating/></entry>"),
    (20, "<entry><rating>2</rating></entry>"),
    (None, "<entry><rating>2</rating></entry>"),
    (16, ""),
    (17, None),
]

PURCHASE_HEADER = ",".join(schemas.PURCHASES.names)
PURCHASE_FILES = {
    "clean day.csv": [
        PURCHASE_HEADER,
        "1,A,plain,2,2023-01-05 10:00:00,1.5,1,Aland",
        "1,A,plain,2,2023-01-05 10:00:00,1.5,1,Aland",
        "",
        '2,,"a ""b"", c\\","+3",2023-01-06 00:00:00,99999.9994,2,""',
        ",,,,,,,",
    ],
    "dirty+day.csv": [
        PURCHASE_HEADER,
        "3,B, crème ,-1,2020-02-29 23:59:59,-0.0005,3,Bland",
        PURCHASE_HEADER,
        "3,B,x,2147483648,2023-01-07 00:00:00,1,3,Bland",
        "3,B,x,1,2023-02-29 00:00:00,1,3,Bland",
        "3,B,x,1,2023-01-07 00:00:00,99999.9995,3,Bland",
        '3,B,"cut off',
        "3,B,x,1",
        " ",
    ],
    "header.csv": [PURCHASE_HEADER],
}

PLATFORM_ATTRIBUTES = 'device="Phone" os="nOS" location="North" browser="Glim"'
LOG_FILES = {
    "first.xml": [
        '<?xml version="1.0" encoding="UTF-8"?>',
        "<logs>",
        f'  <log id="10" date="2021-02-04" {PLATFORM_ATTRIBUTES} ip="192.0.2.10" phone_number="+999-1"/>',
        f'<log id="16" date="2023-01-02" {PLATFORM_ATTRIBUTES}/>',
        '<log id="13" date="2023-01-03" device="cut',
        f'<log id="x" date="2023-02-30" {PLATFORM_ATTRIBUTES}/>',
        "</logs>",
    ],
    "second.xml": [
        f"<log {PLATFORM_ATTRIBUTES} date='2023-01-02' id='+16' extra='1'></log>",
        '<log id="13" date="2023-01-03" device="T&amp;&#233;" os="" location="N" browser="G"/>',
        '<entry id="1"/>',
    ],
}
LOG_DOCUMENTS = {
    "whole.xml": [
        '<logs><log id="1"',
        f" date='2021-01-02' {PLATFORM_ATTRIBUTES}/><log/></logs>",
    ],
    "broken.xml": LOG_FILES["first.xml"],
}

CHART = [
    (
        "Mar 2021",
        "1",
        "Åsa",
        "One, two",
        "10.0000000005",
        "1",
        None,
        None,
        None,
        None,
        "+2",
    ),
    (
        "Mar 2021",
        "1",
        "Åsa",
        "One, two",
        "10.0000000005",
        "1",
        None,
        None,
        None,
        None,
        "+2",
    ),
    ("Apr 2021", "3.0", "Åsa", "", "1,204.5", "-", None, None, None, None, None),
    ("September 2021", "2", "åsa", "Long month", "1" + "0" * 18, *[None] * 6),
    ("May 2021", "4294967296", "Bo", None, None, "", None, None, None, None, None),
    ("May 2021", "7", "", 'Say "hi"\nagain', "-1", None, None, None, None, None, None),
    (None,) * 11,
]

SALES_COLUMNS = schemas.string_schema(
    *("report_year", "report_month", "supplier_name", "item_code", "item_description"),
    *("item_type", "retail_sales", "retail_transfers", "warehouse_sales"),
)
SALES = [
    ("2021", "1", "Vine, Inc.", "001", None, "WINE", "1.005", "-2", "9" * 20),
    ("2021", "01", "", "2", None, "WINE", "-0.005", "", "1e3"),
    ("2021", "13", None, "A3", "", "wine", "1", "1", "1"),
    ("21", "2", "Hop", "4", None, None, None, "1", None),
    ("2022", "12", "Hop", "5", None, None, " 1", None, None),
]


def _to_line_rows(files):
    return [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]


TABLES = {
    "user_purchase": (schemas.PURCHASES, PURCHASES),
    "movie_review": (schemas.RAW_REVIEWS, REVIEWS),
    "log_reviews": (schemas.LOGS, LOGS),
    "rating_xml": (schemas.RAW_RATINGS, RATINGS),
    "purchase_csv": (schemas.FILE_LINES, _to_line_rows(PURCHASE_FILES)),
    "log_xml": (schemas.FILE_LINES, _to_line_rows(LOG_FILES)),
    "log_documents": (schemas.FILE_LINES, _to_line_rows(LOG_DOCUMENTS)),
    "chart_raw": (schemas.string_schema(*schemas.CHART.names), CHART),
    "open_sales_raw": (SALES_COLUMNS, SALES),
    "stop_words": (schemas.STOP_WORDS, [("the",), ("AND",), ("not",)]),
}


def write_tables(output_dir, empty=False):
    """Write the edge-case tables (schema only if `empty`) and return the output directory."""
    for name, (schema, rows) in TABLES.items():
        pq.write_table(
            create_arrow_table(schema, [] if empty else rows),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_skewed_tables(sample_dir, output_dir):
    """Copy the sample tables, give 40% of review and log rows a hot key, and return the directory."""
    for name in TABLES:
        shutil.copyfile(f"{sample_dir}/{name}.parquet", output_dir / f"{name}.parquet")
    matched_ids_sql = """
        SELECT min(review_id), max(review_id) FROM movie_review JOIN log_reviews
        ON review_id = log_id WHERE review_str LIKE '% good %'
    """
    ((min_id, max_id),) = collect_tuples(query_duckdb(sample_dir, matched_ids_sql))
    skew_specs = [
        ("movie_review", "review_id", min_id),
        ("log_reviews", "log_id", max_id),
    ]
    for name, column, hot_key in skew_specs:
        table = pq.read_table(output_dir / f"{name}.parquet")
        mask = pa.array([i % 5 < 2 for i in range(len(table))])
        ids = pc.if_else(mask, hot_key, table[column])
        table = table.set_column(table.column_names.index(column), column, ids)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
