from datetime import date

import pytest

from starmart import schemas
from starmart.jobs import staging
from tests.made_up import LOG_FILES, LOGS
from tests.support import assert_rows_equal, append_parquet_file, write_files

REVIEW_FILE = [
    "user_id,review_str,review_id",
    '7,"Good, ""so""\ngood\n8,good,9\nGOOD",1',
    ",the x,2",
]


def test_reviews_are_staged_once_per_keyword_occurrence(spark, tmp_path):
    raw_dir = write_files(tmp_path / "raw", {"a.csv": REVIEW_FILE})
    stage_dir = f"{tmp_path}/stage"
    staging.stage_reviews(spark, raw_dir, stage_dir)
    assert_rows_equal(spark.read.parquet(stage_dir), [(7, 1, 1)] * 2)


def test_stop_words_default_to_english_unless_overridden(spark, tmp_path):
    raw_dir = write_files(tmp_path / "raw", {"a.csv": REVIEW_FILE})
    stage_dir = f"{tmp_path}/stage"
    stop_words_path = append_parquet_file(
        tmp_path / "stop", schemas.STOP_WORDS, [("der",)]
    )
    staging.stage_reviews(spark, raw_dir, stage_dir, "the", stop_words_path)
    assert_rows_equal(spark.read.parquet(stage_dir), [(None, 1, 2)])
    staging.stage_reviews(spark, raw_dir, stage_dir, "the")
    assert_rows_equal(spark.read.parquet(stage_dir), [])


def test_malformed_log_line_is_quarantined_without_affecting_others(spark, tmp_path):
    staging.stage_logs(
        spark, write_files(tmp_path / "raw", LOG_FILES), f"{tmp_path}/stage"
    )
    platform = ("Phone", "nOS", "North", "Glim", None, None)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/stage"),
        [
            LOGS[0],
            (16, date(2023, 1, 2), *platform),
            (16, date(2023, 1, 2), *platform),
            (None, None, *platform),
            (13, date(2023, 1, 3), "T&é", "", "N", "G", None, None),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/stage_quarantine").drop("line_text"),
        [("first.xml", 5, "malformed"), ("second.xml", 3, "malformed")],
    )


def test_well_formed_log_documents_parse_regardless_of_layout(spark, tmp_path):
    document = [
        '<logs><log id="1" os=" a "/><log',
        '  id="x" date="2021-01-02"',
        ' os=""/></logs>',
    ]
    raw_dir = write_files(tmp_path / "raw", {"a.xml": document})
    stage_dir = f"{tmp_path}/stage"
    staging.stage_log_documents(spark, raw_dir, stage_dir)
    staged = spark.read.parquet(stage_dir).select("log_id", "log_date", "os", "ip")
    assert_rows_equal(
        staged, [(1, None, " a ", None), (None, date(2021, 1, 2), "", None)]
    )


def test_malformed_document_is_fully_quarantined_without_affecting_others(
    spark, tmp_path
):
    # The malformed documents are synthetic test data.
    prefix = '<logs><log id="1"/><log id="2"/>'
    malformed_files = {
        "cut.xml": [f'{prefix}<log id="3'],
        "open.xml": [prefix],
        "comment.xml": [f"{prefix}<!-- </logs>"],
        "attribute.xml": [f"{prefix}<log id=3/></logs>"],
        "twice.xml": [f"{prefix}</logs>"] * 2,
        "blank.xml": [""],
    }
    valid_lines = [
        '\ufeff<a xmlns="urn:x"><!--<log/>--><b><log id="9" x:y=""/></b><login/></a>\r'
    ]
    raw_dir = write_files(
        tmp_path / "raw", {"good.xml": valid_lines, **malformed_files}
    )
    stage_dir = f"{tmp_path}/stage"
    report = staging.stage_log_documents(spark, raw_dir, stage_dir).drop("fault")
    assert_rows_equal(
        report, [("good.xml", True, 1), *((name, False, 0) for name in malformed_files)]
    )
    assert_rows_equal(spark.read.parquet(stage_dir).select("log_id"), [(9,)])
    assert_rows_equal(
        spark.read.parquet(f"{stage_dir}_quarantine").select("file_name"),
        zip(malformed_files),
    )


def test_invalid_id_is_staged_as_null_and_raw_row_is_preserved(spark, tmp_path):
    raw_dir = f"{tmp_path}/raw"
    stage_dir = f"{tmp_path}/stage"
    staging.stage_reviews(
        spark, write_files(raw_dir, {"a.csv": [REVIEW_FILE[0], "x7,good,1"]}), stage_dir
    )
    assert_rows_equal(spark.read.parquet(stage_dir), [(None, 1, 1)])
    assert_rows_equal(
        spark.read.parquet(f"{stage_dir}_unparsed"), [("x7", "good", "1")]
    )
    staging.stage_reviews(
        spark, write_files(raw_dir, {"a.csv": REVIEW_FILE}), stage_dir
    )
    assert_rows_equal(spark.read.parquet(f"{stage_dir}_unparsed"), [])


def test_xml_column_is_replaced_by_extracted_rating(spark, tmp_path):
    # The truncated document is synthetic test data.
    csv_lines = [
        "log_id,xml",
        '1,"<r a=""1"">\n<rating>5</rating>\n</r>"',
        "2,<r>",
        ",",
    ]
    raw_dir = write_files(tmp_path / "raw", {"a.csv": csv_lines})
    stage_dir = f"{tmp_path}/stage"
    for _ in range(2):
        staging.stage_ratings(spark, raw_dir, stage_dir)
    assert spark.read.parquet(stage_dir).columns == ["log_id", "rating"]
    assert_rows_equal(
        spark.read.parquet(stage_dir), [(1, "5"), (2, None), (None, None)]
    )


@pytest.mark.parametrize(
    "job",
    [
        staging.stage_reviews,
        staging.stage_logs,
        staging.stage_log_documents,
        staging.stage_ratings,
    ],
)
def test_missing_input_error_includes_path(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        job(spark, f"{tmp_path}/nowhere", f"{tmp_path}/stage")
