import gzip

import pytest

from starmart.sources.lines import file_manifest, add_line_numbers, scan_lines
from tests.support import assert_rows_equal, force_small_splits, write_files


def read_numbered_lines(spark, input_dir):
    return add_line_numbers(scan_lines(spark, str(input_dir))).select(
        "file_name", "line_no", "line_text"
    )


@pytest.mark.parametrize("split_bytes", [64, 1 << 27])
def test_line_numbers_are_independent_of_split_size(spark, tmp_path, split_bytes):
    files = {
        "a b+c%20é.txt": [f"line {n}" * (n % 4) for n in range(60)],
        "long.txt": ["x" * 300, "same", "same"],
        **{f"{n}.txt": ["one", "two"] for n in range(10)},
    }
    write_files(tmp_path, files)
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    with force_small_splits(spark, split_bytes):
        assert_rows_equal(read_numbered_lines(spark, tmp_path), expected)


def test_scan_lines_handles_crlf_bom_and_gzip(spark, tmp_path):
    (tmp_path / "a").write_bytes("\ufeffone\r\ntwo\rstill two\r\nopen".encode())
    (tmp_path / "b.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    expected = [("a", 1, "one"), ("a", 2, "two\rstill two"), ("a", 3, "open")]
    assert_rows_equal(
        read_numbered_lines(spark, tmp_path),
        [*expected, ("b.gz", 1, "one"), ("b.gz", 2, "two")],
    )


def test_file_manifest_counts_bytes_and_line_feeds_and_skips_marker_files(
    spark, tmp_path
):
    write_files(
        tmp_path / "sales",
        {"a b.csv": ["é", "", "x"], "_SUCCESS": [""], ".a.crc": [""]},
    )
    write_files(tmp_path / "logs", {"a b.csv": ["x\r"]})
    (tmp_path / "logs" / "open.xml").write_text("one\ntwo")
    manifest = file_manifest(spark, str(tmp_path))
    assert_rows_equal(
        manifest.filter("modified_at IS NOT NULL").drop("modified_at"),
        [
            ("sales", "a b.csv", 6, 3),
            ("logs", "a b.csv", 3, 1),
            ("logs", "open.xml", 7, 1),
        ],
    )


@pytest.mark.parametrize("read", [file_manifest, scan_lines])
def test_missing_directory_error_includes_path(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read(spark, str(tmp_path / "nowhere"))
