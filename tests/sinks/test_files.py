import pytest

from starmart.sinks.files import write_csv, write_parquet
from tests.support import assert_rows_equal, list_file_names, write_files


@pytest.mark.parametrize("write", [write_csv, write_parquet])
def test_refuses_to_overwrite_unrelated_files(spark, tmp_path, write):
    raw_dir = write_files(tmp_path / "raw", {"delivery.csv": ["a"]})
    for target in (str(tmp_path), raw_dir, f"{raw_dir}/delivery.csv"):
        with pytest.raises(FileExistsError, match="not earlier output"):
            write(spark.range(1), target)
    assert list_file_names(tmp_path) == ["delivery.csv"]


def test_overwrites_partial_output(spark, tmp_path):
    write_files(tmp_path, {"part-00000.parquet": [""]})
    write_files(tmp_path / "_temporary", {"part-00001.parquet": [""]})
    write_parquet(spark.range(1), str(tmp_path))
    assert_rows_equal(spark.read.parquet(str(tmp_path)), [(0,)])
