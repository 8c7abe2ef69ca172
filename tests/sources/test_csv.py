import random
from contextlib import nullcontext

import pytest

from starmart import schemas
from starmart.sinks.files import write_csv
from tests.support import create_df, force_small_splits


@pytest.fixture(params=["small files", "large files"])
def any_size(request, spark):
    """Run the test with the default split size, then with tiny splits to simulate large files."""
    with (
        force_small_splits(spark, 16)
        if request.param == "large files"
        else nullcontext()
    ):
        yield


def test_write_csv_distinguishes_null_from_empty_string_and_escapes_quotes(
    spark, tmp_path
):
    schema = schemas.string_schema("a", "b", "c", "d")
    write_csv(create_df(spark, schema, [("earlier",) * 4]), str(tmp_path))
    write_csv(create_df(spark, schema, [(None, "", 'x,"y"\\', " z ")]), str(tmp_path))
    (csv_file,) = tmp_path.glob("*.csv")
    assert csv_file.read_text() == 'a,b,c,d\n,"","x,""y""\\", z \n'
