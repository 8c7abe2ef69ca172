from datetime import date

import pytest

from starmart import cli
from starmart.sinks import tables
from tests import made_up
from tests.support import assert_rows_equal, list_file_names, write_files


def test_every_command_has_unique_name_and_help_text(capsys):
    names = [job.__name__.replace("_", "-") for job in cli.COMMANDS]
    assert len(set(names)) == len(names)
    parser = cli.build_parser()
    for name in names:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert f"usage: starmart {name}" in capsys.readouterr().out


def test_option_types_and_defaults_match_function_signature():
    command = "run-day --raw r --stage s --warehouse w --run-date 2023-05-01"
    options = cli.build_parser().parse_args(command.split())
    assert options.run_date == date(2023, 5, 1)
    assert (options.keyword, options.stop_words) == ("good", None)


def test_fact_run_date_is_optional_and_export_header_defaults_to_true():
    parse = cli.build_parser().parse_args
    assert parse("fact-movie-analytics --data-dir d".split()).run_date is None
    assert parse("export-table --table s.t --folder f".split()).header
    assert not parse("export-table --table s.t --folder f --no-header".split()).header


def test_result_is_written_to_output_path(spark, odd_dir, tmp_path):
    command = f"keyword-reviews --data-dir {odd_dir} --keyword nobody --output {tmp_path}/found"
    assert cli.main(command.split()) == 0
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/found"), [(None, 1, 17)])


def test_streaming_command_processes_available_files_and_exits(spark, schema, tmp_path):
    raw_dir = write_files(tmp_path / "raw", made_up.PURCHASE_FILES)
    args = f"--raw {raw_dir} --table {schema}.t --archive {tmp_path}/done --checkpoint {tmp_path}/at"
    assert cli.main(["ingest-purchase-files", *args.split()]) == 0
    assert (
        tables.read_table(spark, f"{schema}.t").count() == 5
        and list_file_names(raw_dir) == []
    )


def test_missing_input_and_rejected_load_return_exit_code_one(
    spark, schema, tmp_path, caplog
):
    command = (
        f"refresh-purchases --source {tmp_path}/raw --table {schema}.t --strict".split()
    )
    assert cli.main(command) == 1 and f"{tmp_path}/raw" in caplog.text
    write_files(tmp_path / "raw", made_up.PURCHASE_FILES)
    assert cli.main(command) == 1 and "Cannot load" in caplog.text
