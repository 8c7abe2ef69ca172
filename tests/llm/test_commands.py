from starmart import cli
from starmart.llm.__main__ import COMMANDS
from tests.support import assert_matches_sql, append_parquet_file


def test_judge_pages_applies_rules_table(spark, sample_dir, tmp_path):
    rules_schema = "verdict string, host string, path string"
    rules_path = append_parquet_file(
        tmp_path / "rules", rules_schema, [("block", "net", "/")]
    )
    command = f"judge-pages --data-dir {sample_dir} --rules {rules_path} --output {tmp_path}/out"
    assert cli.main(command.split(), COMMANDS) == 0
    blocked = (
        spark.read.parquet(f"{tmp_path}/out")
        .filter("verdict = 'block'")
        .select("page_id")
    )
    assert_matches_sql(
        blocked, sample_dir, "SELECT page_id FROM pages WHERE url LIKE '%.net/%'"
    )


def test_format_chats_applies_named_template(spark, sample_dir, tmp_path):
    command = f"format-chats --data-dir {sample_dir} --template chatml --output {tmp_path}/out"
    assert cli.main(command.split(), COMMANDS) == 0
    expected_sql = r"""
        SELECT conv_id, string_agg('<|im_start|>' || role || chr(10) || replace(text, '\', '\\')
            || '<|im_end|>' || chr(10), '' ORDER BY turn) AS text
        FROM conversations GROUP BY conv_id
    """
    formatted = spark.read.parquet(f"{tmp_path}/out")
    assert_matches_sql(formatted.select("conv_id", "text"), sample_dir, expected_sql)
