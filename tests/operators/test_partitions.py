from starmart.operators.partitions import (
    filter_partitions,
    checkpoint_with_partitions,
    repartition_small_scan,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    append_parquet_file,
    get_physical_plan,
)


def test_repartitions_only_scans_too_small_to_use_all_cores(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    rows = [(n,) for n in range(20)]
    table_dir = append_parquet_file(tmp_path, "n int", rows)
    assert (
        repartition_small_scan(spark.read.parquet(table_dir)).rdd.getNumPartitions()
        == num_cores
    )
    for _ in range(num_cores):
        append_parquet_file(tmp_path, "n int", rows)
    assert "Exchange" not in get_physical_plan(
        repartition_small_scan(spark.read.parquet(table_dir))
    )


def test_partition_pruning_skips_files_in_other_partitions(spark, tmp_path):
    df = create_df(spark, "n int, part int", [(1, 1), (2, 2), (3, None)])
    df.write.partitionBy("part").parquet(f"{tmp_path}/table")
    # Deliberately corrupt file: the read fails unless its partition is pruned.
    (tmp_path / "table/part=2/broken.parquet").write_text("made up for the test")
    table_df = spark.read.schema(df.schema).parquet(f"{tmp_path}/table")

    _, partition_values = checkpoint_with_partitions(df.filter("n <> 2"), "part")

    assert_rows_equal(
        filter_partitions(table_df, "part", partition_values), [(1, 1), (3, None)]
    )
