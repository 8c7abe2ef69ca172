from pyspark.sql import functions as F

from starmart.operators import sketches
from tests.support import collect_tuples


def test_sketches_merged_in_groups_keep_their_error_bound(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_SKETCHES_PER_MERGE", 4)
    row_id = F.col("id")
    value = (
        F.when(row_id < 6_000, -1)
        .when(row_id % 20 == 0, -2)
        .when(row_id < 90_000, row_id)
    )
    df = spark.range(100_000, numPartitions=50).select(value.alias("value"))

    frequent_items = sorted(
        collect_tuples(
            sketches.approx_frequent_items(df, "value", share=0.04, error=0.01)
        )
    )

    assert [(item, total) for item, _, total in frequent_items] == [
        (-2, 90_500),
        (-1, 90_500),
    ]
    for (_, count, total), exact_count in zip(frequent_items, [4_700, 6_000]):
        assert exact_count <= count <= exact_count + 0.01 * total
