"""Key-based upserts on a plain partitioned Parquet table.

An upsert rewrites only the affected partitions. Their new data is staged before it is copied into
the table, so the next run can complete an interrupted write. Each upsert has a change ID and is
applied at most once.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import storage
from starmart.operators.joins import broadcast_if_small, null_safe_join
from starmart.operators.partitions import (
    PartitionNames,
    rebalance_for_write,
    filter_partitions,
    find_missing_rows,
    collect_partition_names,
    checkpoint_with_partitions,
)
from starmart.sinks import tables


class Partitioning(NamedTuple):
    """A partition column and its expression. ``follows_key`` means it depends only on the key."""

    column: str
    value: Column
    follows_key: bool = True


class KeyedTable:
    """A table that supports upserts on ``keys``, matched with null-safe equality.

    The table is created on first write. Each row records its latest change in ``change_id`` and
    ``change_type``. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        keys: Sequence[str],
        partitioning: Partitioning,
    ) -> None:
        self.spark = spark
        self.name = name
        self.keys = list(keys)
        self.partitioning = partitioning
        self._journal = f"{tables.get_table_location(spark, name)}/_changes"

    def read(self) -> DataFrame:
        """Return all rows, including the change-tracking and partition columns."""
        self._finish_interrupted()
        return tables.read_table(self.spark, self.name)

    def read_after(self, change_id: str) -> DataFrame:
        """Return all rows, with ``change_type`` 'inserted', 'updated' or 'kept' for this change."""
        change_type = F.when(
            F.col("change_id") == change_id, F.col("change_type")
        ).otherwise("kept")
        rows = self.read().withColumn("change_type", change_type)
        return rows.drop("change_id", self.partitioning.column)

    def has_applied(self, change_id: str) -> bool:
        """Return whether an ``upsert`` with this change ID has completed."""
        return storage.exists(self.spark, self._receipt(change_id))

    def append(self, rows: DataFrame, change_id: str) -> int:
        """Append ``rows`` without checking for existing keys or previously applied changes."""
        prepared = self._admit(rows, change_id)
        return tables.insert_rows(
            rebalance_for_write(prepared, self.partitioning.column), self.name
        )

    def append_missing(self, rows: DataFrame, change_id: str) -> int:
        """Append the distinct ``rows`` not already in the table, without rewriting any files."""
        partition_col = self.partitioning.column
        incoming = self._admit(rows, change_id).select(*rows.columns, partition_col)
        # An interrupted run may have written a new partition without registering it in the catalog.
        self.spark.catalog.recoverPartitions(self.name)
        new_rows = find_missing_rows(incoming, self.read(), partition_col)
        return self.append(new_rows.drop(partition_col), change_id)

    def upsert(self, rows: DataFrame, change_id: str) -> None:
        """Upsert ``rows``, which must be unique by key, replacing all rows with a matching key."""
        changes = self._admit(rows, change_id)
        partition_col = self.partitioning.column
        existing = self.read()
        if self.has_applied(change_id):
            return
        changes, target_partitions = checkpoint_with_partitions(changes, partition_col)
        changed_keys = broadcast_if_small(changes.select(*self.keys))
        old_partitions = set()
        if not self.partitioning.follows_key:
            old_partitions = (
                collect_partition_names(
                    self._join(existing, changed_keys, "semi"), partition_col
                )
                - target_partitions
            )

        affected_rows = filter_partitions(
            existing, partition_col, target_partitions | old_partitions
        )
        matched_keys = (
            self._join(affected_rows, changed_keys, "semi")
            .select(*self.keys)
            .distinct()
        )
        upserts = (
            self._join(
                changes, matched_keys.withColumn("_effect", F.lit("updated")), "left"
            )
            .withColumn("change_type", F.coalesce("_effect", "change_type"))
            .drop("_effect")
        )
        unchanged = self._join(affected_rows, changed_keys, "anti")
        self._rewrite(
            rebalance_for_write(unchanged.unionByName(upserts), partition_col),
            change_id,
            may_empty=old_partitions,
        )

    def _join(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        return null_safe_join(left, right, self.keys, how)

    def _admit(self, rows: DataFrame, change_id: str) -> DataFrame:
        """Add change-tracking and partition columns to ``rows`` and create the table if needed."""
        prepared = rows.withColumns(
            {
                "change_type": F.lit("inserted"),
                "change_id": F.lit(change_id),
                self.partitioning.column: self.partitioning.value,
            }
        )
        tables.create_table(
            self.spark, self.name, prepared.schema, self.partitioning.column
        )
        return prepared

    def _rewrite(
        self, rows: DataFrame, change_id: str, may_empty: PartitionNames
    ) -> None:
        """Overwrite the partitions in ``rows`` and clear any others listed in ``may_empty``."""
        partition_col = self.partitioning.column
        with storage.working_folder(
            self.spark, f"{self._journal}/staged"
        ) as staging_dir:
            rows.write.parquet(f"{staging_dir}/rows")
            empty_partitions = may_empty and may_empty - collect_partition_names(
                self._staged_rows(staging_dir), partition_col
            )
            change = {"id": change_id, "emptied": list(empty_partitions)}
            storage.write_note(
                self.spark, f"{staging_dir}/change.json", json.dumps(change)
            )
            self._publish(staging_dir, change)

    def _finish_interrupted(self) -> None:
        for name in storage.list_child_names(self.spark, f"{self._journal}/staged"):
            staging_dir = f"{self._journal}/staged/{name}"
            if storage.exists(self.spark, f"{staging_dir}/change.json"):
                change = json.loads(
                    storage.read_text_file(self.spark, f"{staging_dir}/change.json")
                )
                if not self.has_applied(change["id"]):
                    self._publish(staging_dir, change)

    def _publish(self, staging_dir: str, change: dict) -> None:
        tables.replace_partitions(self._staged_rows(staging_dir), self.name)
        for value in change["emptied"]:
            tables.clear_partition(
                self.spark, self.name, self.partitioning.column, value
            )
        storage.write_note(self.spark, self._receipt(change["id"]))

    def _receipt(self, change_id: str) -> str:
        return f"{self._journal}/applied/{quote(change_id, safe='')}.done"

    def _staged_rows(self, staging_dir: str) -> DataFrame:
        table_schema = tables.read_table(self.spark, self.name).schema
        return self.spark.read.schema(table_schema).parquet(f"{staging_dir}/rows")
