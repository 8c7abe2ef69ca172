"""Incremental totals by key, where write cost scales with the change rather than the table.

Change number n writes its deltas to partition n of ``<name>_parts``, and the view ``<name>`` sums
the active partitions. Every 8th partition also compacts the previous 7, every 64th the previous 63,
and so on. Read and write amplification are therefore both logarithmic in the number of changes.
Existing files are never rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import storage
from starmart.sinks import tables

_FAN_IN = 8


def get_active_parts(num_changes: int) -> list[int]:
    """Return the partitions that cover the first ``num_changes`` changes, newest first."""
    parts, span = [], 1
    while num_changes:
        while num_changes % (span * _FAN_IN) == 0:
            span *= _FAN_IN
        parts.append(num_changes)
        num_changes -= span
    return parts


class RunningTotals:
    """Running sums grouped by ``keys``, including null keys. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, name: str, keys: Sequence[str]) -> None:
        self.spark = spark
        self.name = name
        self.keys = list(keys)
        self._parts = f"{name}_parts"

    def last_change(self) -> str | None:
        """Return the ID of the latest change, or None if no change has been applied."""
        version = tables.get_view_version(self.spark, self.name)
        return (
            tables.get_view_label(self.spark, self.name, version) if version else None
        )

    def has_applied(self, change_id: str) -> bool:
        """Return whether an ``add`` with this change ID has completed."""
        return self._number_of(change_id) is not None

    def add(self, df: DataFrame, change_id: str) -> None:
        """Add all non-key columns of ``df`` to the totals. Idempotent per ``change_id``."""
        if self.has_applied(change_id):
            return
        last_version = tables.get_view_version(self.spark, self.name)
        last_id = self.last_change()
        if last_version and not storage.exists(self.spark, self._receipt(last_id)):
            storage.write_note(self.spark, self._receipt(last_id), str(last_version))

        version = last_version + 1
        active_parts = get_active_parts(last_version + 1)
        agg_exprs = [
            f"CAST(sum(`{name}`) AS {dtype}) AS `{name}`"
            for name, dtype in df.dtypes
            if name not in self.keys
        ] + ["min(first_change) AS first_change", "max(last_change) AS last_change"]
        part_df = df.withColumns(
            dict.fromkeys(["first_change", "last_change"], F.lit(version))
        )
        if to_compact := sorted(
            set(get_active_parts(last_version)) - set(active_parts)
        ):
            compacted_df = (
                self._read_parts(to_compact)
                .groupBy(*self.keys)
                .agg(*map(F.expr, agg_exprs))
            )
            part_df = part_df.unionByName(storage.checkpoint(compacted_df))
        tables.overwrite_partition(part_df, self._parts, "part", version)

        keys_sql = ", ".join(f"`{key}`" for key in self.keys)
        query = f"""
            SELECT {keys_sql}, {", ".join(agg_exprs)} FROM {self._parts}
            WHERE part IN ({", ".join(map(str, active_parts))}) GROUP BY {keys_sql}
        """
        tables.publish_view(
            self.spark, self.name, query, reads=self._parts, label=change_id
        )

    def unsummed(self) -> DataFrame:
        """Return the unaggregated rows, with ``is_new`` flagging the latest change's deltas."""
        last_version = tables.get_view_version(self.spark, self.name)
        is_new = (F.col("part") == last_version) & (
            F.col("first_change") == last_version
        )
        parts_df = self._read_parts(get_active_parts(last_version)).withColumn(
            "is_new", is_new
        )
        return parts_df.drop("part", "first_change", "last_change")

    def read_after(self, change_id: str) -> DataFrame:
        """Return all totals, with ``change_type`` 'kept' unless last modified by ``change_id``."""
        version = self._number_of(change_id)
        operation = F.when(F.col("first_change") == version, "inserted").otherwise(
            "updated"
        )
        change_type = F.when(F.col("last_change") == version, operation).otherwise(
            "kept"
        )
        totals_df = tables.read_table(self.spark, self.name).withColumn(
            "change_type", change_type
        )
        return totals_df.drop("first_change", "last_change")

    def _read_parts(self, parts: list[int]) -> DataFrame:
        return tables.read_table(self.spark, self._parts).filter(
            F.col("part").isin(parts)
        )

    def _number_of(self, change_id: str) -> int | None:
        """Look up a change's version from the view if it is the latest, else its marker file."""
        if change_id == self.last_change():
            return tables.get_view_version(self.spark, self.name)
        if storage.exists(self.spark, self._receipt(change_id)):
            return int(storage.read_text_file(self.spark, self._receipt(change_id)))
        return None

    def _receipt(self, change_id: str) -> str:
        table_dir = tables.get_table_location(self.spark, self.name)
        return f"{table_dir}/_applied/{quote(change_id, safe='')}.done"
