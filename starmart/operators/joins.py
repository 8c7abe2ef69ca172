"""Join utilities for handling skewed keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.sketches import approx_frequent_items
from starmart.session import get_shuffle_partitions
from starmart.storage import checkpoint_with_metric

BROADCAST_BYTES = 32 * 1024 * 1024
MIN_HOT_ROWS = 1_000
MIN_HOT_FRACTION = 0.001
# Salt buckets are this many times smaller than a partition, since several may hash to the same one.
_SALT_FACTOR = 8

# Maps each hot key to its number of salt buckets.
HotKeys = Mapping[object, int]


def _checkpoint_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    string_bytes = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = reduce(add, string_bytes, F.lit(16 * len(df.columns)).cast("bigint"))
    checkpointed_df, size_bytes = checkpoint_with_metric(df, F.sum(row_bytes))
    return checkpointed_df, size_bytes or 0


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Checkpoint a flat-schema ``df`` and add a broadcast hint if it fits in ``max_bytes``."""
    checkpointed_df, size_bytes = _checkpoint_with_size(df)
    return F.broadcast(checkpointed_df) if size_bytes <= max_bytes else checkpointed_df


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, max_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Filter ``df`` to a superset of the rows that match ``keys_df`` under null-safe equality.

    This avoids shuffling a large table when merging a small change set into it. If the key hashes
    are too large to broadcast, ``df`` is returned unfiltered.
    """
    key_hash = F.xxhash64(
        *(F.col(key).cast(df.schema[key].dataType) for key in keys_df.columns)
    )
    hashes_df, size_bytes = _checkpoint_with_size(
        keys_df.select(key_hash.alias("_wanted"))
    )
    if size_bytes > max_bytes:
        return df
    return df.join(F.broadcast(hashes_df), key_hash == F.col("_wanted"), "semi")


def find_hot_keys(key: str, *dfs: DataFrame) -> list[HotKeys]:
    """For each DataFrame, find the keys with more rows than an average shuffle partition.

    A single query reads only the key columns into fixed-size sketches, and each DataFrame has at
    most a few thousand hot keys. The estimates affect only partitioning, never the join result.
    """
    num_partitions = get_shuffle_partitions(dfs[0].sparkSession)
    min_fraction = max(1 / num_partitions, MIN_HOT_FRACTION)
    tagged_dfs = (
        df.select(F.lit(side).alias("side"), key) for side, df in enumerate(dfs)
    )
    frequent_keys = approx_frequent_items(
        reduce(DataFrame.union, tagged_dfs),
        key,
        min_fraction,
        min_fraction / 4,
        per="side",
    )
    hot_keys = [{} for _ in dfs]
    for side, value, count, total in frequent_keys.collect():
        if count >= MIN_HOT_ROWS:
            hot_keys[side][value] = math.ceil(
                _SALT_FACTOR * num_partitions * count / total
            )
    return hot_keys


def _salt_bucket_count(key: str, hot_keys: HotKeys) -> Column:
    if not hot_keys:
        return F.lit(1)
    bucket_counts = F.map_from_arrays(
        F.lit(list(hot_keys)), F.lit(list(hot_keys.values()))
    )
    return F.when(F.col(key).isin(list(hot_keys)), bucket_counts[F.col(key)]).otherwise(
        1
    )


def _add_salt(
    df: DataFrame, key: str, split_keys: HotKeys, replicated_keys: HotKeys
) -> DataFrame:
    """Assign one salt to each row of ``split_keys``; copy rows of ``replicated_keys`` to all salts.

    The salt is derived from the row's position in its sorted partition. This spreads duplicate rows
    across buckets and, unlike a random salt, is deterministic across task retries.
    """
    salt = F.col("_salt")
    if split_keys:
        df = df.sortWithinPartitions(F.xxhash64(*df.columns), *df.columns)
    return (
        df.withColumn("_salt", F.xxhash64(F.monotonically_increasing_id()))
        .withColumn("_salt", F.pmod(salt, _salt_bucket_count(key, split_keys)))
        .withColumn(
            "_salt",
            F.explode(
                F.sequence(salt, salt + _salt_bucket_count(key, replicated_keys) - 1)
            ),
        )
        .repartition(get_shuffle_partitions(df.sparkSession), key, "_salt")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys | None = None,
    how: str = "inner",
) -> DataFrame:
    """Compute ``left.join(right, key, how)``, salting hot keys to spread them across tasks.

    Each hot key is split on the more skewed side, and matching rows on the other side are replicated
    to every salt bucket. Falls back to a plain join when there are no hot keys.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"Cannot salt a {how} join")
    right_hot_keys = right_hot_keys if right_hot_keys and how == "inner" else {}
    if not left_hot_keys and not right_hot_keys:
        return left.join(right, key, how)
    left_split_keys = {
        value: n
        for value, n in left_hot_keys.items()
        if n >= right_hot_keys.get(value, 0)
    }
    right_split_keys = {
        value: n for value, n in right_hot_keys.items() if value not in left_split_keys
    }
    return (
        _add_salt(left, key, left_split_keys, right_split_keys)
        .join(
            _add_salt(right, key, right_split_keys, left_split_keys),
            [key, "_salt"],
            how,
        )
        .drop("_salt")
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
