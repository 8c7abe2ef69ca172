"""DataFrame helpers shared by the corpus operators: row keys and a skew-resistant lookup join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from starmart.session import get_shuffle_partitions
from starmart.storage import checkpoint_with_metric

# Rank assigned to rows with a null id, so that they sort last.
MAX_RANK = 2**63 - 1
# Composite key that identifies a row. Only duplicates share both rank and digest.
ROW_KEY = ["rank", "digest"]
BROADCAST_BYTES = 8 * 1024 * 1024
_SPLITS_PER_TASK = 4
_MIN_SPLIT_ROWS = 64


def rank_of(row_id: Column) -> Column:
    """Return a row's sort rank: its id, or ``MAX_RANK`` if the id is null."""
    return F.coalesce(row_id.cast("bigint"), F.lit(MAX_RANK))


def content_digest(value: Column) -> Column:
    """Return a 128-bit hash of a text or an array."""
    return F.array(F.xxhash64(F.lit(1), value), F.xxhash64(F.lit(2), value))


def with_row_key(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return ``doc_id``, ``text``, the ``ROW_KEY`` columns and the input row as the struct ``row``.

    Nesting the input prevents name collisions between the caller's columns and an operator's.
    Invalid UTF-8 bytes in the text are replaced with U+FFFD.
    """
    doc_id = F.col(id_column)
    text = F.col(text_column).cast("string")
    return docs.select(
        doc_id.cast("bigint").alias("doc_id"),
        F.make_valid_utf8(text).alias("text"),
        rank_of(doc_id).alias("rank"),
        content_digest(text).alias("digest"),
        F.struct("*").alias("row"),
    )


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate a value's in-memory size in bytes."""
    overhead = F.lit(16).cast("bigint")
    if isinstance(dtype, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in dtype),
            overhead,
        )
    if isinstance(dtype, ArrayType):
        total = F.aggregate(
            value, overhead, lambda acc, x: acc + _estimate_bytes(x, dtype.elementType)
        )
        return F.coalesce(total, overhead)
    if isinstance(dtype, StringType | BinaryType):
        return overhead + F.zeroifnull(F.octet_length(value))
    return overhead


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    may_broadcast: bool = True,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one row per join key, handling skewed keys.

    The lookup's ``n_rows`` column holds each key's row count in ``df``. The lookup is checkpointed
    and its size estimated, then broadcast if it is small and ``may_broadcast`` is set. Otherwise,
    hot keys with more than a quarter of an average task's rows are salted by the ``spread_by``
    column of ``df``. There are at most four hot keys per task, which bounds the size of the
    broadcast hot-key list.
    """
    keys = list(keys)
    row_bytes = _estimate_bytes(F.struct("*"), lookup.schema)
    totals = F.array(F.zeroifnull(F.sum(row_bytes)), F.zeroifnull(F.sum("n_rows")))
    lookup, (lookup_bytes, total_rows) = checkpoint_with_metric(lookup, totals)
    if may_broadcast and lookup_bytes <= BROADCAST_BYTES:
        return df.join(F.broadcast(lookup.drop("n_rows")), keys, how)

    n_partitions = get_shuffle_partitions(df.sparkSession)
    rows_per_salt = max(total_rows / (_SPLITS_PER_TASK * n_partitions), _MIN_SPLIT_ROWS)
    lookup = lookup.withColumn("shares", F.ceil(F.col("n_rows") / rows_per_salt)).drop(
        "n_rows"
    )
    hot_keys = lookup.filter(F.col("shares") > 1).select(*keys, "shares")
    n_salts = F.greatest("shares", F.lit(1))
    salted = df.join(F.broadcast(hot_keys), keys, "left").withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), n_salts)
    )
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("shares")
        .join(
            replicated_lookup.drop("shares").hint("shuffle_hash"), [*keys, "salt"], how
        )
        .drop("salt")
    )
