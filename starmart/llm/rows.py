"""Row-wise streaming over Arrow batches, for formats with no columnar representation."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 256


def batched(items: Iterator, size: int) -> Iterator[list]:
    """Group ``items`` into lists of length ``size``; the last list may be shorter."""
    return iter(lambda: list(islice(items, size)), [])


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``transform`` to each partition, converting rows to Python in small batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row_batch in batched(transform(iter_rows(batches)), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(row_batch, arrow_schema)

    return df.mapInArrow(transform_partition, schema_ddl)
