"""Stream files from a directory and run a callback on each micro-batch."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starmart import schemas, storage
from starmart.sources.lines import TEXT_OPTIONS, with_source_metadata

# By default Spark ignores files a week older than the newest, but late files must be processed.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Watch:
    """Checkpoint and trigger settings for a streaming query.

    ``checkpoint`` is the shared checkpoint directory; restarting with the same one resumes the
    query. Without a trigger ``interval``, such as '1 minute', the query processes the available
    data and stops. ``files_per_batch`` limits the number of files in each micro-batch.
    """

    checkpoint: str
    interval: str | None = None
    files_per_batch: int | None = None

    def _reader(self, spark: SparkSession, path: str):
        storage.require_paths(spark, path)
        reader = spark.readStream.options(
            maxFileAge=_MAX_FILE_AGE, recursiveFileLookup="true"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader

    def rows(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Stream rows from the Parquet files arriving under ``path``."""
        return (
            self._reader(spark, path).schema(schemas.relax_schema(schema)).parquet(path)
        )

    def lines(self, spark: SparkSession, path: str) -> DataFrame:
        """Stream lines from the text files arriving under ``path``."""
        return with_source_metadata(
            self._reader(spark, path).options(**TEXT_OPTIONS).text(path)
        )

    def start(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch(batch, batch_name)`` for each micro-batch.

        After a restart, an unfinished batch is replayed under the same name, so ``process_batch``
        must be idempotent per batch name. Batch names are unique across queries.
        """

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            metadata = storage.read_text_file(
                batch.sparkSession, f"{self.checkpoint}/metadata"
            )
            process_batch(batch, f"{json.loads(metadata)['id']}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.option("checkpointLocation", self.checkpoint)
        return writer.foreachBatch(on_batch).trigger(**trigger).start()


def parse_batch_number(batch_name: str) -> int:
    """Return the 1-based batch number for a batch name."""
    return int(batch_name.rpartition("-")[2]) + 1
