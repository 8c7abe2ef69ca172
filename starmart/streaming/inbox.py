"""A landing directory that supports repeated deliveries with the same file name.

Spark's file source tracks files by path and skips paths it has already seen. Each incoming file is
therefore moved to a unique subdirectory of ``<raw>/claimed``, which the stream reads from.
"""

from __future__ import annotations

import logging
import threading
import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart import storage
from starmart.session import map_concurrently

log = logging.getLogger(__name__)

_POLL_SECONDS = 2


class Inbox:
    """The landing directory ``raw``. Files must be added atomically, e.g. by renaming."""

    def __init__(self, spark: SparkSession, raw: str) -> None:
        storage.require_paths(spark, raw)
        self.spark = spark
        self.raw = raw
        self.claimed = f"{raw}/claimed"
        self._claiming = f"{raw}/_claiming"
        storage.make_folder(spark, self.claimed)

    def claim(self) -> None:
        """Move each pending file to a unique directory, published only once it holds the file."""
        spark = self.spark

        def stage_file(path: str) -> None:
            file_name = path.rpartition("/")[2]
            storage.move(
                spark, path, f"{self._claiming}/{uuid.uuid4().hex}/{file_name}"
            )

        def publish_claim(claim_id: str) -> None:
            if storage.list_child_names(spark, f"{self._claiming}/{claim_id}"):
                storage.move(
                    spark, f"{self._claiming}/{claim_id}", f"{self.claimed}/{claim_id}"
                )

        map_concurrently(
            spark,
            stage_file,
            storage.list_visible_files(spark, self.raw, passing_over="claimed"),
        )
        map_concurrently(
            spark, publish_claim, storage.list_child_names(spark, self._claiming)
        )

    def require_intact(self) -> None:
        """Raise ``FileNotFoundError`` if a claim directory exists but its file is missing."""
        for claim_id in storage.list_child_names(self.spark, self.claimed):
            if not storage.list_child_names(self.spark, f"{self.claimed}/{claim_id}"):
                raise FileNotFoundError(
                    f"The file in {self.claimed}/{claim_id} is gone but was never loaded: "
                    "deliver it again and take that folder away"
                )

    def keep_claiming(self, query: StreamingQuery) -> None:
        """Claim new files in a background thread while ``query`` is active."""

        def poll() -> None:
            while query.isActive:
                try:
                    self.claim()
                except (OSError, Py4JJavaError):
                    log.exception(
                        "Could not claim the files in %s; trying again", self.raw
                    )
                time.sleep(_POLL_SECONDS)

        threading.Thread(target=poll, name=f"claim {self.raw}", daemon=True).start()
