"""Utilities for Hadoop file systems, checkpointing and cluster-wide scratch space."""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

_FIRST_LINE_BYTES = 1 << 16


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileNotFoundError`` listing any of ``paths`` that do not exist."""
    missing = [path for path in paths if not exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"Input does not exist: {', '.join(missing)}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_outside(spark: SparkSession, path: str, folder: str) -> None:
    """Raise ``ValueError`` if ``path`` equals ``folder`` or is nested under it."""
    if f"{qualify_path(spark, path)}/".startswith(f"{qualify_path(spark, folder)}/"):
        raise ValueError(
            f"{path} must lie outside {folder}, or its files would be read as input"
        )


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def isolate_aborted_writes(spark: SparkSession) -> None:
    """Prevent this session's appends from committing task files left by an aborted run.

    Hadoop's output committer commits whatever is in its application attempt directory, and the
    attempt ID defaults to 0 for every Spark application.
    """
    attempt_id = spark.sparkContext.startTime % (2**31 - 1) + 1
    spark.conf.set("mapreduce.job.application.attempt.id", str(attempt_id))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory, in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of direct children of ``folder``, or [] if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_last_sequence_number(spark: SparkSession, prefix: str) -> int:
    """Count the paths ``prefix`` + 1, 2, 3, ... by exponential search, without listing them."""
    last_number, step = 0, 1
    while exists(spark, f"{prefix}{last_number + step}"):
        last_number, step = last_number + step, 2 * step
    while step := step // 2:
        if exists(spark, f"{prefix}{last_number + step}"):
            last_number += step
    return last_number


def list_visible_files(
    spark: SparkSession, folder: str, passing_over: str = ""
) -> list[str]:
    """Recursively list the files Spark would read, excluding the direct child ``passing_over``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    files = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if not (
            name == passing_over
            or name.startswith(("_", "."))
            or name.endswith("._COPYING_")
        ):
            path = f"{folder}/{name}"
            files += list_visible_files(spark, path) if status.isDirectory() else [path]
    return files


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they are missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within one file system, failing if ``target`` exists."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"Cannot move {source}: {target} exists")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file atomically."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_line(spark: SparkSession, path: str) -> bytes:
    """Read the first non-empty line from the start of a plain or compressed file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(fs.getConf()).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        head = (codec.createInputStream(stream) if codec else stream).readNBytes(
            _FIRST_LINE_BYTES
        )
    finally:
        stream.close()
    return next(filter(None, bytes(head).splitlines()), b"")


@contextmanager
def replacement(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that replaces ``folder`` if the block succeeds.

    The previous contents are backed up in a sibling ``_replaced`` directory and never deleted.
    """
    parent, _, name = folder.rpartition("/")
    version = (
        f"{name}/{time.strftime('%Y%m%d-%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    )
    staging_dir = f"{parent}/_incoming/{version}"
    backup_dir = f"{parent}/_replaced/{version}"
    yield staging_dir
    if not exists(spark, folder):
        make_folder(spark, folder)
    move(spark, folder, backup_dir)
    try:
        move(spark, staging_dir, folder)
    except BaseException:
        move(spark, backup_dir, folder)
        raise


@contextmanager
def working_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new working directory under ``parent`` and delete it if the block succeeds.

    The directory is kept on failure so that a later run can resume from it.
    """
    folder = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    yield folder
    fs.delete(hadoop_path, True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if shared_dir is None and not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="starmart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, for output that has no home of its own."""
    return f"{_get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in shared storage so that it survives executor loss."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint ``df`` and compute the aggregate ``metric`` in the same pass, returning both."""
    observation = Observation()
    checkpointed_df = checkpoint(df.observe(observation, metric.alias("measure")))
    return checkpointed_df, observation.get["measure"]
