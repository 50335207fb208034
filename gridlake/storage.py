"""Shared storage utilities that use Spark's Hadoop file systems and credentials."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Parquet codec for large datasets of numbers and short strings.
HIGH_COMPRESSION_CODEC = "zstd"

_SCRATCH_TABLES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_STEP_TABLES: ContextVar[list[DataFrame]] = ContextVar("step_tables")


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path so that the catalog and readers resolve it consistently."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Return the paths under a folder that match a glob pattern, each with its size in bytes."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, glob_path = _get_fs_and_path(spark, f"{escaped_folder}/{pattern}")
    return {
        status.getPath().toString(): status.getLen()
        for status in fs.globStatus(glob_path) or []
    }


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising `FileExistsError` if the target already exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent folders. Safe to call from multiple threads."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a hidden temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file written by `write_text`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridlake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> str:
    """Create a uniquely named folder that is deleted when the application exits.

    `parent` defaults to the shared checkpoint folder. Only the new folder is deleted on exit.
    """
    folder = f"{parent or get_checkpoint_folder(spark)}/gridlake-{label}-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def materialize(
    df: DataFrame, partition_by: str | None = None, codec: str | None = None
) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for choosing between broadcast and shuffle joins.
    """
    if partition_by:
        df = df.hint("rebalance", partition_by)
    folder = create_scratch_folder(df.sparkSession, "rows")
    try:
        df.write.parquet(
            folder, mode="append", partitionBy=partition_by, compression=codec
        )
    except Exception:
        _remove_scratch(df.sparkSession, folder)
        raise
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(folder)
    _SCRATCH_TABLES[materialized_df] = folder
    _STEP_TABLES.get([]).append(materialized_df)
    return materialized_df


def materialize_step(step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `step` and drop any intermediate tables it materialized."""
    intermediate_tables: list[DataFrame] = []
    token = _STEP_TABLES.set(intermediate_tables)
    try:
        try:
            df = step()
        finally:
            _STEP_TABLES.reset(token)
        return materialize(df)
    finally:
        drop_materialized(*intermediate_tables)


def drop_materialized(*tables: DataFrame) -> None:
    """Drop scratch tables returned by `materialize`. Other DataFrames are ignored."""
    for table in tables:
        if folder := _SCRATCH_TABLES.pop(table, None):
            _remove_scratch(table.sparkSession, folder)


@contextmanager
def staged(df: DataFrame, codec: str | None = None) -> Iterator[DataFrame]:
    """Materialize `df` and drop it on block exit, so long-running jobs do not leak files."""
    materialized_df = materialize(df, codec=codec)
    try:
        yield materialized_df
    finally:
        drop_materialized(materialized_df)


def _remove_scratch(spark: SparkSession, folder: str) -> None:
    """Delete a scratch folder created by `materialize` in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)
