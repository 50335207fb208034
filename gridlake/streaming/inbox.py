"""Streaming file sources and utilities for replaying archived deliveries through them."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridlake import storage
from gridlake.session import scoped_settings
from gridlake.sources.archive import Archive, archive_schema
from gridlake.sources.feeds import Feed
from gridlake.sources.raw import list_date_partitions

# Parquet bytes per state partition: the minimum that justifies a core, and the target maximum.
MIN_PARTITION_BYTES = 2**20
MAX_PARTITION_BYTES = 2**26

# RocksDB keeps state on disk rather than on the heap. Changelog checkpointing stays disabled
# because a job that stops after each batch would replay the whole changelog on every restart.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def read_stream(
    spark: SparkSession, feed: Feed, folder: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a feed's Parquet files from a folder, applying the processed column names.

    `batch_bytes` limits the micro-batch size and defaults to `MAX_PARTITION_BYTES` per core.
    """
    batch_bytes = (
        batch_bytes or MAX_PARTITION_BYTES * spark.sparkContext.defaultParallelism
    )
    reader = spark.readStream.schema(archive_schema(feed)).option(
        "recursiveFileLookup", True
    )
    reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # By default a file source ignores files that are a week older than the newest it has seen.
    return feed.conform(reader.option("maxFileAge", "36500d").parquet(folder))


class Inbox:
    """A streaming source folder that receives a feed's archived deliveries one at a time."""

    def __init__(self, archive: Archive, feed: Feed) -> None:
        self.spark = archive.spark
        self.feed = feed
        self.folder = storage.create_scratch_folder(self.spark, "inbox")
        staging_path = (
            f"{storage.create_scratch_folder(self.spark, 'waiting')}/{feed.name}"
        )
        df = archive.rows(feed).withColumn("delivery", F.col("file_date"))
        df.write.parquet(staging_path, partitionBy="delivery")
        self.waiting = list_date_partitions(self.spark, staging_path)
        self.bytes = storage.size_in_bytes(self.spark, staging_path)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads from this inbox."""
        return read_stream(self.spark, self.feed, self.folder)

    def receive(self, file_date: date) -> None:
        """Move the staged delivery for `file_date` into the inbox, if there is one."""
        if file_date in self.waiting:
            storage.move(
                self.spark, self.waiting.pop(file_date), f"{self.folder}/{file_date}"
            )


def replay(
    writer: DataStreamWriter,
    inboxes: Sequence[Inbox],
    order: Sequence[date] | None = None,
) -> None:
    """Replay deliveries through a streaming query, in date order by default.

    The query stops after each delivery and resumes from its checkpoint for the next, like a
    scheduled job. The number of state partitions is fixed on the first run, so it is sized here
    for the total input.
    """
    spark = inboxes[0].spark
    total_bytes = sum(inbox.bytes for inbox in inboxes)
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_bytes / MIN_PARTITION_BYTES),
    )
    num_partitions = max(1, parallelism, math.ceil(total_bytes / MAX_PARTITION_BYTES))
    writer = writer.option(
        "checkpointLocation", storage.create_scratch_folder(spark, "checkpoint")
    )
    for file_date in order or sorted(
        {day for inbox in inboxes for day in inbox.waiting}
    ):
        for inbox in inboxes:
            inbox.receive(file_date)
        settings = {
            **STATE_SETTINGS,
            "spark.sql.shuffle.partitions": str(num_partitions),
        }
        with scoped_settings(spark, settings):
            query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
