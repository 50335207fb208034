"""The archive: the full delivery history, stored as one Parquet table per feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.operators.snapshots import Dimension, SnapshotHistory
from gridlake.operators.summaries import union_all, union_labelled
from gridlake.session import limit_task_sizes
from gridlake.sources.feeds import DIMENSION_KEYS, DIMENSIONS, FEEDS, Feed
from gridlake.sources.raw import RawZone
from gridlake.storage import HIGH_COMPRESSION_CODEC, exists, materialize

UPLOADS_SCHEMA = (
    "fileId BIGINT, feed STRING, file_name STRING, body STRING, file_date DATE"
)


def archive_schema(feed: Feed) -> str:
    """Return a feed's archive schema: its source fields plus the delivery date."""
    return f"{feed.schema}, file_date DATE"


class Archive:
    """A directory with `<feed>.parquet` for each feed, and uploads in `landing_files.parquet`.

    Within a delivery, rows with the same dimension ID, result ID, qualifying ID or lap key are
    exact duplicates. This is not guaranteed for pit stops.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = limit_task_sizes(spark)
        self.folder = str(folder).rstrip("/")
        self._rows: dict[Feed, DataFrame] = {}
        self._dates: dict[Feed, list[date]] = {}
        self._row_counts: dict[Feed, int] = {}

    def rows(self, feed: Feed) -> DataFrame:
        """Read all deliveries of a feed, with the source field names."""
        if feed not in self._rows:
            reader = self.spark.read.schema(archive_schema(feed))
            self._rows[feed] = reader.parquet(f"{self.folder}/{feed.name}.parquet")
        return self._rows[feed]

    def history(self, feed: Feed) -> DataFrame:
        """Read all deliveries of a feed, with the processed column names."""
        return feed.conform(self.rows(feed))

    def uploads(self) -> DataFrame:
        """Read the unparsed uploaded files, one row per file."""
        reader = self.spark.read.schema(UPLOADS_SCHEMA)
        return reader.parquet(f"{self.folder}/landing_files.parquet")

    def race_clubs(self) -> DataFrame | None:
        """Read the `race_id` to `club_id` lookup table, or return None if it does not exist."""
        path = f"{self.folder}/race_clubs.parquet"
        if not exists(self.spark, path):
            return None
        return self.spark.read.parquet(path).selectExpr(
            "raceId AS race_id", "clubId AS club_id"
        )

    def dates(self, *feeds: Feed) -> list[date]:
        """Return the sorted dates on which any of the feeds was delivered.

        A single job scans only the date column of uncached feeds and also counts their rows. The
        collected result scales with the number of dates, not with the data volume.
        """
        uncached_feeds = [feed for feed in feeds if feed not in self._dates]
        if uncached_feeds:
            date_dfs = {
                feed.name: self.rows(feed).selectExpr("file_date")
                for feed in uncached_feeds
            }
            counts = (
                union_labelled(date_dfs, "feed")
                .groupBy("feed", "file_date")
                .count()
                .collect()
            )
            for feed in uncached_feeds:
                counts_by_date = {
                    day: count for name, day, count in counts if name == feed.name
                }
                self._dates[feed], self._row_counts[feed] = list(counts_by_date), sum(
                    counts_by_date.values()
                )
        return sorted({day for feed in feeds for day in self._dates[feed]})

    def snapshots(self, feed: Feed) -> SnapshotHistory:
        """Return every snapshot of a dimension."""
        dates = tuple(self.dates(feed))
        row_count = self._row_counts.get(feed)
        return SnapshotHistory(
            self.history(feed), DIMENSION_KEYS[feed], dates, row_count
        )

    def latest(self, feed: Feed) -> Dimension:
        """Return the latest snapshot of a dimension."""
        return self.snapshots(feed).latest()

    def dimensions(
        self, feeds: Sequence[Feed] = DIMENSIONS
    ) -> dict[Feed, SnapshotHistory]:
        """Return each dimension's snapshot history, loading all delivery dates in one job."""
        self.dates(*feeds)
        return {feed: self.snapshots(feed) for feed in feeds}

    def latest_dimensions(
        self, feeds: Sequence[Feed] = DIMENSIONS
    ) -> dict[Feed, Dimension]:
        """Return the latest snapshot of each dimension."""
        return {
            feed: history.latest() for feed, history in self.dimensions(feeds).items()
        }

    def delivered(self, file_date: date, feeds: Sequence[Feed] = FEEDS) -> list[Feed]:
        """Return the feeds delivered on `file_date`."""
        self.dates(*feeds)
        return [feed for feed in feeds if file_date in self._dates[feed]]

    def read(self, feed: Feed, file_date: date) -> DataFrame:
        """Read one delivery of a feed, matching the result of reading its raw files."""
        df = self.rows(feed).filter(F.col("file_date") == file_date)
        return feed.as_delivered(df.drop("file_date"))


class RawArchive(Archive):
    """An archive backed by a raw zone's deliveries. Each feed is parsed once, on first use."""

    def __init__(self, raw: RawZone) -> None:
        super().__init__(raw.spark, raw.root)
        self.raw = raw
        feeds_by_date = {
            file_date: raw.delivered(file_date) for file_date in raw.dates()
        }
        self._dates = {
            feed: [day for day in feeds_by_date if feed in feeds_by_date[day]]
            for feed in FEEDS
        }

    def rows(self, feed: Feed) -> DataFrame:
        """Read all deliveries of a feed, with the source field names."""
        if feed not in self._rows:
            empty_df = self.spark.createDataFrame([], archive_schema(feed)).limit(0)
            delivery_dfs = [
                self.raw.read(feed, day).withColumn("file_date", F.lit(day))
                for day in self._dates[feed]
            ]
            self._rows[feed] = materialize(
                union_all([empty_df, *delivery_dfs]), codec=HIGH_COMPRESSION_CODEC
            )
        return self._rows[feed]
