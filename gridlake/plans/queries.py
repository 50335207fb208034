"""End-to-end load jobs that run against an archive.

Each function takes a session and an archive directory, runs its job in a new scratch lakehouse, and
returns what was stored. The scratch tables persist until the application exits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.times import (
    WINDOW_ANCHOR,
    WINDOW_LENGTH,
    as_utc,
    due_time,
    window_ends,
)
from gridlake.operators.summaries import checksum, count_row_occurrences, union_labelled
from gridlake.plans import club_uploads, history, ingest, marts, weekends
from gridlake.plans.restore import backfill, land_archive
from gridlake.session import run_concurrently
from gridlake.sources import feeds
from gridlake.sources.archive import Archive
from gridlake.sources.feeds import Feed
from gridlake.storage import HIGH_COMPRESSION_CODEC, materialize
from gridlake.tables import schemas
from gridlake.tables.database import Database
from gridlake.tables.lakehouse import Lakehouse
from gridlake.tables.merged import TARGET_FILE_BYTES, MergedTable
from gridlake.tables.run_log import SUCCESS
from gridlake.tables.table import Table, TableSpec

# Default parameters. The first delivery is the full historical load.
HISTORY_WINDOW_END = due_time(date(2021, 3, 21))
WEEKLY_DELIVERY = date(2021, 4, 18)
REPLAY_END = due_time(date(2021, 4, 25))
LATE_DELIVERY = date(2021, 3, 28)
RETRACTED_DELIVERY = date(2021, 4, 11)

_MART_FEEDS = (*feeds.DIMENSIONS, feeds.RESULTS)

_RELOADED_LAPS = TableSpec(
    "reloaded_lap_times",
    {**schemas.stored_fields(feeds.LAP_TIMES), "file_date": "STRING"},
    **schemas.RACE_BLOCK_PARTITIONING,
)
_RELOADED_RESULTS = TableSpec(
    "reloaded_results",
    {
        **dict.fromkeys(
            ("result_id", "race_id", "driver_id", "constructor_id"), "BIGINT"
        ),
        "position": "INT",
        "points": "FLOAT",
        "file_date": "STRING",
    },
    **schemas.RACE_BLOCK_PARTITIONING,
)


def ingest_circuits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the circuit snapshots from CSV; each overwrites the previous one."""
    return _ingest_all_deliveries(Archive(spark, sf_dir), feeds.CIRCUITS)


def ingest_races(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the race snapshots from CSV, adding start timestamps and partitioning by season."""
    return _ingest_all_deliveries(Archive(spark, sf_dir), feeds.RACES)


def ingest_constructors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the constructor snapshots from JSON Lines; each overwrites the previous one."""
    return _ingest_all_deliveries(Archive(spark, sf_dir), feeds.CONSTRUCTORS)


def ingest_drivers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the driver snapshots from JSON Lines, flattening the nested name."""
    return _ingest_all_deliveries(Archive(spark, sf_dir), feeds.DRIVERS)


def ingest_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert results from JSON Lines, deduplicating each delivery by race and driver."""
    return _ingest_all_deliveries(Archive(spark, sf_dir), feeds.RESULTS)


def ingest_pit_stops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert pit stops from JSON documents, quarantining rows with conflicting keys."""
    return _ingest_all_deliveries(Archive(spark, sf_dir), feeds.PIT_STOPS)


def ingest_lap_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert laps from directories of headerless CSV files."""
    return _ingest_all_deliveries(Archive(spark, sf_dir), feeds.LAP_TIMES)


def ingest_qualifying(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert qualifying rows from directories of JSON documents."""
    return _ingest_all_deliveries(Archive(spark, sf_dir), feeds.QUALIFYING)


def ingest_all_feeds(
    spark: SparkSession,
    sf_dir: str,
    data_source: str = ingest.DEFAULT_DATA_SOURCE,
    file_date: date = WEEKLY_DELIVERY,
) -> DataFrame:
    """Load one delivery of all eight feeds, and report read and stored row counts per feed."""
    lake = Lakehouse.scratch(spark)
    land_archive(Archive(spark, sf_dir), lake.raw, file_dates=[file_date])
    delivered_feeds = ingest.ingest_delivery(lake, file_date, data_source)

    def count_rows(feed: Feed) -> DataFrame:
        df = lake.table(feed).read().selectExpr("true AS stored")
        if feed in delivered_feeds:
            df = df.union(lake.raw.read(feed, file_date).selectExpr("false AS stored"))
        return df.selectExpr(
            f"'{SUCCESS}' AS status",
            "count_if(NOT stored) AS rows_read",
            "count_if(stored) AS rows_stored",
        )

    return union_labelled({feed.name: count_rows(feed) for feed in feeds.FEEDS}, "feed")


def race_weekend_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain one row per car and race with its result, qualifying, laps and pit stops."""
    archive = Archive(spark, sf_dir)
    lake = Lakehouse.scratch(spark)
    for file_date in archive.dates(*feeds.FACTS):
        ingest.ingest_delivery(lake, file_date, source=archive, feeds=feeds.FACTS)
        weekends.refresh_race_weekends(lake, file_date)
    return lake.mart(schemas.RACE_WEEKENDS).read()


def compact_fact_tables(
    spark: SparkSession, sf_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Load each fact table, compact before and after its last delivery, and count rows and files."""
    archive = Archive(spark, sf_dir)
    lake = Lakehouse.scratch(spark)

    def load_and_compact(feed: Feed) -> tuple[str, DataFrame]:
        table = lake.table(feed)
        dates = archive.dates(feed)
        for file_dates in (dates[:-1], dates[-1:]):
            for file_date in file_dates:
                ingest.ingest_feed(lake, feed, file_date, source=archive)
            files_before = _list_data_files(table)
            checksum_before = checksum(table.read())
            if (
                table.compact(target_bytes)
                and checksum(table.read()) != checksum_before
            ):
                raise RuntimeError(f"compaction changed the rows of {table.name}")
        files_after = _list_data_files(table)
        value_column = "position" if feed is feeds.QUALIFYING else "milliseconds"
        return feed.name, table.read().selectExpr(
            "count(*) AS row_count",
            "count(DISTINCT race_id) AS races",
            f"{spark.read.parquet(*files_after).count() if files_after else 0}L AS rows_in_files",
            f"sum({value_column}) AS value_sum",
            f"{len(files_before)}L AS files_before",
            f"{len(files_after)}L AS files_after",
        )

    archive.dates(*feeds.FACTS)
    lake.processed.create()
    return union_labelled(
        dict(run_concurrently(spark, load_and_compact, feeds.FACTS)), "table_name"
    )


def load_uploaded_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load club uploads for all eight feeds, and return a per-file load report."""
    uploads = Archive(spark, sf_dir).uploads()
    return club_uploads.load_uploads(uploads, Database.scratch(spark, "uploads"))


def backfill_from_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill all twelve tables in one pass instead of per delivery, and return their totals."""
    lake = Lakehouse.scratch(spark)
    backfill(Archive(spark, sf_dir), lake)
    return lake.totals().drop("seasons")


def overwrite_race_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reload laps without merging: each delivery overwrites all rows of the races it contains."""
    table = Table(Database.scratch(spark, "reload"), _RELOADED_LAPS)
    for delivery_df in _iter_deliveries(Archive(spark, sf_dir), feeds.LAP_TIMES):
        table.replace_groups(delivery_df, by="race_id")
    return table.read().selectExpr("* EXCEPT (race_id)", "race_id")


def drop_partitions_then_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reload results in two steps: delete the races in each delivery, then append its rows."""
    table = Table(Database.scratch(spark, "reload"), _RELOADED_RESULTS)
    for delivery_df in _iter_deliveries(Archive(spark, sf_dir), feeds.RESULTS):
        table.delete_groups(delivery_df, by="race_id")
        table.append(delivery_df)
    return table.read()


def rebuild_scored_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fully refresh the scored results from the latest data, discarding stale rows and names."""
    archive = Archive(spark, sf_dir)
    latest_dimensions = archive.latest_dimensions(marts.SCORED_DIMENSIONS)
    scored_df = marts.score_results(history.stored_results(archive), latest_dimensions)
    database = Database.scratch(spark, "rebuild")
    return database.save_managed(
        "scored_results", scored_df.drop(*feeds.CAR_KEY, "file_date")
    )


def out_of_order_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reload the earliest results delivery after all later ones, and flag the rolled-back rows."""
    archive = Archive(spark, sf_dir)
    lake = Lakehouse.scratch(spark)
    table = lake.table(feeds.RESULTS)
    dates = archive.dates(feeds.RESULTS)
    for file_date in dates:
        ingest.ingest_feed(lake, feeds.RESULTS, file_date, source=archive)
    later_df = table.read().filter(
        F.col("file_date").isin([str(day) for day in dates[1:]])
    )
    before_df = materialize(
        later_df.selectExpr(*feeds.RESULT_KEY, "file_date AS date_before")
    )
    for file_date in dates[:1]:
        ingest.ingest_feed(lake, feeds.RESULTS, file_date, source=archive)
    joined_df = table.read().join(before_df, list(feeds.RESULT_KEY), "left")
    return joined_df.selectExpr(
        *_RELOADED_RESULTS.columns,
        "coalesce(file_date < date_before, false) AS rolled_back",
    )


def _ingest_all_deliveries(archive: Archive, feed: Feed) -> DataFrame:
    lake = Lakehouse.scratch(archive.spark)
    for file_date in land_archive(archive, lake.raw, [feed]):
        ingest.ingest_feed(lake, feed, file_date)
    return lake.table(feed).read()


def _ingest_in_order(
    archive: Archive, lake: Lakehouse, required_feeds: Sequence[Feed]
) -> Iterator[date]:
    """Ingest directly from the archive, yielding the date after each delivery that has results."""
    for file_date in archive.dates(*required_feeds):
        if feeds.RESULTS in ingest.ingest_delivery(
            lake, file_date, source=archive, feeds=required_feeds
        ):
            yield file_date


def _iter_deliveries(archive: Archive, feed: Feed) -> Iterator[DataFrame]:
    for file_date in archive.dates(feed):
        yield archive.history(feed).filter(F.col("file_date") == file_date)


def _read_without_load_timestamps(table: Table | MergedTable) -> DataFrame:
    """Read a table without its load timestamp column."""
    timestamp_column = (
        "created_date" if table.spec is schemas.RACE_RESULTS else "ingestion_date"
    )
    return table.read().drop(timestamp_column)


def _list_data_files(table: MergedTable) -> list[str]:
    subtables = (table.base, table.changes)
    return [
        path
        for subtable in subtables
        for files in subtable.files().values()
        for path in files
    ]
