"""Data quality queries on an archive. Each takes a Spark session and an archive directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.times import window_columns
from gridlake.operators.keys import duplicate_keys
from gridlake.operators.summaries import find_hot_keys, profile_columns, union_labelled
from gridlake.plans import history, marts
from gridlake.quality import deliveries, reconcile
from gridlake.sources import feeds
from gridlake.sources.archive import Archive

PROFILED_FIELDS = {
    feeds.CIRCUITS: ("lat", "lng", "alt"),
    feeds.RACES: ("year", "round"),
    feeds.RESULTS: ("grid", "position", "points", "laps", "milliseconds"),
    feeds.LAP_TIMES: ("lap", "position", "milliseconds"),
}
SKEW_PRONE_FIELDS = {
    feeds.LAP_TIMES: "raceId",
    feeds.PIT_STOPS: "raceId",
    feeds.RESULTS: "constructorId",
    feeds.RACES: "circuitId",
}


def preview_races(spark: SparkSession, sf_dir: str, count: int = 5) -> DataFrame:
    """Return the first `count` races of each delivered calendar for manual inspection."""
    return deliveries.get_first_rows_per_delivery(
        Archive(spark, sf_dir).rows(feeds.RACES), "raceId", count
    )


def profile_feed_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the main numeric fields across all deliveries."""
    archive = Archive(spark, sf_dir)
    profiles = {
        feed.name: profile_columns(archive.rows(feed), fields)
        for feed, fields in PROFILED_FIELDS.items()
    }
    return union_labelled(profiles, "table_name")


def approx_heavy_keys(
    spark: SparkSession, sf_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find hot keys: races, teams and circuits that account for a large share of a feed's rows."""
    archive = Archive(spark, sf_dir)
    hot_keys = {
        f"{feed.name}.{field}": find_hot_keys(archive.rows(feed), field, min_share)
        for feed, field in SKEW_PRONE_FIELDS.items()
    }
    return union_labelled(hot_keys, "key_name").withColumnRenamed(
        "key_rows", "estimated_rows"
    )


def assign_batch_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each race of the latest calendar with the weekly window in which it starts."""
    races = Archive(spark, sf_dir).latest(feeds.RACES).rows
    return races.select("race_id", "race_timestamp").withColumns(
        window_columns("race_timestamp")
    )


def delivery_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report weekly arrivals and row count changes per feed to catch missing or truncated files."""
    archive = Archive(spark, sf_dir)
    feed_dfs = {feed.name: archive.rows(feed) for feed in feeds.FEEDS}
    return deliveries.get_arrival_status(feed_dfs, archive.dates(*feeds.FEEDS))


def touched_seasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the seasons affected by each delivery, to estimate the recomputation it triggers."""
    archive = Archive(spark, sf_dir)
    races = archive.snapshots(feeds.RACES)
    return deliveries.count_races_by_season(archive.history(feeds.RESULTS), races)


def merge_key_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find null, conflicting and duplicate merge keys in each pit stop delivery."""
    stops = Archive(spark, sf_dir).history(feeds.PIT_STOPS)
    return deliveries.find_key_violations(stops, feeds.PIT_STOP_KEY)


def merge_change_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the inserted, updated, unchanged and duplicate laps in each delivery."""
    return deliveries.count_merge_changes(
        Archive(spark, sf_dir).history(feeds.LAP_TIMES), feeds.LAP_KEY
    )


def result_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List penalties, disqualifications and team corrections with their old and new values."""
    return deliveries.get_result_changes(
        history.delivered_results(Archive(spark, sf_dir))
    )


def driver_snapshot_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List driver inserts, deletes and updates by date. Overwriting the table loses this history."""
    drivers = Archive(spark, sf_dir).snapshots(feeds.DRIVERS)
    return drivers.changes(["name", "number", "nationality"])


def race_snapshot_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List added, cancelled, postponed or relocated races. Merged marts miss these changes."""
    races = Archive(spark, sf_dir).snapshots(feeds.RACES)
    return races.changes(["race_year", "circuit_id", "date"])


def constructor_name_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each team's names and their validity periods, to link standings split by a rename."""
    return Archive(spark, sf_dir).snapshots(feeds.CONSTRUCTORS).spells(["name"])


def partition_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the stored rows per race in the four fact tables, newest race first."""
    archive = Archive(spark, sf_dir)
    row_count = F.expr("count(*) AS row_count")
    counts = {
        feed.name: history.stored(archive, feed).groupBy("race_id").agg(row_count)
        for feed in feeds.FACTS
    }
    return union_labelled(counts, "table_name").orderBy("table_name", F.desc("race_id"))


def duplicate_result_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate car keys caused by a result being redelivered with a new ID."""
    stored_df = history.stored_results(Archive(spark, sf_dir))
    return duplicate_keys(stored_df, feeds.CAR_KEY).orderBy(
        "race_id", F.desc("driver_id")
    )


def orphan_fact_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List results dropped by the mart's joins, and whether they match the latest dimensions."""
    archive = Archive(spark, sf_dir)
    return reconcile.find_orphan_results(
        history.delivered_results(archive), archive.dimensions()
    )


def scored_mart_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stale and missing rows in the merged scored mart."""
    archive = Archive(spark, sf_dir)
    latest_dimensions = archive.latest_dimensions(marts.SCORED_DIMENSIONS)
    expected_df = marts.score_results(
        history.current_results(archive), latest_dimensions
    )
    return reconcile.find_scored_drift(history.scored_results(archive), expected_df)


def namesake_drivers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate driver names, which collide in marts that merge or group by name."""
    archive = Archive(spark, sf_dir)
    return reconcile.find_duplicate_driver_names(
        archive.latest(feeds.DRIVERS).rows, archive.history(feeds.RESULTS)
    )


def lap_result_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check every car's stored laps against its official lap count and finishing time."""
    archive = Archive(spark, sf_dir)
    laps = history.stored_laps(archive)
    results = history.current_results(archive)
    return reconcile.reconcile_laps_with_results(laps, results)


def classification_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find races where corrections left duplicate positions, gaps or no unique winner."""
    return reconcile.find_invalid_classifications(
        history.current_results(Archive(spark, sf_dir))
    )
