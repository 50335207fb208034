"""Final table state after all deliveries, computed from the archive in a single pass.

Replaying deliveries rewrites each table once per week of history. These functions produce the same
rows with a fixed number of shuffles and no writes, which suits rebuilds, audits and analysis.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.times import due_timestamp
from gridlake.operators.keys import last_by_key
from gridlake.operators.layout import BUCKET_COLUMN, bundled
from gridlake.operators.merge import merge_all
from gridlake.operators.summaries import union_all
from gridlake.plans import marts
from gridlake.plans.ingest import deduplicate_results
from gridlake.plans.loading import audit_timestamp
from gridlake.sources import feeds
from gridlake.sources.archive import Archive
from gridlake.tables.schemas import PROCESSED, RACE_RESULTS, SCORED_RESULTS


def delivered_results(archive: Archive, race_filter: Column | None = None) -> DataFrame:
    """Return each delivery's results, deduplicated by race and driver.

    `race_filter` is a predicate on the races dimension; races that match in any snapshot are kept.
    """
    results = archive.history(feeds.RESULTS)
    if race_filter is not None:
        results = results.join(
            archive.history(feeds.RACES).filter(race_filter), "race_id", "left_semi"
        )
    return deduplicate_results(results, within=["file_date"])


def stored_results(archive: Archive) -> DataFrame:
    """Return the processed results. A car redelivered under a new result id appears twice."""
    return last_by_key(delivered_results(archive), feeds.RESULT_KEY, "file_date")


def stored_pit_stops(archive: Archive) -> DataFrame:
    """Return the processed pit stops, excluding those rejected for a key conflict."""
    return merge_all(archive.history(feeds.PIT_STOPS), feeds.PIT_STOP_KEY, "file_date")


def stored_laps(archive: Archive) -> DataFrame:
    """Return the processed laps: the latest version of each lap of each car."""
    return last_by_key(archive.history(feeds.LAP_TIMES), feeds.LAP_KEY, "file_date")


def stored_qualifying(archive: Archive) -> DataFrame:
    """Return the processed qualifying rows."""
    return last_by_key(
        archive.history(feeds.QUALIFYING), feeds.QUALIFYING_KEY, "file_date"
    )


def stored(archive: Archive, feed: feeds.Feed) -> DataFrame:
    """Return the processed rows of any feed."""
    if feed in feeds.DIMENSIONS:
        return archive.latest(feed).rows
    fact_readers = {
        feeds.RESULTS: stored_results,
        feeds.PIT_STOPS: stored_pit_stops,
        feeds.LAP_TIMES: stored_laps,
        feeds.QUALIFYING: stored_qualifying,
    }
    return fact_readers[feed](archive)


def read_bucketed_facts(
    archive: Archive, feed: feeds.Feed, bucket_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the processed rows of a fact feed, partitioned by `bucket_fn`.

    `bucket_fn` must assign the same `BUCKET_COLUMN` value to all rows that share a merge key.
    """
    source_df = (
        delivered_results(archive) if feed is feeds.RESULTS else archive.history(feed)
    )
    merge_fn = merge_all if feed is feeds.PIT_STOPS else last_by_key
    return merge_fn(
        bucket_fn(source_df), [BUCKET_COLUMN, *PROCESSED[feed].keys], "file_date"
    ).drop(BUCKET_COLUMN)


def delivered_timing_keys(archive: Archive) -> DataFrame:
    """Return the car key of every delivered lap and pit stop, to cheaply bound stored rows per car."""
    timing_feeds = (feeds.LAP_TIMES, feeds.PIT_STOPS)
    return union_all(
        archive.history(feed).selectExpr(*feeds.CAR_KEY) for feed in timing_feeds
    )


def latest_delivery_order_sql(id_column: str) -> str:
    """Return a SQL sort key whose maximum is the latest delivery, with ties going to the lowest id."""
    return f"struct(file_date, ~{id_column})"


def current_results(archive: Archive) -> DataFrame:
    """Return the latest result for each race and driver, across all result ids."""
    return last_by_key(
        archive.history(feeds.RESULTS),
        feeds.CAR_KEY,
        latest_delivery_order_sql("result_id"),
    )


def current_qualifying(archive: Archive) -> DataFrame:
    """Return the latest qualifying row for each race and driver."""
    return last_by_key(
        archive.history(feeds.QUALIFYING),
        feeds.CAR_KEY,
        latest_delivery_order_sql("qualify_id"),
    )


def calendar_results(archive: Archive) -> DataFrame:
    """Return current results with the season, round and circuit from the latest races snapshot."""
    races_dim = archive.latest(feeds.RACES)
    return races_dim.attach(
        current_results(archive), "race_year", "round", "circuit_id"
    )


def race_result_deliveries(
    archive: Archive, race_filter: Column | None = None
) -> DataFrame:
    """Return each delivery's input to the reporting mart, joined to dimensions as of its date."""
    return marts.describe_results(
        delivered_results(archive, race_filter), archive.dimensions()
    )


def race_results(archive: Archive, race_filter: Column | None = None) -> DataFrame:
    """Return the reporting mart, optionally limited by `race_filter`; see `delivered_results`.

    Spark cannot push a season or name predicate below the merge, because a later delivery may
    change either. Also passing it as `race_filter` prunes the races that never matched it.
    """
    # Rows with a null driver name never match on merge, so spread them by driver id to avoid skew.
    null_name_salt = "IF(driver_name IS NULL, driver_id, NULL)"
    source_df = bundled(
        race_result_deliveries(archive, race_filter),
        [*RACE_RESULTS.keys, null_name_salt],
    )
    merged_df = merge_all(source_df, [BUCKET_COLUMN, *RACE_RESULTS.keys], "file_date")
    audit_columns = {
        "file_date": F.expr("string(file_date)"),
        "created_date": audit_timestamp(),
    }
    return merged_df.withColumns(audit_columns).selectExpr(*RACE_RESULTS.columns)


def scored_results(archive: Archive) -> DataFrame:
    """Return the analysis mart, as if each delivery had been merged at its scheduled time."""
    dimensions = archive.dimensions(marts.SCORED_DIMENSIONS)
    versions = marts.with_truncated_points(
        marts.score_results(delivered_results(archive), dimensions)
    )
    # A car has at most one version per delivery, so sort-based partial aggregation gains nothing.
    grouped_by_car = versions.repartition(*feeds.CAR_KEY).groupBy(*feeds.CAR_KEY)
    merged_df = grouped_by_car.agg(
        *[F.expr(f"min_by({c}, file_date) AS {c}") for c in marts.FIXED_SCORE_COLUMNS],
        *[
            F.expr(f"max_by({c}, file_date) AS {c}")
            for c in marts.CORRECTABLE_SCORE_COLUMNS
        ],
        F.expr("min(file_date) AS created_date"),
        F.expr("nullif(max(file_date), min(file_date)) AS updated_date"),
    )
    timestamped_df = merged_df.withColumns(
        {c: due_timestamp(c) for c in ("created_date", "updated_date")}
    )
    return timestamped_df.selectExpr(*SCORED_RESULTS.columns)
