"""Reconciliation checks for rows that joins and merges silently drop or leave stale."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.operators.joins import join_groups
from gridlake.operators.snapshots import Dimension, SnapshotHistory
from gridlake.sources.feeds import CAR_KEY, CIRCUITS, CONSTRUCTORS, DRIVERS, RACES, Feed

_MATCH_FLAGS = ("has_race", "has_circuit", "has_driver", "has_constructor")
_ALL_MATCHED = f"coalesce({' AND '.join(_MATCH_FLAGS)}, false)"


def find_orphan_results(
    results: DataFrame, snapshots: Mapping[Feed, SnapshotHistory]
) -> DataFrame:
    """Return results with no matching race, circuit, driver or team as of their delivery date.

    `matches_now` flags those that match the latest snapshots and are worth redelivering.
    """
    orphans_df = (
        _join_dimensions(results, snapshots)
        .filter(f"NOT {_ALL_MATCHED}")
        .selectExpr(
            "string(file_date) AS file_date",
            "result_id",
            *CAR_KEY,
            "constructor_id",
            "has_race IS NULL AS missing_race",
            "has_race IS NOT NULL AND has_circuit IS NULL AS missing_circuit",
            "has_driver IS NULL AS missing_driver",
            "has_constructor IS NULL AS missing_constructor",
        )
    )
    latest_dimensions = {feed: history.latest() for feed, history in snapshots.items()}
    rechecked_df = _join_dimensions(orphans_df, latest_dimensions).selectExpr(
        *orphans_df.columns, f"{_ALL_MATCHED} AS matches_now"
    )
    return rechecked_df.drop("driver_id", "constructor_id")


def find_scored_drift(stored_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Compare the merged scored mart with a full recomputation and return the mismatches."""

    def select_for_comparison(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(
            *CAR_KEY,
            f"struct(position, race_year, team_name, driver_name) AS {alias}",
            f"calculated_points AS {alias}_score",
        )

    problem_sql = """CASE WHEN expected IS NULL THEN 'stale_row'
                      WHEN stored IS NULL THEN 'missing_row'
                      WHEN NOT stored <=> expected THEN 'stale_values' END AS problem"""
    return (
        select_for_comparison(stored_df, "stored")
        .join(select_for_comparison(expected_df, "expected"), list(CAR_KEY), "full")
        .selectExpr(
            "driver_id", "race_id", problem_sql, "stored_score", "expected_score"
        )
        .filter("problem IS NOT NULL")
    )


def find_duplicate_driver_names(drivers: DataFrame, results: DataFrame) -> DataFrame:
    """Find names shared by several drivers and count the races that at least two of them entered."""
    named_drivers_df = drivers.filter("name IS NOT NULL").withColumnRenamed(
        "name", "driver_name"
    )
    duplicate_names_df = (
        named_drivers_df.groupBy("driver_name")
        .agg(
            F.expr("count(*) AS drivers"),
            F.expr("min(driver_id) AS first_driver_id"),
            F.expr("count(DISTINCT nationality) AS nationalities"),
        )
        .filter("drivers > 1")
    )
    affected_drivers_df = join_groups(
        named_drivers_df, duplicate_names_df, ["driver_name"], "left_semi"
    )
    shared_races_df = (
        results.select(*CAR_KEY)
        .join(affected_drivers_df.select("driver_id", "driver_name"), "driver_id")
        .groupBy("driver_name", "race_id")
        .agg(F.expr("min(driver_id) < max(driver_id) AS met"))
        .groupBy("driver_name")
        .agg(F.expr("count_if(met) AS shared_races"))
    )
    return duplicate_names_df.join(shared_races_df, "driver_name", "left").fillna(
        0, ["shared_races"]
    )


def reconcile_laps_with_results(laps: DataFrame, results: DataFrame) -> DataFrame:
    """Check each car's lap count and total time against its result, for races with lap data."""
    lap_totals_df = laps.groupBy(*CAR_KEY).agg(
        F.expr("count(*) AS lap_count"),
        F.expr("IF(count(milliseconds) = count(*), sum(milliseconds), NULL) AS lap_ms"),
    )
    races_with_laps_df = laps.select("race_id").distinct()
    official_df = join_groups(
        results, races_with_laps_df, ["race_id"], "left_semi"
    ).selectExpr(
        *CAR_KEY,
        "laps AS result_laps",
        "milliseconds AS result_ms",
        "true AS has_result",
    )
    status_sql = """CASE WHEN has_result IS NULL THEN 'no_result'
                     WHEN result_laps != lap_count THEN 'lap_count_differs'
                     WHEN result_laps IS NULL OR lap_ms IS NULL OR result_ms IS NULL
                          THEN 'unchecked'
                     WHEN lap_ms != result_ms THEN 'time_differs'
                     ELSE 'ok' END"""
    joined_df = lap_totals_df.join(official_df, list(CAR_KEY), "full").fillna(
        0, ["lap_count"]
    )
    return joined_df.withColumn("status", F.expr(status_sql)).drop("has_result")


def find_invalid_classifications(results: DataFrame) -> DataFrame:
    """Return races with duplicate or missing positions, or without exactly one winner.

    A correction moves one car without renumbering the others, which causes duplicates or gaps.
    """
    position_counts_df = results.groupBy("race_id", "position").agg(
        F.expr("count(*) AS cars")
    )
    race_stats_df = position_counts_df.groupBy("race_id").agg(
        F.expr("sum(cars) AS entries"),
        F.expr("sum(IF(position = 1, cars, 0)) AS winners"),
        F.expr("count_if(position >= 1 AND cars > 1) AS shared_places"),
        F.expr(
            "greatest(max(position), 0) - count_if(position >= 1) AS missing_places"
        ),
    )
    return race_stats_df.filter(
        "winners != 1 OR shared_places > 0 OR missing_places > 0"
    )


def _join_dimensions(
    results: DataFrame, dimensions: Mapping[Feed, Dimension]
) -> DataFrame:
    df = dimensions[RACES].attach(results, "circuit_id", "true AS has_race", how="left")
    df = dimensions[CIRCUITS].attach(df, "true AS has_circuit", how="left")
    df = dimensions[DRIVERS].attach(df, "true AS has_driver", how="left")
    return dimensions[CONSTRUCTORS].attach(df, "true AS has_constructor", how="left")
