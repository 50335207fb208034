"""Career, teammate and grid position analytics. Every input has one row per car per race."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.scoring import PODIUM_PLACES, count_wins, finished_within
from gridlake.functions.times import lap_time_ms
from gridlake.operators.joins import with_group_totals
from gridlake.operators.ordered import (
    with_rank_counts,
    rank_within,
    running_sum,
    with_window_measures,
)
from gridlake.sources.feeds import CAR_KEY
from gridlake.storage import materialize

QUALIFYING_SESSIONS = ("q1", "q2", "q3")


def summarize_careers(results: DataFrame) -> DataFrame:
    """Aggregate career statistics per driver, including the longest podium streak."""
    entries = materialize(
        results.withColumn("podium", finished_within(PODIUM_PLACES)).selectExpr(
            *CAR_KEY,
            "race_year",
            "round",
            "constructor_id",
            "position",
            "points",
            "podium",
        )
    )
    totals = entries.groupBy("driver_id").agg(
        F.expr("count(*) AS entries"),
        count_wins().alias("wins"),
        F.expr("count_if(podium) AS podiums"),
        F.expr("sum(coalesce(points, 0F)) AS total_points"),
        F.expr("count(DISTINCT constructor_id) AS teams"),
        F.expr("min(race_year) AS first_season"),
        F.expr("max(race_year) AS last_season"),
    )
    # Gaps and islands: podiums in a streak share the same running count of non-podium results.
    order_by = ["race_year", F.asc_nulls_last("round"), "race_id"]
    measures = {"misses": running_sum("int(NOT podium)")}
    streaks = (
        with_window_measures(entries, ["driver_id"], order_by, measures, census=entries)
        .groupBy("driver_id", "misses")
        .agg(F.expr("count_if(podium) AS streak"))
        .groupBy("driver_id")
        .agg(F.expr("max(streak) AS longest_podium_streak"))
    )
    return totals.join(streaks, "driver_id")


def compare_teammates(
    results: DataFrame, sizing_df: DataFrame | None = None
) -> DataFrame:
    """Count per season how often a driver finished ahead of, behind or tied with a teammate.

    Counts are derived from each car's rank within its team, which avoids a pairwise self-join.
    """
    valid_results = results.filter("position_order IS NOT NULL").selectExpr(
        *CAR_KEY, "race_year", "constructor_id", "position_order"
    )
    return (
        with_rank_counts(
            valid_results,
            ["race_id", "constructor_id"],
            ["position_order"],
            census=sizing_df,
        )
        .filter("rivals_before + rivals_tied + rivals_after > 0")
        .groupBy("race_year", "driver_id")
        .agg(
            F.expr("count(*) AS races"),
            F.expr("sum(rivals_after) AS ahead"),
            F.expr("sum(rivals_before) AS behind"),
            F.expr("sum(rivals_tied) AS level"),
        )
    )


def outcomes_by_grid(results: DataFrame) -> DataFrame:
    """Aggregate race outcomes by circuit and grid position band. Grid 0 is a pit lane start."""
    grid_band_sql = """CASE WHEN grid = 0 THEN 'pit_lane'
                   WHEN grid = 1 THEN 'pole'
                   WHEN grid BETWEEN 2 AND 10 THEN 'top_ten'
                   WHEN grid > 10 THEN 'back'
                   ELSE 'unknown' END AS grid_band"""
    return results.groupBy("circuit_id", F.expr(grid_band_sql)).agg(
        F.expr("count(*) AS entries"),
        count_wins().alias("wins"),
        F.expr("count_if(position IS NULL) AS unclassified"),
        (count_wins() / F.count("*")).alias("win_rate"),
        F.expr(
            "avg(bigint(grid) - position) FILTER (WHERE grid >= 1) AS avg_places_gained"
        ),
    )


def qualifying_gaps(qualifying: DataFrame) -> DataFrame:
    """Return each car's best valid qualifying time, gap to the fastest time and rank per race."""
    parsed = qualifying.withColumns({q: lap_time_ms(q) for q in QUALIFYING_SESSIONS})
    best_times = materialize(
        parsed.selectExpr(
            *CAR_KEY,
            " + ".join(f"int({q} IS NOT NULL)" for q in QUALIFYING_SESSIONS)
            + " AS sessions",
            f"least({', '.join(QUALIFYING_SESSIONS)}) AS best_ms",
        )
    )
    with_fastest = with_group_totals(
        best_times, ["race_id"], F.expr("min(best_ms) AS fastest_ms")
    )
    return rank_within(
        with_fastest, ["race_id"], ["best_ms"], census=best_times
    ).selectExpr(
        *best_times.columns,
        "best_ms - fastest_ms AS gap_ms",
        "IF(best_ms IS NULL, NULL, rank) AS time_rank",
    )
