"""Championship standings by round and by delivery."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.scoring import count_wins
from gridlake.operators.joins import with_group_totals
from gridlake.operators.merge import merge_with_history
from gridlake.plans.marts import rank_standings
from gridlake.tables.schemas import RACE_RESULTS
from gridlake.tables.table import TableSpec

# 2^14 registers: at most 16 KB per sketch, for a standard error below one percent.
SKETCH_PRECISION = 14

DRIVER_SKETCHES = TableSpec(
    "driver_sketches",
    {
        "file_date": "STRING",
        "race_year": "INT",
        "rows_read": "BIGINT",
        "sketch": "BINARY",
    },
    partition_by="file_date",
)


def standings_by_round(results: DataFrame) -> DataFrame:
    """Return the driver standings after each round, forward-filling totals over missed rounds.

    `results` has one row per car per race, with its `race_year` and `round`.
    """
    per_round = (
        results.filter("round IS NOT NULL")
        .groupBy("race_year", "driver_id", "round")
        .agg(F.expr("sum(coalesce(points, 0F)) AS points"), count_wins().alias("wins"))
    )
    season_window = Window.partitionBy("race_year", "driver_id").orderBy("round")
    running_totals = with_group_totals(
        per_round, ["race_year"], F.expr("collect_set(round) AS rounds")
    )
    running_totals = running_totals.withColumns(
        {
            "total_points": F.sum("points").over(season_window),
            "wins": F.sum("wins").over(season_window),
            "next_round": F.lead("round").over(season_window),
        }
    )
    in_fill_range = "r -> r >= round AND (next_round IS NULL OR r < next_round)"
    forward_filled = running_totals.selectExpr(
        "race_year",
        f"explode(filter(rounds, {in_fill_range})) AS round",
        "driver_id",
        "total_points",
        "wins",
    )
    return rank_standings(forward_filled, ["race_year", "round"])


def team_standings_by_delivery(
    deliveries: DataFrame, file_dates: Sequence[date]
) -> DataFrame:
    """Return the team standings as of each delivery, with each team's rank at the previous one.

    `deliveries` contains each delivery's source rows for the reporting mart. Rows are first
    aggregated by validity interval, so only the aggregates are exploded per delivery.
    """
    updates = deliveries.select(
        *RACE_RESULTS.keys,
        "file_date",
        "driver_id",
        "race_year",
        "team",
        "points",
        "position",
    )
    interval_totals = (
        merge_with_history(updates, RACE_RESULTS.keys, "file_date", until="replaced_on")
        .groupBy("race_year", "team", "file_date", "replaced_on")
        .agg(F.expr("sum(points) AS points"), count_wins().alias("wins"))
    )
    delivery_dates = F.lit(sorted(file_dates)).cast("ARRAY<DATE>")
    totals = (
        interval_totals.select(
            "*", F.posexplode(delivery_dates).alias("delivery", "as_of")
        )
        .filter("file_date <= as_of AND (replaced_on IS NULL OR as_of < replaced_on)")
        .groupBy("delivery", F.expr("string(as_of) AS file_date"), "race_year", "team")
        .agg(F.expr("sum(points) AS total_points"), F.expr("sum(wins) AS wins"))
    )
    previous_delivery_window = (
        Window.partitionBy("race_year", "team").orderBy("delivery").rangeBetween(-1, -1)
    )
    ranked = rank_standings(totals, ["delivery", "race_year"])
    return ranked.withColumn(
        "previous_rank", F.max("rank").over(previous_delivery_window)
    ).drop("delivery")


def driver_sketches(results: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of driver IDs per delivery and season."""
    return results.groupBy("file_date", "race_year").agg(
        F.expr("count(*) AS rows_read"),
        F.expr(f"hll_sketch_agg(driver_id, {SKETCH_PRECISION}) AS sketch"),
    )


def estimate_distinct_drivers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct drivers per season and overall (null `race_year`)."""
    aggregates = [
        F.expr("coalesce(sum(rows_read), 0) AS rows_read"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS drivers"),
    ]
    per_season = sketches.groupBy("race_year").agg(*aggregates)
    return per_season.unionByName(sketches.agg(*aggregates), allowMissingColumns=True)
