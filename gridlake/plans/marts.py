"""Mart definitions, expressed as DataFrame transformations.

The dimensions passed in may be stored tables or full snapshot histories, so the weekly refresh
and the single-pass rebuild from the archive share these definitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.scoring import SCORED_PLACES, count_wins, position_score
from gridlake.operators.ordered import rank_within
from gridlake.operators.snapshots import Dimension
from gridlake.sources.feeds import CAR_KEY, CIRCUITS, CONSTRUCTORS, DRIVERS, RACES, Feed

SCORED_DIMENSIONS = (RACES, CONSTRUCTORS, DRIVERS)

# A later delivery can update a scored result's position and points, but never its season or names.
CORRECTABLE_SCORE_COLUMNS = ("position", "points", "calculated_points")
FIXED_SCORE_COLUMNS = ("race_year", "team_name", "driver_name")


def describe_results(
    results: DataFrame, dimensions: Mapping[Feed, Dimension]
) -> DataFrame:
    """Join results to their race, circuit, driver and team, dropping unmatched results.

    Race details widen rows the most, so they are joined last, which also co-locates a race's rows.
    """
    df = dimensions[CONSTRUCTORS].attach(results, "name AS team")
    df = dimensions[DRIVERS].attach(
        df,
        "name AS driver_name",
        "number AS driver_number",
        "nationality AS driver_nationality",
    )
    df = dimensions[RACES].attach(
        df,
        "race_year",
        "circuit_id",
        "nullif(name, '') AS race_name",
        "race_timestamp AS race_date",
    )
    df = dimensions[CIRCUITS].attach(df, "nullif(location, '') AS circuit_location")
    return df.selectExpr(
        *CAR_KEY,
        "race_year",
        "race_name",
        "race_date",
        "circuit_location",
        "driver_name",
        "driver_number",
        "driver_nationality",
        "team",
        "grid",
        "fastest_lap",
        "time AS race_time",
        "points",
        "position",
        "file_date",
    )


def score_results(
    results: DataFrame, dimensions: Mapping[Feed, Dimension]
) -> DataFrame:
    """Score top-ten finishes from 10 down to 1, and add the season, team name and driver name."""
    df = results.filter(f"position <= {SCORED_PLACES}")
    df = dimensions[CONSTRUCTORS].attach(df, "name AS team_name")
    df = dimensions[DRIVERS].attach(df, "name AS driver_name")
    df = dimensions[RACES].attach(df, "race_year")
    return df.withColumn("calculated_points", position_score()).selectExpr(
        *CAR_KEY, *FIXED_SCORE_COLUMNS, *CORRECTABLE_SCORE_COLUMNS, "file_date"
    )


def with_truncated_points(scored_df: DataFrame) -> DataFrame:
    """Truncate `points` toward zero to match the scored mart's schema."""
    return scored_df.withColumn("points", F.expr("try_cast(points AS INT)"))


def rank_standings(
    totals: DataFrame, partition_by: Sequence[str], sizing_df: DataFrame | None = None
) -> DataFrame:
    """Rank by `total_points`, then `wins`. Rows tied on both share a rank and leave a gap."""
    return rank_within(
        totals,
        partition_by,
        ["total_points", "wins"],
        descending=True,
        census=sizing_df,
    )


def aggregate_points_and_wins(
    race_results: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `total_points` and `wins` by `keys`, which are `race_year` and a competitor."""
    return race_results.groupBy(*keys).agg(
        F.expr("sum(points) AS total_points"), count_wins().alias("wins")
    )


def standings(race_results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate points and wins by `keys` (`race_year` and a competitor) and rank per season."""
    return rank_standings(
        aggregate_points_and_wins(race_results, keys), ["race_year"], race_results
    )


def diff_standings(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the standings that were `added`, `removed` or `changed`; key matching is null-safe."""
    metrics = {"points": "total_points", "wins": "wins", "rank": "rank"}

    def pack_structs(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            F.struct(*keys).alias("key"), F.struct(*metrics.values()).alias(side)
        )

    return (
        pack_structs(old_df, "old")
        .join(pack_structs(new_df, "new"), "key", "full")
        .filter("NOT old <=> new")
        .selectExpr(
            "key.*",
            "IF(old IS NULL, 'added', IF(new IS NULL, 'removed', 'changed')) AS change",
            *[
                f"{side}.{metrics[m]} AS {side}_{m}"
                for m in metrics
                for side in ("old", "new")
            ],
        )
    )
