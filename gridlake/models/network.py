"""Graph analysis of drivers, with edges from teammate relationships and finishing order.

All functions expect `results` to have one row per car.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.scoring import count_wins
from gridlake.operators.graph import (
    connected_components,
    shortest_path_lengths,
    page_rank,
)
from gridlake.operators.joins import with_group_totals
from gridlake.operators.ordered import previous_value, with_window_measures
from gridlake.sources.feeds import CAR_KEY
from gridlake.storage import materialize

# A line-up is one team's cars in one race. Drivers in the same line-up are teammates.
LINEUP_KEY = ("race_id", "constructor_id")
FINISH_RANK_STEPS = 20


def find_teammate_groups(results: DataFrame) -> DataFrame:
    """Return the connected components of the teammate graph, labelled by their lowest driver id.

    Linking each driver to the lowest id in the line-up connects it without enumerating all pairs.
    """
    entries = results.select(*LINEUP_KEY, "driver_id")
    entries = with_group_totals(entries, LINEUP_KEY, F.expr("min(driver_id) AS b"))
    edges = materialize(entries.selectExpr("driver_id AS a", "b").distinct())
    members = (
        edges.selectExpr("a AS node")
        .distinct()
        .join(connected_components(edges), "node", "left")
        .selectExpr("node AS driver_id", "coalesce(component, node) AS group_id")
    )
    return with_group_totals(members, ["group_id"], F.expr("count(*) AS group_size"))


def separation_from_top_winner(results: DataFrame) -> DataFrame:
    """Count teammate hops from the driver with most wins to each driver; null if unreachable."""
    entries = materialize(results.select(*LINEUP_KEY, "driver_id", "position"))
    drivers = entries.groupBy(F.expr("driver_id AS node")).agg(
        count_wins().alias("wins")
    )
    source = drivers.selectExpr("min_by(node, struct(-wins, node))").first()[0]
    lineups = with_group_totals(
        entries,
        LINEUP_KEY,
        F.expr("count(*) AS cars"),
        F.expr("concat(min(driver_id), '&', max(driver_id)) AS pair"),
    )
    # Most line-ups repeat the same two drivers across races; keying by the pair deduplicates them.
    memberships = lineups.filter("cars > 1").selectExpr(
        "driver_id AS node",
        "IF(cars = 2, pair, concat(race_id, '/', constructor_id)) AS clique",
    )
    return drivers.join(
        shortest_path_lengths(source, memberships), "node", "left"
    ).select(
        F.expr("node AS driver_id"),
        F.lit(source).cast("bigint").alias("source_driver_id"),
        "hops",
    )


def compute_finish_rank(
    results: DataFrame, size_stats: DataFrame | None = None
) -> DataFrame:
    """Score drivers by PageRank over edges from each classified car to the one just ahead of it."""
    classified = results.filter("position IS NOT NULL").select(*CAR_KEY, "position")
    measures = {"target": previous_value("driver_id")}
    edges = with_window_measures(
        classified, ["race_id"], ["position", "driver_id"], measures, size_stats
    )
    scores = page_rank(
        edges.selectExpr("driver_id AS node", "target"), FINISH_RANK_STEPS
    )
    return scores.withColumnRenamed("node", "driver_id")
