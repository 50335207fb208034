"""Driver and team dominance, measured by average points per top-ten finish.

Every function reads the scored mart, so `total_races` and the thresholds count top-ten finishes
rather than starts. Competitors are grouped by name, so those sharing a name are combined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.operators.joins import join_groups
from gridlake.operators.ordered import rank_within
from gridlake.storage import materialize


@dataclass(frozen=True)
class RankingSpec:
    """Configuration for a competitor ranking.

    Attributes:
        competitor: The column containing the competitor's name.
        rank_column: The name of the output rank column.
        min_races: The minimum number of scored finishes needed for a meaningful average.
        top: The rank cutoff for trends; ties can yield more than `top` competitors.
        years: The inclusive range of seasons, or None for all seasons.
    """

    competitor: str
    rank_column: str
    min_races: int
    top: int
    years: tuple[int, int] | None = None


# Ranking criteria for the standard reports.
DECADE_YEARS = (2011, 2020)
DRIVERS_OF_THE_DECADE = RankingSpec(
    "driver_name", "driver_rank", 50, top=10, years=DECADE_YEARS
)
TEAMS_OF_THE_DECADE = RankingSpec(
    "team_name", "team_rank", 100, top=5, years=DECADE_YEARS
)
TEAMS_OF_ALL_TIME = RankingSpec("team_name", "team_rank", 100, top=5)


def compute_season_totals(scored: DataFrame, competitor_col: str) -> DataFrame:
    """Return `total_races`, `total_points` and `avg_points` per season and competitor."""
    return (
        _to_single_race_totals(scored)
        .groupBy("race_year", competitor_col)
        .agg(*_total_agg_exprs())
    )


def get_dominant_competitors(scored: DataFrame, spec: RankingSpec) -> DataFrame:
    """Return the competitors eligible under `spec`, highest average points first."""
    return _get_eligible_competitors(_to_single_race_totals(scored), spec).orderBy(
        F.desc("avg_points")
    )


def rank_competitors(scored: DataFrame, spec: RankingSpec) -> DataFrame:
    """Rank the competitors eligible under `spec` by average points. Ties share a rank."""
    return _rank_totals(_to_single_race_totals(scored), spec).orderBy(
        F.desc("avg_points")
    )


def get_top_competitor_trends(scored: DataFrame, spec: RankingSpec) -> DataFrame:
    """Return season totals for the top competitors, including seasons outside `spec.years`."""
    season_totals_df = materialize(compute_season_totals(scored, spec.competitor))
    top_ranked_df = _rank_totals(season_totals_df, spec).filter(
        f"{spec.rank_column} <= {spec.top}"
    )
    return (
        season_totals_df.join(top_ranked_df, spec.competitor, "left_semi")
        .selectExpr(*season_totals_df.columns)
        .orderBy("race_year", F.desc("avg_points"))
    )


def teams_by_decade(scored: DataFrame) -> DataFrame:
    """Roll up team totals by decade (e.g. 2011 to 2020), with subtotals and a grand total.

    `share` is a row's fraction of the points at its parent rollup level.
    """
    level_sql = "CASE grouping_id() WHEN 0 THEN 'team' WHEN 1 THEN 'decade' ELSE 'all' END AS level"
    rollup_df = materialize(
        _to_single_race_totals(scored)
        .withColumn("decade", F.expr("race_year - pmod(race_year - 1, 10)"))
        .rollup("decade", "team_name")
        .agg(F.expr(level_sql), *_total_agg_exprs())
    )
    parents_df = rollup_df.filter("level != 'team'").selectExpr(
        "decade AS parent", "total_points AS parent_points"
    )
    children_df = rollup_df.withColumn(
        "parent", F.expr("IF(level = 'team', decade, NULL)")
    )
    return join_groups(children_df, parents_df, ["parent"]).selectExpr(
        "level",
        "decade",
        "team_name",
        "total_races",
        "total_points",
        "avg_points",
        "total_points / parent_points AS share",
    )


def _to_single_race_totals(scored: DataFrame) -> DataFrame:
    """Express each finish as a one-race total so finishes and totals use the same aggregation."""
    return scored.selectExpr(
        "*", "1 AS total_races", "calculated_points AS total_points"
    )


def _total_agg_exprs() -> list[Column]:
    return [
        F.expr("sum(total_races) AS total_races"),
        F.expr("sum(total_points) AS total_points"),
        F.expr("sum(total_points) / sum(total_races) AS avg_points"),
    ]


def _get_eligible_competitors(totals_df: DataFrame, spec: RankingSpec) -> DataFrame:
    if spec.years:
        totals_df = totals_df.filter(F.col("race_year").between(*spec.years))
    overall_df = totals_df.groupBy(spec.competitor).agg(*_total_agg_exprs())
    return overall_df.filter(F.col("total_races") >= spec.min_races)


def _rank_totals(totals_df: DataFrame, spec: RankingSpec) -> DataFrame:
    eligible_df = _get_eligible_competitors(totals_df, spec)
    return rank_within(
        eligible_df, [], ["avg_points"], descending=True, name=spec.rank_column
    )
