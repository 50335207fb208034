"""Forecast of the final driver standings for the current season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.operators.joins import join_groups
from gridlake.operators.ordered import rank_within
from gridlake.storage import materialize

# Form gives last season's races half weight, smoothed by a two-race prior at this season's mean.
LAST_SEASON_WEIGHT = 0.5
PRIOR_RACES = 2


def forecast_standings(
    results: DataFrame, races: DataFrame, clubs: DataFrame | None = None
) -> DataFrame:
    """Forecast each driver's points and rank at the end of the latest season that has results.

    The forecast is the `points` so far plus `form`, in points per race, times the expected
    `races_left`. `results` has one row per car, with its `race_year` and `round`. `clubs`
    optionally maps each race to its host `club_id`. Ids are only compared for equality, so their
    order does not matter.
    """

    def with_club_id(df: DataFrame) -> DataFrame:
        if clubs is None:
            return df.withColumn("club_id", F.expr("bigint(NULL)"))
        return df.join(clubs, "race_id", "left")

    entries = materialize(
        with_club_id(results).selectExpr(
            "race_id",
            "driver_id",
            "race_year",
            "round",
            "club_id",
            "nvl(points, 0F) AS points",
        )
    )
    season = entries.selectExpr("coalesce(max(race_year), 0)").first()[0]
    recent_entries = entries.filter(f"race_year >= {season - 1}")
    forecasts = (
        _form(recent_entries, season)
        .join(
            _estimate_remaining_races(recent_entries, with_club_id(races), season),
            "driver_id",
        )
        .selectExpr(
            f"{season} AS race_year",
            "*",
            "points + form * races_left AS forecast_points",
        )
    )
    return rank_within(
        forecasts, [], ["forecast_points"], descending=True, name="forecast_rank"
    )


def _form(recent_entries: DataFrame, season: int) -> DataFrame:
    is_current_season = f"race_year = {season}"
    weight = f"IF({is_current_season}, 1, {LAST_SEASON_WEIGHT}D)"
    totals = recent_entries.groupBy("driver_id").agg(
        F.expr(f"count_if({is_current_season}) AS races"),
        F.expr(f"sum(points) FILTER (WHERE {is_current_season}) AS points"),
        F.expr(f"sum({weight} * points) AS scored"),
        F.expr(f"sum({weight}) AS started"),
    )
    season_mean = (
        recent_entries.filter(is_current_season).selectExpr("avg(points)").scalar()
    )
    form = (F.col("scored") + PRIOR_RACES * season_mean) / (
        F.col("started") + PRIOR_RACES
    )
    return totals.select("driver_id", "races", "points", form.alias("form"))


def _estimate_remaining_races(
    recent_entries: DataFrame, races: DataFrame, season: int
) -> DataFrame:
    """Estimate how many of the scheduled races without results each driver will start.

    Each club's remaining races are weighted by the driver's attendance rate at that club so far.
    A driver with no known club is assumed to race until the round at which their previous season
    ended. If they had no previous season or are already past that round, the estimate uses the
    average club that has reached their latest round.
    """
    entries = recent_entries.filter(f"race_year = {season}")
    completed_races = entries.selectExpr("race_id", "true AS run").distinct()
    calendar = races.filter(f"race_year = {season} AND round IS NOT NULL")
    calendar = calendar.join(completed_races, "race_id", "left")
    race_counts_sql = (
        "struct(count(*) AS held, count(run) AS run, count_if(run IS NULL) AS open)"
    )
    by_club = calendar.filter("club_id IS NOT NULL").groupBy("club_id")
    by_round = calendar.groupBy("round").agg(F.expr(f"{race_counts_sql} AS races"))
    rounds = by_round.selectExpr(
        "map_from_entries(sort_array(collect_list(struct(round, races))))"
    )
    memberships = entries.groupBy("driver_id", "club_id").agg(
        F.expr("count(*) AS starts"),
        F.expr("min(round) AS first_round"),
        F.expr("max(round) AS last_round"),
    )
    drivers = (
        join_groups(
            memberships,
            by_club.agg(F.expr(f"{race_counts_sql} AS own")),
            ["club_id"],
            "left",
        )
        .groupBy("driver_id")
        .agg(
            F.expr(
                "sum(starts * own.open / greatest(own.run, starts)) AS in_own_clubs"
            ),
            F.expr("sum(starts) AS starts"),
            F.expr("min(first_round) AS first_round"),
            F.expr("max(last_round) AS last_round"),
        )
    )
    avg_club_sql = (
        f"starts * {_average_rounds_sql('open', '>', 'last_round')} "
        f"/ greatest({_average_rounds_sql('run', '>=', 'first_round')}, starts)"
    )
    open_fraction = (
        "IF(r.key > last_round AND r.key <= usual_end, r.value.open / r.value.held, 0)"
    )
    last_season_sql = f"""IF(usual_end >= last_round,
        aggregate(map_entries(rounds), 0D, (total, r) -> total + {open_fraction})
        * least(starts / (last_round - bigint(first_round) + 1), 1), NULL)"""
    last_season = recent_entries.filter(f"race_year < {season}").groupBy("driver_id")
    races_left_sql = (
        f"coalesce(in_own_clubs, {last_season_sql}, {avg_club_sql}) AS races_left"
    )
    return (
        drivers.join(
            last_season.agg(F.expr("max(round) AS usual_end")), "driver_id", "left"
        )
        .withColumn("rounds", rounds.scalar())
        .selectExpr("driver_id", races_left_sql)
    )


def _average_rounds_sql(status: str, comparison: str, round_col: str) -> str:
    """Return SQL for the mean number of `run` or `open` rounds among clubs hosting `round_col`."""
    fraction = f"r.value.{status} / greatest(r.value.held, rounds[{round_col}].held)"
    contribution = f"IF(r.key {comparison} {round_col}, {fraction}, 0)"
    return f"aggregate(map_entries(rounds), 0D, (total, r) -> total + {contribution})"
