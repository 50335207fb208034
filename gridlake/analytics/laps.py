"""Race pace, gap, stint and lap record analytics. `laps` always has one row per car and lap number.

Cars per race and laps per car may both be large, so window calculations use `operators.ordered`,
which checks group sizes first. If the input is expensive to compute, pass a cheaper superset of its
rows, such as the raw delivered laps, as `sizing_df` for that check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.operators.ordered import (
    first_value,
    group_aggregate,
    median_by_group,
    previous_value,
    rank_within,
    running_max,
    running_sum,
    with_window_measures,
)
from gridlake.operators.snapshots import Dimension
from gridlake.sources.feeds import CAR_KEY, LAP_KEY
from gridlake.storage import materialize

# The sketch's rank error is 1 / accuracy.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def summarize_race_pace(laps: DataFrame) -> DataFrame:
    """Summarize each car's race: best and median lap, consistency, laps led and places gained."""
    lag_measures = {
        "lap_before": previous_value("lap"),
        "position_before": previous_value("position"),
    }
    lap_times = materialize(laps.selectExpr(*LAP_KEY, "position", "milliseconds"))
    with_previous_lap = with_window_measures(
        lap_times, CAR_KEY, ["lap"], lag_measures, lap_times
    )
    places_gained_sql = (
        "IF(lap_before + 1L = lap, greatest(bigint(position_before) - position, 0), 0)"
    )
    totals = with_previous_lap.groupBy(*CAR_KEY).agg(
        F.expr("count(*) AS laps"),
        F.expr("count_if(position = 1) AS laps_led"),
        F.expr("min(milliseconds) AS best_ms"),
        F.expr(
            "min(nvl2(milliseconds, struct(milliseconds, lap), NULL)).lap AS best_lap"
        ),
        F.expr("stddev_samp(milliseconds) AS stddev_ms"),
        F.expr(f"sum({places_gained_sql}) AS places_gained"),
    )
    *leading_cols, stddev_col, places_gained_col = totals.columns
    with_medians = totals.join(
        median_by_group(lap_times, CAR_KEY, "milliseconds"), list(CAR_KEY), "left"
    )
    return with_medians.selectExpr(
        *leading_cols, "median AS median_ms", stddev_col, places_gained_col
    )


def build_race_trace(laps: DataFrame, sizing_df: DataFrame | None = None) -> DataFrame:
    """Compute each car's elapsed time, position, gap to the leader and interval to the car ahead.

    A missing or untimed lap ends a car's trace, since its elapsed time is unknown from there on.
    """
    sizing_df = sizing_df or laps
    timed_laps = laps.filter("lap >= 1 AND milliseconds IS NOT NULL").selectExpr(
        *LAP_KEY, "milliseconds"
    )
    running_totals = {
        "elapsed_ms": running_sum("milliseconds"),
        "laps_timed": running_sum("1"),
    }
    elapsed = (
        with_window_measures(timed_laps, CAR_KEY, ["lap"], running_totals, sizing_df)
        .filter("laps_timed = lap")
        .selectExpr(*LAP_KEY, "elapsed_ms")
    )
    measures = {
        "place": running_sum("1"),
        "leader_ms": first_value("elapsed_ms"),
        "ahead_ms": previous_value("elapsed_ms"),
    }
    ranked = with_window_measures(
        elapsed, ["race_id", "lap"], ["elapsed_ms", "driver_id"], measures, sizing_df
    )
    return ranked.selectExpr(
        *elapsed.columns,
        "int(place) AS place",
        "elapsed_ms - leader_ms AS gap_ms",
        "elapsed_ms - ahead_ms AS interval_ms",
    )


def with_stints(
    laps: DataFrame, pit_stops: DataFrame, sizing_df: DataFrame | None = None
) -> DataFrame:
    """Add `stint`, `is_pit_lap` and the car's best lap time, `car_best_ms`, to each lap.

    A pit lap is the last of its stint. `tyre_age` counts laps since the last stop and is 0 on a pit
    lap. Stops are unioned with the laps and sorted instead of joined, so the work stays linear.
    """
    stops = pit_stops.selectExpr(*LAP_KEY).dropna().distinct()
    events = laps.selectExpr(*LAP_KEY, "milliseconds", "true AS is_lap").union(
        stops.selectExpr(*LAP_KEY, "NULL", "false")
    )
    measures = {
        "stops": running_sum("int(NOT is_lap)"),
        "last_stop": running_max("IF(is_lap, NULL, lap)"),
        "car_best_ms": group_aggregate("min", "milliseconds"),
    }
    return (
        with_window_measures(
            events, CAR_KEY, ["lap", "is_lap"], measures, sizing_df or events
        )
        .filter("is_lap")
        .selectExpr(
            *LAP_KEY,
            "milliseconds",
            "car_best_ms",
            "int(stops + IF(last_stop <=> lap, 0, 1)) AS stint",
            "bigint(lap) - coalesce(last_stop, 0) AS tyre_age",
            "last_stop <=> lap AS is_pit_lap",
        )
    )


def summarize_stints(
    laps: DataFrame, pit_stops: DataFrame, sizing_df: DataFrame | None = None
) -> DataFrame:
    """Summarize each stint. Pit laps count toward its length but are excluded from pace metrics."""
    return (
        with_stints(laps, pit_stops, sizing_df)
        .groupBy(*CAR_KEY, "stint")
        .agg(
            F.expr("min(lap) AS first_lap"),
            F.expr("max(lap) AS last_lap"),
            F.expr("count(*) AS laps"),
            F.expr("min(milliseconds) FILTER (WHERE NOT is_pit_lap) AS best_ms"),
            F.expr("avg(milliseconds) FILTER (WHERE NOT is_pit_lap) AS avg_ms"),
        )
    )


def rank_pit_crews(pit_stops: DataFrame, results: DataFrame) -> DataFrame:
    """Rank teams per season by median pit stop time, which is robust to long repairs."""
    teams = results.selectExpr(*CAR_KEY, "race_year", "constructor_id")
    stops = pit_stops.selectExpr(*CAR_KEY, "milliseconds").join(teams, list(CAR_KEY))
    crew_stats = median_by_group(stops, ["race_year", "constructor_id"], "milliseconds")
    crew_stats = crew_stats.withColumnsRenamed(
        {"value_count": "stops", "minimum": "best_ms", "median": "median_ms"}
    )
    return rank_within(crew_stats, ["race_year"], ["median_ms"])


def lap_records(laps: DataFrame, races: Dimension) -> DataFrame:
    """Return each circuit's lap record history, with the date each record was broken.

    Laps are pre-aggregated to the fastest per circuit and day, so window partition size is bounded
    by the number of race days.
    """
    best_per_race = (
        laps.filter("milliseconds > 0")
        .groupBy("race_id")
        .agg(F.expr("min(struct(milliseconds, race_id, driver_id, lap)) AS best"))
    )
    best_per_day = (
        races.attach(best_per_race, "circuit_id", "date AS race_date")
        .filter("race_date IS NOT NULL")
        .groupBy("circuit_id", "race_date")
        .agg(F.expr("min(best) AS best"))
    )
    circuit_window = Window.partitionBy("circuit_id").orderBy("race_date")
    previous_record = F.min("best.milliseconds").over(
        circuit_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        best_per_day.withColumn("to_beat", previous_record)
        .filter("to_beat IS NULL OR best.milliseconds < to_beat")
        .selectExpr(
            "circuit_id",
            "race_date",
            *[f"best.{key}" for key in LAP_KEY],
            "best.milliseconds AS record_ms",
            "to_beat - best.milliseconds AS improvement_ms",
        )
        .withColumn("broken_on", F.lead("race_date").over(circuit_window))
    )


def lap_time_quantiles(laps: DataFrame, races: Dimension) -> DataFrame:
    """Estimate p50, p90 and p99 lap times per circuit and season using bounded-size sketches."""
    approx_quantiles = F.percentile_approx(
        "milliseconds", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        races.attach(laps.filter("milliseconds IS NOT NULL"), "circuit_id", "race_year")
        .groupBy("circuit_id", "race_year")
        .agg(F.expr("count(*) AS laps"), approx_quantiles.alias("quantiles"))
        .selectExpr(
            "* EXCEPT (quantiles)",
            *[f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)],
        )
    )
