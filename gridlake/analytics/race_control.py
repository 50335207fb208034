"""Overtake counting and caution period detection.

`laps` has one row per car and lap number. The number of cars per race is not assumed to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.operators.joins import broadcast_if_small, join_groups, with_group_totals
from gridlake.operators.keys import has_key
from gridlake.operators.ordered import (
    group_aggregate,
    max_group_rows,
    median_by_group,
    running_sum,
    with_window_measures,
)
from gridlake.sources.feeds import CAR_KEY, LAP_KEY
from gridlake.storage import HIGH_COMPRESSION_CODEC, materialize

CAUTION_THRESHOLD_PERCENT = 120
SMALL_FIELD = 64

_RACE_LAP_KEY = ["race_id", "lap"]


def count_overtakes(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Count each car's `contested_laps`, `passes_made` and `times_passed`, excluding pit laps.

    A pass is a pair of cars whose order reverses between consecutive laps. Small races are shuffled
    once and compared pairwise; large races are distributed across many tasks. Both strategies are
    exact, so an approximate car count is enough to choose between them.
    """
    positions = materialize(
        laps.select(*LAP_KEY, "position"), codec=HIGH_COMPRESSION_CODEC
    )
    stops = materialize(stops.select(*LAP_KEY))
    events = positions.selectExpr("*", "true AS timed").union(
        stops.selectExpr("*", "NULL", "false")
    )
    exceeds_row_limit = f"count(*) > {max_group_rows(laps.sparkSession)}"
    exceeds_car_limit = f"approx_count_distinct(driver_id, 0.15) > {SMALL_FIELD}"
    races = events.groupBy("race_id").agg(
        F.expr(f"{exceeds_row_limit} OR {exceeds_car_limit} AS large")
    )
    large_races = broadcast_if_small(
        materialize(races.filter("large").select("race_id"))
    )
    small_race_counts = _count_passes_in_small_races(
        join_groups(events, large_races, ["race_id"], "left_anti")
    )
    if large_races.isEmpty():
        return small_race_counts
    large_race_inputs = (
        join_groups(df, large_races, ["race_id"], "left_semi")
        for df in (positions, stops)
    )
    return small_race_counts.unionByName(
        _count_passes_in_large_races(*large_race_inputs)
    )


def _count_passes_in_small_races(marks: DataFrame) -> DataFrame:
    """Count passes pairwise. `marks` is the union of laps (`timed` is true) and pit stops."""
    laps = marks.repartition("race_id").groupBy(*LAP_KEY)
    laps = laps.agg(
        F.expr("max(position) AS position"),
        F.expr("bool_or(timed) AS driven"),
        F.expr("bool_and(timed) AS on_track"),
    ).filter("driven")
    car_window = Window.partitionBy(*CAR_KEY).orderBy("lap")
    is_consecutive = has_key(LAP_KEY) & (
        F.lag("lap").over(car_window) == F.expr("lap - 1L")
    )
    is_contested = is_consecutive & F.expr("on_track AND position IS NOT NULL")
    all_positions = F.collect_list(
        F.expr("IF(start IS NULL, NULL, struct(start, position))")
    )
    passed_rival = "rival -> rival.start < start AND rival.position > position"
    passed_by_rival = "rival -> rival.start > start AND rival.position < position"
    return (
        laps.withColumn(
            "start", F.when(is_contested, F.lag("position").over(car_window))
        )
        .withColumn("field", all_positions.over(Window.partitionBy(*_RACE_LAP_KEY)))
        .groupBy(*CAR_KEY)
        .agg(
            F.expr("count(start) AS contested_laps"),
            F.expr(f"sum(size(filter(field, {passed_rival}))) AS passes_made"),
            F.expr(f"sum(size(filter(field, {passed_by_rival}))) AS times_passed"),
        )
    )


def _count_passes_in_large_races(positions: DataFrame, stops: DataFrame) -> DataFrame:
    """Count passes by bitwise inversion counting, without enumerating pairs of cars.

    Two distinct start positions have exactly one most significant differing bit. For each bit, cars
    that share all higher bits form a bucket (`pack`) with a front and a back half. One running
    count, ordered by new position, then yields all passes between the halves.
    """
    known_positions = positions.filter("position IS NOT NULL")
    start_positions = known_positions.selectExpr(
        *CAR_KEY, "lap + 1L AS lap", "bigint(position) AS start"
    )
    contested_laps = _exclude_pit_laps(known_positions, stops).join(
        start_positions, list(LAP_KEY)
    )
    start_bounds = F.expr("min(start) AS first_start"), F.expr(
        "max(start) AS last_start"
    )
    contested_laps = materialize(
        with_group_totals(contested_laps, _RACE_LAP_KEY, *start_bounds)
    )

    bit_indexes_sql = "explode(sequence(0, length(bin(last_start - first_start)) - 1))"
    bucketed = contested_laps.withColumn("bit", F.expr(bit_indexes_sql)).selectExpr(
        *LAP_KEY,
        "position",
        "bit",
        "shiftright(start - first_start, bit + 1) AS pack",
        "shiftright(start - first_start, bit) & 1 AS behind",
    )
    measures = {
        "front_so_far": running_sum("1 - behind"),
        "back_so_far": running_sum("behind"),
        "front": group_aggregate("sum", "1 - behind"),
    }
    # Sort the front half first when new positions tie, so ties do not count as passes.
    order_by = ["position", "behind", "driver_id"]
    pass_counts = with_window_measures(
        bucketed, [*_RACE_LAP_KEY, "bit", "pack"], order_by, measures, bucketed
    ).selectExpr(
        *CAR_KEY,
        "bigint(bit = 0) AS contested_laps",
        "behind * (front - front_so_far) AS passes_made",
        "(1 - behind) * back_so_far AS times_passed",
    )
    zero_filled = pass_counts.union(positions.selectExpr(*CAR_KEY, "0L", "0L", "0L"))
    return zero_filled.groupBy(*CAR_KEY).agg(
        *[F.sum(name).alias(name) for name in pass_counts.columns[2:]]
    )


def find_caution_periods(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Find consecutive laps whose median time exceeds `CAUTION_THRESHOLD_PERCENT` of the baseline.

    The baseline is the median of the race's per-lap medians. Opening laps, pit laps and untimed
    laps are excluded, and a lap with no times ends the period.
    """
    timed_laps = laps.filter("lap > 1 AND milliseconds > 0").select(
        *LAP_KEY, "milliseconds"
    )
    valid_laps = materialize(_exclude_pit_laps(timed_laps, stops))
    lap_medians = median_by_group(valid_laps, _RACE_LAP_KEY, "milliseconds")
    lap_medians = materialize(
        lap_medians.selectExpr(*_RACE_LAP_KEY, "median AS field_ms")
    )
    baselines = median_by_group(lap_medians, ["race_id"], "field_ms")
    slow_laps = join_groups(
        lap_medians, baselines.selectExpr("race_id", "median AS normal_ms"), ["race_id"]
    )
    slow_laps = slow_laps.filter(
        f"100 * field_ms > {CAUTION_THRESHOLD_PERCENT} * normal_ms"
    )

    numbered = with_window_measures(
        slow_laps, ["race_id"], ["lap"], {"slow_laps": running_sum("1")}
    )
    caution_laps = numbered.withColumn("run", F.expr("lap - slow_laps"))
    laps_by_period = join_groups(valid_laps, caution_laps, _RACE_LAP_KEY).groupBy(
        "race_id", "run"
    )
    return (
        caution_laps.groupBy("race_id", "run", "normal_ms")
        .agg(
            F.expr("min(lap) AS first_lap"),
            F.expr("max(lap) AS last_lap"),
            F.expr("max(field_ms) AS slowest_ms"),
            F.expr("sum(field_ms - normal_ms) AS lost_ms"),
        )
        .join(
            laps_by_period.agg(F.expr("count(DISTINCT driver_id) AS cars")),
            ["race_id", "run"],
        )
        .select(
            "race_id",
            "first_lap",
            "last_lap",
            "cars",
            "normal_ms",
            "slowest_ms",
            "lost_ms",
        )
    )


def _exclude_pit_laps(laps: DataFrame, stops: DataFrame) -> DataFrame:
    return laps.join(stops.select(*LAP_KEY).distinct(), list(LAP_KEY), "left_anti")
