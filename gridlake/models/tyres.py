"""Tyre wear model: lap time as a function of laps since the last pit stop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.analytics.laps import with_stints
from gridlake.operators.snapshots import Dimension
from gridlake.sources.feeds import CAR_KEY

# Laps slower than this percentage of the car's best are outliers (traffic, spins or stoppages).
CLEAN_LAP_PERCENT = 107


def fit_wear_by_circuit(
    laps: DataFrame,
    pit_stops: DataFrame,
    races: Dimension,
    census: DataFrame | None = None,
) -> DataFrame:
    """Fit milliseconds lost per lap of tyre age, with a slope per circuit and an intercept per car.

    The slope is a ratio of two sums of within-car moments, so the fit needs only two aggregations.
    """
    car_moments = (
        with_stints(laps, pit_stops, census)
        .filter("lap > 1 AND NOT is_pit_lap")
        .filter(f"milliseconds * 100L <= car_best_ms * {CLEAN_LAP_PERCENT}L")
        .groupBy(*CAR_KEY)
        .agg(
            F.expr("count(*) AS clean_laps"),
            F.expr("regr_sxy(milliseconds, tyre_age) AS sxy"),
            F.expr("regr_sxx(milliseconds, tyre_age) AS sxx"),
        )
    )
    return (
        races.attach(car_moments, "circuit_id")
        .groupBy("circuit_id")
        .agg(
            F.expr("count(*) AS cars"),
            F.expr("sum(clean_laps) AS clean_laps"),
            F.expr("try_divide(sum(sxy), sum(sxx)) AS wear_ms_per_lap"),
        )
    )
