"""Analytics queries over an archive. Each takes a Spark session and the archive directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.analytics import laps, race_control, results, seasons
from gridlake.plans import history
from gridlake.sources.archive import Archive
from gridlake.sources.feeds import LAP_TIMES, RACES, RESULTS
from gridlake.tables.database import Database
from gridlake.tables.table import Table


def championship_progression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the driver standings after every round of each season."""
    return seasons.standings_by_round(history.calendar_results(Archive(spark, sf_dir)))


def standings_by_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the team standings as of each delivery, reflecting new races and corrections."""
    archive = Archive(spark, sf_dir)
    deliveries = history.race_result_deliveries(archive)
    return seasons.team_standings_by_delivery(deliveries, archive.dates(RESULTS))


def approx_distinct_drivers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a HyperLogLog sketch per delivery and season, then estimate distinct driver counts."""
    archive = Archive(spark, sf_dir)
    sketch_table = Table(Database.scratch(spark, "sketches"), seasons.DRIVER_SKETCHES)
    result_history = archive.latest(RACES).attach(archive.history(RESULTS), "race_year")
    sketch_table.overwrite(seasons.driver_sketches(result_history))
    return seasons.estimate_distinct_drivers(sketch_table.read())


def driver_career_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each driver's entries, wins, podiums, points, teams and longest podium streak."""
    return results.summarize_careers(history.calendar_results(Archive(spark, sf_dir)))


def teammate_head_to_head(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each driver with others driving for the same constructor, per season."""
    archive = Archive(spark, sf_dir)
    return results.compare_teammates(
        history.calendar_results(archive), archive.history(RESULTS)
    )


def grid_to_finish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate wins, retirements and places gained by circuit and grid position band."""
    return results.outcomes_by_grid(history.calendar_results(Archive(spark, sf_dir)))


def qualifying_gap_to_best(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each driver's gap to the fastest qualifying time of the race."""
    return results.qualifying_gaps(history.current_qualifying(Archive(spark, sf_dir)))


def race_pace_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each car's race pace from its laps."""
    return laps.summarize_race_pace(history.stored_laps(Archive(spark, sf_dir)))


def lap_gap_to_leader(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the race trace: each car's position and gaps at the end of every lap."""
    archive = Archive(spark, sf_dir)
    return laps.build_race_trace(
        history.stored_laps(archive), archive.history(LAP_TIMES)
    )


def stint_pace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each car's race at its pit stops, and measure the pace of each stint."""
    archive = Archive(spark, sf_dir)
    stops = history.stored_pit_stops(archive)
    return laps.summarize_stints(
        history.stored_laps(archive), stops, history.delivered_timing_keys(archive)
    )


def on_track_overtakes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count how often each car overtakes or is overtaken on track, excluding pit laps."""
    archive = Archive(spark, sf_dir)
    return race_control.count_overtakes(
        history.stored_laps(archive), history.stored_pit_stops(archive)
    )


def caution_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find caution periods, when the whole field slowed down, and the time lost in each."""
    archive = Archive(spark, sf_dir)
    stops = history.stored_pit_stops(archive)
    return race_control.find_caution_periods(history.stored_laps(archive), stops)


def team_pit_stop_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the pit crews of each season by their median stop time."""
    archive = Archive(spark, sf_dir)
    stops = history.stored_pit_stops(archive)
    return laps.rank_pit_crews(stops, history.calendar_results(archive))


def circuit_lap_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each circuit's lap record history, with the driver, date and improvement."""
    archive = Archive(spark, sf_dir)
    return laps.lap_records(history.stored_laps(archive), archive.latest(RACES))


def approx_lap_time_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile lap times per circuit and season."""
    archive = Archive(spark, sf_dir)
    return laps.lap_time_quantiles(history.stored_laps(archive), archive.latest(RACES))
