"""Queries that fit models to an archive. Each takes a SparkSession and an archive directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.models import forecast, network, podium, profiles, strength, tyres
from gridlake.plans import history
from gridlake.sources.archive import Archive
from gridlake.sources.feeds import RACES, RESULTS


def teammate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group drivers by connected component of the teammate graph."""
    return network.find_teammate_groups(history.current_results(Archive(spark, sf_dir)))


def teammate_separation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each driver's degrees of separation from the top winner in the teammate graph."""
    return network.separation_from_top_winner(
        history.current_results(Archive(spark, sf_dir))
    )


def driver_finish_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score drivers, giving the most weight to finishes directly ahead of strong drivers."""
    archive = Archive(spark, sf_dir)
    return network.compute_finish_rank(
        history.current_results(archive), archive.history(RESULTS)
    )


def driver_season_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each driver's Elo rating after each season, adjusted for opponent strength."""
    return strength.season_ratings(history.calendar_results(Archive(spark, sf_dir)))


def driver_team_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate separate driver and constructor effects on finishing scores."""
    return strength.driver_and_team_effects(
        history.current_results(Archive(spark, sf_dir))
    )


def cluster_driver_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster drivers with ten or more entries into four profiles by their finishing rates."""
    return profiles.cluster_drivers(history.current_results(Archive(spark, sf_dir)))


def tyre_wear_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the lap time lost per lap since the last pit stop, for each circuit."""
    archive = Archive(spark, sf_dir)
    laps = history.stored_laps(archive)
    pit_stops = history.stored_pit_stops(archive)
    return tyres.fit_wear_by_circuit(
        laps, pit_stops, archive.latest(RACES), history.delivered_timing_keys(archive)
    )


def forecast_final_standings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each driver's final points and rank from form and the remaining races."""
    archive = Archive(spark, sf_dir)
    results = history.calendar_results(archive)
    races = archive.latest(RACES).rows
    return forecast.forecast_standings(results, races, archive.race_clubs())
