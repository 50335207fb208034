"""Reports on an archive's marts. Each takes a Spark session and an archive directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake import storage
from gridlake.operators.summaries import union_labelled
from gridlake.plans import history
from gridlake.reports import dominance, extracts
from gridlake.reports.dominance import (
    DRIVERS_OF_THE_DECADE,
    TEAMS_OF_ALL_TIME,
    TEAMS_OF_THE_DECADE,
)
from gridlake.sources.archive import Archive
from gridlake.tables.database import Database


def dominant_drivers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the drivers with 50 or more scored finishes from 2011 to 2020, highest average first."""
    return dominance.get_dominant_competitors(
        _load_scored_results(spark, sf_dir), DRIVERS_OF_THE_DECADE
    )


def dominant_teams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the teams with 100 or more scored finishes from 2011 to 2020, highest average first."""
    return dominance.get_dominant_competitors(
        _load_scored_results(spark, sf_dir), TEAMS_OF_THE_DECADE
    ).drop("total_races")


def ranked_drivers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the dominant drivers of 2011 to 2020 and register the `driver_ranking` temp view."""
    ranking_df = dominance.rank_competitors(
        _load_scored_results(spark, sf_dir), DRIVERS_OF_THE_DECADE
    )
    return spark.table(extracts.register_temp_view(ranking_df, "driver_ranking"))


def ranked_teams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the dominant teams across all seasons and register the `team_ranking` temp view."""
    ranking_df = dominance.rank_competitors(
        _load_scored_results(spark, sf_dir), TEAMS_OF_ALL_TIME
    )
    return spark.table(extracts.register_temp_view(ranking_df, "team_ranking"))


def driver_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return season totals over the full careers of the top drivers of 2011 to 2020."""
    return dominance.get_top_competitor_trends(
        _load_scored_results(spark, sf_dir), DRIVERS_OF_THE_DECADE
    )


def team_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return season totals for the top teams of all time."""
    return dominance.get_top_competitor_trends(
        _load_scored_results(spark, sf_dir), TEAMS_OF_ALL_TIME
    )


def dominance_by_decade(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare teams within each decade, with decade subtotals and a grand total."""
    return dominance.teams_by_decade(_load_scored_results(spark, sf_dir))


def race_classification(
    spark: SparkSession,
    sf_dir: str,
    season: int = 2020,
    race_name: str = "Lantern Finale",
) -> DataFrame:
    """Return the final classification for the given season and race name."""
    race_filter = (F.col("race_year") == season) & (F.col("name") == race_name)
    return extracts.get_race_classification(
        _load_race_results(spark, sf_dir, race_filter), season, race_name
    )


def publish_race_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the mart's Parquet data as a managed and an external table, and read both back."""
    scratch_dir = storage.create_scratch_folder(spark, "mart")
    _load_race_results(spark, sf_dir).write.parquet(f"{scratch_dir}/race_results")
    mart_df = spark.read.parquet(f"{scratch_dir}/race_results")
    database = Database.scratch(spark, "published")
    published_dfs = {
        "managed": database.save_managed("race_results", mart_df),
        "external": database.save_external(
            "shared_race_results", mart_df, f"{scratch_dir}/shared"
        ),
    }
    return union_labelled(published_dfs, "table_kind")


def season_extract_table(
    spark: SparkSession, sf_dir: str, seasons: Sequence[int] = (2019, 2020)
) -> DataFrame:
    """Overwrite the extract table with each season in turn, so only the last season remains."""
    mart_df = storage.materialize(
        _load_race_results(spark, sf_dir, F.col("race_year").isin(*seasons))
    )
    database = Database.scratch(spark, "extracts")
    return [extracts.extract_season(mart_df, season, database) for season in seasons][
        -1
    ]


def season_count_views(
    spark: SparkSession, sf_dir: str, season: int = 2020
) -> DataFrame:
    """Count a season's rows via a temp view, and via a global temp view from another session."""
    mart_df = storage.materialize(_load_race_results(spark, sf_dir))

    def count_season_rows(session: SparkSession, view_name: str) -> DataFrame:
        query = (
            f"SELECT count(*) AS row_count FROM {view_name} WHERE race_year = :season"
        )
        return session.sql(query, {"season": season})

    session_df = count_season_rows(
        spark, extracts.register_temp_view(mart_df, "results_mart")
    )
    global_df = count_season_rows(
        spark.newSession(),
        extracts.register_temp_view(mart_df, "results_mart", shared=True),
    )
    # Materialize the global count so the other session executes it, not just resolves the view.
    return union_labelled(
        {"session": session_df, "global": storage.materialize(global_df)}, "view_scope"
    )


def _load_scored_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    return history.scored_results(Archive(spark, sf_dir))


def _load_race_results(
    spark: SparkSession, sf_dir: str, race_filter: Column | None = None
) -> DataFrame:
    return history.race_results(Archive(spark, sf_dir), race_filter)
