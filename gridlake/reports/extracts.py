"""Lookups on the reporting mart and extracts for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.tables.database import Database


def get_race_classification(
    race_results: DataFrame, season: int, race_name: str
) -> DataFrame:
    """Return the results of every race named exactly `race_name` in a season, most points first."""
    filtered_df = race_results.filter(
        (F.col("race_year") == season) & (F.col("race_name") == race_name)
    )
    classification_df = filtered_df.drop(
        "race_year", "race_name", "file_date", "created_date"
    )
    return classification_df.orderBy(F.desc_nulls_last("points"))


def extract_season(
    race_results: DataFrame,
    season: int,
    database: Database,
    table_name: str = "season_results",
) -> DataFrame:
    """Overwrite a managed table with one season's results and return its contents."""
    return database.save_managed(
        table_name, race_results.filter(F.col("race_year") == season)
    )


def register_temp_view(df: DataFrame, view_name: str, shared: bool = False) -> str:
    """Register a temp view, or a global temp view if `shared`, and return the name to query."""
    if shared:
        df.createOrReplaceGlobalTempView(view_name)
        return f"{df.sparkSession.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
    df.createOrReplaceTempView(view_name)
    return view_name
