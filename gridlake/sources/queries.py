"""Queries that read raw files and uploads. Each takes a session and an archive folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake import storage
from gridlake.operators.summaries import union_labelled
from gridlake.session import run_concurrently
from gridlake.sources import uploads
from gridlake.sources.archive import Archive
from gridlake.sources.feeds import (
    CIRCUITS,
    CONSTRUCTORS,
    DRIVERS,
    FEEDS,
    LAP_TIMES,
    PIT_STOPS,
    QUALIFYING,
    RACES,
    RESULTS,
    Feed,
)
from gridlake.sources.raw import write_files
from gridlake.tables.database import Database


def read_circuits_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read uploaded circuits from CSV with a header and quoted fields."""
    return uploads.parse_uploads(Archive(spark, sf_dir).uploads(), CIRCUITS)


def read_races_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read uploaded races from CSV. Invalid dates become null."""
    return uploads.parse_uploads(Archive(spark, sf_dir).uploads(), RACES)


def read_lap_times_csv_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read uploaded lap times from headerless CSV files, mapping fields by position."""
    return uploads.parse_uploads(Archive(spark, sf_dir).uploads(), LAP_TIMES)


def read_csv_untyped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read uploaded circuits as string columns, including the header rows."""
    return uploads.parse_untyped_csv(Archive(spark, sf_dir).uploads(), CIRCUITS)


def read_results_json_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read uploaded results from JSON Lines files."""
    return uploads.parse_uploads(Archive(spark, sf_dir).uploads(), RESULTS)


def read_drivers_nested_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read uploaded drivers, flattening the `name` struct into `forename` and `surname`."""
    drivers = uploads.parse_uploads(Archive(spark, sf_dir).uploads(), DRIVERS)
    return drivers.selectExpr(
        *["name.*" if name == "name" else name for name in drivers.columns]
    )


def read_pit_stops_multiline_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read uploaded pit stops, where each file is one multiline JSON document."""
    return uploads.parse_uploads(Archive(spark, sf_dir).uploads(), PIT_STOPS)


def read_qualifying_json_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read uploaded qualifying JSON files, including each row's source file name."""
    return uploads.parse_uploads(
        Archive(spark, sf_dir).uploads(), QUALIFYING, ["file_name"]
    )


def quarantine_bad_result_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate uploaded result lines before loading and return quarantined lines with reasons."""
    folder = f"{storage.create_scratch_folder(spark, 'screening')}/results"
    _, rejected = uploads.quarantine_invalid_result_lines(
        Archive(spark, sf_dir).uploads(), folder
    )
    return rejected


def json_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the fields and types in JSON uploads to detect drift from the declared schemas."""
    uploads_df = Archive(spark, sf_dir).uploads()
    return uploads.profile_json_fields(uploads_df, [CONSTRUCTORS, DRIVERS, RESULTS])


def register_raw_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each feed as raw files, register it as an external table and return summary counts."""
    archive = Archive(spark, sf_dir)
    database = Database.scratch(spark, "raw")
    folder = storage.create_scratch_folder(spark, "feeds")

    def register_and_count(feed: Feed) -> tuple[str, DataFrame]:
        path = f"{folder}/{feed.path}"
        write_files(archive.rows(feed), feed, path)
        table = database.register_feed(feed, path)
        numeric_cols = feed.fields_of_type("INT", "BIGINT", "FLOAT", "DOUBLE")
        return feed.name, spark.sql(
            f"""SELECT count(*) AS row_count,
                       count(DISTINCT {next(iter(feed.fields))}) AS distinct_ids,
                       {" + ".join(f"count({name})" for name in numeric_cols)} AS numeric_values
                FROM {table}"""
        )

    database.create()
    return union_labelled(
        dict(run_concurrently(spark, register_and_count, FEEDS)), "table_name"
    )
