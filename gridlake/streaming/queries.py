"""Streaming jobs replayed over an archive, stopping and restarting after each delivery.

Each function takes a session and an archive directory, and returns the job's final output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake import storage
from gridlake.session import run_concurrently
from gridlake.sources.archive import Archive
from gridlake.sources.feeds import CONSTRUCTORS, LAP_TIMES, PIT_STOPS, RACES, RESULTS
from gridlake.streaming import event_time, live_tables
from gridlake.streaming.inbox import Inbox, replay
from gridlake.tables.database import Database
from gridlake.tables.merged import MergedTable, open_table
from gridlake.tables.schemas import CONSTRUCTOR_STANDINGS
from gridlake.tables.table import Table, TableSpec


def stream_lap_times_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert lap times into the lap table as files arrive."""
    laps = Inbox(Archive(spark, sf_dir), LAP_TIMES)
    (table,) = _open_tables(spark, live_tables.LIVE_LAPS)
    replay(live_tables.build_lap_upsert_writer(laps.stream(), table), [laps])
    return table.read()


def stream_driver_race_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a per-car timing board that handles late, missing and corrected laps."""
    laps = Inbox(Archive(spark, sf_dir), LAP_TIMES)
    live_laps, board = _open_tables(
        spark, live_tables.LIVE_LAPS, live_tables.TIMING_BOARD
    )
    replay(live_tables.timing_board(laps.stream(), live_laps, board), [laps])
    return board.read()


def stream_constructor_standings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update team standings as results and their corrections arrive."""
    archive = Archive(spark, sf_dir)
    results = Inbox(archive, RESULTS)
    races, teams = archive.latest_dimensions([RACES, CONSTRUCTORS]).values()
    live_results, table = _open_tables(
        spark, live_tables.LIVE_RESULTS, CONSTRUCTOR_STANDINGS
    )
    replay(
        live_tables.build_team_standings_writer(
            results.stream(), races, teams, live_results, table
        ),
        [results],
    )
    return table.read()


def stream_weekly_race_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count race entries per race week, handling late and duplicate results."""
    archive = Archive(spark, sf_dir)
    results = Inbox(archive, RESULTS)
    (table,) = _open_tables(spark, event_time.WEEKLY_ENTRIES)
    races = archive.latest(RACES)

    def process_batch(entries: DataFrame, _batch_id: int) -> None:
        with storage.staged(entries) as entries:
            table.overwrite(event_time.weekly_entries(entries, races))

    writer = event_time.count_entries_by_race(results.stream()).writeStream.outputMode(
        "complete"
    )
    replay(writer.foreachBatch(process_batch), [results])
    return table.read()


def stream_pit_stop_laps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the pit stop and lap streams to split each pit lap into stop time and driving time."""
    archive = Archive(spark, sf_dir)
    stops, laps = run_concurrently(
        spark, lambda feed: Inbox(archive, feed), [PIT_STOPS, LAP_TIMES]
    )
    pit_laps = event_time.join_stops_with_laps(stops.stream(), laps.stream())
    output_path = storage.create_scratch_folder(spark, "pit-laps")
    replay(
        pit_laps.writeStream.format("parquet").option("path", output_path),
        [stops, laps],
    )
    return spark.read.schema(pit_laps.schema).parquet(output_path)


def _open_tables(spark: SparkSession, *specs: TableSpec) -> list[Table | MergedTable]:
    database = Database.scratch(spark, "live")
    return [open_table(database, spec) for spec in specs]
