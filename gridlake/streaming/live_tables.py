"""Streaming tables maintained from a stream of rows and their corrections.

A correction can arrive arbitrarily late, so no watermark could ever expire this state. It is
therefore kept in partitioned tables rather than in the state store. Each micro-batch keeps the
latest version of every key, so the result is independent of arrival order, batch boundaries and
retries.

Each job function returns a writer; set a checkpoint location and a trigger, then start it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridlake.operators.joins import broadcast_if_small
from gridlake.operators.keys import last_by_key
from gridlake.operators.layout import BUCKET_COLUMN
from gridlake.operators.merge import matched_rows, upsert_latest
from gridlake.operators.snapshots import Dimension
from gridlake.plans.history import latest_delivery_order_sql
from gridlake.plans.marts import standings
from gridlake.sources.feeds import CAR_KEY, LAP_KEY, LAP_TIMES
from gridlake.storage import HIGH_COMPRESSION_CODEC, staged
from gridlake.tables.merged import MergedTable
from gridlake.tables.schemas import RACE_BLOCK_PARTITIONING, stored_fields
from gridlake.tables.table import Table, TableSpec

# Each micro-batch writes only its own rows. They are compacted after this many batches.
BATCHES_PER_COMPACTION = 100

LIVE_LAPS = TableSpec(
    "live_lap_times",
    {**stored_fields(LAP_TIMES), "file_date": "STRING"},
    LAP_KEY,
    merged=True,
    serial="lap",
    **RACE_BLOCK_PARTITIONING,
)
TIMING_BOARD = TableSpec(
    "timing_board",
    {
        "race_id": "BIGINT",
        "driver_id": "BIGINT",
        "laps_seen": "BIGINT",
        "last_lap": "INT",
        "last_position": "INT",
        "missing_laps": "BIGINT",
        "best_ms": "INT",
        "total_ms": "BIGINT",
    },
    CAR_KEY,
    merged=True,
    serial="driver_id",
    **RACE_BLOCK_PARTITIONING,
)
LIVE_RESULTS = TableSpec(
    "live_results",
    {
        "race_id": "BIGINT",
        "driver_id": "BIGINT",
        "result_id": "BIGINT",
        "constructor_id": "BIGINT",
        "position": "INT",
        "points": "FLOAT",
        "file_date": "STRING",
        "race_year": "INT",
    },
    CAR_KEY,
    partition_by="race_year",
    merged=True,
)


def build_lap_upsert_writer(
    laps: DataFrame, live_laps: MergedTable
) -> DataStreamWriter:
    """Build a writer that upserts the latest version of each lap into a `LIVE_LAPS` table."""

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        _upsert_latest(live_laps, batch, "file_date")

    return laps.writeStream.foreachBatch(process_batch)


def timing_board(
    laps: DataFrame, live_laps: MergedTable, board: MergedTable
) -> DataStreamWriter:
    """Build a writer that updates a `TIMING_BOARD` table for the cars affected by each batch."""

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        if partitions := _upsert_latest(live_laps, batch, "file_date"):
            with staged(batch.select(*CAR_KEY).distinct()) as car_keys:
                race_ids = broadcast_if_small(car_keys.select("race_id").distinct())
                race_laps = live_laps.read_among(
                    partitions, lambda df: df.join(race_ids, "race_id", "semi")
                )
                board.merge(
                    aggregate_car_progress(race_laps).join(
                        car_keys.hint("merge"), list(CAR_KEY), "semi"
                    )
                )
            _compact_if_needed(board)

    return laps.writeStream.foreachBatch(process_batch)


def build_team_standings_writer(
    results: DataFrame,
    races: Dimension,
    teams: Dimension,
    live_results: MergedTable,
    table: Table,
) -> DataStreamWriter:
    """Build a writer that recomputes team standings for the seasons affected by each batch.

    Teams are joined only after the merge: a correction that references an unknown team must still
    retract the result it replaces. The calendar must not change over the life of `live_results`.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with_season = races.attach(batch, "race_year")
        if seasons := _upsert_latest(
            live_results, with_season, latest_delivery_order_sql("result_id")
        ):
            with_team = teams.attach(live_results.read(seasons), "name AS team")
            table.overwrite(standings(with_team, table.spec.keys), vacated=seasons)

    return results.writeStream.foreachBatch(process_batch)


def aggregate_car_progress(laps: DataFrame) -> DataFrame:
    """Aggregate each car's laps so far, including a count of missing lap numbers."""
    return laps.groupBy(*CAR_KEY).agg(
        F.expr("count(*) AS laps_seen"),
        F.expr("max(lap) AS last_lap"),
        F.expr("max_by(position, lap) AS last_position"),
        F.expr("greatest(max(lap), 0) - count_if(lap >= 1) AS missing_laps"),
        F.expr("min(milliseconds) AS best_ms"),
        F.expr("sum(milliseconds) AS total_ms"),
    )


def _upsert_latest(table: MergedTable, batch: DataFrame, version: str) -> set:
    """Upsert a batch, keeping the highest `version` of each key, and return its partitions.

    Only stored rows newer than the batch's oldest row can take precedence, so an in-order batch
    needs no per-key comparison. `version` must order by `file_date` first.
    """
    spec, keys = table.spec, table.spec.keys
    latest = last_by_key(
        table.bundle(batch.selectExpr(*spec.columns)), [BUCKET_COLUMN, *keys], version
    )
    with staged(spec.typed(latest), HIGH_COMPRESSION_CODEC) as updates:
        impact = table.footprint(updates, moved_from=(), unambiguous=True)
        if table.exists():
            (min_file_date,) = updates.selectExpr("min(file_date)").first()
            recent = table.versions(impact.touched).filter(
                F.col("file_date") >= min_file_date
            )
            newer_rows = recent.filter(
                F.expr(version) > updates.selectExpr(f"min({version})").scalar()
            )
            if not newer_rows.isEmpty():
                newer_rows = matched_rows(
                    newer_rows, updates, keys, impact.incoming.total()
                )
                updates = upsert_latest(newer_rows, updates, keys, version)
        table.merge_within(impact, updates, shuffle=False)
    _compact_if_needed(table)
    return set(impact.incoming)


def _compact_if_needed(table: MergedTable) -> None:
    if len(table.generations()) >= BATCHES_PER_COMPACTION:
        table.compact()
