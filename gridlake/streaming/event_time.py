"""Stateful event-time streaming transformations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.times import window_columns
from gridlake.operators.snapshots import Dimension
from gridlake.sources.feeds import CAR_KEY, LAP_KEY
from gridlake.tables.table import TableSpec

MATCH_WITHIN_DAYS = 7
LAPS_PER_CHUNK = 64

WEEKLY_ENTRIES = TableSpec(
    "weekly_entries",
    {
        "window_start": "TIMESTAMP",
        "window_end": "TIMESTAMP",
        "entries": "BIGINT",
        "first_start": "TIMESTAMP",
        "last_start": "TIMESTAMP",
    },
    snapshot=True,
)


def count_entries_by_race(results: DataFrame) -> DataFrame:
    """Count distinct cars per race. Use complete output mode.

    Results can arrive years late and must still be counted, so there is no watermark and the state
    store keeps one key per car. Partial aggregation before the shuffle avoids skew from races with
    many entries.
    """
    cars = deduplicate_within_batches(results.select(*CAR_KEY)).dropDuplicates()
    return cars.groupBy("race_id").agg(F.expr("count(*) AS entries"))


def weekly_entries(entries: DataFrame, races: Dimension) -> DataFrame:
    """Aggregate a batch of `count_entries_by_race` output into weekly windows by race start."""
    return (
        races.attach(entries, "race_timestamp")
        .filter("race_timestamp IS NOT NULL")
        .withColumns(window_columns("race_timestamp"))
        .groupBy("window_start", "window_end")
        .agg(
            F.expr("sum(entries) AS entries"),
            F.expr("min(race_timestamp) AS first_start"),
            F.expr("max(race_timestamp) AS last_start"),
        )
    )


def join_stops_with_laps(pit_stops: DataFrame, laps: DataFrame) -> DataFrame:
    """Join each version of a pit stop to every version of its lap delivered within a week of it.

    Deliveries must arrive in date order so that watermarks can evict state too old to match.
    Few laps end in a pit stop, so laps are buffered only in the join state and deduplicated after
    the join. State cost scales with row count, so the join stores one row per chunk of a car's
    laps.
    """
    stops = (
        _with_one_day_watermark(_with_lap_chunk(pit_stops)).dropDuplicates().alias("s")
    )
    lap_chunks = _with_one_day_watermark(pack_laps(laps)).alias("l")
    max_gap = f"INTERVAL {MATCH_WITHIN_DAYS * 24} HOURS"
    key_condition = " AND ".join(f"s.{key} = l.{key}" for key in (*CAR_KEY, "stretch"))
    time_condition = f"s.delivered >= l.delivered - {max_gap} AND s.delivered <= l.delivered + {max_gap}"
    joined_df = stops.join(
        lap_chunks, F.expr(f"{key_condition} AND {time_condition}")
    ).selectExpr(
        "s.*",
        "inline(filter(l.laps, one -> one.lap = s.lap)) AS (pit_lap, position, lap_time, lap_ms)",
        "l.file_date AS lap_file_date",
    )
    return joined_df.dropDuplicates().selectExpr(
        *LAP_KEY,
        "stop",
        "milliseconds AS stop_ms",
        "file_date AS stop_file_date",
        "position",
        "lap_ms",
        "lap_file_date",
        "bigint(lap_ms) - milliseconds AS driving_ms",
    )


def pack_laps(laps: DataFrame) -> DataFrame:
    """Collect a `laps` array per car, lap chunk (`stretch`) and delivery within each Arrow batch.

    This is stateless and needs no shuffle. A chunk spanning several batches yields a row from each.
    """
    keys = [*CAR_KEY, "stretch", "file_date"]
    df = _with_lap_chunk(laps).selectExpr(
        *keys, "struct(lap, position, time, milliseconds) AS one"
    )

    def collect_laps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = (
                pa.table(batch)
                .select(keys)
                .append_column("row", [np.arange(len(batch))])
            )
            groups = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "list")]
            )
            indices = groups["row_list"].combine_chunks()
            lap_lists = pa.ListArray.from_arrays(
                indices.offsets, batch["one"].take(indices.values)
            )
            yield from groups.select(keys).append_column("laps", lap_lists).to_batches()

    return df.mapInArrow(
        collect_laps, df.selectExpr(*keys, "array(one) AS laps").schema.toNullable()
    )


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming `dropDuplicates` has no map-side deduplication, so every copy of a row would otherwise
    be shuffled to the single task that holds its state.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def _with_lap_chunk(df: DataFrame) -> DataFrame:
    """Drop rows with nulls in the lap key and add the lap's chunk index as `stretch`."""
    chunk_index = F.expr(f"lap DIV {LAPS_PER_CHUNK}")
    return df.dropna(subset=list(LAP_KEY)).withColumn("stretch", chunk_index)


def _with_one_day_watermark(df: DataFrame) -> DataFrame:
    """Add a watermark with a one-day delay so that a delivery can span several micro-batches."""
    midnight_utc = F.expr("timestamp_seconds(unix_date(file_date) * 86400L)")
    return df.withColumn("delivered", midnight_utc).withWatermark("delivered", "1 day")
