"""Test streaming jobs with late-arriving data, split deliveries and retried micro-batches."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from gridlake.sources.archive import Archive
from gridlake.sources.feeds import CONSTRUCTORS, LAP_TIMES, PIT_STOPS, RACES, RESULTS
from gridlake.streaming import event_time, live_tables
from gridlake.streaming.inbox import Inbox, read_stream, replay
from gridlake.tables.merged import MergedTable
from gridlake.tables.schemas import CONSTRUCTOR_STANDINGS
from gridlake.tables.table import Table
from tests import archives
from tests.archives import WEEK_1, WEEK_2, result
from tests.compare import assert_rows, assert_same_table, run_crosscheck_sql


def run_once(writer, checkpoint_dir):
    writer.option("checkpointLocation", str(checkpoint_dir)).trigger(availableNow=True)
    writer.start().awaitTermination()


def test_out_of_order_deliveries_produce_same_tables(
    spark, database, awkward, monkeypatch
):
    monkeypatch.setattr(live_tables, "BATCHES_PER_COMPACTION", 2)
    inbox = Inbox(Archive(spark, awkward), LAP_TIMES)
    laps = MergedTable(database, live_tables.LIVE_LAPS)
    board = MergedTable(database, live_tables.TIMING_BOARD)
    writer = live_tables.timing_board(inbox.stream(), laps, board)
    replay(writer, [inbox], order=sorted(inbox.waiting, reverse=True))
    assert_same_table(
        laps.read(), run_crosscheck_sql(awkward, "stream_lap_times_upsert")
    )
    assert_same_table(
        board.read(), run_crosscheck_sql(awkward, "stream_driver_race_progress")
    )
    assert len(laps.generations()) == len(board.generations()) == 1


def test_restart_completes_partially_failed_batch(
    spark, database, tmp_path, monkeypatch
):
    feeds = archives.make_two_week_feeds()
    feeds["results"] = [
        result(WEEK_1, 1, 100, 1, 1, 1, 25),
        result(WEEK_1, 2, 2000, 1, 1, 1, 25),
        result(WEEK_2, 1, 100, 1, 2, 2, 18),
        result(WEEK_2, 2, 2000, 1, 404, 1, 25),
    ]
    archive = Archive(spark, archives.write(tmp_path / "archive", **feeds))
    inbox = Inbox(archive, RESULTS)
    live = MergedTable(database, live_tables.LIVE_RESULTS)
    standings = Table(database, CONSTRUCTOR_STANDINGS)
    races = archive.latest(RACES)
    teams = archive.latest(CONSTRUCTORS)
    writer = live_tables.build_team_standings_writer(
        inbox.stream(), races, teams, live, standings
    )

    inbox.receive(WEEK_1)
    run_once(writer, tmp_path / "checkpoint")
    assert_rows(standings.read(), [(2020, "Apex", 25, 1, 1), (2021, "Apex", 25, 1, 1)])
    inbox.receive(WEEK_2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(live_tables, "standings", lambda *_: 1 / 0)
        run_once(writer, tmp_path / "checkpoint")
    run_once(writer, tmp_path / "checkpoint")
    # One result was reassigned to another team and the other to an unknown team, so the standings
    # no longer have rows for Apex or for 2021.
    assert_rows(standings.read(), [(2020, "Borea", 18, 0, 1)])


def test_batch_deduplication_reduces_duplicates_and_keeps_distinct_rows(spark):
    df = spark.range(30_000, numPartitions=2).selectExpr(
        "IF(id < 5, id, NULL) AS number", "IF(id % 2 = 0, '', NULL) AS text"
    )
    deduplicated = event_time.deduplicate_within_batches(df)
    assert deduplicated.count() < 20
    assert_same_table(deduplicated.distinct(), df.distinct())


def test_stream_join_emits_each_match_once_when_delivery_spans_batches(spark, tmp_path):
    driver_key = {"raceId": 1, "driverId": 1}
    laps = [{**driver_key, "lap": lap, "milliseconds": 100} for lap in (1, 1, 2, 3)]
    stops = [
        {**driver_key, "lap": lap, "milliseconds": 20 + lap} for lap in (3, 2, 2, 1)
    ]
    streams = []
    for feed in (PIT_STOPS, LAP_TIMES):
        (tmp_path / feed.name).mkdir()
        streams.append(read_stream(spark, feed, str(tmp_path / feed.name)))
    output = str(tmp_path / "pairs")
    writer = (
        event_time.join_stops_with_laps(*streams)
        .writeStream.format("parquet")
        .option("path", output)
    )
    for part, rows in enumerate(zip(stops, laps)):
        for feed, row in zip((PIT_STOPS, LAP_TIMES), rows):
            archives.write_table(
                tmp_path / feed.name / f"{part}.parquet", feed.fields, [row]
            )
        run_once(writer, tmp_path / "checkpoint")
    assert_rows(
        spark.read.parquet(output).select("lap", "driving_ms"),
        [(1, 79), (2, 78), (3, 77)],
    )


def test_backlog_is_read_in_batches_of_bounded_size(spark, tmp_path):
    (tmp_path / "laps").mkdir()
    for lap in range(3):
        archives.write_table(
            tmp_path / "laps" / f"{lap}.parquet", LAP_TIMES.fields, [{"lap": lap}]
        )
    batch_sizes = []
    laps = read_stream(spark, LAP_TIMES, str(tmp_path / "laps"), batch_bytes=1)
    writer = laps.writeStream.foreachBatch(
        lambda batch, _: batch_sizes.append(batch.count())
    )
    run_once(writer, tmp_path / "checkpoint")
    assert batch_sizes == [1, 1, 1]
