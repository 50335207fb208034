"""Tests that loads, reads and checks minimize data movement without changing their results."""

from __future__ import annotations

import gzip
import re

import pytest

from gridlake.analytics import race_control
from gridlake.operators import keys, layout
from gridlake.operators.summaries import checksum
from gridlake.plans import club_uploads, history, ingest, marts, weekends
from gridlake.plans.loading import merge_delivery
from gridlake.plans.restore import backfill
from gridlake.sources import raw
from gridlake.sources.archive import UPLOADS_SCHEMA, Archive
from gridlake.sources.feeds import LAP_TIMES, PIT_STOPS, RACES, RESULTS
from gridlake.streaming import event_time, live_tables
from gridlake.streaming.inbox import read_stream
from gridlake.tables import merged, schemas
from gridlake.tables.table import Table, TableSpec
from tests import archives
from tests.archives import WEEK_1, WEEK_2
from tests.compare import assert_rows, assert_same_table, local_path


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def laps(spark):
    """Return a factory that builds race 1 lap times from (driver_id, lap, position) tuples."""

    def build(*rows, day=WEEK_1):
        df = spark.createDataFrame(
            rows, "driver_id BIGINT, lap INT, position INT"
        ).coalesce(1)
        return df.selectExpr(
            "1L AS race_id",
            "*",
            "'1:30.000' AS time",
            "90000 AS milliseconds",
            "'timing' AS data_source",
            f"'{day}' AS file_date",
            "timestamp(NULL) AS ingestion_date",
        )

    return build


@pytest.fixture
def written(monkeypatch):
    """Capture the last DataFrame written to each table, keyed by table name."""
    original_insert, writes = Table._insert, {}

    def insert_spy(table, df, overwrite):
        writes[table.spec.name] = df
        original_insert(table, df, overwrite)

    monkeypatch.setattr(Table, "_insert", insert_spy)
    return writes


def to_archive_schema(laps_df):
    df = laps_df.selectExpr(*laps_df.columns[:6], "date(file_date)")
    return df.toDF(*LAP_TIMES.fields, "file_date")


def test_deliveries_land_as_small_gzip_files(lake, laps, monkeypatch):
    monkeypatch.setattr(raw, "ROWS_PER_GZIP_FILE", 4)
    source_df = to_archive_schema(laps(*[(1, lap, 1) for lap in range(10)]))
    lake.raw.land(LAP_TIMES, source_df)
    files = local_path(lake.raw.path(LAP_TIMES, WEEK_1)).glob("part-*")
    assert sorted(
        gzip.decompress(file.read_bytes()).count(b"\n") for file in files
    ) == [2, 4, 4]
    assert_same_table(lake.raw.read(LAP_TIMES, WEEK_1), source_df.drop("file_date"))


def test_initial_load_shuffles_once_and_splits_skewed_race(
    lake, laps, plan_of, written, monkeypatch
):
    monkeypatch.setattr(layout, "MAX_ROWS_PER_BUNDLE", 20)
    table = lake.table(LAP_TIMES)
    rows = [(driver, 1, 1) for driver in range(50)]
    deduplicated_df = ingest._deduplicate_for_write(laps(*rows * 2), LAP_TIMES, table)
    assert plan_of(deduplicated_df).count("Exchange") == 1
    lake.raw.land(LAP_TIMES, to_archive_schema(laps(*rows * 2)))
    ingest.ingest_feed(lake, LAP_TIMES, WEEK_1)
    assert "Exchange" not in plan_of(written["lap_times_base"])
    assert len(table.base.files()[0]) > 1
    assert_rows(table.read().select("driver_id", "lap", "position"), rows)


def test_bitmap_key_count_flags_only_duplicate_keys(lake, laps):
    table = lake.table(LAP_TIMES)
    distinct_rows = [
        (1, lap, 1) for lap in (-(2**31), -64, -1, 0, 31, 32, 63, 64, 2**31 - 1)
    ]
    footprint = table.footprint(laps(*distinct_rows, *[(1, None, 1), (None, 1, 1)] * 2))
    assert footprint.incoming == {0: 11} and not footprint.ambiguous
    assert table.footprint(laps(*distinct_rows, (1, 63, 2))).ambiguous


def test_read_with_many_changes_shuffles_once_and_matches_view(
    spark, lake, laps, plan_of, monkeypatch
):
    monkeypatch.setattr(merged, "FEW_CHANGES_BYTES", 0)
    table = lake.table(LAP_TIMES)
    table.fill(laps((1, 1, 1), (1, 2, 1), (1, 3, 1), (None, 1, 1)))
    for _ in range(2):
        table.change(
            laps((1, 2, None), (None, 1, 2), (None, 1, 3), day=WEEK_2), laps((1, 3, 1))
        )
    assert plan_of(table.read()).count("Exchange") == 1
    expected = [(1, 1, 1), (1, 2, None), (None, 1, 1), (None, 1, 2), (None, 1, 3)]
    for df in (table.read(), spark.table(table.name)):
        assert_rows(df.select("driver_id", "lap", "position"), expected)


def test_large_table_read_shuffles_only_updated_keys(lake, laps, monkeypatch):
    table, shuffled_dfs = lake.table(LAP_TIMES), []
    table.fill(laps(*[(1, lap, 1) for lap in range(100)]))
    table.change(laps((1, 70, 2), (1, 100, 1), day=WEEK_2))

    def bundled_spy(df, *args):
        shuffled_dfs.append(df)
        return layout.bundled(df, *args)

    monkeypatch.setattr(merged, "size_in_bytes", lambda spark, path: 1 << 30)
    monkeypatch.setattr(merged, "bundled", bundled_spy)
    expected = [(lap, 2 if lap == 70 else 1) for lap in range(101)]
    assert_rows(table.read().select("lap", "position"), expected)
    (versions_df,) = shuffled_dfs
    assert_rows(versions_df.select("lap", "position"), [(70, 1), (70, 2)])


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_large_table_read_matches_view_despite_bitmap_collisions(
    spark, lake, laps, monkeypatch, words
):
    monkeypatch.setattr(merged, "size_in_bytes", lambda spark, path: 1 << 30)
    monkeypatch.setattr(keys, "BITMAP_WORDS", words)
    table = lake.table(LAP_TIMES)
    lap_numbers = (None, -(2**31), -1, 0, 63, 64, 2**31 - 1)
    table.fill(
        laps(*[(driver, lap, 1) for driver in (None, 1, 2) for lap in lap_numbers])
    )
    for position in (2, None):
        updates = [
            (driver, lap, position)
            for driver in (None, 1, 3)
            for lap in lap_numbers[::2]
        ]
        table.change(
            laps(*updates, day=WEEK_2), laps((2, 0, 1), (2, 63, 1), (position, 9, 1))
        )
    table.change(laps((2, 0, 7), (4, 1, 1), day=WEEK_2))
    view_df = spark.table(table.name).select(*table.spec.columns)
    assert view_df.count() == 30
    for partitions in (None, {0}):
        assert_same_table(table.read(partitions), view_df)
    assert table.read({1}).isEmpty()


@pytest.mark.usefixtures("crowded")
def test_small_set_of_ambiguous_keys_is_quarantined_without_shuffle(
    lake, laps, plan_of, written
):
    table = lake.table(LAP_TIMES)
    merge_delivery(table, laps((1, 1, 1), (1, 1, 2), (1, 2, 3)), WEEK_1)
    for name in ("lap_times_base", "lap_times_quarantine"):
        assert "hashpartitioning" not in plan_of(written[name])
    assert_rows(table.read().select("position"), [(3,)])
    assert_rows(
        lake.spark.table(f"{table.name}_quarantine").select("position"), [(1,), (2,)]
    )


def test_key_filter_is_applied_before_shuffle(spark, lake, laps, plan_of):
    table = lake.table(LAP_TIMES)
    table.fill(laps((1, 1, 1), (1, 2, 1), (2, 1, 2)))
    table.change(laps((1, 2, 5), (2, 1, 6), day=WEEK_2))
    drivers_df = spark.sql("SELECT 1L AS driver_id").hint("broadcast")
    filtered_df = table.read_among(
        {0}, lambda df: df.join(drivers_df, "driver_id", "semi")
    )
    post_shuffle, pre_shuffle = plan_of(filtered_df).split("Exchange hashpartitioning")
    assert "LeftSemi" in pre_shuffle and "LeftSemi" not in post_shuffle
    assert_rows(
        filtered_df.select("driver_id", "lap", "position"), [(1, 1, 1), (1, 2, 5)]
    )


def test_compaction_shuffles_small_partition_once(lake, laps, plan_of, monkeypatch):
    table = lake.table(LAP_TIMES)
    original_insert = Table._insert
    plans = []
    table.fill(laps((1, 1, 1), (1, 2, 1)))
    table.change(laps((1, 2, 5), day=WEEK_2))

    def insert_spy(target, df, overwrite):
        plans.append(plan_of(df))
        original_insert(target, df, overwrite)

    monkeypatch.setattr(Table, "_insert", insert_spy)
    table.compact()
    assert [plan.count("Exchange") for plan in plans] == [1]
    assert_rows(table.base.read().select("lap", "position"), [(1, 1), (2, 5)])


def test_checksum_depends_on_null_position_but_not_row_order(laps):
    assert checksum(laps((1, None, 2))) != checksum(laps((1, 2, None)))
    assert checksum(laps((1, 1, 1), (2, 2, 2))) == checksum(laps((2, 2, 2), (1, 1, 1)))


def test_upsert_joins_existing_rows_only_for_late_batches(
    database, laps, plan_of, written
):
    table = merged.MergedTable(database, live_tables.LIVE_LAPS)
    for batch_df in (laps((1, 1, 1)), laps((1, 1, 2), day=WEEK_2)):
        live_tables._upsert_latest(table, batch_df, "file_date")
    assert "Join" not in plan_of(written["live_lap_times_changes"])
    live_tables._upsert_latest(table, laps((1, 1, 1), (1, 2, 3)), "file_date")
    assert_rows(table.read().select("lap", "position"), [(1, 2), (2, 3)])


def test_json_documents_are_built_without_shuffle(spark, awkward, plan_of):
    stops_df = Archive(spark, awkward).rows(PIT_STOPS)
    documents_df = raw._to_json_documents(stops_df, PIT_STOPS, ["file_date"])
    assert "Exchange" not in plan_of(documents_df)
    parse_expr = f"inline(from_json(text, 'ARRAY<STRUCT<{PIT_STOPS.schema}>>'))"
    assert_same_table(documents_df.selectExpr(parse_expr, "file_date"), stops_df)


def test_race_weekend_refresh_avoids_full_table_scans(lake, laps, monkeypatch):
    table = lake.table(LAP_TIMES)
    with monkeypatch.context() as patch:
        patch.delattr(merged.MergedTable, "read")
        for day, rows in (
            (WEEK_1, [(1, 1, 1), (2, 1, 2)]),
            (WEEK_2, [(1, 1, 2), (1, 2, 2)]),
        ):
            table.change(laps(*rows, day=day), delivery=day)
            weekends.refresh_race_weekends(lake, day)
    weekends_df = (
        lake.mart(schemas.RACE_WEEKENDS).read().select("driver_id", "laps", "file_date")
    )
    assert_rows(weekends_df, [(1, 2, str(WEEK_2)), (2, 1, str(WEEK_1))])


@pytest.mark.usefixtures("crowded")
@pytest.mark.parametrize("look_up", [marts.describe_results, marts.score_results])
def test_results_join_constructors_and_drivers_before_races(
    spark, awkward, plan_of, look_up
):
    archive = Archive(spark, awkward)
    plan = plan_of(look_up(archive.history(RESULTS), archive.latest_dimensions()))
    offsets = [
        plan.index(f"SortMergeJoin [{key}_id")
        for key in ("race", "driver", "constructor")
    ]
    assert offsets == sorted(offsets)


def test_stream_join_keeps_one_state_row_per_lap_bucket(spark, tmp_path):
    key, streams = {"raceId": 1, "driverId": 1}, []
    for feed, lap_numbers in ((PIT_STOPS, (63, 64, 500)), (LAP_TIMES, range(128))):
        (tmp_path / feed.name).mkdir()
        rows = [
            {**key, "lap": lap, "milliseconds": lap if lap % 2 else None}
            for lap in lap_numbers
        ]
        archives.write_table(tmp_path / feed.name / "0.parquet", feed.fields, rows)
        streams.append(read_stream(spark, feed, str(tmp_path / feed.name)))
    writer = event_time.join_stops_with_laps(*streams).writeStream.trigger(
        availableNow=True
    )
    query = writer.start(
        str(tmp_path / "pairs"), checkpointLocation=str(tmp_path / "checkpoint")
    )
    query.awaitTermination()
    assert (
        max(state.numRowsTotal for state in query.recentProgress[0].stateOperators)
        == 3 + 2
    )
    joined_df = spark.read.parquet(str(tmp_path / "pairs"))
    assert_rows(joined_df.select("lap", "lap_ms"), [(63, 63), (64, None)])


def test_backfill_merges_and_partitions_facts_in_one_shuffle(
    spark, lake, awkward, plan_of, written
):
    backfill(Archive(spark, awkward), lake)
    for name in ("lap_times", "pit_stops", "qualifying"):
        assert plan_of(written[f"{name}_base"]).count("Exchange") == 1


def test_small_race_overtake_count_shuffles_once_and_matches_large_race_path(
    spark, plan_of, monkeypatch
):
    df = spark.range(600, numPartitions=2).selectExpr(
        "IF(id < 60, 1L, 2L) AS race_id",
        "nullif(id DIV 12, 3) AS driver_id",
        "int(id % 12) AS lap",
        "nullif(pmod(hash(id), 9), 0) AS position",
    )
    laps_df = df.filter("hash(driver_id, lap) % 9 != 0")
    stops_df = df.filter("position = lap")
    monkeypatch.setattr(race_control, "SMALL_FIELD", 1000)
    overtakes_df = race_control.count_overtakes(laps_df, stops_df)
    assert plan_of(overtakes_df).count("Exchange hashpartitioning") == 1
    expected = race_control._count_passes_in_large_races(laps_df, stops_df).toArrow()
    assert_same_table(overtakes_df, expected)
    monkeypatch.setattr(race_control, "SMALL_FIELD", 15)
    assert_same_table(race_control.count_overtakes(laps_df, stops_df), expected)


@pytest.mark.usefixtures("crowded")
def test_mart_read_colocates_rows_by_season_and_driver(
    spark, lake, awkward, monkeypatch
):
    monkeypatch.setattr(merged, "FEW_CHANGES_BYTES", 0)
    mart = lake.mart(schemas.RACE_RESULTS)
    mart.fill(history.race_results(Archive(spark, awkward)))
    mart.change(mart.read().filter("position = 1"))
    assert_same_table(mart.read(), spark.table(mart.name).select(*mart.spec.columns))
    rows = (
        mart.read()
        .selectExpr("race_year", "driver_name", "spark_partition_id()")
        .collect()
    )
    key_partitions = {tuple(row) for row in rows if row.driver_name is not None}
    assert len(key_partitions) == len({row[:2] for row in key_partitions}) > 0


@pytest.mark.usefixtures("crowded")
def test_scored_results_avoid_sort_aggregate_in_join_stage(spark, awkward, plan_of):
    plan = plan_of(history.scored_results(Archive(spark, awkward)))
    assert "SortAggregate" not in plan.partition("Exchange")[2]


@pytest.mark.parametrize(("races", "broadcast"), [(100, True), (60_000, False)])
def test_snapshot_broadcast_depends_on_row_count_not_file_size(
    spark, tmp_path, plan_of, races, broadcast
):
    races_df = spark.range(2 * races).selectExpr(
        "id DIV 2 AS raceId",
        "int(2020 + id % 2) AS year",
        f"IF(id % 2 = 0, DATE'{WEEK_1}', DATE'{WEEK_2}') AS file_date",
    )
    races_df.write.parquet(str(tmp_path / "races.parquet"))
    facts_df = spark.range(1_200_000).selectExpr(
        f"id % {races} AS race_id",
        f"date_add(DATE'{WEEK_1}', int(id % 12) - 1) AS file_date",
    )
    joined_df = Archive(spark, tmp_path).snapshots(RACES).attach(facts_df, "race_year")
    assert ("BroadcastHashJoin" in plan_of(joined_df)) == broadcast
    assert_rows(
        joined_df.groupBy("race_year").count(), [(2020, 700_000), (2021, 400_000)]
    )


def test_partition_size_defaults_do_not_override_session_settings(spark, empty):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1g")
    Archive(session, empty)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "1g"


@pytest.mark.usefixtures("crowded")
def test_stale_row_lookup_shuffles_only_races_that_changed_partition(
    spark, database, plan_of, written
):
    columns = {"race": "INT", "car": "INT", "season": "INT"}
    spec = TableSpec("cars", columns, ("race", "car"), partition_by="season")
    table = merged.MergedTable(database, spec)
    for rows in (
        [(1, 1, 2020), (1, 2, 2020), (2, 1, 2020)],
        [(1, 1, 2021), (2, 1, 2020)],
    ):
        table.merge(spark.createDataFrame(rows, list(columns)))
    assert re.search("BroadcastHashJoin .*LeftSemi", plan_of(written["cars_changes"]))
    assert_rows(table.read(), [(1, 1, 2021), (1, 2, 2020), (2, 1, 2020)])


def test_upload_file_count_is_bounded_for_sparse_race_ids(spark, database):
    body = "\n".join(f"{1000 * race},1,1,1,1:30.000,90000" for race in range(100))
    uploads_df = spark.createDataFrame(
        [(1, "lap_times", "laps.csv", body, WEEK_1)], UPLOADS_SCHEMA
    )
    assert_rows(
        club_uploads.load_uploads(uploads_df, database).select("stored"), [(100,)]
    )
    table = merged.MergedTable(database, club_uploads.upload_table(LAP_TIMES))
    assert sum(map(len, table.base.files().values())) == 32
