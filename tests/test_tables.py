"""Tests for table storage and database management."""

from __future__ import annotations

import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gridlake import storage
from gridlake.operators import layout
from gridlake.operators.merge import upsert
from gridlake.session import scoped_settings
from gridlake.sources.feeds import LAP_TIMES, to_ddl
from gridlake.tables.merged import AmbiguousMergeError, MergedTable
from gridlake.tables.schemas import RACE_BLOCK_PARTITIONING, MAX_RACE_BLOCKS
from gridlake.tables.table import Table, TableSpec
from tests.archives import WEEK_1, WEEK_2, WEEK_4, WEEK_5
from tests.compare import assert_rows, assert_same_table, files_by_partition, local_path

COLUMNS = {"race_id": "BIGINT", "race_year": "INT", "note": "STRING"}
BLOCK_PARTITIONED_SPEC = TableSpec(
    "notes", COLUMNS, ("race_id",), **RACE_BLOCK_PARTITIONING
)
SEASON_PARTITIONED_SPEC = TableSpec(
    "notes", COLUMNS, ("race_id",), partition_by="race_year"
)


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(
        rows, "race_id BIGINT, race_year INT, note STRING"
    )


def test_reading_missing_table_returns_empty_without_creating_it(database):
    table = Table(database, BLOCK_PARTITIONED_SPEC)
    assert table.read().dtypes == [
        ("race_id", "bigint"),
        ("race_year", "int"),
        ("note", "string"),
    ]
    assert table.read().isEmpty()
    assert not table.exists()


def test_append_aligns_columns_by_name_and_casts_to_schema(spark, database):
    table = Table(database, SEASON_PARTITIONED_SPEC)
    table.append(
        spark.sql(
            "SELECT 5 AS note, 'spare' AS extra, '2020' AS race_year, 1 AS race_id"
        )
    )
    assert_rows(table.read(), [(1, 2020, "5")])


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_merge_writes_only_source_rows(spark, database, notes, session_mode):
    table = MergedTable(database, BLOCK_PARTITIONED_SPEC)
    with scoped_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": session_mode}
    ):
        table.merge(notes((1, 2020, "a"), (1001, 2020, "b"), (1002, 2020, "c")))
        base_files = files_by_partition(table.base)
        table.merge(notes((1001, 2020, None), (2001, 2021, "d"), (None, 2021, "e")))
    assert files_by_partition(table.base) == base_files
    assert table.changes.read().count() == 3
    expected = [(1, "a"), (1001, None), (1002, "c"), (2001, "d"), (None, "e")]
    assert_rows(table.read().drop("race_year"), expected)
    assert_rows(spark.sql(f"SELECT race_id, note FROM {table.name}"), expected)


def test_merge_matches_upsert_after_rollback_and_interrupted_compaction(
    spark, database, monkeypatch
):
    rng = random.Random(5)
    table = MergedTable(
        database,
        replace(SEASON_PARTITIONED_SPEC, columns={**COLUMNS, "file_date": "STRING"}),
    )
    states = {}
    for day in (WEEK_1, WEEK_2, WEEK_4, WEEK_5):
        keys = [*rng.sample(range(12), 7), None, None]
        rows = [
            (key, rng.choice([None, 2019, 2020]), rng.choice("ab"), str(day))
            for key in keys
        ]
        source_df = spark.createDataFrame(rows, to_ddl(table.spec.columns)).coalesce(1)
        states[day] = (
            upsert(states[max(states)], source_df, ["race_id"]) if states else source_df
        )
        for _ in range(2 if day == WEEK_2 else 1):
            table.merge(source_df, delivery=day)
        assert_same_table(table.read(), states[day])

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "drop_partitions", lambda *_: 1 / 0)
        table.compact(before=WEEK_5)
    assert_same_table(table.read(), states[WEEK_5])
    table.compact(before=WEEK_5)
    assert_same_table(table.read(), states[WEEK_5])
    table.undo_since(WEEK_5)
    assert table.generations() == []
    assert_same_table(table.base.read(), states[WEEK_4])


def test_compaction_rewrites_only_changed_or_fragmented_partitions(
    spark, database, notes
):
    table = MergedTable(database, BLOCK_PARTITIONED_SPEC)
    table.merge(notes((1, 2020, "a"), (1001, 2020, "b"), (2001, 2020, "c")))
    table.base.append(notes((2002, 2020, "d")))
    table.merge(notes((1001, 2020, "e")))
    untouched = files_by_partition(table)["race_block=0"]
    assert table.compact() == {1, 2}
    files = files_by_partition(table)
    assert files["race_block=0"] == untouched and [
        len(part) for part in files.values()
    ] == [1, 1, 1]
    assert table.compact() == set() and files_by_partition(table) == files
    assert_rows(spark.read.parquet(table.base.location).select("note"), zip("aecd"))


def test_compaction_splits_large_partition_by_target_file_size(spark, database):
    table = MergedTable(database, SEASON_PARTITIONED_SPEC)
    for row_count in (1, 20_000):
        columns = ("id AS race_id", "2020 AS race_year", "sha(string(id)) AS note")
        table.merge(spark.range(row_count).selectExpr(*columns))
    table.compact(target_bytes=200_000)
    sizes = table.base.files()[2020].values()
    assert len(sizes) > 1 and min(sizes) > 100_000 and table.read().count() == 20_000


def test_snapshot_overwrite_replaces_all_partitions(spark, database, notes):
    table = Table(database, replace(SEASON_PARTITIONED_SPEC, snapshot=True))
    with scoped_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        table.overwrite(notes((1, 2019, "a"), (2, 2020, "b")))
        table.overwrite(notes((1, 2020, "a")))
    assert_rows(table.read(), [(1, 2020, "a")])


def test_ambiguous_or_empty_merge_leaves_files_unchanged(database, notes):
    table = MergedTable(database, BLOCK_PARTITIONED_SPEC)
    table.merge(notes((1, 2020, "a")))
    files_before = files_by_partition(table)
    table.merge(notes())
    with pytest.raises(AmbiguousMergeError):
        table.merge(notes((1, 2020, "b"), (1, 2020, "c"), (2, 2020, "d")))
    assert files_by_partition(table) == files_before


def test_merge_rejects_duplicate_key_across_partitions(database, notes):
    with pytest.raises(AmbiguousMergeError):
        MergedTable(database, SEASON_PARTITIONED_SPEC).merge(
            notes((1, 2019, "a"), (1, 2020, "a"))
        )


def test_merge_write_failure_preserves_existing_rows(database, notes):
    def failing_upsert(target, source, keys):
        merged_df = upsert(target, source, keys)
        return merged_df.withColumn("note", F.raise_error("task lost"))

    table = MergedTable(database, BLOCK_PARTITIONED_SPEC)
    table.merge(notes((1, 2020, "a")))
    with pytest.raises(Exception, match="task lost"):
        table.merge(notes((2, 2020, "b")), failing_upsert)
    assert_rows(table.read(), [(1, 2020, "a")])


def test_interrupted_partition_swap_blocks_next_write(database, notes):
    table = Table(database, BLOCK_PARTITIONED_SPEC)
    table.overwrite(notes((1, 2020, "a")))
    notes((1, 2020, "b")).write.parquet(f"{table.location}/.spark-staging-1")
    with pytest.raises(OSError, match="cut off"):
        table.overwrite(notes((2, 2020, "c")))


def test_merge_cleans_up_staging_directories(spark, database, notes):
    def list_staging_dirs():
        return storage.find(
            spark, storage.get_checkpoint_folder(spark), "gridlake-rows-*"
        )

    dirs_before = list_staging_dirs()
    MergedTable(database, BLOCK_PARTITIONED_SPEC).merge(notes((1, 2020, "a")))
    assert list_staging_dirs() == dirs_before


@pytest.mark.parametrize("partition_by", [None, "race_year"])
def test_load_failure_preserves_previous_snapshot(database, notes, partition_by):
    table = Table(
        database, TableSpec("notes", COLUMNS, partition_by=partition_by, snapshot=True)
    )
    table.overwrite(notes((1, 2020, "a")))
    with pytest.raises(Exception, match="unreadable"):
        table.overwrite(
            notes((2, 2020, "b")).withColumn("note", F.raise_error("unreadable"))
        )
    assert_rows(table.read(), [(1, 2020, "a")])


@pytest.mark.parametrize("partition_by", [None, "race_year"])
def test_final_stage_failure_preserves_previous_snapshot(spark, database, partition_by):
    columns = {"race_year": "INT", "day": "DATE"}
    table = Table(
        database, TableSpec("days", columns, partition_by=partition_by, snapshot=True)
    )
    table.overwrite(spark.sql("SELECT 2020 AS race_year, NULL AS day"))
    # With this setting, the failure comes from the Parquet writer, which rejects ancient dates.
    rebase_conf = {"spark.sql.parquet.datetimeRebaseModeInWrite": "EXCEPTION"}
    with scoped_settings(spark, rebase_conf), pytest.raises(Exception, match="ANCIENT"):
        table.overwrite(spark.sql("SELECT 2020 AS race_year, DATE'1000-01-01' AS day"))
    assert_rows(table.read(), [(2020, None)])
    table.overwrite(table.read().limit(0))
    assert table.read().isEmpty()


@pytest.mark.parametrize("reopened", [False, True])
def test_key_changing_partition_leaves_no_stale_rows(database, notes, reopened):
    def open_table(suffix):
        return MergedTable(
            replace(database, name=f"{database.name}_{suffix}"), SEASON_PARTITIONED_SPEC
        )

    open_table("first").merge(
        notes((1, 2018, "a"), (2, 2019, "b"), (3, 2019, "c"), (4, None, "d"))
    )
    moved_rows = [(1, 2020, "a"), (2, 2020, "b"), (4, 2020, "d")]
    footprint = open_table("second" if reopened else "first").merge(notes(*moved_rows))
    assert footprint.vacated == {2018, 2019, None}
    assert_rows(open_table("third").read(), [*moved_rows, (3, 2019, "c")])
    open_table("third").compact()
    assert open_table("third").base.partitions() == {2019, 2020}
    assert open_table("fourth").generations() == []
    assert_rows(open_table("fourth").read(), [*moved_rows, (3, 2019, "c")])


def test_replace_and_delete_apply_to_entire_groups(database, notes):
    table = Table(database, BLOCK_PARTITIONED_SPEC)
    updates_df = notes((1, 2020, "new"), (1, 2020, "new"), (1001, 2020, "new"))
    other_rows = [(2, 2020, "c"), (2001, 2020, "e")]
    table.delete_groups(updates_df, by="race_id")
    initial_df = notes((1, 2020, "a"), (1, 2020, "b"), (1001, 2020, "d"), *other_rows)
    table.replace_groups(initial_df, by="race_id")
    untouched = files_by_partition(table)["race_block=2"]
    for _ in range(2):
        table.replace_groups(
            updates_df.select("note", "race_year", "race_id"), by="race_id"
        )
        assert_rows(table.read(), [*updates_df.collect(), *other_rows])
    for _ in range(2):
        table.delete_groups(updates_df, by="race_id")
        assert_rows(table.read(), other_rows)
    assert files_by_partition(table)["race_block=2"] == untouched


def test_partition_count_is_bounded_for_sparse_ids(spark, database):
    sparse_ids_df = spark.range(50_000).selectExpr("xxhash64(id) AS race_id")
    assert (
        len(Table(database, BLOCK_PARTITIONED_SPEC).partitions_of(sparse_ids_df))
        <= MAX_RACE_BLOCKS
    )


@pytest.mark.parametrize(
    ("task_bytes", "rows_per_file"), [("200k", 10**6), ("64m", 100)]
)
def test_append_splits_only_skewed_partition_by_size_or_row_share(
    spark, database, monkeypatch, task_bytes, rows_per_file
):
    monkeypatch.setattr(layout, "MIN_ROWS_PER_FILE", rows_per_file)
    table = Table(database, BLOCK_PARTITIONED_SPEC)
    skewed_df = spark.range(150_000, numPartitions=8).selectExpr(
        "IF(id % 1000 = 0, 1001, 1) AS race_id",
        "2020 AS race_year",
        "sha(string(id)) AS note",
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes}
    ):
        table.append(skewed_df)
    files = files_by_partition(table)
    assert len(files["race_block=0"]) > 1
    assert len(files["race_block=1"]) == 1
    assert_same_table(
        table.read(), skewed_df.withColumn("race_id", F.expr("bigint(race_id)"))
    )


def test_drop_table_preserves_only_external_data(spark, database, notes, tmp_path):
    database.save_managed("managed", notes((1, 2020, "a")))
    database.save_external("external", notes((1, 2020, "a")), str(tmp_path / "shared"))
    for name in ("managed", "external"):
        spark.sql(f"DROP TABLE {database.qualified(name)}")
    assert not (local_path(database.location) / "managed").exists()
    assert_rows(spark.read.parquet(str(tmp_path / "shared")), [(1, 2020, "a")])
    with pytest.raises(FileExistsError):
        database.save_external("external", notes(), str(tmp_path / "shared"))


def test_reregistering_feed_preserves_raw_files(spark, database, tmp_path):
    csv_path = Path(tmp_path, "the club's laps.csv")
    csv_path.write_text("1,2,3,4,1:30.000,90000\n")
    for _ in range(2):
        table_name = database.register_feed(LAP_TIMES, str(csv_path))
    assert_rows(
        spark.sql(f"SELECT * FROM {table_name}"), [(1, 2, 3, 4, "1:30.000", 90000)]
    )


def test_reset_rejects_database_not_created_by_gridlake(spark, database, notes):
    spark.sql(f"CREATE DATABASE {database.name} LOCATION '{database.location}'")
    managed_df = database.save_managed("kept", notes((1, 2020, "a")))
    with pytest.raises(PermissionError):
        database.reset()
    assert managed_df.count() == 1


def test_reset_rejects_directory_not_created_by_gridlake(database):
    existing_file = local_path(database.location) / "older.txt"
    existing_file.parent.mkdir(parents=True)
    existing_file.write_text("keep")
    for _ in ("before the catalog knows the folder", "and after"):
        with pytest.raises(PermissionError):
            database.reset()
        database.create()
    assert existing_file.exists()


def test_reset_backs_up_files_from_previous_application(database, notes):
    Table(database, BLOCK_PARTITIONED_SPEC).overwrite(notes((1, 2020, "a")))
    (marker,) = local_path(database.location).glob("_made_by_gridlake_in_*")
    marker.rename(marker.with_name("_made_by_gridlake_in_an-earlier-application"))
    reopened_db = replace(database, name=f"{database.name}_reopened")
    reopened_db.reset()
    assert not Table(reopened_db, BLOCK_PARTITIONED_SPEC).exists()
    assert list(
        marker.parents[1].glob("processed.retired-*/notes/race_block=0/*.parquet")
    )


def test_register_feed_rejects_name_conflict_with_managed_table(
    database, notes, tmp_path
):
    managed_df = database.save_managed(LAP_TIMES.name, notes((1, 2020, "a")))
    with pytest.raises(PermissionError):
        database.register_feed(LAP_TIMES, str(tmp_path))
    assert managed_df.count() == 1


def test_rejects_invalid_identifiers(database):
    with pytest.raises(ValueError, match="not a valid"):
        database.qualified("notes; DROP TABLE other")
