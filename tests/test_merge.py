"""Row-level semantics of deduplication, merges and snapshot lookups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from gridlake.operators import keys, merge
from gridlake.operators.snapshots import SnapshotHistory
from tests.compare import assert_rows

VERSIONS_SCHEMA = "id INT, value STRING, batch INT"


def test_deduplication_preserves_nulls_in_selected_row(spark):
    versions = [(1, "old", 1), (1, None, 2), (1, None, 2), (None, "x", 1)]
    df = spark.createDataFrame(versions, VERSIONS_SCHEMA)
    assert_rows(keys.last_by_key(df, ["id"], "batch"), [(1, None, 2), (None, "x", 1)])
    assert_rows(keys.first_by_key(df, ["id"], "batch"), [(1, "old", 1), (None, "x", 1)])
    assert_rows(keys.duplicate_keys(df, ["id"]), [(1, 3)])


def test_null_keys_are_not_treated_as_duplicates(spark):
    duplicates = [(1, "a", 1), (1, "b", 1)]
    valid = [(2, "c", 1), (None, "d", 1), (None, "e", 1)]
    df = spark.createDataFrame(duplicates + valid, VERSIONS_SCHEMA)
    accepted, rejected = keys.split_duplicate_keys(df, ["id"])
    assert_rows(accepted, valid)
    assert_rows(rejected, duplicates)


def test_upsert_replaces_whole_rows_and_never_matches_null_keys(spark):
    target = spark.createDataFrame(
        [(1, "a", 1), (2, "b", 1), (None, "c", 1)], VERSIONS_SCHEMA
    )
    source = spark.createDataFrame(
        [(2, None, 2), (3, "d", 2), (None, "c", 2)], VERSIONS_SCHEMA
    )
    expected = [(1, "a", 1), (2, None, 2), (3, "d", 2), (None, "c", 1), (None, "c", 2)]
    merged = merge.upsert(target, source.select("batch", "value", "id"), ["id"])
    assert_rows(merged, expected)
    assert_rows(merge.upsert(merged, source, ["id"]), [*expected, (None, "c", 2)])


def test_upsert_latest_keeps_newest_version(spark):
    target = spark.createDataFrame([(1, "new", 2), (2, "old", 1)], VERSIONS_SCHEMA)
    source = spark.createDataFrame([(1, "old", 1), (2, None, 2)], VERSIONS_SCHEMA)
    assert_rows(
        merge.upsert_latest(target, source, ["id"], "batch"),
        [(1, "new", 2), (2, None, 2)],
    )


def test_selective_upsert_updates_only_listed_columns(spark):
    schema = "id INT, name STRING, score INT, updated_date STRING"
    target = spark.createDataFrame([(1, "a", 5, "earlier"), (2, None, 6, None)], schema)
    source = spark.createDataFrame(
        [(2, "renamed", None, None), (3, "c", 7, None)], schema
    )
    assert_rows(
        merge.upsert_selective(target, source, ["id"], ["score"], F.lit("now")),
        [(1, "a", 5, "earlier"), (2, None, None, "now"), (3, "c", 7, None)],
    )


def test_multi_batch_merge_skips_conflicting_versions(spark):
    rows = [
        (1, "a", 1),
        (1, "b", 2),
        (1, "c", 3),
        (1, "d", 3),
        (None, "e", 1),
        (None, "e", 2),
    ]
    batches = spark.createDataFrame(rows * 2, VERSIONS_SCHEMA)
    assert_rows(merge.merge_all(batches, ["id"], "batch"), [(1, "b", 2), *rows[-2:]])
    assert_rows(
        merge.merge_with_history(batches, ["id"], "batch", "until"),
        [(1, "a", 1, 2), (1, "b", 2, None), (None, "e", 1, None), (None, "e", 2, None)],
    )


def test_facts_join_to_snapshot_as_of_file_date(spark):
    first = date(2021, 1, 10)
    second = date(2021, 1, 20)
    versions = [
        (1, "old", first),
        (2, "gone", first),
        (1, None, second),
        (3, "new", second),
    ]
    df = spark.createDataFrame(versions, "id INT, name STRING, file_date DATE")
    snapshots = SnapshotHistory(df, "id", (first, second))
    fact_rows = [(key, date(2021, 1, day)) for key in (1, 2) for day in (9, 10, 19, 20)]
    facts = spark.createDataFrame(fact_rows, "id INT, file_date DATE")
    assert_rows(
        snapshots.attach(facts, "name").select("id", F.day("file_date"), "name"),
        [
            (1, 10, "old"),
            (1, 19, "old"),
            (1, 20, None),
            (2, 10, "gone"),
            (2, 19, "gone"),
        ],
    )
    assert_rows(snapshots.latest().rows, versions[2:])
    assert_rows(
        snapshots.changes(["name"]).drop("file_date"),
        [
            (1, "changed", "old", None),
            (2, "removed", "gone", None),
            (3, "added", None, "new"),
        ],
    )
