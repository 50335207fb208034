"""Query plan and scratch storage properties that large-scale runs depend on."""

from __future__ import annotations

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gridlake import storage
from gridlake.analytics import queries as analytics
from gridlake.operators import graph, joins
from gridlake.operators.joins import with_group_totals
from gridlake.operators.keys import last_by_key
from gridlake.operators.merge import MAX_BROADCAST_KEYS, matched_rows
from gridlake.plans import history
from gridlake.quality import queries as quality
from gridlake.reports import queries as reports
from gridlake.session import run_concurrently, scoped_settings
from gridlake.sources import queries as sources
from gridlake.sources.archive import Archive
from gridlake.tables.schemas import RACE_RESULTS
from tests.compare import assert_same_table, local_path


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        reports.dominant_drivers,
        reports.dominance_by_decade,
        reports.race_classification,
        quality.orphan_fact_audit,
        quality.approx_heavy_keys,
        analytics.teammate_head_to_head,
        analytics.stint_pace,
        sources.json_schema_drift,
    ],
)
def test_plan_has_no_cartesian_join_python_udf_or_forced_broadcast(
    spark, sample, plan_of, query
):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            "Cartesian|Broadcast|Python|InPandas", plan_of(query(spark, sample))
        )


def test_scans_prune_columns_and_push_down_snapshot_filter(spark, sample, plan_of):
    plan = plan_of(analytics.circuit_lap_records(spark, sample))
    assert (
        "struct<raceId:bigint,driverId:bigint,lap:int,milliseconds:int,file_date:date>"
        in plan
    )
    assert "EqualTo(file_date,2021-04-18)" in plan


def test_uploads_are_parsed_without_a_shuffle(spark, sample, plan_of):
    plan = plan_of(sources.read_results_json_lines(spark, sample))
    assert "EqualTo(feed,results)" in plan
    assert "Exchange" not in plan
    assert plan.count("from_json") == 1


def test_reading_selected_seasons_prunes_partitions(spark, lake, awkward, plan_of):
    mart = lake.mart(RACE_RESULTS)
    mart.fill(history.race_results(Archive(spark, awkward)))
    mart.merge(mart.read().where("driver_name = 'A Z'"))
    plan = plan_of(mart.read({2019, 2020}))
    assert re.search(r"PartitionFilters: .*race_year.* IN \(2019,2020\)", plan)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_deduplication_uses_partial_aggregation(spark, plan_of):
    duplicates = spark.range(100, numPartitions=4).selectExpr(
        "id % 2 AS key", "id AS version"
    )
    assert "partial_max_by" in plan_of(last_by_key(duplicates, ["key"], "version"))


def test_preview_limits_rows_before_shuffle(spark, sample, plan_of):
    assert "row_number(), 5, Partial" in plan_of(quality.preview_races(spark, sample))


def test_merge_broadcasts_small_key_sets_and_shuffles_large_ones_once(spark, plan_of):
    target, source = (
        storage.materialize(
            spark.range(size).selectExpr("id AS key", f"{size} AS version")
        )
        for size in (1000, 10)
    )
    broadcast_df, shuffled_df = (
        matched_rows(target, source, ["key"], source_row_count)
        for source_row_count in (MAX_BROADCAST_KEYS, MAX_BROADCAST_KEYS + 1)
    )
    assert_same_table(broadcast_df, shuffled_df)
    assert "SortMergeJoin" not in plan_of(broadcast_df, "simple")
    assert "Broadcast" not in plan_of(shuffled_df, "simple")
    assert (
        plan_of(shuffled_df, "simple").partition("Initial Plan")[0].count("Exchange")
        == 2
    )


def test_group_totals_join_splits_skewed_partition(spark, plan_of):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "IF(id % 10 > 0, 1, id) AS race"
    )
    with scoped_settings(spark, settings):
        with_totals = with_group_totals(df, ["race"], F.expr("count(*) AS cars"))
        assert with_totals.toArrow().num_rows == 90_000
        assert "skew=true" in plan_of(with_totals, "simple")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_keys(spark, plan_of, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    skewed_df = spark.range(9000).selectExpr(key_expr, "id")
    lookup_df = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = joins.join_salted(skewed_df, lookup_df, "key", spread_by="id", how=how)
        assert "Broadcast" not in plan_of(joined)
        key_partitions = joined.selectExpr(
            "key", "spark_partition_id() AS task"
        ).collect()
    assert max(Counter(key_partitions).values()) < 3000 / 3
    assert_same_table(joined, skewed_df.join(lookup_df, "key", how))


def test_materialize_step_removes_intermediate_tables_even_on_failure(spark):
    input_df = storage.materialize(spark.range(3))
    checkpoint_dir = storage.get_checkpoint_folder(spark)
    names_before = set(storage.list_names(spark, checkpoint_dir))

    def run_step(id_expr):
        intermediate_df = storage.materialize_step(
            lambda: storage.materialize(input_df)
        )
        return storage.materialize(intermediate_df).selectExpr(f"{id_expr} AS id")

    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        storage.materialize_step(lambda: run_step("1 DIV id").coalesce(1))
    assert set(storage.list_names(spark, checkpoint_dir)) == names_before
    result = storage.materialize_step(lambda: run_step("id"))
    assert len(set(storage.list_names(spark, checkpoint_dir)) - names_before) == 1
    assert_same_table(result, input_df)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = storage.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert local_path(storage.get_checkpoint_folder(spark)) in local_path(file).parents


def test_broadcast_depends_on_measured_size(spark, plan_of, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    for name_length, expect_broadcast in ((1, True), (1000, False)):
        names = spark.range(100).selectExpr("id", f"repeat('a', {name_length}) AS name")
        joined = spark.range(10**9).join(joins.broadcast_if_small(names), "id")
        assert ("Broadcast" in plan_of(joined)) == expect_broadcast


def test_iterative_algorithm_keeps_only_scratch_tables_used_by_result(spark):
    def count_scratch_tables():
        return len(
            storage.find(spark, storage.get_checkpoint_folder(spark), "gridlake-rows-*")
        )

    before = count_scratch_tables()
    components = graph.connected_components(
        spark.range(30).selectExpr("id AS a", "id + 1 AS b")
    )
    assert (
        count_scratch_tables() == before + 1
        and components.where("component = 0").count() == 30
    )


def test_archive_enables_skew_join_optimization_on_caller_session(spark, empty):
    session = spark.newSession()
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    Archive(session, empty)
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    done = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda n: done.append(6 // n + spark.range(n).count()), [0, 2, 3]
        )
    assert done == [5, 5]
