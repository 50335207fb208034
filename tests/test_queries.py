"""Cross-check every query that has an exact result against its reference SQL in DuckDB."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from gridlake import crosscheck
from gridlake.analytics import queries as analytics
from gridlake.models import queries as models
from gridlake.plans import queries as plans
from gridlake.quality import queries as quality
from gridlake.query_index import discover_queries
from gridlake.reports import queries as reports
from gridlake.sources import queries as sources
from tests import archives
from tests.compare import (
    assert_same_table,
    run_duckdb_sql,
    run_crosscheck_sql,
    to_tuples,
)


def get_crosschecked_queries(*packages):
    return [
        query
        for name, query in discover_queries(*packages).items()
        if name in crosscheck.names()
    ]


def check(actual, folder, query):
    expected = run_crosscheck_sql(folder, query.__name__)
    assert_same_table(actual, expected)
    return expected.num_rows


@pytest.fixture(scope="module")
def started():
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(spark, request, started):
    """Return a query runner. Small inputs leave cores idle, so a test's cases run concurrently."""
    pool, futures = started
    cases = [
        item for item in request.session.items if item.function is request.function
    ]

    def execute_query(query, folder):
        return query(spark.newSession(), folder).toArrow()

    def get_result(query, folder):
        for job in ((case.callspec.params["query"], folder) for case in cases):
            if job not in futures:
                futures[job] = pool.submit(execute_query, *job)
        return futures[query, folder].result()

    return get_result


READ_ONLY_QUERIES = get_crosschecked_queries(
    "sources", "reports", "quality", "analytics", "models"
)


@pytest.mark.parametrize("query", [plans.load_uploaded_files, *READ_ONLY_QUERIES])
def test_query_matches_duckdb_on_sample_data(run, sample, query):
    assert check(run(query, sample), sample, query) > 0


@pytest.mark.parametrize(
    "query", get_crosschecked_queries("plans", "streaming") + READ_ONLY_QUERIES
)
def test_query_matches_duckdb_on_edge_cases(run, awkward, query):
    check(run(query, awkward), awkward, query)


@pytest.mark.usefixtures("crowded")
@pytest.mark.parametrize(
    "query",
    [
        analytics.championship_progression,
        analytics.standings_by_delivery,
        analytics.driver_career_summary,
        analytics.teammate_head_to_head,
        analytics.qualifying_gap_to_best,
        analytics.lap_gap_to_leader,
        analytics.race_pace_summary,
        analytics.stint_pace,
        analytics.team_pit_stop_ranking,
        models.tyre_wear_model,
    ],
)
def test_query_is_unchanged_when_groups_are_sliced(spark, awkward, query):
    assert check(query(spark, awkward), awkward, query) > 0


@pytest.mark.usefixtures("crowded")
@pytest.mark.parametrize(
    "query", [analytics.on_track_overtakes, analytics.caution_periods]
)
def test_sliced_query_handles_large_race_with_ties_and_slow_laps(
    spark, tmp_path, query
):
    rng = random.Random(4)
    base_lap_ms = {1: 300, 4: 150, 5: 160, 7: 120, 9: 200, 11: 200}
    laps = [
        {
            **{"raceId": 1, "driverId": driver, "lap": lap},
            "position": rng.choice([None, -(2**31), 2**31 - 1, *range(30)]),
            "milliseconds": base_lap_ms.get(lap, 100)
            + rng.choice([0, 0, 0, 0, 7, -500]),
        }
        for driver in range(40)
        for lap in range(1, 18)
        if lap != 10 and rng.random() < 0.9
    ]
    stops = [
        {"raceId": 1, "driverId": driver, "lap": driver % 9} for driver in range(40)
    ]
    folder = archives.write(tmp_path, lap_times=laps, pit_stops=stops)
    assert check(query(spark, folder), folder, query) >= 3


@pytest.mark.usefixtures("crowded")
def test_ranking_is_unchanged_when_sliced(spark, sample):
    assert (
        check(reports.ranked_drivers(spark, sample), sample, reports.ranked_drivers) > 3
    )


def test_compaction_preserves_rows_and_reduces_file_count(spark, awkward):
    totals = plans.compact_fact_tables(spark, awkward).toArrow()
    file_count_cols = ["files_before", "files_after"]
    assert_same_table(
        totals.drop_columns(file_count_cols),
        run_crosscheck_sql(awkward, "compacted_fact_totals"),
    )
    assert all(
        before > after for before, after in to_tuples(totals.select(file_count_cols))
    )


def test_managed_and_external_tables_contain_full_mart(spark, awkward):
    published = reports.publish_race_results(spark, awkward).drop("created_date")
    for kind in ("managed", "external"):
        table_df = published.filter(F.col("table_kind") == kind).drop("table_kind")
        assert_same_table(table_df, run_crosscheck_sql(awkward, "stored_race_results"))


def test_season_extract_contains_only_last_extracted_season(spark, awkward):
    season_sql = (
        f"FROM ({crosscheck.build_query('stored_race_results')}) WHERE race_year = 2020"
    )
    extract = reports.season_extract_table(spark, awkward)
    assert_same_table(extract.drop("created_date"), run_duckdb_sql(awkward, season_sql))


@pytest.mark.parametrize(
    ("query", "columns", "order"),
    [
        (reports.dominant_drivers, ["avg_points"], lambda mean: -mean),
        (reports.dominant_teams, ["avg_points"], lambda mean: -mean),
        (reports.ranked_drivers, ["avg_points"], lambda mean: -mean),
        (reports.ranked_teams, ["avg_points"], lambda mean: -mean),
        (
            reports.driver_trend,
            ["race_year", "avg_points"],
            lambda year, mean: (year, -mean),
        ),
        (
            reports.race_classification,
            ["points"],
            lambda points: (points is None, -(points or 0)),
        ),
        (quality.preview_races, ["file_date", "raceId"], lambda day, race: (day, race)),
        (
            quality.partition_row_counts,
            ["table_name", "race_id"],
            lambda name, race: (name, -race),
        ),
        (
            quality.duplicate_result_keys,
            ["race_id", "driver_id"],
            lambda race, driver: (race, -driver),
        ),
    ],
)
def test_report_rows_are_sorted(spark, sample, query, columns, order):
    sort_keys = [
        order(*row) for row in to_tuples(query(spark, sample).toArrow().select(columns))
    ]
    assert sort_keys == sorted(sort_keys)
