"""Test models and approximations against brute-force references or held-out data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlake import crosscheck
from gridlake.analytics import queries as analytics
from gridlake.models import forecast, podium, profiles, queries
from gridlake.operators import graph
from gridlake.plans import history
from gridlake.sources.archive import Archive
from gridlake.sources.feeds import RACES
from tests.compare import (
    assert_rows,
    assert_same_table,
    run_duckdb_sql,
    run_crosscheck_sql,
    to_tuples,
)


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def find_teammates(results):
    teammates = defaultdict(set)
    for team_results in group_rows(results, "raceId", "constructorId").values():
        for row in team_results:
            teammates[row["driverId"]] |= {other["driverId"] for other in team_results}
    return teammates


def distances(teammates, source):
    hops, queue = {source: 0}, [source]
    for driver in queue:
        for teammate in teammates[driver].difference(hops):
            hops[teammate] = hops[driver] + 1
            queue.append(teammate)
    return hops


def roc_auc(scores, labels):
    positives = scores[labels, None]
    negatives = scores[None, ~labels]
    return ((positives > negatives) + (positives == negatives) / 2).mean()


def test_teammate_groups_match_breadth_first_search(spark, folder):
    teammates = find_teammates(
        run_crosscheck_sql(folder, "current_results").to_pylist()
    )
    expected = {}
    for min_driver_id in sorted(teammates):
        if min_driver_id not in expected:
            group = distances(teammates, min_driver_id)
            expected |= {
                driver: (driver, min_driver_id, len(group)) for driver in group
            }
    assert_rows(queries.teammate_groups(spark, folder), expected.values())


def test_connected_components_handle_long_shuffled_chain_and_star(spark):
    chain = random.Random(1).sample(range(1000, 1300), 300)
    star_edges = [(50, leaf) for leaf in range(-3, 60)]
    edges = [*pairwise(chain), *star_edges, (70, 70), (81, 80), (80, 81)]
    expected = [(node, 1000) for node in range(1001, 1300)]
    expected += [(node, -3) for node in range(-2, 60)] + [(81, 80)]
    assert_rows(
        graph.connected_components(spark.createDataFrame(edges, "a INT, b INT")),
        expected,
    )


def test_teammate_separation_matches_breadth_first_search(spark, folder):
    results = run_crosscheck_sql(folder, "current_results").to_pylist()
    teammates = find_teammates(results)
    wins = Counter(row["driverId"] for row in results if row["position"] == 1)
    source = min(teammates, key=lambda driver: (-wins[driver], driver))
    hops = distances(teammates, source)
    expected = [(driver, source, hops.get(driver)) for driver in teammates]
    assert_rows(queries.teammate_separation(spark, folder), expected)


def test_finish_rank_matches_twenty_pagerank_iterations(spark, folder):
    results = run_crosscheck_sql(folder, "current_results").to_pylist()
    classified = [row for row in results if row["position"] is not None]
    drivers = sorted({row["driverId"] for row in classified})
    index = {driver: i for i, driver in enumerate(drivers)}
    links = np.zeros((len(drivers), len(drivers)), dtype=int)
    for race_results in group_rows(classified, "raceId").values():
        order = sorted(
            (row["position"], index[row["driverId"]]) for row in race_results
        )
        for (_, ahead), (_, behind) in pairwise(order):
            links[behind, ahead] += 1
    weights = np.where(links.any(axis=1, keepdims=True), links, 1)
    scores = np.full(len(drivers), 1 / len(drivers))
    for _ in range(20):
        scores = 0.15 / len(drivers) + 0.85 * (scores / weights.sum(axis=1)) @ weights
    assert_rows(
        queries.driver_finish_rank(spark, folder),
        zip(drivers, links.sum(axis=0), scores),
    )


@pytest.mark.parametrize("fields", ["small", "crowded"])
def test_season_ratings_match_reference_elo_implementation(
    spark, awkward, request, fields
):
    if fields == "crowded":
        request.getfixturevalue("crowded")
    results = run_crosscheck_sql(awkward, "calendar_results").to_pylist()
    ranked_results = [row for row in results if row["positionOrder"] is not None]
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for (season,), rows in sorted(group_rows(ranked_results, "race_year").items()):
        residuals = defaultdict(list)
        for row in rows:
            others = [r for r in rows if r["raceId"] == row["raceId"] and r is not row]
            if others:
                outcomes = [
                    np.sign(r["positionOrder"] - row["positionOrder"]) for r in others
                ]
                gap = (
                    np.mean([ratings[r["driverId"]] for r in others])
                    - ratings[row["driverId"]]
                )
                residual = (np.mean(outcomes) + 1) / 2 - 1 / (1 + 10 ** (gap / 400))
                residuals[row["driverId"]].append(residual)
        for driver, values in residuals.items():
            ratings[driver] += 16 * sum(values)
            expected.append((season, driver, len(values), ratings[driver]))
    assert len({row[0] for row in expected}) > 2
    assert_rows(queries.driver_season_ratings(spark, awkward), expected)


def test_driver_team_effects_match_closed_form_ridge_solution(spark, folder):
    results = run_crosscheck_sql(folder, "current_results").to_pylist()
    pairs = [
        [("driver", r["driverId"]), ("constructor", r["constructorId"])]
        for r in results
    ]
    entries = Counter(entity for pair in pairs for entity in pair)
    index = {entity: i for i, entity in enumerate(entries)}
    scores = np.array(
        [11 - r["position"] if r["position"] in range(1, 11) else 0 for r in results]
    )
    normal_matrix = 10 * np.eye(len(index))
    totals = np.zeros(len(index))
    for pair, deviation in zip(pairs, scores - scores.mean()):
        pair_indices = [index[entity] for entity in pair]
        normal_matrix[np.ix_(pair_indices, pair_indices)] += 1
        totals[pair_indices] += deviation
    exact = np.linalg.solve(normal_matrix, totals)

    fitted = to_tuples(queries.driver_team_effects(spark, folder))
    assert sorted(row[:3] for row in fitted) == sorted(
        (*key, n) for key, n in entries.items()
    )
    assert (
        max(abs(effect - exact[index[kind, key]]) for kind, key, _, effect in fitted)
        < 0.01
    )


def test_podium_predictions_have_no_same_season_leakage(spark, awkward):
    results = history.calendar_results(Archive(spark, awkward)).where(
        "race_year <= 2020"
    )
    modified = results.withColumn(
        "position", F.expr("IF(race_year = 2020, 1, position)")
    )
    baseline = (
        podium.predict_podium_probabilities(results, 2019).drop("podium").toArrow()
    )
    assert len(baseline["probability"].unique()) > 1
    assert_same_table(
        podium.predict_podium_probabilities(modified, 2019).drop("podium"), baseline
    )


def test_driver_profile_clustering_converges(spark, sample):
    drivers = queries.cluster_driver_profiles(spark, sample).toArrow()
    rates_sql = f"""
        SELECT driverId AS driver_id, count(*) AS entries,
               count(*) FILTER (position BETWEEN 1 AND 3) / entries AS podium_rate,
               count(*) FILTER (position BETWEEN 1 AND 10) / entries AS top_ten_rate,
               count(*) FILTER (position IS NULL) / entries AS unclassified_rate
        FROM ({crosscheck.build_query("current_results")}) GROUP BY 1 HAVING entries >= 10"""
    assert_same_table(
        drivers.drop_columns("cluster"), run_duckdb_sql(sample, rates_sql)
    )

    points = np.column_stack([drivers[rate] for rate in profiles.RATE_COLUMNS])
    clusters = drivers["cluster"].to_numpy()
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters).mean() >= 0.98
    assert ((points - centroids[clusters]) ** 2).sum() <= (
        (points - points.mean(0)) ** 2
    ).sum() / 2


@pytest.mark.parametrize("kinds", [2, 4, 5])
def test_few_distinct_profiles_use_as_many_clusters_as_possible(spark, kinds):
    records = [(1, 1), (5, 5), (None, None), (12, 12), (1, 5)][:kinds] + [(1, 1)] * 200
    rows = [
        (driver, pos) for driver, positions in enumerate(records) for pos in positions
    ]
    results = spark.createDataFrame(rows, "driver_id BIGINT, position INT")
    clustered = (
        profiles.cluster_drivers(results, min_entries=2)
        .drop("driver_id")
        .distinct()
        .collect()
    )
    assert len(clustered) == kinds
    assert {row.cluster for row in clustered} == set(range(min(kinds, 4)))


@pytest.mark.parametrize("with_register", [True, False])
def test_forecast_beats_naive_baseline_regardless_of_race_ids(
    spark, sample, with_register
):
    archive = Archive(spark, sample)
    results = history.calendar_results(archive)
    observed = results.where("race_year < 2019 OR (race_year = 2019 AND round <= 4)")
    season = results.where("race_year = 2019")
    final_points = season.groupBy("driver_id").agg(F.sum("points").alias("final"))
    inputs = [observed, archive.latest(RACES).rows, archive.race_clubs()][
        : 2 + with_register
    ]
    forecasts = forecast.forecast_standings(*inputs)
    renumbered = [df.withColumn("race_id", F.xxhash64("race_id")) for df in inputs]
    renumbered_forecasts = forecast.forecast_standings(*renumbered)
    assert_same_table(
        renumbered_forecasts.drop("forecast_rank"), forecasts.drop("forecast_rank")
    )
    pdf = forecasts.join(final_points, "driver_id").toPandas()
    assert set(pdf.race_year) == {2019} and (pdf.forecast_points >= pdf.points).all()
    assert (
        pdf.forecast_rank == pdf.forecast_points.rank(method="min", ascending=False)
    ).all()
    forecast_mae = (pdf.forecast_points - pdf.final).abs().mean()
    baseline_mae = (pdf.points - pdf.final).abs().mean()
    assert forecast_mae < 0.6 * baseline_mae


def test_forecast_for_completed_season_equals_final_standings(spark):
    schema = "race_id INT, driver_id INT, race_year INT, round INT, points FLOAT"
    results = spark.createDataFrame(
        [(1, 1, 2020, 1, 25.0), (2, 2, 2020, None, None)], schema
    )
    forecasts = forecast.forecast_standings(
        results, results.select("race_id", "race_year", "round")
    )
    assert_rows(
        forecasts.select("driver_id", "races_left", "forecast_points", "forecast_rank"),
        [(1, 0, 25, 1), (2, 0, 0, 2)],
    )


def test_approx_lap_quantiles_are_within_rank_tolerance(spark, folder):
    sql = f"""SELECT circuitId, year, list(milliseconds)
               FROM ({crosscheck.build_query("current_laps")})
               JOIN ({crosscheck.build_query("latest_races")}) ON raceId = race_id
               WHERE milliseconds IS NOT NULL GROUP BY ALL"""
    groups = {
        (circuit, year): np.array(ms)
        for circuit, year, ms in to_tuples(run_duckdb_sql(folder, sql))
    }
    estimates = to_tuples(analytics.approx_lap_time_quantiles(spark, folder))
    assert sorted(row[:3] for row in estimates) == sorted(
        (*k, len(v)) for k, v in groups.items()
    )
    for circuit, year, count, *quantiles in estimates:
        times = groups[circuit, year]
        for level, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in times
            assert (times < value).sum() <= (level + 0.005) * count + 1
            assert (times <= value).sum() >= (level - 0.005) * count - 1


def test_sketches_estimate_distinct_drivers_per_season_and_overall(spark, folder):
    sql = f"""SELECT year, count(*), count(DISTINCT driverId)
                 FROM results JOIN ({crosscheck.build_query("latest_races")}) USING (raceId)
                 GROUP BY ROLLUP (year)"""
    exact = {
        (year, row_count): drivers
        for year, row_count, drivers in to_tuples(run_duckdb_sql(folder, sql))
    }
    estimates = to_tuples(analytics.approx_distinct_drivers(spark, folder))
    assert len(estimates) == len(exact)
    for year, row_count, drivers in estimates:
        assert drivers == pytest.approx(exact[year, row_count], rel=0.05, abs=2)
