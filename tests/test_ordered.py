"""Test ordered operators against brute-force references, with and without group slicing."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from gridlake.operators import ordered
from tests.compare import assert_rows

SCHEMA = "id INT, team STRING, score INT"


@pytest.fixture(params=["whole", "sliced"], autouse=True)
def group_handling(request):
    if request.param == "sliced":
        request.getfixturevalue("crowded")


@pytest.fixture(scope="module")
def scores():
    """Return rows with a hot key, many ties, null keys and scores, and groups too small to slice."""
    rng = random.Random(3)
    teams = ["hot"] * 150 + [None] * 40 + ["pair", "pair", "alone"]
    values = [None, -4, 0, 0, 0, 0, 0, 0, *range(1, 12)]
    return [(index, team, rng.choice(values)) for index, team in enumerate(teams)]


def test_window_measures_match_sequential_scan_of_each_group(spark, scores):
    measures = {
        "so_far": ordered.running_sum("id"),
        "total": ordered.group_aggregate("sum", "id"),
        "highest": ordered.running_max("id"),
        "lowest": ordered.group_aggregate("min", "id"),
        "before": ordered.previous_value("score"),
        "leader": ordered.first_value("id"),
    }
    order = [F.desc_nulls_last("score"), "id"]
    expected = []
    for team in {row[1] for row in scores}:
        group = [row for row in scores if row[1] == team]
        group.sort(key=lambda row: (row[2] is None, -(row[2] or 0), row[0]))
        ids = [row[0] for row in group]
        for index, row in enumerate(group):
            prefix = ids[: index + 1]
            previous = group[index - 1][2] if index else None
            expected.append(
                (*row, sum(prefix), sum(ids), max(prefix), min(ids), previous, ids[0])
            )
    df = spark.createDataFrame(scores, SCHEMA)
    assert_rows(ordered.with_window_measures(df, ["team"], order, measures), expected)


def test_rank_counts_match_pairwise_comparison(spark, scores):
    def sort_key(row):
        return (row[2] is None, row[2] or 0)

    expected = []
    for row in scores:
        others = [
            sort_key(other) for other in scores if other[1] == row[1] and other != row
        ]
        before = sum(other < sort_key(row) for other in others)
        tied = others.count(sort_key(row))
        expected.append((*row, before, tied, len(others) - before - tied))
    df = spark.createDataFrame(scores, SCHEMA)
    assert_rows(ordered.with_rank_counts(df, ["team"], ["score"]), expected)


def test_ties_share_a_rank_and_leave_a_gap(spark):
    expected = [
        (43.0, 1, 1),
        (43.0, 1, 1),
        (43.0, 0, 3),
        (0.0, 0, 4),
        (-0.0, 0, 4),
        (None, 9, 6),
    ]
    df = spark.createDataFrame([row[:2] for row in expected], "points DOUBLE, wins INT")
    assert_rows(
        ordered.rank_within(df, [], ["points", "wins"], descending=True), expected
    )


def test_median_is_exact_for_odd_and_even_counts(spark, scores):
    rows = [*scores, (0, "even", 1), (0, "even", 2**31 - 1), (0, "untimed", None)]
    groups = {
        team: [s for _, t, s in rows if t == team and s is not None]
        for _, team, _ in rows
    }
    assert_rows(
        ordered.median_by_group(spark.createDataFrame(rows, SCHEMA), ["team"], "score"),
        [
            (team, len(v), min(v), statistics.median(v))
            for team, v in groups.items()
            if v
        ],
    )
