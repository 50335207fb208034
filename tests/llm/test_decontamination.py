"""Tests for benchmark decontamination, compared with brute-force greedy string tiling of full texts."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from gridlake.llm import decontamination
from gridlake.llm.decontamination import find_contamination, greedy_string_tiling
from tests.llm.corpora import documents, make_edge_case_documents, generate_text, table

ITEMS_SCHEMA = "item_id long, text string"


def reference_greedy_tiling(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []

    def match_at(i, j):
        length = 0
        while (
            i + length < len(item)
            and j + length < len(doc)
            and item[i + length] is not None
            and item[i + length] == doc[j + length]
        ):
            length += 1
        return -length, i, j

    while True:
        starts = [
            (i, j) for i, a in enumerate(item) for j, b in enumerate(doc) if a == b
        ]
        neg_length, i, j = min((match_at(i, j) for i, j in starts), default=(0, 0, 0))
        if -neg_length < min_match:
            return sorted(tiles)
        tiles.append((i, j, -neg_length))
        item[i : i - neg_length] = doc[j : j - neg_length] = [None] * -neg_length


def normalize_words(text):
    words = ("".join(filter(str.isalnum, word.lower())) for word in text.split())
    return [word for word in words if word]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(*[st.lists(st.integers(0, 2), max_size=30)] * 2, st.integers(1, 4))
def test_tiles_match_brute_force(item, doc, min_match):
    assert greedy_string_tiling(
        item, dict(enumerate(doc)), min_match
    ) == reference_greedy_tiling(item, doc, min_match)


def test_contaminated_pairs_match_brute_force_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 2)
    rng = random.Random(2)
    boilerplate = generate_text(0, 12)
    items = [
        (key, f"{boilerplate} {generate_text(key, rng.randint(3, 30))}")
        for key in range(1, 13)
    ]
    rows = []
    for key in range(80):
        words = rng.choice(items)[1].split()
        boundaries = sorted([0, len(words), *rng.sample(range(len(words)), 3)])
        parts = [" ".join(words[a:b]) for a, b in zip(boundaries, boundaries[1:])]
        rows.append(
            (key, " ".join(rng.choices([*parts, generate_text(100 + key, 9)], k=5)))
        )

    expected = {}
    for doc_id, text in rows:
        for item_id, item in items:
            tiles = reference_greedy_tiling(
                normalize_words(item), normalize_words(text), 5
            )
            if (
                coverage := sum(tile[2] for tile in tiles) / len(normalize_words(item))
            ) >= 0.5:
                expected[doc_id, item_id] = (coverage, tiles)
    actual = find_contamination(
        documents(spark, rows), table(spark, items, ITEMS_SCHEMA)
    ).collect()
    assert {
        row[:2]: (row.coverage, list(map(tuple, row.tiles))) for row in actual
    } == expected
    assert 10 < len({doc_id for doc_id, _ in expected}) < 70


def test_detects_reordered_items_among_edge_case_rows(spark):
    first = generate_text(21, 8)
    second = generate_text(22, 8)
    third = generate_text(23, 8)
    item = f"{first}. {second}. {third}."
    rows = [
        *make_edge_case_documents(),
        (
            20,
            f"{generate_text(1, 40_000)} {third.upper()}, {generate_text(2, 9)}\n{first} | {second}!",
        ),
        (21, f"{generate_text(3, 30)} {first} {first} {first}"),
        (22, "la " * 5000),
    ]
    items = [(1, item), (2, item), (3, None), (4, ""), (5, "one"), (6, "la " * 200)]
    items += [(7, generate_text(9, 45)), (None, generate_text(10, 50))]
    actual = find_contamination(
        documents(spark, rows), table(spark, items, ITEMS_SCHEMA)
    ).collect()
    assert sorted(((*row[:3], len(row.tiles)) for row in actual), key=repr) == [
        (20, 1, 1.0, 2),
        (22, 6, 1.0, 1),
        (9, 7, 1.0, 1),
        (9, 7, 1.0, 1),
        (None, None, 1.0, 1),
    ]


def test_prefix_filter_drops_boilerplate_seeds(spark):
    boilerplate = generate_text(0, 10)
    items_df = table(
        spark,
        [(key, f"{boilerplate} {generate_text(key, 30)}") for key in range(1, 6)],
        ITEMS_SCHEMA,
    )
    seeds_df = decontamination._prepare_benchmark_items(items_df, 5).selectExpr(
        "item_id AS item",
        "size(words) AS size",
        "posexplode(seeds) AS (item_start, seed)",
    )
    filtered_seeds = [
        row.seed
        for row in decontamination._prefix_filter_seeds(seeds_df, 5, 0.5).collect()
    ]
    assert len(filtered_seeds) == len(set(filtered_seeds)) == 5 * 30


def test_empty_tables(spark):
    rows = [(1, generate_text(1, 20))]
    assert (
        find_contamination(
            documents(spark, []), table(spark, rows, ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert (
        find_contamination(
            documents(spark, rows), table(spark, [], ITEMS_SCHEMA)
        ).collect()
        == []
    )
