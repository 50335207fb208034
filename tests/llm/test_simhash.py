"""Tests for SimHash near-duplicate grouping, compared with a brute-force all-pairs search."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from gridlake.llm import queries
from gridlake.llm.simhash import (
    remove_near_duplicates,
    link_neighbours,
    near_duplicate_groups,
)
from gridlake.session import scoped_settings
from tests.compare import assert_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    table,
)

MASK_64_BITS = (1 << 64) - 1


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bit.count("1") > len(bit)] for bit in zip(*hashes)), 2
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return components


def find_near_duplicate_pairs(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & MASK_64_BITS).bit_count() <= radius
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_connected_components_match_brute_force(spark, radius):
    rng = random.Random(radius)
    fingerprints = {0, 7, -1, -8, (1 << 63) - 1, (1 << 63) - 4}
    for _ in range(400):
        original = rng.getrandbits(64)
        perturbed = original ^ sum(
            1 << bit for bit in rng.sample(range(64), radius + rng.randint(0, 1))
        )
        fingerprints |= {original - (1 << 63), perturbed - (1 << 63)}
    edges = link_neighbours(
        table(spark, zip(fingerprints), "fingerprint long"), radius
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, radius)
    )


def test_short_key_collisions_do_not_create_edges(spark, monkeypatch):
    monkeypatch.setattr(
        "gridlake.llm.simhash._short_keys", lambda v: (v & 63).astype("int32")
    )
    rng = random.Random(0)
    fingerprints = [0, 7, *(rng.getrandbits(63) for _ in range(20))]
    edges = link_neighbours(
        table(spark, zip(fingerprints), "fingerprint long"), 3
    ).collect()
    assert {frozenset(edge) for edge in edges} == {frozenset([0, 7])}


def test_dense_cluster_is_connected_without_emitting_all_pairs(spark):
    fingerprints = range(1 << 10)
    edges = link_neighbours(
        table(spark, zip(fingerprints), "fingerprint long"), 3
    ).collect()
    assert len(set(find_connected_components(fingerprints, edges).values())) == 1
    assert len(edges) < len(find_near_duplicate_pairs(fingerprints, 3)) / 4


def test_report_matches_brute_force(spark, sample, tmp_path):
    near_duplicate_rows = [(-i, generate_text(0, 2000 + 5 * i)) for i in range(1, 30)]
    docs_df = spark.read.parquet(f"{sample}/documents.parquet").select("doc_id", "text")
    docs_df = docs_df.union(
        table(spark, near_duplicate_rows, "doc_id long, text string")
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = {
        doc.doc_id: reference_simhash(doc.text) for doc in docs_df.collect()
    }
    components = find_connected_components(
        fingerprints.values(), find_near_duplicate_pairs(set(fingerprints.values()), 3)
    )
    min_doc_ids = {
        components[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    expected = [
        (doc_id, f"{value:016x}", min_doc_ids[components[value]])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows(queries.near_duplicates(spark, str(tmp_path)), expected)
    assert any(len(members) > 1 for members in components.values())


def test_edge_case_documents(spark):
    rows = make_edge_case_documents()
    actual = near_duplicate_groups(documents(spark, rows)).collect()
    canonical_ids = {2: 1, 3: 1, 8: 7}
    expected = Counter(
        (doc_id, reference_simhash(text), canonical_ids.get(doc_id, doc_id))
        for doc_id, text in rows
    )
    assert (
        Counter(
            (doc_id, bits & MASK_64_BITS, component)
            for doc_id, bits, component in actual
        )
        == expected
    )
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = documents(spark, make_edge_case_documents())
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -(1 << 62),
        1,
        4,
        5,
        6,
        7,
        9,
    ]


def test_large_duplicate_group_does_not_cause_partition_skew(spark):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'a b', 'c d') AS text"
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        groups_df = near_duplicate_groups(docs_df)
        partition_counts = Counter(
            groups_df.selectExpr("component_id", "spark_partition_id()").collect()
        )
    assert "Broadcast" not in get_physical_plan(groups_df)
    assert {component for component, _ in partition_counts} == {
        0,
        1,
    } and partition_counts.total() == 3000
    assert max(partition_counts.values()) < 2000 / 3
