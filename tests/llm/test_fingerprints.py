"""Tests for invertible fingerprints, compared with exact set differences of paragraphs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from gridlake.llm.fingerprints import (
    compare_fingerprints,
    compare_sketches,
    compare_versions,
    fingerprint,
    fingerprint_documents,
    sketch,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    table,
)


def digests(text):
    lines = filter(None, re.split(r"[\r\n]", text or ""))
    return {
        int.from_bytes(xxhash.xxh64_digest(line.encode(), 42), signed=True)
        for line in lines
    }


@pytest.fixture(scope="module")
def compared(spark):
    rng = random.Random(3)
    pairs = [
        (None, None),
        (None, ""),
        ("a", None),
        ("a\nb\na", "b\r\n\r\na"),
        ("a", "A"),
    ]
    for size in (1, 3, 10, 30, 100, 300, 5000):
        for edit_rate in (0.0, 0.002, 0.3, 1.0):
            old = [f"{line} {generate_text(line, 3)}" for line in range(size)]
            new = [
                f"{line} again" if rng.random() < edit_rate else line for line in old
            ]
            pairs.append(("\n".join(old), "\n".join(new[rng.randint(0, 1) :])))
    sketches_df = table(spark, pairs, "old string, new string").withColumns(
        {"a": sketch(F.col("old")), "b": sketch(F.col("new"))}
    )
    a, b = F.col("a"), F.col("b")
    comparison_df = sketches_df.select(
        "old",
        "new",
        compare_sketches(a, b).alias("retried"),
        compare_fingerprints(fingerprint(a), fingerprint(b)).alias("stored"),
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(comparison_df))
    return comparison_df.collect()


def test_decoding_recovers_exact_paragraph_diff(compared):
    for row in compared:
        old, new = digests(row.old), digests(row.new)
        assert row.retried.decoded
        assert (row.retried.removed, row.retried.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert row.retried.likeness == (
            len(old & new) / len(old | new) if old | new else 1
        )


def test_only_large_differences_need_larger_sketches(compared):
    for row in compared:
        diff_size = len(digests(row.old) ^ digests(row.new))
        assert row.retried.attempts > 1 or diff_size <= 48
        assert row.retried.attempts == 1 or diff_size > 1
        if row.retried.attempts == 1:
            assert row.stored == row.retried
        else:
            assert not row.stored.decoded and row.stored.likeness is None


def test_fingerprints_edge_case_documents(spark):
    actual = fingerprint_documents(
        documents(spark, make_edge_case_documents())
    ).collect()
    fingerprints = dict(actual)
    assert len(actual) == len(make_edge_case_documents())
    assert fingerprints[1] == fingerprints[2] == ""
    assert fingerprints[7] == fingerprints[8] != fingerprints[9] != fingerprints[None]
    assert fingerprints[6].count(",") == 47
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_compares_two_corpus_versions(spark):
    old_df = documents(spark, [(1, "a\nb"), (1, "a\nb"), (2, "gone"), (None, "x")])
    new_df = documents(spark, [(1, "b\nc"), (3, None), (None, "y")])
    assert sorted(row[:4] for row in compare_versions(old_df, new_df).collect()) == [
        (1, [*digests("a")], [*digests("c")], 1 / 3),
        (2, [*digests("gone")], [], 0),
        (3, [], [], 1),
    ]
