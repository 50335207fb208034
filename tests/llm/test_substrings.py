"""Tests for substring deduplication, compared with brute-force n-gram counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from gridlake.llm import queries
from gridlake.llm.substrings import remove_duplicate_substrings
from tests.compare import assert_same_table, run_crosscheck_sql
from tests.llm.corpora import documents, make_edge_case_documents, generate_text


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_equals_brute_force(spark, rows, window):
    tokenized_docs = [
        (doc_id, split_words(text)) for doc_id, text in rows if doc_id is not None
    ]
    ngrams_per_doc = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for _, w in tokenized_docs
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    expected = []
    for (doc_id, words), ngrams in zip(tokenized_docs, ngrams_per_doc):
        removed_indices = {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(window)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        expected.append((doc_id, len(words), len(removed_indices), remaining_words))
    actual = remove_duplicate_substrings(documents(spark, rows), window).collect()
    assert sorted((*row[:3], split_words(row.text)) for row in actual) == sorted(
        expected
    )
    return actual


@pytest.mark.parametrize("window", [1, 6, 9])
def test_removes_overlapping_duplicate_substrings(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randint(0, 60))))
        for doc_id in range(60)
    ]
    assert_equals_brute_force(spark, rows, window)


def test_removes_only_duplicates_of_at_least_35_words_at_any_offset(spark):
    rows = []
    for copy_index in (0, 1):
        for offset in range(19):
            for length in (34, 35, 53):
                prefix = generate_text(len(rows), offset * (copy_index + 1))
                passage = generate_text(offset * 100 + length + 999, length)
                rows.append((len(rows), f"{prefix} <{copy_index} {passage}"))
    actual = assert_equals_brute_force(spark, rows, 35)
    assert Counter(row.n_removed for row in actual) == {0: 38, 35: 38, 53: 38}


def test_edge_case_documents_and_shared_boilerplate(spark):
    boilerplate_rows = [
        (doc_id, f"{generate_text(doc_id + 5000, doc_id % 40)} {generate_text(0, 50)}")
        for doc_id in range(100, 400)
    ]
    assert_equals_brute_force(
        spark, [*make_edge_case_documents(), (20, "la " * 9000), *boilerplate_rows], 35
    )
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    rows = [(1, " x\ta b\nc d  y\n\nz"), (2, "a b c q b c d")]
    by_id = {
        row.doc_id: row
        for row in remove_duplicate_substrings(documents(spark, rows), 3).collect()
    }
    assert (by_id[1].text, list(map(tuple, by_id[1].spans))) == (" x\ty\n\nz", [(1, 5)])
    assert (by_id[2].text, list(map(tuple, by_id[2].spans))) == ("q ", [(0, 3), (4, 7)])


def test_handles_duplicate_ids_with_different_texts(spark):
    rows = [
        (1, f"{generate_text(1, 90)} {generate_text(2, 40)}"),
        (1, "short"),
        (2, generate_text(2, 40)),
    ]
    assert sorted(
        row.n_removed
        for row in remove_duplicate_substrings(documents(spark, rows)).collect()
    ) == [
        0,
        40,
        40,
    ]


def test_report_matches_reference_sql(spark, sample):
    expected = run_crosscheck_sql(sample, "words_outside_repeats")
    assert_same_table(queries.words_outside_repeats(spark, sample), expected)
