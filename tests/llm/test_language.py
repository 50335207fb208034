"""Tests for language identification: held-out accuracy, error correction and ambiguity."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from gridlake.llm import queries
from gridlake.llm.language import (
    decode,
    identify_languages,
    make_codewords,
    train_language_model,
)
from tests.llm.corpora import documents, make_edge_case_documents, generate_text


def generate_language_text(language, seed, num_words):
    """Generate text in a synthetic language seeded by `language`. All languages share one alphabet."""
    rng = random.Random(language)
    syllables = tuple(rng.choice("bdklmnst") + rng.choice("aeiöu") for _ in range(9))
    return generate_text(seed, num_words, syllables)


def train_test_language_model(spark, languages):
    rows = [
        (n, generate_language_text(n % languages, n, 40), f"l{n % languages}")
        for n in range(20 * languages)
    ]
    rows += [
        (None, None, "silent"),
        (None, "123", "digits"),
        (None, generate_language_text(0, 0, 9), None),
    ]
    return train_language_model(
        documents(spark, rows, "lang string"), docs_per_language=8
    )


@pytest.mark.parametrize("languages", [4, 6, 7, 40])
def test_decoding_corrects_bit_errors(languages):
    codewords = make_codewords(languages)
    correctable_bits = (
        min((a != b).sum() for a, b in combinations(codewords, 2)) - 1
    ) // 2
    margins = 3 * codewords
    margins[:, :correctable_bits] *= -1
    scores = decode(
        margins, codewords, np.full(codewords.shape, 1 / codewords.shape[1])
    )
    assert correctable_bits >= 1 and scores.argmax(1).tolist() == list(range(languages))


def test_decoding_downweights_unreliable_bits_per_language():
    codewords = np.array([[1.0, 1.0], [-1.0, -1.0]])
    margins = np.array([[2.0, -3.0]])
    assert decode(margins, codewords, np.full((2, 2), 0.5)).argmax() == 1
    assert (
        decode(margins, codewords, np.array([[0.95, 0.05], [0.5, 0.5]])).argmax() == 0
    )


@pytest.mark.parametrize("languages", [2, 12])
def test_identifies_language_of_unseen_texts(spark, languages):
    rows = [
        (n, generate_language_text(n % languages, n, 15)) for n in range(1000, 1240)
    ]
    predictions = identify_languages(
        documents(spark, rows), train_test_language_model(spark, languages)
    ).collect()
    assert (
        np.mean([row.lang_pred == f"l{row.doc_id % languages}" for row in predictions])
        > 0.98
    )


def test_edge_case_and_noisy_documents(spark):
    rows = [
        *make_edge_case_documents(),
        (20, "12 + 3 = 😀"),
        (21, generate_language_text(1, 5, 30)),
        (22, "Ωψ"),
    ]
    rows.append((23, generate_language_text(1, 5, 30).upper().replace(" ", "!!! ")))
    predictions = identify_languages(
        documents(spark, rows), train_test_language_model(spark, 3)
    ).collect()
    by_id = {row.doc_id: row[1:] for row in predictions}
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {doc_id for doc_id, row in by_id.items() if row == ("und", 0, True)} == {
        1,
        2,
        3,
        20,
    }
    assert {row.lang_pred for row in predictions} <= {"l0", "l1", "l2", "und"}
    assert by_id[7] == by_id[8]
    assert by_id[21][::2] == by_id[23][::2] == ("l1", False) and by_id[22][2]


def test_single_language_and_empty_training_set(spark):
    docs_df = documents(spark, [(1, "word")])
    assert identify_languages(docs_df, train_test_language_model(spark, 1)).first()[
        1:
    ] == ("l0", 1, False)
    empty_model = train_language_model(documents(spark, [], "lang string"))
    assert identify_languages(docs_df, empty_model).first()[1:] == ("und", 0, True)
    assert identify_languages(documents(spark, []), empty_model).collect() == []


def test_held_out_accuracy_on_sample_data(spark, sample):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    held_out_df = (
        queries.predicted_languages(spark, sample)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    is_correct = [row.lang == row.lang_pred for row in held_out_df.collect()]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.97
