"""Tests for co-trained quality scoring: accuracy on unlabelled documents and transfer between views."""

from __future__ import annotations

import numpy as np
import pytest

from gridlake.llm.quality import fit_logistic, score_quality
from tests.llm.corpora import documents, make_edge_case_documents, generate_text, table

LABELS_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(seed, noise):
    """Generate low-quality text by inserting `noise` before every space."""
    return generate_text(seed, 60).replace(" ", f"{noise} ")


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    labels = (rng.logistic(size=20_000) < features @ [2.0, -1.0] + 0.5).astype(int)
    assert fit_logistic(features, labels, 0.01) == pytest.approx(
        [2.0, -1.0, 0.5], abs=0.1
    )


def test_content_view_learns_unlabelled_noise_pattern_from_metadata_view(spark):
    rows = [(n, generate_text(n, 60), "press") for n in range(150)]
    rows += [(n, generate_corrupted_text(n, "$$"), "farm") for n in range(150, 300)]
    rows += [(n, generate_corrupted_text(n, "^^"), "farm") for n in range(300, 500)]
    rows += [
        (n, generate_corrupted_text(n, "^^"), "elsewhere") for n in range(500, 510)
    ]
    rows += [(n, generate_text(n, 60), "press") for n in range(510, 700)]
    docs_df = documents(spark, rows, "source string")
    labels_df = table(spark, [(n, int(n < 150)) for n in range(300)], LABELS_SCHEMA)

    def score_unseen_noise(exchanges):
        scores_df = score_quality(
            docs_df, labels_df, exchanges=exchanges, confidence=0.9
        )
        return np.mean(
            [
                row.content_score
                for row in scores_df.collect()
                if 500 <= row.doc_id < 510
            ]
        )

    assert (
        score_unseen_noise(exchanges=2) < 0.1 and score_unseen_noise(exchanges=0) > 0.5
    )


def test_held_out_accuracy_and_calibration_on_sample_data(spark, sample):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    labels_df = spark.read.parquet(f"{sample}/labels.parquet")
    scores_df = score_quality(docs_df, labels_df.filter("doc_id % 3 != 0"))
    held_out = scores_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id").collect()
    assert np.mean([row.keep for row in held_out if row.quality]) > 0.97
    assert np.mean([row.keep for row in held_out if not row.quality]) < 0.2
    assert np.mean([(row.score - row.quality) ** 2 for row in held_out]) < 0.03


def test_edge_case_documents_and_labels(spark):
    rows = [
        (n, generate_corrupted_text(n, "##") if n % 2 else generate_text(n, 60))
        for n in range(100, 160)
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id, _ in rows]
    labels += [
        (101, 1),
        (100, 1),
        (100, None),
        (None, 0),
        (1, 1),
        (9, 1),
        (999, 0),
        (4, 7),
    ]
    docs_df = documents(
        spark,
        [(*row, None, None) for row in rows + make_edge_case_documents()],
        "source string, lang string",
    )
    actual = score_quality(
        docs_df, table(spark, labels, LABELS_SCHEMA), max_labels=40, exchanges=1
    ).collect()
    by_id = {row.doc_id: row for row in actual}
    assert len(actual) == docs_df.count() and all(0 <= row.score <= 1 for row in actual)
    assert [by_id[doc_id][3:] for doc_id in (1, 2, 3)] == [(0, False)] * 3
    assert [by_id[doc_id].keep for doc_id, _ in rows] == [
        doc_id % 2 == 0 for doc_id, _ in rows
    ]
    assert by_id[None].keep and by_id[7].score == pytest.approx(by_id[8].score)


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_keeps_documents_when_a_label_class_is_missing(spark, labels):
    scores_df = score_quality(
        documents(spark, [(1, "text")]), table(spark, labels, LABELS_SCHEMA)
    )
    assert scores_df.first()[3:] == (0.5, True)


def test_one_label_per_class_and_empty_input(spark):
    labels_df = table(spark, [(1, 1), (2, 0)], LABELS_SCHEMA)
    docs_df = documents(
        spark, [(1, generate_text(1, 60)), (2, generate_corrupted_text(2, "##"))]
    )
    assert dict(
        score_quality(docs_df, labels_df, exchanges=1)
        .select("doc_id", "keep")
        .collect()
    ) == {
        1: True,
        2: False,
    }
    assert score_quality(documents(spark, []), labels_df).collect() == []
