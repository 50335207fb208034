"""End-to-end tests of the five pipeline stages on a corpus with injected defects. The credential is fake."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from gridlake.llm.tokens import load_encoder
from gridlake.storage import list_names, materialize, get_checkpoint_folder
from tests.llm.corpora import documents, make_edge_case_documents, generate_text, table

BENCHMARK_ITEM = generate_text(1, 30)
CLEAN_DOCS = [(doc_id, generate_text(doc_id + 5000, 80)) for doc_id in range(100, 160)]
LOW_QUALITY_DOCS = [
    (doc_id, generate_text(doc_id, 80).replace(" ", "$$$ "))
    for doc_id in range(200, 230)
]
INJECTED_DOCS = [
    (300, CLEAN_DOCS[0][1]),
    (301, generate_text(301, 3000)),
    (302, f"{generate_text(301, 3000)} more"),
    (303, f"{generate_text(303, 40)} {BENCHMARK_ITEM}"),
    (304, f"{generate_text(304, 80)} password=kalomi123"),
]


def write_corpus(spark, corpus_dir, rows, labels, benchmark_items):
    rows_with_metadata = [
        (doc_id, text, "xx", None, len(text or "")) for doc_id, text in rows
    ]
    tables = {
        "documents": documents(
            spark, rows_with_metadata, "lang string, source string, n_chars long"
        ),
        "labels": table(spark, labels, "doc_id long, quality int"),
        "benchmark": table(spark, benchmark_items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    labels = [(doc_id, 1) for doc_id, _ in [*CLEAN_DOCS[:40], INJECTED_DOCS[1]]] + [
        (doc_id, 0) for doc_id, _ in LOW_QUALITY_DOCS[:20]
    ]
    rows = [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *INJECTED_DOCS, *make_edge_case_documents()]
    corpus_dir = write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), rows, labels, [(1, BENCHMARK_ITEM)]
    )
    results = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir)))
    return results


def test_each_filter_drops_only_its_target_documents(stages):
    ids_by_stage = [
        {row.doc_id for row in df.filter("doc_id >= 100").collect()} for df in stages
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [
        {doc_id for doc_id, _ in LOW_QUALITY_DOCS},
        {300, 302},
        {303},
        set(),
        set(),
    ]
    assert all(df.dtypes == stages[0].dtypes for df in stages[:-1])


def test_drops_blank_duplicate_and_null_id_rows(stages):
    doc_ids = [row.doc_id for row in stages[-2].collect()]
    assert doc_ids.count(9) == doc_ids.count(7) == 1 and not {1, 2, 3, 8, None} & set(
        doc_ids
    )


def test_packs_redacted_text(stages):
    redacted_text = f"{generate_text(304, 80)} password=[REDACTED]"
    row = stages[-2].filter("doc_id = 304").first()
    assert (row.text, row.n_chars) == (redacted_text, len(redacted_text))
    pieces = stages[-1].filter("doc_id = 304").orderBy("start").collect()
    token_ids = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
    assert token_ids == [*load_encoder().tokenizer.encode(redacted_text).ids, 2]


def test_empty_corpus_returns_no_rows_and_retains_only_final_checkpoint(
    spark, tmp_path
):
    existing_checkpoints = set(list_names(spark, get_checkpoint_folder(spark)))
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
    assert (
        len(set(list_names(spark, get_checkpoint_folder(spark))) - existing_checkpoints)
        == 1
    )
