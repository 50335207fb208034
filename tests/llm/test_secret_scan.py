"""Tests for secret scanning. All credentials here are fake, and most are randomly generated."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridlake.llm import queries
from gridlake.llm.automata import infer_automaton, log_likelihood
from gridlake.llm.secret_scan import (
    SecretModel,
    learn_formats,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpora import documents, make_edge_case_documents, generate_text, table

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
TEXT_FRAGMENTS = [
    "token",
    "API_Key",
    "ſecret",
    "AKIA",
    "0A1B2C3D",
    "0123abcd",
    *':= "😀\n',
]


def reference_spans(text, group=2):
    assignments = [
        m for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A) if len(m[2]) >= 6
    ]
    spans = [("assign", *match.span(group)) for match in assignments]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_fake_key(seed, prefix="zq_live_"):
    return prefix + "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=24)
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25))
def test_rules_match_reference_regexes(fragments):
    text = "".join(fragments)
    (spans,) = SecretModel((), np.empty(0), 0).spans(pa.array([text]))
    assert [span[:3] for span in spans] == reference_spans(text)


def test_state_merging_preserves_prefix_and_collapses_key_body_into_loop():
    automaton = infer_automaton(generate_fake_key(seed) for seed in range(300))
    assert 9 <= len(automaton) <= 33
    for state in automaton:
        assert sum(
            math.exp(log_prob) for log_prob, _ in state.values()
        ) == pytest.approx(1)
    unseen_key_score = log_likelihood(automaton, generate_fake_key(999))
    assert (
        unseen_key_score
        > log_likelihood(automaton, generate_fake_key(999, "xy_nose_")) + 20
        > -math.inf
    )
    assert log_likelihood(automaton, generate_fake_key(999, "")) == -math.inf


def test_detects_learned_format_without_keyword_context(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 50)} api_key: {generate_fake_key(n)} {generate_text(-n, 9)}",
        )
        for n in range(100)
    ]
    rows += [
        (n, f"é {generate_fake_key(n)}. {generate_text(n, 30)}")
        for n in range(100, 200)
    ]
    non_secrets = [
        "kalominesutarivozidakalominesuta",
        "1234567-" * 4,
        "a_long_module_name.and_more",
    ]
    non_secrets.append(f"{'.' * 300_000} {'k' * 300_000}")
    rows += [(200 + n, text) for n, text in enumerate(non_secrets)]
    docs_df = documents(spark, rows)
    spans_by_id = dict(scan_secrets(docs_df, learn_formats(docs_df)).collect())
    standalone_key_spans = [
        [span[:4] for span in spans_by_id[n]] for n in range(100, 200)
    ]
    assert standalone_key_spans.count([("learned", 2, 34, "assign")]) >= 95
    assert all(spans_by_id[n][0].kind == "assign" for n in range(100))
    assert [spans_by_id[200 + n] for n in range(len(non_secrets))] == [[]] * len(
        non_secrets
    )


def test_redaction_with_known_credentials_and_edge_case_rows(spark):
    known_keys = [("shop", generate_fake_key(n)) for n in range(80)] + [
        (None, "x" * 20),
        ("shop", None),
    ]
    text_with_secrets = f'{generate_text(1, 30_000)} token="{"ab12" * 8}" and {generate_fake_key(500)}, AKIA{"Z" * 16}'
    docs_df = documents(spark, [*make_edge_case_documents(), (20, text_with_secrets)])
    model = learn_formats(
        docs_df, table(spark, known_keys, "kind string, value string")
    )
    redacted_df = redact_secrets(docs_df, model)
    expected_text = (
        f'{generate_text(1, 30_000)} token="[REDACTED]" and [REDACTED], [REDACTED]'
    )
    assert redacted_df.columns == docs_df.columns
    assert [row[:2] for row in redacted_df.collect()] == [
        *make_edge_case_documents(),
        (20, expected_text),
    ]
    assert [len(row.secrets) for row in scan_secrets(docs_df, model).collect()] == [
        0
    ] * 12 + [4]


def test_empty_input(spark):
    docs_df = documents(spark, [])
    model = learn_formats(docs_df)
    assert (
        scan_secrets(docs_df, model).collect()
        == redact_secrets(docs_df, model).collect()
        == []
    )


def test_report_matches_reference_regexes(spark, sample):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    report = queries.secret_spans(spark, sample).join(docs_df, "doc_id").collect()
    for row in report:
        base_spans = [
            ":".join(map(str, span)) for span in reference_spans(row.text, group=0)
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span and "learned" not in span
        ] == base_spans
        assert row.n_assign + row.n_access + row.n_hex == len(base_spans)
    assert sum(row.n_learned for row in report) > 0


def test_report_lists_full_matches_ordered_by_start_offset(spark, tmp_path):
    texts = ["😀 Token = 'abcdef'", f"{'a' * 24}pikey={'0' * 24}", "token=short", None]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    expected = ["assign:2:17", "hex:0:24,assign:23:54,hex:30:54", "", ""]
    digests = [hashlib.sha256(spans.encode()).hexdigest() for spans in expected]
    assert [row.base_sha256 for row in report] == digests
