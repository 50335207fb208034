"""Tests for sequence packing: exact token ID round trips, window utilization and load balancing."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gridlake.llm import tokens
from gridlake.llm.packing import (
    Piece,
    PiecePool,
    assemble_sequences,
    pack_documents,
    with_checksums,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
)


def tokenizer_file(name=tokens.DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return list(groups.values())


@pytest.mark.parametrize("name", [tokens.DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer_when_cache_is_full(name, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 500)
    encoder = tokens.load_encoder(tokenizer_file(name))
    texts = [text or "" for _, text in make_edge_case_documents()]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    for batch in (texts[:3], texts[:5], texts, texts[::-1]):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert tokens.encode(encoder, pa.array(batch)).to_pylist() == expected
    assert len(encoder.words) == (500 if encoder.by_word else 0)


def test_packs_each_token_of_edge_case_documents_exactly_once(spark):
    rows = make_edge_case_documents()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    token_ids = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in rows
    }
    pieces = with_checksums(pack_documents(documents(spark, rows))).collect()

    assert Counter(
        (piece.doc_id, piece.start + position, token)
        for piece in pieces
        for position, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    ) == Counter(
        (doc_id, *token) for doc_id, _ in rows for token in enumerate(token_ids[doc_id])
    )
    assert all(piece.doc_tokens == len(token_ids[piece.doc_id]) for piece in pieces)
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)
    for sequence in group_rows(pieces, "sequence_id"):
        offsets, lengths = zip(
            *sorted((piece.offset, piece.length) for piece in sequence)
        )
        assert list(offsets) == [0, *np.cumsum(lengths[:-1])]
        assert sum(lengths) <= sequence[0].tier


def test_windows_are_full_and_steps_are_balanced(spark, monkeypatch):
    monkeypatch.setattr("gridlake.llm.packing.POOL_BYTES", 150_000)
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(doc_id, int(rng.lognormvariate(2.6, 1.1))))
        for doc_id in range(3000)
    ]
    packed_df = pack_documents(
        documents(spark, rows).coalesce(1), tiers=(32, 128, 512), workers=2
    )
    assert "Exchange" not in get_physical_plan(packed_df)
    pieces = packed_df.collect()

    sequences = group_rows(pieces, "sequence_id")
    assert {sequence[0].tier for sequence in sequences} == {32, 128, 512}
    assert (
        sum(
            sum(p.length for p in sequence) != sequence[0].tier
            for sequence in sequences
        )
        <= 1
    )
    short_doc_pieces = [piece for piece in pieces if piece.doc_tokens <= 512]
    assert sum(piece.start > 0 for piece in short_doc_pieces) < 0.03 * len(rows)

    imbalances, num_partial_steps = [], 0
    for step in group_rows(pieces, "step_id"):
        assert len({piece.tier for piece in step}) == 1
        worker_batches = group_rows(step, "worker")
        num_partial_steps += [
            sum(piece.length for piece in batch) for batch in worker_batches
        ] != [512, 512]
        costs = [sum(piece.length**2 for piece in batch) for batch in worker_batches]
        imbalances.append(max(costs) / np.mean(costs))
    assert num_partial_steps <= 4 and np.mean(imbalances) < 1.02


def test_fills_long_window_from_shorter_tiers_before_splitting():
    pool = PiecePool([4, 16])
    for doc_id, length in enumerate([11, 4, 3, 2]):
        pool.route(Piece(doc_id, 0, length, np.arange(length)))
    windows = [
        (w.tier, [len(piece.ids) for piece in w.pieces]) for w in pool.pack(last=True)
    ]
    assert windows == [(16, [11, 3, 2]), (4, [4])]


def test_promotes_window_to_longer_tier_instead_of_splitting_document():
    pool = PiecePool([4, 12])
    for doc_id in range(4):
        pool.route(Piece(doc_id, 0, 3, np.arange(3)))
    assert [(window.tier, len(window.pieces)) for window in pool.pack(last=True)] == [
        (12, 4)
    ]


def test_sequences_are_assembled_in_order_and_padded(spark):
    docs_df = documents(spark, [(1, "a"), (2, "b c d"), (3, None)]).coalesce(1)
    (sequence,) = assemble_sequences(
        pack_documents(docs_df, tiers=[10]), pad_id=7
    ).collect()
    a, b, c, d = Tokenizer.from_file(tokenizer_file()).encode("a b c d").ids
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [b, c, d, 2, a, 2, 2, 7, 7, 7]
    assert sequence.lengths == [4, 2, 1]


def test_empty_input_and_invalid_tiers(spark):
    assert pack_documents(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        pack_documents(documents(spark, []), tiers=(100, 256))
