"""Exact substring deduplication using fixed-size blocks as anchors.

Each text is split into non-overlapping blocks of half a window, so every window contains a full
block. The blocks are indexed by hash and probed with the rolling hash at every word of the corpus.
A block that also occurs elsewhere is an anchor. Anchors are then extended: each window containing
one is looked up by a digest of its exact words, and duplicates are merged into maximal spans.

Occurrences are counted rather than paired, so a passage in a third of all documents costs no more
than any other. A probe takes four bytes in the shuffle and is emitted once per batch of texts.
Windows are identified by their bucket and a 64-bit key, so the expected false positive rate is
about one in 10**13 windows.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.batches import (
    Columns,
    to_list_array,
    bucket_count,
    group_by_bucket,
    map_buckets,
    map_texts,
    run_offsets,
    hash_to_buckets,
)
from gridlake.llm.corpus import select_texts
from gridlake.llm.words import Words, rolling_hashes

_WORD_PATTERN = re.compile(r"[^ \t-\r]+")
_BYTES_PER_WORD = 6


def remove_duplicate_substrings(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including those within a single text. Returns one row per document with its `doc_id`,
    `n_words`, `n_removed`, the removed `spans` (`start` and exclusive `end`, in words) and the
    remaining `text`, in which every word keeps its trailing whitespace.

    Null texts are treated as empty, and texts are never truncated. Duplicate rows count as
    duplicate text, and rows that share a `doc_id` also share their spans. Rows with a null
    `doc_id` are dropped.
    """
    if window < 1:
        raise ValueError("window must be positive")
    block_size = (window + 1) // 2
    texts = select_texts(docs.filter("doc_id IS NOT NULL"))
    total_bytes = texts.agg(F.expr("sum(octet_length(text))")).first()[0] or 0
    num_buckets = bucket_count(texts, total_bytes // _BYTES_PER_WORD)

    def probe_blocks(batch: pa.RecordBatch) -> Columns:
        words = Words.split(batch["text"])
        text_indices, starts = words.windows(block_size)
        hashes = rolling_hashes(words.hashes(), starts, block_size)
        positions = starts - words.edges[text_indices]
        doc_ids = batch["doc_id"].to_numpy()[text_indices]
        keys = (hashes >> 32).astype(np.int32)
        return _bucket_occurrences(
            hashes, keys, doc_ids, positions, positions % block_size == 0, num_buckets
        )

    def extend_anchors(batch: pa.RecordBatch) -> Columns:
        words = Words.split(batch["text"])
        text_indices, starts = _windows_around_anchors(
            words, batch["positions"], block_size, window
        )
        digests = b"".join(
            map(xxhash.xxh3_128_digest, words.phrases(starts, starts + window))
        )
        hashes, keys = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        doc_ids = batch["doc_id"].to_numpy()[text_indices]
        positions = starts - words.edges[text_indices]
        is_indexed = np.ones(len(starts), bool)
        return _bucket_occurrences(
            hashes, keys.astype(np.int64), doc_ids, positions, is_indexed, num_buckets
        )

    anchors = _find_duplicate_positions(texts, probe_blocks, "int", num_buckets)
    duplicates = _find_duplicate_positions(
        texts.join(anchors, "doc_id"), extend_anchors, "long", num_buckets
    )
    return map_texts(
        texts.join(duplicates, "doc_id", "left"),
        lambda batch: _remove_duplicate_spans(batch, window),
        "doc_id long, n_words long, n_removed long, "
        "spans array<struct<start: int, end: int>>, text string",
    )


def _bucket_occurrences(
    hashes: np.ndarray,
    keys: np.ndarray,
    doc_ids: np.ndarray,
    positions: np.ndarray,
    is_indexed: np.ndarray,
    num_buckets: int,
) -> Columns:
    """Hash-partition a batch's occurrences into buckets, to be matched by key within each bucket.

    Indexed occurrences carry their document id and position; the rest are key-only probes. An
    indexed occurrence already duplicated within the batch is marked `settled` and is bucketed by
    document id instead of by hash.
    """
    order = np.argsort(hashes)
    offsets = run_offsets(hashes[order])
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = np.repeat(np.diff(offsets) > 1, np.diff(offsets))
    probe_indices = order[offsets[:-1]]
    probe_indices = probe_indices[
        is_duplicate[probe_indices] | ~is_indexed[probe_indices]
    ]

    hash_buckets = (hashes % num_buckets).astype(np.int64)
    settled = is_duplicate[is_indexed]
    entry_buckets = np.where(
        settled,
        hash_to_buckets(doc_ids[is_indexed], num_buckets),
        hash_buckets[is_indexed],
    )
    bucket_ids = np.sort(
        pc.unique(np.concatenate([hash_buckets[probe_indices], entry_buckets]))
    )
    index_entries = {
        "keys": np.where(settled, 0, keys[is_indexed]),
        "settled": settled,
        "doc_ids": doc_ids[is_indexed],
        "positions": positions[is_indexed],
    }
    return {
        "bucket": bucket_ids,
        **group_by_bucket(
            bucket_ids, hash_buckets[probe_indices], probes=keys[probe_indices]
        ),
        **group_by_bucket(bucket_ids, entry_buckets, **index_entries),
    }


def _find_duplicate_positions(
    texts: DataFrame,
    bucket_fn: Callable[[pa.RecordBatch], Columns],
    key_type: str,
    num_buckets: int,
) -> DataFrame:
    """Return the `positions` of indexed occurrences with a duplicate key, grouped by `doc_id`."""

    def find_duplicates(
        probes: np.ndarray,
        keys: np.ndarray,
        settled: np.ndarray,
        doc_ids: np.ndarray,
        positions: np.ndarray,
    ) -> Columns:
        all_keys = np.sort(np.concatenate([probes, keys[~settled]]))
        hits = np.flatnonzero(
            settled | np.isin(keys, all_keys[1:][all_keys[1:] == all_keys[:-1]])
        )
        doc_buckets = hash_to_buckets(doc_ids[hits], num_buckets)
        bucket_ids = np.unique(doc_buckets)
        columns = group_by_bucket(
            bucket_ids, doc_buckets, doc_ids=doc_ids[hits], positions=positions[hits]
        )
        return {"bucket": bucket_ids, **columns}

    def group_by_document(doc_ids: np.ndarray, positions: np.ndarray) -> Columns:
        order = np.argsort(doc_ids, kind="stable")
        offsets = run_offsets(doc_ids[order])
        distinct_ids = doc_ids[order[offsets[:-1]]]
        return {
            "doc_id": distinct_ids,
            "positions": to_list_array(positions[order], offsets),
        }

    bucketed = map_texts(
        texts,
        bucket_fn,
        f"bucket long, probes array<{key_type}>, keys array<{key_type}>, "
        "settled array<boolean>, doc_ids array<long>, positions array<int>",
    )
    duplicates = map_buckets(
        bucketed,
        find_duplicates,
        "bucket long, doc_ids array<long>, positions array<int>",
    )
    return map_buckets(
        duplicates, group_by_document, "doc_id long, positions array<int>"
    )


def _windows_around_anchors(
    words: Words, anchors: pa.ListArray, block_size: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start offset of each window that contains a full anchor block."""
    rows = pc.list_parent_indices(anchors).to_numpy()
    positions = anchors.flatten().to_numpy()
    anchor_flags = np.zeros(len(words.values) + 1, np.int32)
    anchor_flags[
        (words.edges[rows] + positions + 1)[positions < words.counts[rows]]
    ] = 1
    anchors_before = np.cumsum(anchor_flags)
    text_indices, starts = words.windows(window)
    has_anchor = (
        anchors_before[starts + window - block_size + 1] > anchors_before[starts]
    )
    return text_indices[has_anchor], starts[has_anchor]


def _remove_duplicate_spans(batch: pa.RecordBatch, window: int) -> Columns:
    """Merge each text's duplicate windows into maximal spans and remove them."""
    word_counts = Words.split(batch["text"]).counts
    texts = batch["text"].to_pylist()
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    for row in np.flatnonzero(batch["positions"].is_valid()):
        starts = np.sort(batch["positions"][row].values)
        starts = starts[starts + window <= word_counts[row]]
        if len(starts):
            runs = np.split(starts, np.flatnonzero(np.diff(starts) > window) + 1)
            spans[row] = [(int(run[0]), int(run[-1]) + window) for run in runs]
            texts[row] = _text_outside_spans(texts[row], spans[row])
    return {
        "doc_id": batch["doc_id"],
        "n_words": word_counts,
        "n_removed": [
            sum(end - start for start, end in doc_spans) for doc_spans in spans
        ],
        "spans": spans,
        "text": texts,
    }


def _text_outside_spans(text: str, spans: list[tuple[int, int]]) -> str:
    offsets = [*map(re.Match.start, _WORD_PATTERN.finditer(text)), len(text)]
    bounds = [
        0,
        *(offsets[word_index] for span in spans for word_index in span),
        len(text),
    ]
    return "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
