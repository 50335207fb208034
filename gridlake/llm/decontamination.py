"""Benchmark contamination detection in training documents using greedy string tiling.

Tiling (Wise, "Running Karp-Rabin Matching and Greedy String Tiling", 1993) covers an item with the
longest word sequences it shares with a document, with no overlap on either side. Matching is
order-independent, so an item is detected even if its sentences were reordered or interrupted.

Document texts are read once and never shuffled. Only their seeds (`min_match`-word n-grams that
pass a Bloom filter of benchmark n-grams) are joined to the items. The benchmark can be any size.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.batches import (
    Columns,
    to_list_array,
    map_batches,
    map_texts,
    run_offsets,
)
from gridlake.llm.corpus import select_texts
from gridlake.llm.words import ROLLING_BASE, Words, hash_strings, rolling_hashes
from gridlake.operators.joins import with_group_totals
from gridlake.storage import materialize

MAX_FILTER_WORDS = 1 << 21
_FILTER_SHIFTS = (46, 52, 58)
_PRIME = (1 << 61) - 1

Tile = tuple[int, int, int]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.5
) -> DataFrame:
    """Return (`doc_id`, `item_id`) pairs where tiles cover at least `min_coverage` of the item.

    `benchmark` must have `item_id` and `text`. Each result row includes `coverage` and `tiles`.
    A tile has zero-based word offsets `item_start` and `doc_start`, and a `length` of at least
    `min_match`. Matching ignores case and punctuation. Ties in length go to the earliest match.

    Null texts, empty texts and items shorter than `min_match` never match. Items with identical
    words are deduplicated, keeping the lowest id. Each document row is checked independently and
    in full, including duplicates and rows with a null id. If either input is empty, so is the result.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    items = materialize(_prepare_benchmark_items(benchmark, min_match))
    seeds = items.selectExpr(
        "item", "size(words) AS size", "posexplode(seeds) AS (item_start, seed)"
    )
    hits = materialize(_find_seed_hits(docs, _build_bloom_filter(seeds), min_match))

    candidate_pairs = hits.join(
        _prefix_filter_seeds(seeds, min_match, min_coverage), "seed"
    )
    first_seeds = seeds.groupBy("item", "seed").agg(
        F.expr("min(item_start) AS item_start")
    )
    shared_seeds = (
        candidate_pairs.select("row", "item")
        .distinct()
        .join(first_seeds, "item")
        .join(hits, ["row", "seed"])
        .groupBy("row", "doc_id", "item")
        .agg(F.expr("collect_list(struct(item_start, doc_starts)) AS shared"))
        .join(items.drop("seeds"), "item")
    )
    tiled_df = _tile_pairs(shared_seeds.drop("row", "item"), min_match)
    return tiled_df.filter(F.col("coverage") >= min_coverage)


def greedy_string_tiling(
    item: Sequence[int], doc: Mapping[int, int], min_match: int
) -> list[Tile]:
    """Tile an item's words against a document, given as a sparse position-to-word mapping.

    Each pass binary searches for the greatest length at which unmarked runs on both sides share
    a Karp-Rabin hash, then marks all non-overlapping matches of that length.
    """
    unmarked_item = dict(enumerate(item))
    unmarked_doc = dict(sorted(doc.items()))
    tiles, max_length = [], min(len(item), len(doc))

    def has_no_match(length: int) -> bool:
        item_hashes = {
            run_hash for _, run_hash in _iter_rolling_hashes(unmarked_item, length)
        }
        return item_hashes.isdisjoint(
            run_hash for _, run_hash in _iter_rolling_hashes(unmarked_doc, length)
        )

    while num_lengths := bisect_left(
        range(min_match, max_length + 1), True, key=has_no_match
    ):
        length = min_match + num_lengths - 1
        starts_by_hash: dict[int, deque[int]] = {}
        for start, run_hash in _iter_rolling_hashes(unmarked_doc, length):
            starts_by_hash.setdefault(run_hash, deque()).append(start)
        for start, run_hash in list(_iter_rolling_hashes(unmarked_item, length)):
            while start in unmarked_item and starts_by_hash.get(run_hash):
                doc_start = starts_by_hash[run_hash].popleft()
                if all(
                    unmarked_doc.get(doc_start + k) == item[start + k]
                    for k in range(length)
                ):
                    tiles.append((start, doc_start, length))
                    for k in range(length):
                        del unmarked_item[start + k], unmarked_doc[doc_start + k]
        max_length = length - 1
    return sorted(tiles)


def _iter_rolling_hashes(
    words: Mapping[int, int], length: int
) -> Iterator[tuple[int, int]]:
    """Yield the start and the hash of every run of `length` words at consecutive positions."""
    base_power = pow(ROLLING_BASE, length, _PRIME)
    run_hash = run_length = 0
    for position, word in words.items():
        if position - 1 not in words:
            run_hash = run_length = 0
        run_length += 1
        run_hash = run_hash * ROLLING_BASE + word
        run_hash = (
            run_hash - words[position - length] * base_power
            if run_length > length
            else run_hash
        ) % _PRIME
        if run_length >= length:
            yield position - length + 1, run_hash


def _normalize_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return words containing a letter or digit, and hashes of their lowercase alphanumeric form."""
    words = Words.split(texts)
    encoded = words.values.dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary), r"[^\pL\pN]+", ""
    )
    indices = encoded.indices.to_numpy()
    is_nonempty = (pc.binary_length(normalized).to_numpy() > 0)[indices]
    return words.keep(is_nonempty), hash_strings(normalized)[indices[is_nonempty]]


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Hash each item's `words` and `seeds`, deduplicate items and assign a surrogate key."""

    def hash_items(chunk: pa.RecordBatch) -> Columns:
        words, hashes = _normalize_words(chunk["text"])
        row_indices, starts = words.windows(min_match)
        seeds = rolling_hashes(hashes, starts, min_match).view(np.int64)
        return {
            "item_id": chunk["item_id"],
            "words": to_list_array(hashes.view(np.int64), words.edges),
            "seeds": to_list_array(
                seeds, np.searchsorted(row_indices, np.arange(len(chunk) + 1))
            ),
        }

    texts = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "coalesce(text, '') AS text"
    )
    return (
        map_texts(
            texts, hash_items, "item_id long, words array<long>, seeds array<long>"
        )
        .groupBy("words", "seeds")
        .agg(F.expr("min(item_id) AS item_id"))
        .withColumn("item", F.monotonically_increasing_id())
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of at most 16 MB. Saturation only sends more seeds to the join."""
    num_slots = min(1 << (16 * seeds.count()).bit_length(), MAX_FILTER_WORDS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    slots = seeds.groupBy(F.expr(f"seed & {num_slots - 1} AS slot"))
    slot_masks = slots.agg(F.expr(f"bit_or({mask_expr}) AS bits")).toArrow()
    bloom_filter = np.zeros(num_slots, np.int64)
    bloom_filter[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return bloom_filter


def _find_seed_hits(
    docs: DataFrame, bloom_filter: np.ndarray, min_match: int
) -> DataFrame:
    """Return `doc_starts` for each document `row` and `seed` that passes the Bloom filter."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def probe_filter(chunk: pa.RecordBatch) -> Columns:
        words, hashes = _normalize_words(chunk["text"])
        row_indices, starts = words.windows(min_match)
        seeds = rolling_hashes(hashes, starts, min_match).view(np.int64)
        slots = broadcast_filter.value[seeds & (len(broadcast_filter.value) - 1)]
        hits = np.flatnonzero(slots)
        for shift in _FILTER_SHIFTS:
            hits = hits[(slots[hits] >> ((seeds[hits] >> shift) & 63)) & 1 == 1]
        hits = hits[np.lexsort((seeds[hits], row_indices[hits]))]
        offsets = np.union1d(run_offsets(row_indices[hits]), run_offsets(seeds[hits]))
        first_hits = hits[offsets[:-1]]
        return {
            "row": chunk["row"].take(row_indices[first_hits]),
            "doc_id": chunk["doc_id"].take(row_indices[first_hits]),
            "seed": seeds[first_hits],
            "doc_starts": to_list_array(
                starts[hits] - words.edges[row_indices[hits]], offsets
            ),
        }

    indexed_df = select_texts(docs, "monotonically_increasing_id() AS row")
    return map_texts(
        indexed_df,
        probe_filter,
        "row long, doc_id long, seed long, doc_starts array<int>",
    )


def _prefix_filter_seeds(
    seeds: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Keep each item's rarest seeds, such that any contaminated document contains at least one.

    The most frequent seeds, such as those from a question template, are dropped as long as their
    combined coverage stays below `min_coverage`. This stops boilerplate from joining a document
    to every item, without losing any matches.
    """
    seed_counts = with_group_totals(seeds, ["seed"], F.expr("count(*) AS uses"))
    positions_expr = (
        f"explode(sequence(item_start, item_start + {min_match - 1})) AS word"
    )
    words = seed_counts.selectExpr("item", "size", "uses", positions_expr).groupBy(
        "item", "size", "word"
    )
    min_words_expr = f"greatest(int(floor({min_coverage}D * size)), 1)"
    thresholds = (
        words.agg(F.expr("max(uses) AS uses"))
        .groupBy("item", "size")
        .agg(
            F.expr(
                f"element_at(sort_array(collect_list(uses), false), {min_words_expr}) AS most_uses"
            )
        )
    )
    return (
        seed_counts.join(thresholds, "item")
        .filter("uses <= most_uses")
        .select("item", "seed")
        .distinct()
    )


def _tile_pairs(pairs: DataFrame, min_match: int) -> DataFrame:
    """Tile each document-item pair from its shared seeds, which cover every possible match."""

    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            tilings, coverages = [], []
            for words, shared_seeds in zip(batch["words"], batch["shared"]):
                item = words.values.to_numpy().tolist()
                doc = {
                    doc_start + k: item[seed["item_start"] + k]
                    for seed in shared_seeds.as_py()
                    for doc_start in seed["doc_starts"]
                    for k in range(min_match)
                }
                tilings.append(greedy_string_tiling(item, doc, min_match))
                coverages.append(
                    sum(length for _, _, length in tilings[-1]) / len(item)
                )
            ids = {name: batch[name] for name in ("doc_id", "item_id")}
            yield {**ids, "coverage": coverages, "tiles": tilings}

    tiles_type = "array<struct<item_start: int, doc_start: int, length: int>>"
    return map_batches(
        pairs,
        tile_batches,
        f"doc_id long, item_id long, coverage double, tiles {tiles_type}",
    )
