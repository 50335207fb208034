"""Near-duplicate detection with SimHash, using a meet-in-the-middle neighbour search.

Two fingerprints within Hamming distance `2r` share a variant within `r` bits of each. Every
distinct fingerprint therefore emits all its variants within half the radius. The variants are
shuffled, and fingerprints that collide on a variant are verified and linked.

An odd radius leaves one extra bit, which either side can cover. Of `2r + 1` differing bits, one
fingerprint has at least `r + 1` set, so it is enough to add the extra variants that clear `r + 1`
set bits. For a radius of 3 this gives about 570 variants instead of 2,081, with no loss of recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.batches import (
    Columns,
    bucket_count,
    group_by_bucket,
    lengths_to_offsets,
    map_batches,
    map_buckets,
    map_texts,
    run_offsets,
    hash_to_buckets,
)
from gridlake.llm.corpus import select_texts, exclude_documents
from gridlake.llm.words import Words, enumerate_ranges
from gridlake.operators.graph import connected_components
from gridlake.operators.joins import join_salted
from gridlake.storage import materialize, materialize_step

SHINGLE_SEED = 42
MAX_RADIUS = 5
VARIANT_BATCH_SIZE = 1 << 22


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each document's `doc_id`, 64-bit `fingerprint` and `component_id`.

    Documents are linked if their fingerprints differ in at most `radius` bits, and each connected
    component is identified by its lowest `doc_id`. Fingerprints are deduplicated before variants
    are generated and joined back with a salted join, so exact-duplicate groups can be any size.

    Null and blank texts have fingerprint 0 and are linked like any other. Duplicate rows are
    preserved. A row with a null id gets its group's component, or null if it has no group. Texts
    are never truncated, other columns are ignored, and empty input gives empty output.
    """
    fingerprints = materialize(simhash(docs, shingle_words))
    components = materialize_step(partial(_assign_component_ids, fingerprints, radius))
    grouped = join_salted(fingerprints, components, "fingerprint", spread_by="doc_id")
    return grouped.select("doc_id", "fingerprint", "component_id")


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the lowest-id document in each of the `near_duplicate_groups`, with all its columns.

    The result has one row per `doc_id`. Rows with a null id are dropped.
    """
    groups = near_duplicate_groups(docs, shingle_words, radius)
    id_stats = groups.groupBy("doc_id").agg(
        F.expr("bool_or(doc_id = component_id) AS leads"), F.expr("count(*) AS copies")
    )
    duplicates = materialize(id_stats.filter("leads IS NOT TRUE OR copies > 1"))
    retained = exclude_documents(docs, duplicates.filter("leads IS NOT TRUE"))
    # dropDuplicates shuffles the texts, so only run it if a retained id is actually duplicated.
    return (
        retained
        if duplicates.filter("leads").isEmpty()
        else retained.dropDuplicates(["doc_id"])
    )


def simhash(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each `doc_id` with the SimHash `fingerprint` of its full text.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles, counting
    duplicates. Shingles are word n-grams with ASCII letters lowercased. A text with fewer than
    `shingle_words` words is a single shingle.
    """

    def compute_fingerprints(batch: pa.RecordBatch) -> Columns:
        words = Words.split(pc.ascii_lower(batch["text"]))
        widths = np.minimum(words.counts, shingle_words)
        shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
        text_indices, starts = enumerate_ranges(words.edges[:-1], shingle_counts)
        shingles = words.phrases(starts, starts + widths[text_indices])
        digests = (
            xxhash.xxh64_intdigest(shingle, SHINGLE_SEED) for shingle in shingles
        )
        hashes = np.fromiter(digests, np.uint64, len(starts))
        return {
            "doc_id": batch["doc_id"],
            "fingerprint": _majority_bits(hashes, shingle_counts),
        }

    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return map_texts(
        select_texts(docs), compute_fingerprints, "doc_id long, fingerprint long"
    )


def link_neighbours(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges (`a`, `b`) that connect all distinct `fingerprint`s within `radius` bits.

    All fingerprints that collide on a variant are within `radius` of any fingerprint at most half
    the radius from that variant. They are linked only to the lowest such fingerprint, which avoids
    enumerating every pair in a large collision group.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"radius must be between 0 and {MAX_RADIUS}")
    flip_masks = np.concatenate(
        [_bit_masks(num_bits) for num_bits in range(radius // 2 + 1)]
    )
    clear_masks = _bit_masks(radius // 2 + 1) if radius % 2 else flip_masks[:0]
    expected_variants = len(flip_masks) + (len(clear_masks) >> (radius // 2 + 1))
    num_buckets = bucket_count(fingerprints, fingerprints.count() * expected_variants)

    def emit_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunk_size = VARIANT_BATCH_SIZE // (len(flip_masks) + len(clear_masks))
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch["fingerprint"][start : start + chunk_size].to_numpy()
                yield _bucket_variants(chunk, flip_masks, clear_masks, num_buckets)

    variants = map_batches(
        fingerprints.select("fingerprint").repartition(
            num_buckets // 4 + 1, "fingerprint"
        ),
        emit_variants,
        "bucket long, prints array<long>, flips array<short>, keys array<int>, clears array<short>",
    )
    candidates = map_buckets(
        variants, partial(_find_collisions, flip_masks, clear_masks), "a long, b long"
    ).distinct()
    within_radius = candidates.filter(f"bit_count(a ^ b) <= {radius}")
    return within_radius.join(
        fingerprints.hint("merge"), F.expr("b = fingerprint"), "left_semi"
    )


def _assign_component_ids(prints: DataFrame, radius: int) -> DataFrame:
    """Return each distinct `fingerprint` with its `component_id`."""
    distinct = materialize(
        prints.groupBy("fingerprint").agg(F.expr("min(doc_id) AS first_id"))
    )
    components = connected_components(link_neighbours(distinct, radius)).hint("merge")
    with_roots = distinct.join(
        components, F.expr("fingerprint = node"), "left"
    ).selectExpr("fingerprint", "first_id", "coalesce(component, fingerprint) AS root")
    with_roots = materialize(with_roots)
    labels = with_roots.groupBy("root").agg(F.expr("min(first_id) AS component_id"))
    return join_salted(with_roots, labels, "root", spread_by="fingerprint").drop(
        "root", "first_id"
    )


def _bucket_variants(
    prints: np.ndarray,
    flip_masks: np.ndarray,
    clear_masks: np.ndarray,
    num_buckets: int,
) -> Columns:
    """Hash-partition fingerprint variants into buckets, each with the index of its mask.

    Variants from `flip_masks` are stored as their source fingerprint. The far more numerous
    variants from `clear_masks` are stored as 32-bit keys to reduce shuffle size.
    """
    flip_rows, flips = np.divmod(
        np.arange(len(prints) * len(flip_masks)), len(flip_masks)
    )
    flip_buckets = hash_to_buckets(prints[flip_rows] ^ flip_masks[flips], num_buckets)
    clear_rows, clears = np.nonzero((prints[:, None] & clear_masks) == clear_masks)
    cleared = prints[clear_rows] ^ clear_masks[clears]
    clear_buckets = hash_to_buckets(cleared, num_buckets)
    bucket_ids = np.union1d(flip_buckets, clear_buckets)
    return {
        "bucket": bucket_ids,
        **group_by_bucket(
            bucket_ids, flip_buckets, prints=prints[flip_rows], flips=flips
        ),
        **group_by_bucket(
            bucket_ids,
            clear_buckets,
            keys=_short_keys(cleared),
            clears=clears.astype(np.int16),
        ),
    }


def _find_collisions(
    flip_masks: np.ndarray,
    clear_masks: np.ndarray,
    prints: np.ndarray,
    flips: np.ndarray,
    keys: np.ndarray,
    clears: np.ndarray,
) -> Columns:
    """Return candidate pairs (`a`, `b`) of fingerprints that collide on a variant.

    `a` is the lowest fingerprint within half the radius of the variant. The source of a variant
    from `clear_masks` is recovered by undoing its mask. If two different variants share a 32-bit
    key, this yields a fingerprint that no document has, which verification later drops.
    """
    variants = prints ^ flip_masks[flips]
    order = np.lexsort((prints, variants))
    offsets = run_offsets(variants[order])
    min_rows = order[offsets[:-1]]
    key_order = np.argsort(keys)
    probe_keys = _short_keys(variants[min_rows])
    lo, hi = (
        np.searchsorted(keys[key_order], probe_keys, side) for side in ("left", "right")
    )
    groups, matches = enumerate_ranges(lo, hi - lo)
    recovered = (
        variants[min_rows[groups]]
        ^ clear_masks[clears[key_order[matches]].view(np.uint16)]
    )
    a = prints[
        np.concatenate([np.repeat(min_rows, np.diff(offsets)), min_rows[groups]])
    ]
    b = np.concatenate([prints[order], recovered])
    return {"a": a[a != b], "b": b[a != b]}


def _short_keys(variants: np.ndarray) -> np.ndarray:
    return ((variants.view(np.uint64) * 0xC2B2AE3D27D4EB4F) >> 32).astype(np.int32)


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bitwise strict majority of each text's hashes; text `i` has `counts[i]` hashes."""
    fingerprints = np.zeros(len(counts), np.uint64)
    non_empty = counts > 0
    starts = lengths_to_offsets(counts)[:-1][non_empty]
    # Count bits i and i + 32 in one pass, using the low and high halves of a 64-bit sum.
    for bit in range(32):
        packed_counts = np.add.reduceat((hashes >> bit) & (1 << 32 | 1), starts)
        for position, ones in (
            (bit, packed_counts & 0xFFFFFFFF),
            (bit + 32, packed_counts >> 32),
        ):
            fingerprints[non_empty] |= (2 * ones > counts[non_empty]).astype(
                np.uint64
            ) << position
    return fingerprints.view(np.int64)


def _bit_masks(num_bits: int) -> np.ndarray:
    """Return all 64-bit masks with exactly `num_bits` bits set."""
    masks = [
        sum(1 << bit for bit in positions)
        for positions in combinations(range(64), num_bits)
    ]
    return np.array(masks, np.uint64).view(np.int64)
