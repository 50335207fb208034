"""Two separate feature views of a document, for co-training classifiers.

The content view is derived from the text: word frequencies, character frequencies and repetition.
The metadata view uses only what a crawl index would provide: source, language and page statistics.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridlake.llm.batches import Columns, map_texts, run_offsets, text_bytes
from gridlake.llm.corpus import select_texts
from gridlake.llm.words import Words, hash_strings, rolling_hashes

VIEWS = ("content", "metadata")
WORD_BUCKETS = 128
CATEGORY_BUCKETS = {"source": 32, "lang": 16}
MEASURE_BINS = 16

# Each printable ASCII character has its own index; all other bytes share index 0.
_BYTE_TO_CHAR_INDEX = np.array(
    [b - 31 if 32 <= b < 127 else 0 for b in range(256)], np.uint8
)
_NUM_CHARACTERS = 96


def extract_features(docs: DataFrame) -> DataFrame:
    """Return each `doc_id`, whether its text is `blank`, and a packed feature vector per view.

    A null or missing `source` or `lang` is treated as its own category.
    """

    def featurize(batch: pa.RecordBatch) -> Columns:
        words = Words.split(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "blank": words.counts == 0,
            "content": _pack_vectors(_content_features(batch["text"], words)),
            "metadata": _pack_vectors(_metadata_features(batch, words)),
        }

    category_exprs = [
        f"coalesce(string({name if name in docs.columns else 'NULL'}), '') AS {name}"
        for name in CATEGORY_BUCKETS
    ]
    schema = "doc_id long, blank boolean, content binary, metadata binary"
    return map_texts(select_texts(docs, *category_exprs), featurize, schema)


def unpack_vectors(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode one or more packed vectors into a matrix with one row per vector."""
    values = np.frombuffer(b"".join(packed.to_pylist()), np.float16)
    return values.reshape(len(packed), -1).astype(float)


def _pack_vectors(vectors: np.ndarray) -> list[bytes]:
    return [vector.tobytes() for vector in vectors.astype(np.float16)]


def _content_features(texts: pa.Array, words: Words) -> np.ndarray:
    data, offsets = text_bytes(texts)
    hashes = words.hashes()
    return np.column_stack(
        [
            _sqrt_frequencies(
                (hashes % WORD_BUCKETS).astype(np.intp), words.counts, WORD_BUCKETS
            ),
            _sqrt_frequencies(
                _BYTE_TO_CHAR_INDEX[data], np.diff(offsets), _NUM_CHARACTERS
            ),
            *[_duplicate_ngram_fraction(words, hashes, n) for n in (1, 2, 5)],
        ]
    )


def _sqrt_frequencies(
    buckets: np.ndarray, lengths: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Return the square root of each text's relative bucket frequencies, giving unit L2 norm."""
    indices = np.repeat(np.arange(len(lengths)) * num_buckets, lengths) + buckets
    counts = np.bincount(indices, minlength=len(lengths) * num_buckets).reshape(
        -1, num_buckets
    )
    return np.sqrt(counts / np.maximum(lengths, 1)[:, None])


def _duplicate_ngram_fraction(words: Words, hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the fraction of each text's word n-grams that duplicate an earlier one."""
    text_indices, starts = words.windows(n)
    keys = np.sort(
        text_indices << 40 | (rolling_hashes(hashes, starts, n) >> 24).view(np.int64)
    )
    totals = np.bincount(text_indices, minlength=len(words.counts))
    distinct_counts = np.bincount(
        text_indices[run_offsets(keys)[:-1]], minlength=len(totals)
    )
    return (totals - distinct_counts) / np.maximum(totals, 1)


def _metadata_features(batch: pa.RecordBatch, words: Words) -> np.ndarray:
    texts, codec = batch["text"], pa.Codec("lz4_raw")
    num_bytes = pc.binary_length(texts).to_numpy() + 1.0
    num_lines = pc.count_substring(texts, "\n").to_numpy() + 1.0
    compressed_sizes = np.array(
        [codec.compress(text.as_buffer()).size for text in texts]
    )
    # Scale each measure so that its typical range for prose spans the bins.
    measures = (
        np.log2(num_bytes),
        np.log2(num_bytes / num_lines),
        2 * num_bytes / np.maximum(words.counts, 1) - 6,
        MEASURE_BINS * compressed_sizes / num_bytes,
    )
    one_hot = [
        np.eye(width)[hash_strings(batch[name]) % width]
        for name, width in CATEGORY_BUCKETS.items()
    ]
    # Thermometer encoding: a value fills all lower bins, so nearby values get similar vectors.
    bins = [
        np.clip(measure[:, None] - np.arange(MEASURE_BINS), 0, 1)
        for measure in measures
    ]
    return np.column_stack([*one_hot, *bins])
