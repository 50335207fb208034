"""Vectorized word splitting, hashing and sliding windows over batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gridlake.llm.batches import lengths_to_offsets, text_bytes

# Must be odd to be invertible modulo 2**64.
ROLLING_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts; text `i` starts at offset `edges[i]`."""

    values: pa.Array
    edges: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace. `texts` must not contain nulls."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = cls(
            word_lists.flatten(),
            lengths_to_offsets(word_lists.value_lengths().to_numpy()),
        )
        return words.keep(pc.binary_length(words.values).to_numpy() > 0)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.edges)

    def keep(self, mask: np.ndarray) -> Words:
        """Return only the words for which `mask` is true."""
        if mask.all():
            return self
        return Words(self.values.filter(mask), lengths_to_offsets(mask)[self.edges])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        dict_encoded = self.values.dictionary_encode()
        return hash_strings(dict_encoded.dictionary)[dict_encoded.indices.to_numpy()]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset of every `width`-word window within a text."""
        return enumerate_ranges(self.edges[:-1], np.maximum(self.counts - width + 1, 0))

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield each non-empty range of words as UTF-8, with one space between words."""
        data, offsets = text_bytes(pc.binary_join_element_wise(self.values, "", " "))
        slices = map(slice, memoryview(offsets[starts]), memoryview(offsets[ends] - 1))
        return map(data.tobytes().__getitem__, slices)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the XXH3 hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def rolling_hashes(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash of the `width` word hashes from each start, in linear time."""
    powers = np.cumprod(np.full(len(hashes), ROLLING_BASE, np.uint64))
    inverses = np.cumprod(
        np.full(len(hashes), pow(ROLLING_BASE, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return (prefix_sums[starts + width] - prefix_sums[starts]) * inverses[starts]


def enumerate_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return range_ids, np.arange(len(range_ids)) + np.repeat(
        starts - lengths_to_offsets(lengths)[:-1], lengths
    )
