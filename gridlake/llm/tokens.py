"""Text tokenization with a per-word cache, so repeated words are not tokenized again."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gridlake.llm.batches import to_list_array, lengths_to_offsets
from gridlake.llm.words import Words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MAX_REMEMBERED_WORDS = 1 << 20
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_PLAIN_WORD_PATTERN = "^(?P<letters>[a-zß-öø-ÿ]+)(?P<marks>[!-&(-/:;?]*)$"

Encode = Callable[[pa.Array], pa.ListArray]


def load_encoder(path: str | None = None) -> SimpleNamespace:
    """Load a `tokenizers` file, by default from the directory in the `TOKENIZER_DIR` env variable.

    The result is plain data that can be broadcast, so only the submitting machine needs the file.
    Each worker's copy caches the token ids of the first `MAX_REMEMBERED_WORDS` words it encodes.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return SimpleNamespace(
        tokenizer=tokenizer,
        by_word=_supports_word_normalization(tokenizer),
        words=pa.array([], pa.string()),
        ids=pa.array([], _TOKEN_IDS_TYPE),
    )


def encode(encoder: SimpleNamespace, texts: pa.Array) -> pa.ListArray:
    """Return each text's token ids, identical to the tokenizer's output without special tokens."""
    if not encoder.by_word:
        return _tokenize(encoder.tokenizer, texts, batch=16)

    def encode_distinct(words: pa.Array) -> pa.ListArray:
        return _encode_by_word(
            _normalize_words(words), partial(_encode_cached, encoder)
        )

    return _encode_by_word(texts, encode_distinct)


def _supports_word_normalization(tokenizer: Tokenizer) -> bool:
    """Check whether a tokenizer marks word ends and ignores case and spacing around punctuation."""
    raw, normalized = tokenizer.encode_batch(
        ["\tAb, Cé!?\r\n\v\f", "ab , cé !?"], False, False
    )
    return (
        bool(getattr(tokenizer.model, "end_of_word_suffix", None))
        and raw.ids == normalized.ids
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase plain words and split off trailing punctuation to reduce cache misses."""
    parts = pc.extract_regex(pc.ascii_lower(words), _PLAIN_WORD_PATTERN)
    return pc.coalesce(pc.binary_join_element_wise(*parts.flatten(), " "), words)


def _encode_by_word(texts: pa.Array, encode_distinct: Encode) -> pa.ListArray:
    words = Words.split(texts)
    dict_encoded = words.values.dictionary_encode()
    ids = encode_distinct(dict_encoded.dictionary).take(dict_encoded.indices)
    return to_list_array(
        ids.flatten(), lengths_to_offsets(ids.value_lengths().to_numpy())[words.edges]
    )


def _encode_cached(encoder: SimpleNamespace, words: pa.Array) -> pa.ListArray:
    """Return the token ids of distinct words, tokenizing only the cache misses."""
    word_indices = pc.index_in(encoder.words, words)
    hits = word_indices.drop_null().to_numpy()
    cached_ids = encoder.ids.filter(word_indices.is_valid())
    misses = np.setdiff1d(np.arange(len(words)), hits, assume_unique=True)
    new_words = words.take(misses)
    new_ids = _tokenize(encoder.tokenizer, new_words, batch=4096)
    if free_slots := MAX_REMEMBERED_WORDS - len(encoder.words):
        encoder.words, encoder.ids = (
            pa.concat_arrays([encoder.words, new_words[:free_slots]]),
            pa.concat_arrays([encoder.ids, new_ids[:free_slots]]),
        )
    return pa.concat_arrays([cached_ids, new_ids]).take(
        np.argsort(np.concatenate([hits, misses]))
    )


def _tokenize(tokenizer: Tokenizer, texts: pa.Array, batch: int) -> pa.ListArray:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    id_arrays = [pa.array([], _TOKEN_IDS_TYPE)]
    for start in range(0, len(texts), batch):
        batch_texts = texts[start : start + batch].to_pylist()
        encodings = tokenizer.encode_batch_fast(batch_texts, add_special_tokens=False)
        id_arrays.append(
            pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
        )
    return pa.concat_arrays(id_arrays)
