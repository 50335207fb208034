"""Language identification with error-correcting output codes.

Each language has a codeword, and each bit splits the languages into two groups. A binary naive
Bayes classifier over hashed byte n-grams predicts each bit, so the correct codeword remains nearest
despite a few bit errors. Decoding is loss-weighted (Escalera et al., "On the Decoding Process in
Ternary Error-Correcting Output Codes", 2010): for each language, a bit is weighted by its
classifier's accuracy on that language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.batches import Columns, to_list_array, map_texts, text_bytes
from gridlake.llm.corpus import select_texts
from gridlake.storage import staged

UNDETERMINED = "und"
MAX_LANGUAGES = 128
FEATURE_BITS = 17
MAX_NGRAM_LENGTH = 4
MAX_MARGIN = 8.0
UNSEEN_NGRAM_COUNT = 0.5

_FEATURES = 1 << FEATURE_BITS
_IGNORED = 0
_LETTERS_ONLY = np.array(
    [b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint32
)


@dataclass(frozen=True)
class LanguageModel:
    """Codewords and per-bit classifiers. Uses at most 37 MB, with `MAX_LANGUAGES` languages.

    Attributes:
        languages: Sorted language labels seen in training.
        codewords: For each language, +1 or -1 for each bit.
        gram_weights: For each bit, the log odds contributed by each hashed n-gram.
        bit_weights: For each language, the decoding weight of each bit. Each row sums to 1.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    gram_weights: np.ndarray
    bit_weights: np.ndarray


def train_language_model(
    labelled_df: DataFrame, docs_per_language: int = 1000
) -> LanguageModel:
    """Train on `text` and `lang`, using at most `docs_per_language` distinct texts per language.

    Texts are sampled by hash, and n-grams are counted on the executors. Rows with a null `lang`
    or no letters in their text are ignored.
    """
    valid_df = labelled_df.selectExpr("string(lang) AS lang", "text")
    valid_df = valid_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    doc_counts = dict(valid_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    languages = tuple(sorted(doc_counts))
    codewords = make_codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            languages, codewords, np.zeros((0, _FEATURES), np.float32), codewords
        )

    indexed_df = valid_df.select(
        (F.array_position(F.lit(list(languages)), F.col("lang")) - 1)
        .cast("int")
        .alias("language"),
        "text",
    )
    sample_rates = [
        2 * docs_per_language / doc_counts[language] for language in languages
    ]
    hash_fraction = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / (1 << 40)
    # Downsample each language map-side, so only about twice its sample size is shuffled.
    with staged(
        indexed_df.filter(
            hash_fraction < F.lit(sample_rates)[F.col("language")]
        ).distinct()
    ) as candidates:
        sample = _sample_per_language(candidates, len(languages), docs_per_language)
        gram_weights = _fit_bit_classifiers(
            _count_ngrams(sample, len(languages)), codewords
        )
        accuracy = _bit_accuracy(sample, codewords, gram_weights)
    return LanguageModel(
        languages, codewords, gram_weights, accuracy / accuracy.sum(1, keepdims=True)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.5
) -> DataFrame:
    """Return each `doc_id` with `lang_pred`, a `score` from 0 to 1 and an `ambiguous` flag.

    Predictions use only the text, without truncation. A prediction is ambiguous if the top two
    scores differ by less than `min_score_gap`; ties are broken alphabetically. Null text, text
    without letters or a model without languages yields an ambiguous `und` with a score of 0.
    Every row gets a prediction, including duplicates and rows with a null id.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.gram_weights)
    labels = pa.array([*model.languages, UNDETERMINED])
    codewords = model.codewords
    bit_weights = model.bit_weights

    def predict(chunk: pa.RecordBatch) -> Columns:
        scores = decode(
            _compute_margins(chunk["text"], broadcast_weights.value),
            codewords,
            bit_weights,
        )
        scores *= np.asarray(pc.match_substring_regex(chunk["text"], r"\pL"))[:, None]
        scores = np.pad(scores, ((0, 0), (0, 2)))
        second_best, best = np.sort(scores)[:, -2:].T
        return {
            "doc_id": chunk["doc_id"],
            "lang_pred": labels.take(
                np.where(best > 0, scores.argmax(1), len(labels) - 1)
            ),
            "score": best,
            "ambiguous": best - second_best < min_score_gap,
        }

    schema = "doc_id long, lang_pred string, score double, ambiguous boolean"
    return map_texts(select_texts(docs), predict, schema)


def make_codewords(num_languages: int) -> np.ndarray:
    """Return an exhaustive code for up to six languages, else the best-separated random code."""
    if num_languages <= 6:
        splits = np.arange(1, 1 << max(num_languages - 1, 0))
        return 2.0 * ((splits >> np.arange(num_languages)[:, None]) & 1) - 1
    num_bits = int(np.ceil(10 * np.log2(num_languages)))
    balanced_code = np.tile(2.0 * (np.arange(num_languages)[:, None] % 2) - 1, num_bits)
    codes = [
        np.random.default_rng(seed).permuted(balanced_code, axis=0)
        for seed in range(100)
    ]
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max()
    )


def decode(
    margins: np.ndarray, codewords: np.ndarray, bit_weights: np.ndarray
) -> np.ndarray:
    """Score each language by the weighted logistic loss of its codeword. Each row sums to 1."""
    losses = np.logaddexp(0, -margins) @ (bit_weights * (codewords > 0)).T
    losses += np.logaddexp(0, margins) @ (bit_weights * (codewords < 0)).T
    # Two codewords differ in about half of their bits, so doubling restores the log-odds scale.
    odds = np.exp(-2 * losses)
    return odds / odds.sum(1, keepdims=True)


def _sample_per_language(
    candidates: DataFrame, num_languages: int, sample_size: int
) -> DataFrame:
    """Keep at most `sample_size` texts per language, without shuffling them to a single task."""
    text_hash = F.xxhash64("text")
    lowest_hashes = F.slice(F.sort_array(F.collect_list(text_hash)), 1, sample_size)
    max_hashes = dict(
        candidates.groupBy("language").agg(F.array_max(lowest_hashes)).collect()
    )
    thresholds = F.lit(
        [max_hashes.get(language, 0) for language in range(num_languages)]
    )
    return candidates.filter(text_hash <= thresholds[F.col("language")])


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the n-grams starting at each byte of each text, treating ASCII non-letters as spaces.

    Returns the feature ids for each distinct max-length n-gram, the index of the n-gram at each
    byte, and the text offsets. Padding prevents n-grams from spanning adjacent texts.
    """
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    padded = pc.binary_join_element_wise(
        padding, pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    data, offsets = text_bytes(padded)
    letters = _LETTERS_ONLY[np.pad(data, (0, len(padding)))]
    packed_ngrams = letters[: len(data)].copy()
    for shift in range(1, MAX_NGRAM_LENGTH):
        packed_ngrams |= letters[shift : shift + len(data)] << (8 * shift)
    encoded = pa.array(packed_ngrams).dictionary_encode()
    masks = np.array(
        [(1 << 8 * size) - 1 for size in range(1, MAX_NGRAM_LENGTH + 1)], np.uint64
    )
    ngrams = encoded.dictionary.to_numpy().astype(np.uint64) & masks[:, None]
    features = (ngrams * 0x9E3779B97F4A7C15) >> (64 - FEATURE_BITS)
    # Ignore separator runs: the amount of digits and punctuation carries no language signal.
    spaces = encoded.dictionary.to_numpy().astype("<u4").view(np.uint8).reshape(
        -1, 4
    ).T == ord(" ")
    has_double_space = np.logical_or.accumulate(spaces[:-1] & spaces[1:])
    features[np.vstack([spaces[:1], has_double_space])] = _IGNORED
    return features.astype(np.intp), encoded.indices.to_numpy().astype(np.intp), offsets


def _compute_margins(texts: pa.Array, gram_weights: np.ndarray) -> np.ndarray:
    """Return per-bit log odds for each text, scaled down as overlapping n-grams are correlated."""
    features, ngram_ids, offsets = _hash_ngrams(texts)
    margins = np.empty((len(texts), len(gram_weights)))
    for bit, weights in enumerate(gram_weights):
        log_odds = weights[features].sum(0, dtype=float)
        margins[:, bit] = np.add.reduceat(log_odds[ngram_ids], offsets[:-1])
    margins /= np.sqrt(MAX_NGRAM_LENGTH * np.diff(offsets))[:, None]
    return margins.clip(-MAX_MARGIN, MAX_MARGIN)


def _count_ngrams(sample: DataFrame, num_languages: int) -> np.ndarray:
    def count_features(chunk: pa.RecordBatch) -> Columns:
        features, ngram_ids, offsets = _hash_ngrams(chunk["text"])
        language_ids = np.repeat(
            chunk["language"].to_numpy().astype(np.intp), np.diff(offsets)
        )
        pairs, counts = np.unique(
            ngram_ids * num_languages + language_ids, return_counts=True
        )
        cells = pairs % num_languages * _FEATURES + features[:, pairs // num_languages]
        return {"cell": cells.ravel(), "grams": np.tile(counts, MAX_NGRAM_LENGTH)}

    cells = map_texts(sample, count_features, "cell long, grams long").groupBy("cell")
    cell_totals = cells.agg(F.expr("sum(grams) AS grams")).toArrow()
    counts = np.zeros(num_languages * _FEATURES)
    counts[cell_totals["cell"].to_numpy()] = cell_totals["grams"].to_numpy()
    return counts.reshape(num_languages, _FEATURES)


def _fit_bit_classifiers(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Compute each bit's naive Bayes log odds per n-gram, weighting languages equally."""
    totals = np.maximum(counts.sum(1, keepdims=True), 1)
    frequencies = counts / totals + UNSEEN_NGRAM_COUNT / totals.mean()
    frequencies[:, _IGNORED] = 1
    odds = [
        frequencies[bit > 0].mean(0) / frequencies[bit < 0].mean(0)
        for bit in codewords.T
    ]
    return np.log(odds).astype(np.float32)


def _bit_accuracy(
    sample: DataFrame, codewords: np.ndarray, gram_weights: np.ndarray
) -> np.ndarray:
    """Return each bit classifier's smoothed accuracy for each language."""
    broadcast_weights = sample.sparkSession.sparkContext.broadcast(gram_weights)

    def evaluate_bits(chunk: pa.RecordBatch) -> Columns:
        margins = _compute_margins(chunk["text"], broadcast_weights.value)
        is_correct = margins * codewords[chunk["language"].to_numpy()] > 0
        offsets = np.arange(len(chunk) + 1) * codewords.shape[1]
        return {
            "language": chunk["language"],
            "marks": to_list_array(is_correct.ravel(), offsets),
        }

    accuracy_df = (
        map_texts(sample, evaluate_bits, "language int, marks array<boolean>")
        .selectExpr("language", "posexplode(marks) AS (bit, mark)")
        .groupBy("language", "bit")
        .agg(F.expr("(count_if(mark) + 1) / (count(*) + 2) AS accuracy"))
    )
    accuracy = np.full(codewords.shape, 0.5)
    for language, bit, value in accuracy_df.collect():
        accuracy[language, bit] = value
    return accuracy
