"""Credential detection and redaction using regex rules and formats learned from examples.

Rules match secrets that are assigned to a sensitive key name or have a well-known format. These
matches also serve as labelled examples. An automaton is inferred for each kind and used to score
the other tokens in the corpus, so the same format is detected even without a key name.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.automata import ALPHABET, Automaton, infer_automaton, log_likelihood
from gridlake.llm.batches import Columns, limit_arrow_batch_size, map_texts, text_bytes
from gridlake.llm.corpus import select_texts
from gridlake.storage import staged

# Maps each kind to (regex, minimum secret length). Capture group 1 is the secret.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
LEARNED_KIND = "learned"
PLACEHOLDER = "[REDACTED]"
MAX_KINDS = 64
MIN_CANDIDATE_CHARS = 12
MAX_EXAMPLE_CHARS = 256

# Tolerances relative to a format's examples, for length and log-likelihood (nats per character).
_MIN_LENGTH_RATIO = 0.8
_LIKELIHOOD_TOLERANCE = 0.25

_NUM_SYMBOLS = len(ALPHABET) + 1
_BYTE_TO_SYMBOL = np.array(
    [ALPHABET.find(chr(byte)) + 1 for byte in range(256)], np.uint16
)


class Span(NamedTuple):
    """The location of a secret in its text, as code point offsets with an exclusive end.

    `lead` is the length of the prefix that a rule matched before the secret, such as `token = `.
    """

    kind: str
    start: int
    end: int
    format: str | None = None
    log_odds: float | None = None
    lead: int = 0


@dataclass(frozen=True)
class CredentialFormat:
    """A learned credential format, with thresholds for length and per-character log-likelihood."""

    kind: str
    automaton: Automaton
    min_chars: int
    min_rate: float


@dataclass(frozen=True)
class SecretModel:
    """Learned formats and a background model of character bigram log probabilities."""

    formats: tuple[CredentialFormat, ...]
    background: np.ndarray
    min_log_odds: float

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's secret spans, sorted by start and then kind, with `learned` last."""
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for row, kind, match in _iter_rule_matches(texts):
            spans_by_row[row].append(
                Span(kind, *match.span(1), lead=match.start(1) - match.start())
            )
        if self.formats:
            min_chars = min(fmt.min_chars for fmt in self.formats)
            # Allow up to two padding characters, and exclude trailing periods from the token.
            for row, match in _iter_matches(
                texts, f"[A-Za-z0-9+/_.-]{{{min_chars - 2},}}={{0,2}}"
            ):
                start, token = match.start(), match[0].rstrip(".")
                log_odds, kind = max(self._scores(token), default=(-math.inf, None))
                if log_odds >= self.min_log_odds:
                    spans_by_row[row].append(
                        Span(LEARNED_KIND, start, start + len(token), kind, log_odds)
                    )
        return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]

    def _scores(self, token: str) -> Iterator[tuple[float, str]]:
        """Yield (log odds against the background model, kind) for each format the token matches."""
        for fmt in self.formats:
            if len(token) >= fmt.min_chars:
                log_prob = log_likelihood(fmt.automaton, token)
                if log_prob >= fmt.min_rate * len(token):
                    symbols = _BYTE_TO_SYMBOL[
                        np.frombuffer(f" {token} ".encode(), np.uint8)
                    ]
                    yield log_prob - self.background[
                        symbols[:-1], symbols[1:]
                    ].sum(), fmt.kind


def extract_labelled_credentials(docs: DataFrame) -> DataFrame:
    """Return the `kind` and `value` of every rule match in the documents."""

    def extract_matches(chunk: pa.RecordBatch) -> Columns:
        matches = [
            (kind, match[1]) for _, kind, match in _iter_rule_matches(chunk["text"])
        ]
        return {
            "kind": [kind for kind, _ in matches],
            "value": [value for _, value in matches],
        }

    return map_texts(select_texts(docs), extract_matches, "kind string, value string")


def learn_formats(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    examples_per_kind: int = 500,
    min_log_odds: float = 10.0,
) -> SecretModel:
    """Infer a format for each `kind` of `value` in `credentials`, which defaults to rule matches.

    Each format is fitted on at most `examples_per_kind` distinct values, sampled by hash from those
    with `MIN_CANDIDATE_CHARS` to `MAX_EXAMPLE_CHARS` characters. The background model is fitted on
    all documents. To match a format, a token's log-likelihood must exceed the background's by at
    least `min_log_odds` nats. Rows with nulls are ignored. Without examples, only the rules apply.
    """
    credentials = (
        extract_labelled_credentials(docs) if credentials is None else credentials
    )
    valid_pattern = (
        rf"\A[{re.escape(ALPHABET)}]{{{MIN_CANDIDATE_CHARS},{MAX_EXAMPLE_CHARS}}}\z"
    )
    valid_credentials = credentials.filter(
        F.col("kind").isNotNull() & F.col("value").rlike(valid_pattern)
    )
    with staged(valid_credentials.select("kind", "value").distinct()) as examples:
        kinds = sorted(
            kind for (kind,) in examples.select("kind").distinct().take(MAX_KINDS + 1)
        )
        if len(kinds) > MAX_KINDS:
            raise ValueError(f"more than {MAX_KINDS} kinds of credential")

        def sample_examples(kind: str) -> list[str]:
            hash_ordered = examples.filter(F.col("kind") == kind).orderBy(
                F.xxhash64("value"), "value"
            )
            return [value for _, value in hash_ordered.take(examples_per_kind)]

        formats = tuple(_fit_format(kind, sample_examples(kind)) for kind in kinds)
    return SecretModel(formats, _fit_background_model(docs), min_log_odds)


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Return each `doc_id` with its `secrets`: the spans matched by rules or learned formats.

    A span has a `kind`, a `start` and an exclusive `end`; spans of different kinds may overlap.
    A rule's full match begins `lead` characters before the secret's `start`.
    Spans of kind `learned` also include `format` and `log_odds`. Text is scanned in full, and null
    text has no secrets. Each input row produces one output row, including duplicates and null IDs.
    """
    span_schema = "kind: string, start: long, end: long, format: string, log_odds: double, lead: long"
    return map_texts(
        select_texts(docs),
        lambda chunk: {
            "doc_id": chunk["doc_id"],
            "secrets": model.spans(chunk["text"]),
        },
        f"doc_id long, secrets array<struct<{span_schema}>>",
    )


def redact_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Replace each secret in `text` with `PLACEHOLDER`, merging overlapping spans.

    All other content is unchanged, and null text stays null.
    """

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        spans_by_row = model.spans(texts)
        redacted = [
            _redact(texts[row].as_py(), spans)
            for row, spans in enumerate(spans_by_row)
            if spans
        ]
        has_secrets = pa.array([bool(spans) for spans in spans_by_row], pa.bool_())
        return pc.replace_with_mask(texts, has_secrets, pa.array(redacted, texts.type))

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("text", redact_udf(F.col("text").cast("string")))


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match[str]]]:
    """Yield (row index, match) pairs, prefiltering rows with Arrow's faster regex engine."""
    regex = re.compile(pattern, re.ASCII)
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, pattern).fill_null(False)
    ):
        for match in regex.finditer(texts[row].as_py()):
            yield row, match


def _iter_rule_matches(texts: pa.Array) -> Iterator[tuple[int, str, re.Match[str]]]:
    for kind, (pattern, min_chars) in RULES.items():
        for row, match in _iter_matches(texts, pattern):
            if len(match[1]) >= min_chars:
                yield row, kind, match


def _fit_format(kind: str, examples: list[str]) -> CredentialFormat:
    automaton = infer_automaton(examples)
    min_example_rate = min(
        log_likelihood(automaton, example) / len(example) for example in examples
    )
    min_chars = max(
        math.ceil(_MIN_LENGTH_RATIO * min(map(len, examples))), MIN_CANDIDATE_CHARS
    )
    return CredentialFormat(
        kind, automaton, min_chars, min_example_rate - _LIKELIHOOD_TOLERANCE
    )


def _fit_background_model(docs: DataFrame) -> np.ndarray:
    """Fit a character bigram model, treating characters outside `ALPHABET` as token boundaries."""

    def count_bigrams(chunk: pa.RecordBatch) -> Columns:
        padded = pc.binary_join_element_wise(
            "", chunk["text"].cast(pa.string()), "", " "
        )
        symbols = _BYTE_TO_SYMBOL[text_bytes(padded)[0]]
        counts = np.bincount(symbols[:-1] * _NUM_SYMBOLS + symbols[1:])
        bigrams = np.flatnonzero(counts)
        return {"pair": bigrams, "uses": counts[bigrams]}

    partial_counts = map_texts(
        select_texts(docs), count_bigrams, "pair int, uses long"
    ).filter("pair > 0")
    counts = np.ones(_NUM_SYMBOLS * _NUM_SYMBOLS)
    for bigram, frequency in partial_counts.groupBy("pair").sum("uses").collect():
        counts[bigram] += frequency
    counts = counts.reshape(_NUM_SYMBOLS, _NUM_SYMBOLS)
    return np.log(counts / counts.sum(1, keepdims=True))


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], PLACEHOLDER]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
