"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.batches import arrow_schema

SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ta", "ri", "vo", "pé", "ñu", "zi", "da")

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bucket part row seed positions fingerprint component_id start length ids score keep label "
    "content metadata blank language place hash bytes slot depth secrets spans dropped_id owners"
).split()

Doc = tuple[int | None, str | None]


def generate_text(
    seed: int, num_words: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    """Generate random text that shares no long word n-grams with text from other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_documents() -> list[Doc]:
    """Return documents with nulls, blanks, unusual characters, very long text and duplicates."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f "),
        (4, "one"),
        (
            5,
            "  Two\u00a0 WORDS\u2028 e\u0301 \u0301İΣ 😀\x00\x1f it's <|endoftext|> 12\n",
        ),
        (6, "\n".join(generate_text(seed, 20) for seed in range(100, 1600))),
        (7, generate_text(7, 60)),
        (8, generate_text(7, 60)),
        (9, generate_text(9, 45)),
        (9, generate_text(9, 45)),
        (-(1 << 62), "x" * 30_000),
        (None, generate_text(10, 50)),
    ]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with at most three partitions."""
    fields = arrow_schema(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(fields.names, row)) for row in rows], fields
    )
    return spark.createDataFrame(arrow_table).coalesce(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a documents DataFrame that includes `CONFLICTING_COLUMNS` to test name collisions."""
    docs_df = table(
        spark, rows, f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    )
    return docs_df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    return df._jdf.queryExecution().executedPlan().toString()
