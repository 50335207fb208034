"""Five-stage pipeline that turns crawled documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the corpus directory, which also
contains `labels` and `benchmark`. Each output is materialized before the next stage starts, so
executor loss only recomputes part of one stage. All stages but the last preserve the input columns.

Filters operate on `doc_id`, so rows with the same or a null `doc_id` are kept or dropped together.
Empty input produces empty output. Each operator documents its handling of null, empty and very long
texts. Extra columns of any name pass through the first four stages unchanged and are not packed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.corpus import read_table, exclude_documents
from gridlake.llm.decontamination import find_contamination
from gridlake.llm.packing import pack_documents, with_checksums
from gridlake.llm.quality import score_quality
from gridlake.llm.secret_scan import learn_formats, redact_secrets
from gridlake.llm.simhash import remove_near_duplicates
from gridlake.storage import materialize_step, drop_materialized


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no text or are rejected by the co-trained classifier."""
    scores = score_quality(docs, read_table(spark, sf_dir, "labels"))
    return exclude_documents(docs, scores.filter("NOT keep"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each near-duplicate cluster to a single row with the lowest `doc_id`."""
    return remove_near_duplicates(docs, shingle_words=3, radius=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order."""
    return exclude_documents(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute `n_chars`."""
    redacted = redact_secrets(docs, learn_formats(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the segments with their token IDs."""
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's `documents` table, cleaning up intermediate results."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, previous_docs = (
            materialize_step(partial(stage, spark, docs, sf_dir)),
            docs,
        )
        drop_materialized(previous_docs)
    return docs
