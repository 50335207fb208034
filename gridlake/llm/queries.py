"""Predefined jobs that run on a corpus folder with production settings and return a report.

The folder contains the Parquet tables `documents`, `labels` and `benchmark`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm import secret_scan
from gridlake.llm.corpus import read_table
from gridlake.llm.decontamination import find_contamination
from gridlake.llm.language import identify_languages, train_language_model
from gridlake.llm.packing import pack_documents, with_checksums
from gridlake.llm.quality import score_quality
from gridlake.llm.sharding import plan_shards, write_shards
from gridlake.llm.simhash import near_duplicate_groups
from gridlake.llm.substrings import remove_duplicate_substrings
from gridlake.storage import create_scratch_folder


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of up to 4,096 tokens, and checksum each piece."""
    return with_checksums(pack_documents(read_table(spark, folder, "documents"))).drop(
        "ids"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items and report each one's highest-coverage match."""
    docs = read_table(spark, folder, "documents")
    matches = find_contamination(docs, read_table(spark, folder, "benchmark"))
    top_matches = matches.groupBy("doc_id").agg(
        F.expr("count(DISTINCT item_id) AS n_items"),
        F.expr(
            "min(struct(-coverage, item_id, coverage, size(tiles) AS n_tiles)) AS worst"
        ),
    )
    return (
        docs.select("doc_id")
        .join(top_matches, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "worst IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "worst.item_id",
            "coalesce(worst.coverage, 0) AS coverage",
            "coalesce(worst.n_tiles, 0) AS n_tiles",
        )
    )


def words_outside_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate 35-word substrings; return word counts and a hash of the remaining text."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, folder, "documents"), window=35
    )
    normalized_text = F.trim(F.regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language identifier on a 75% split and predict the language of every document."""
    docs = read_table(spark, folder, "documents")
    is_holdout = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_holdout))
    )
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return quality scores and a `keep` flag for every document."""
    docs = read_table(spark, folder, "documents")
    return score_quality(docs, read_table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and group, linking documents within Hamming distance 3."""
    docs = read_table(spark, folder, "documents")
    groups = near_duplicate_groups(docs, shingle_words=3, radius=3)
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as shards in scratch storage and return each document's shard."""
    docs = read_table(spark, folder, "documents")
    plan = plan_shards(docs)
    sharded_docs = write_shards(
        docs, plan, f"{create_scratch_folder(spark, 'shards')}/documents"
    )
    assignments = sharded_docs.selectExpr(
        "doc_id", "bigint(coalesce(octet_length(text), 0)) AS n_bytes", "shard"
    )
    return assignments.join(plan.shards, "shard").select(
        "doc_id", "n_bytes", *plan.shards.columns
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report secret counts and spans per document without exposing the secret values.

    Rule-based spans cover the full match, so an assignment's span starts at the key name.
    """
    docs = read_table(spark, folder, "documents")
    kind_order = F.lit([*secret_scan.RULES, secret_scan.LEARNED_KIND])

    def expand_to_full_match(span: Column) -> Column:
        return F.struct(
            (span["start"] - span["lead"]).alias("start"),
            F.array_position(kind_order, span["kind"]).alias("precedence"),
            span["kind"].alias("kind"),
            span["end"].alias("end"),
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    findings = secret_scan.scan_secrets(docs, secret_scan.learn_formats(docs))
    return findings.withColumn(
        "secrets", F.sort_array(F.transform("secrets", expand_to_full_match))
    ).select(
        "doc_id",
        *map(count_spans, secret_scan.RULES),
        F.sha2(format_spans(filter_by_kind(*secret_scan.RULES)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        count_spans(secret_scan.LEARNED_KIND),
    )
