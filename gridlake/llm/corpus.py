"""Helpers for reading a corpus and filtering its documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.operators.joins import broadcast_if_small
from gridlake.storage import materialize


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table, such as `documents` or `labels`, from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def select_texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select `doc_id`, `text` (nulls become empty strings) and any extra SQL expressions."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text", *extra_exprs
    )


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Remove documents whose `doc_id` is in `excluded_df`, using a null-safe anti join."""
    ids = materialize(excluded_df.selectExpr("doc_id AS dropped_id"))
    return docs.join(
        broadcast_if_small(ids),
        docs["doc_id"].eqNullSafe(ids["dropped_id"]),
        "left_anti",
    )
