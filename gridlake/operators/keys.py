"""Deduplication and duplicate detection by key.

These operators use aggregations rather than windows. Partial aggregation reduces duplicates on the
map side, so a key that occurs millions of times is shuffled only once per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.operators.joins import join_groups

# Number of 64-bit words in the `split_cross_batch_keys` bitmap; caps its broadcast size for any input.
BITMAP_WORDS = 1 << 20


def has_key(keys: Sequence[str]) -> Column:
    """Return whether all key columns are non-null. Only such rows can match in a merge."""
    return F.expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], agg_func: str, order: str
) -> DataFrame:
    columns = rows.columns
    aggregates = [
        F.expr(f"{agg_func}({c}, {order}) AS {c}") for c in columns if c not in keys
    ]
    return rows.groupBy(*keys).agg(*aggregates).selectExpr(*columns)


def first_by_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the smallest `order`, a non-null SQL expression.

    Ties are broken arbitrarily. Columns unused downstream are pruned from the scan.
    """
    return _select_row_per_key(rows, keys, "min_by", order)


def last_by_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the largest `order`; see `first_by_key`."""
    return _select_row_per_key(rows, keys, "max_by", order)


def duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, with their `row_count`."""
    return (
        rows.groupBy(*keys).agg(F.expr("count(*) AS row_count")).filter("row_count > 1")
    )


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, ignoring keys that contain a null."""
    return duplicate_keys(rows.filter(has_key(keys)), keys).select(*keys)


def split_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], duplicates: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those safe to merge and those with a duplicate, fully non-null key.

    Pass the result of `find_duplicate_keys` as `duplicates` to avoid recomputing it for each output.
    """
    duplicates = find_duplicate_keys(rows, keys) if duplicates is None else duplicates
    return (
        join_groups(rows, duplicates, keys, "left_anti"),
        join_groups(rows, duplicates, keys, "left_semi"),
    )


def split_cross_batch_keys(
    rows: DataFrame, key_prefix: Sequence[str], serial: str, batch: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key is guaranteed to occur in only one `batch`, and the rest.

    A key consists of the SQL expressions `key_prefix` and the low six bits of the integer `serial`.
    Only one 64-bit word per prefix and batch is shuffled, not the rows. Cross-batch keys are hashed
    into a bitmap, so a collision can cause a false positive but never splits the rows of one key.
    """
    prefix_hash = f"xxhash64({', '.join(key_prefix)})"
    # Mix in the hash so that all bits of a word are used, even when serial values are small.
    bit_mask = (
        f"shiftleft(1L, int((nvl({serial}, 0) ^ shiftright({prefix_hash}, 32)) & 63))"
    )
    prior_batches = (
        Window.partitionBy("_run")
        .orderBy(batch)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bitmap = F.broadcast(
        rows.groupBy(F.expr(f"{prefix_hash} AS _run"), batch)
        .agg(F.expr(f"bit_or({bit_mask}) AS _sent"))
        .withColumn(
            "_resent", F.col("_sent").bitwiseAND(F.bit_or("_sent").over(prior_batches))
        )
        .filter("_resent != 0")
        .groupBy(F.expr(f"_run & {BITMAP_WORDS - 1} AS _word"))
        .agg(F.expr("bit_or(_resent) AS _resent"))
        # With no nullable column, both joins get the same bitmap plan and reuse one broadcast.
        .withColumn("_resent", F.expr("coalesce(_resent, 0)"))
    )
    in_bitmap = F.expr(
        f"({prefix_hash} & {BITMAP_WORDS - 1}) = _word AND ({bit_mask} & _resent) != 0"
    )
    return rows.join(bitmap, in_bitmap, "left_anti"), rows.join(
        bitmap, in_bitmap, "left_semi"
    )
