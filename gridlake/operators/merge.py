"""Storage-independent logic for merging a source into a target.

Keys are compared with plain equality, so a row with a null in its key never matches. A merge never
deletes rows. Source keys must be unique, which `keys.split_duplicate_keys` can ensure.

Stored tables apply these operators only to their `matched_rows`, since other rows are unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.operators.joins import join_groups
from gridlake.operators.keys import has_key, last_by_key

MAX_BROADCAST_KEYS = 1_000_000


def matched_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str], source_count: int
) -> DataFrame:
    """Return the target rows whose key is in the source, which has exactly `source_count` rows.

    A small set of fixed-width keys is broadcast to avoid shuffling the target; otherwise a
    sort-merge join is forced. Spark's own estimate uses file sizes, which understate highly
    compressible keys.
    """
    source_keys = source.filter(has_key(keys)).selectExpr(*keys)
    can_broadcast = (
        source_count <= MAX_BROADCAST_KEYS
        and "string" not in dict(source_keys.dtypes).values()
    )
    return join_groups(
        target,
        source_keys.hint("broadcast" if can_broadcast else "merge"),
        keys,
        "left_semi",
    )


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Overwrite matched rows, insert new rows and keep unmatched target rows."""
    unmatched = target.join(
        source.filter(has_key(keys)).selectExpr(*keys), list(keys), "left_anti"
    )
    return unmatched.unionByName(source).selectExpr(*target.columns)


def upsert_latest(
    target: DataFrame, source: DataFrame, keys: Sequence[str], version: str
) -> DataFrame:
    """Keep the row with the highest `version` for each key, across source and target.

    The operation is idempotent and independent of batch order. Keys must not be null.
    """
    return last_by_key(target.unionByName(source), keys, version)


def upsert_selective(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    now: Column,
) -> DataFrame:
    """Update only `update_cols` in matched rows, and insert new rows with all their columns.

    Matched rows take the source's values, including nulls, and have `updated_date` set to `now`.
    """
    value_cols = [column for column in target.columns if column not in keys]
    values_struct = f"struct({', '.join(value_cols)})"
    joined = target.selectExpr(*keys, f"{values_struct} AS _old").join(
        source.selectExpr(*keys, f"{values_struct} AS _new"), list(keys), "full"
    )

    def merge_column(column: str) -> Column:
        if column in keys:
            return F.expr(column)
        precedence = "_new, _old" if column in update_cols else "_old, _new"
        value = F.expr(f"coalesce({precedence}).{column}")
        if column == "updated_date":
            value = F.when(
                F.expr("_old IS NOT NULL AND _new IS NOT NULL"), now
            ).otherwise(value)
        return value.alias(column)

    return joined.select(*map(merge_column, target.columns))


def merge_all(batches: DataFrame, keys: Sequence[str], batch: str) -> DataFrame:
    """Compute the result of upserting every batch in order, in a single pass.

    Identical rows within a batch are deduplicated. Conflicting rows for a key within a batch are
    rejected, and the key keeps its previous row.
    """
    latest = last_by_key(
        _accepted_versions(batches, keys, batch), [*keys, "_keyless"], batch
    )
    return latest.selectExpr(*keys, batch, "_values.*").selectExpr(*batches.columns)


def merge_with_history(
    batches: DataFrame, keys: Sequence[str], batch: str, until: str
) -> DataFrame:
    """Like `merge_all`, but keep every accepted version, with any superseding batch in `until`."""
    next_batch = F.lead(batch).over(
        Window.partitionBy(*keys, "_keyless").orderBy(batch)
    )
    versions = _accepted_versions(batches, keys, batch).withColumn(until, next_batch)
    return versions.selectExpr(*keys, batch, until, "_values.*").selectExpr(
        *batches.columns, until
    )


def _accepted_versions(
    batches: DataFrame, keys: Sequence[str], batch: str
) -> DataFrame:
    """Return one row per key and batch, dropping conflicts. `_keyless` keeps null-key rows distinct."""
    values = F.struct(
        *[column for column in batches.columns if column not in (*keys, batch)]
    )
    surrogate_key = F.when(~has_key(keys), F.struct(batch, values)).alias("_keyless")
    return (
        batches.select(*keys, surrogate_key, batch, values.alias("_values"))
        .groupBy(*keys, "_keyless", batch)
        .agg(
            F.expr("min(_values) AS _values"),
            F.expr("min(_values) <=> max(_values) AS _agreed"),
        )
        .filter("_agreed")
        .drop("_agreed")
    )
