"""Joins that handle skewed keys and unexpectedly large inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 << 20
SALTS_PER_TASK = 4


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if a materialized DataFrame is small, and a sort-merge join otherwise.

    The size is computed from the data, assuming numeric, string and numeric array columns. Spark's
    own estimate uses file sizes, which understate highly compressible data.
    """
    col_sizes = [
        F.octet_length(df[name]) for name, dtype in df.dtypes if dtype == "string"
    ]
    col_sizes += [
        8 * (F.array_size(df[name]) + 2)
        for name, dtype in df.dtypes
        if "array" in dtype
    ]
    row_bytes = sum(
        (F.coalesce(size, F.lit(0)) for size in col_sizes),
        F.lit(8 * (len(df.columns) + 1)),
    )
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if total_bytes <= MAX_BROADCAST_BYTES else df.hint("merge")


def join_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a group-level table using null-safe equality on the join keys.

    Prefer this to a plain join whenever `groups` is an aggregate. A plain join would reuse the
    aggregate's partitioning, which stops adaptive query execution (AQE) from splitting a hot key.
    Null-safe keys get their own shuffle, which AQE can split, or broadcast if small enough.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(groups.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_salted(
    df: DataFrame, groups: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join to a group-level table too large to broadcast, salting each key across all tasks.

    Rows are salted by a hash of `spread_by`. A group is replicated only for the salts present in
    its rows, so rare keys do not fan out and hot keys are replicated a few times per task. `how` is
    "inner" or "left". Null keys never match.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS_PER_TASK * num_partitions))
    )
    salted_groups = (
        salted.select(key, "_salt").distinct().join(groups.hint("merge"), key)
    )
    return salted.join(salted_groups.hint("merge"), [key, "_salt"], how).drop("_salt")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row without moving a whole group into one task."""
    return join_groups(df, df.groupBy(*keys).agg(*aggregates), keys)
