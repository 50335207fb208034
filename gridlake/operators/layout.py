"""Repartitioning for keyed operations and partitioned writes."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# No task should write more than 1 / WRITE_SHARES of the rows, unless that would produce tiny files.
WRITE_SHARES = 32
MIN_ROWS_PER_FILE = 100_000
MAX_ROWS_PER_BUNDLE = 500_000

BUCKET_COLUMN = "_bundle"


def bundled(
    df: DataFrame, by: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Repartition by a hash of the SQL expressions `by`, and add that hash as `BUCKET_COLUMN`.

    An aggregation or window whose keys include `BUCKET_COLUMN` then needs no further shuffle.
    Keeping adjacent rows together also compresses much better than partitioning by the full key.
    """
    bucket = F.expr(f"xxhash64({', '.join(by)})")
    repartitioned = (
        df.repartition(num_partitions, bucket)
        if num_partitions
        else df.repartition(bucket)
    )
    return repartitioned.withColumn(BUCKET_COLUMN, bucket)


def bucket_for_write(
    df: DataFrame,
    partition_expr: str,
    spread_by: Sequence[str],
    sizes: Mapping[object, int],
) -> DataFrame:
    """Bucket rows by the SQL `partition_expr`, so keyed operations and the write share one shuffle.

    `sizes` gives row counts per partition. Skewed ones are salted by `spread_by` into several buckets.
    """
    total_rows = sum(sizes.values())
    partition_col = F.expr(partition_expr)
    target_rows = min(
        max(MIN_ROWS_PER_FILE, total_rows / WRITE_SHARES), MAX_ROWS_PER_BUNDLE
    )
    salt_counts = {
        value: math.ceil(size / target_rows)
        for value, size in sizes.items()
        if size > target_rows
    }
    num_salts = F.when(partition_col.isNull(), salt_counts.pop(None, 1))
    for count in set(salt_counts.values()):
        num_salts = num_salts.when(
            partition_col.isin([v for v in salt_counts if salt_counts[v] == count]),
            count,
        )
    salt = F.pmod(F.xxhash64(*map(F.expr, spread_by)), num_salts.otherwise(1))
    num_partitions = max(math.ceil(total_rows / target_rows), 1)
    return df.withColumn(BUCKET_COLUMN, F.xxhash64(partition_col, salt)).repartition(
        num_partitions, BUCKET_COLUMN
    )


def cluster_for_write(
    df: DataFrame, partition_col: str, sizes: Mapping[object, int] | None = None
) -> DataFrame:
    """Rebalance rows by the partition column to avoid small files and split skewed partitions.

    Adaptive query execution splits any partition too large for one task. If `sizes` gives row counts
    per partition, skewed partitions are also salted to avoid straggler tasks in the write.
    """
    sizes = sizes or {}
    target_rows = max(MIN_ROWS_PER_FILE, sum(sizes.values()) / WRITE_SHARES)
    salt_counts = {
        value: math.ceil(size / target_rows)
        for value, size in sizes.items()
        if size > target_rows
    }
    if not salt_counts:
        return df.hint("rebalance", partition_col)
    num_salts = F.coalesce(
        *[F.when(F.col(partition_col).eqNullSafe(v), n) for v, n in salt_counts.items()]
    )
    salted = df.withColumn("_salt", F.pmod(F.xxhash64("*"), num_salts))
    return salted.hint("rebalance", partition_col, "_salt").drop("_salt")


def cluster_into_files(
    df: DataFrame, partition_col: str, file_counts: Mapping[object, int]
) -> DataFrame:
    """Split each partition evenly over at most the number of files in `file_counts`, one task each."""
    salt_counts = {value: count for value, count in file_counts.items() if count > 1}
    map_args = [
        F.lit(item)
        for value, count in salt_counts.items()
        for item in (str(value), count)
    ]
    lookup_key = F.coalesce(F.col(partition_col).cast("string"), F.lit(str(None)))
    salt = (
        F.pmod(F.xxhash64("*"), F.create_map(*map_args)[lookup_key])
        if salt_counts
        else F.lit(0)
    )
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, 2 * sum(salt_counts.values()))
    return (
        df.withColumn("_salt", salt)
        .repartition(num_partitions, partition_col, "_salt")
        .drop("_salt")
    )
