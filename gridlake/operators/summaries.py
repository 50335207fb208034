"""Table-level unions, comparisons, checksums and profiling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.operators.layout import bundled

_DIRECTLY_HASHABLE_TYPES = ("boolean", "int", "bigint", "string", "date", "timestamp")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union DataFrames, adding each one's name in a leading `label` column."""
    return union_all(
        df.select(F.lit(name).alias(label), "*") for name, df in dfs.items()
    )


def count_row_occurrences(
    left: DataFrame, right: DataFrame, bucket_by: Sequence[str] = ()
) -> DataFrame:
    """Count each distinct row per side as `left_rows` and `right_rows`; nulls compare equal.

    If `bucket_by` is given, rows are bucketed by those expressions and keep their `BUCKET_COLUMN`.
    """
    combined_df = left.selectExpr("*", "true AS _left").unionByName(
        right.selectExpr("*", "false AS _left")
    )
    if bucket_by:
        combined_df = bundled(combined_df, bucket_by)
    return combined_df.groupBy(*combined_df.drop("_left").columns).agg(
        F.expr("count_if(_left) AS left_rows"),
        F.expr("count_if(NOT _left) AS right_rows"),
    )


def checksum(df: DataFrame) -> tuple:
    """Return an order-independent checksum: the row count and the sum of the row hashes."""
    # Hashing ignores nulls and the sign of zero, so flag nulls and serialize other types to JSON.
    hash_inputs = [
        (
            f"{name}, {name} IS NULL"
            if dtype in _DIRECTLY_HASHABLE_TYPES
            else f"to_json(struct({name}))"
        )
        for name, dtype in df.dtypes
    ]
    hashed_df = df.selectExpr(f"xxhash64({', '.join(hash_inputs)}) AS hash")
    # Sums of 22-bit chunks fit in a BIGINT, which is much faster to sum than a wide decimal.
    shifts = (0, 22, 44)
    sum_exprs = [
        f"nvl(sum(shiftrightunsigned(hash, {n}) & {2**22 - 1}), 0)" for n in shifts
    ]
    count, *chunk_sums = hashed_df.selectExpr("count(*)", *sum_exprs).first()
    return count, sum(
        chunk_sum << shift for chunk_sum, shift in zip(chunk_sums, shifts)
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return counts, mean, sample standard deviation and range of numeric columns, in one scan."""
    profile_exprs = [f"""struct('{column}' AS column_name,
                   count({column}) AS value_count,
                   count(*) - count({column}) AS null_count,
                   avg({column}) AS mean,
                   stddev_samp({column}) AS stddev,
                   double(min({column})) AS min_value,
                   double(max({column})) AS max_value)""" for column in columns]
    stats_df = df.selectExpr(f"array({', '.join(profile_exprs)}) AS profiles")
    return stats_df.selectExpr("inline(profiles)")


def find_hot_keys(df: DataFrame, key: str, min_fraction: float) -> DataFrame:
    """Return the key values found in at least `min_fraction` of the rows, with their row counts.

    Map-side aggregation leaves one count per value per task before the shuffle, so hot keys
    cannot skew this query. At most `1 / min_fraction` values can qualify.
    """
    counts = df.groupBy(F.expr(f"{key} AS key_value")).agg(
        F.expr("count(*) AS key_rows")
    )
    counts_with_total = counts.withColumn(
        "total_rows", df.selectExpr("count(*)").scalar()
    )
    return counts_with_total.filter(f"key_rows / total_rows >= {min_fraction}")
