"""Ranks, running sums and medians over groups of any size.

A window sorts each group in a single task, which fails on skewed data, such as a very large season
or open race. These operators count the rows in each group first. Regular groups use a plain window.
Oversized groups are range-partitioned into slices that are processed in parallel, and each slice is
then adjusted using a one-row summary of the group's slices. The result is exact either way.

The count runs eagerly, when the operator is called.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from gridlake.operators.joins import join_groups
from gridlake.storage import materialize

MAX_GROUP_ROWS_SETTING = "spark.gridlake.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowMeasure:
    """A window function and the rules for combining its partial results across slices of a group.

    Attributes:
        within_slice: The window function over one slice, or over a whole group.
        slice_summary: A SQL aggregate over one slice. `_row` is the row number within the slice.
        across_slices: Computes the value carried into a slice from its group's slice summaries.
        combined: A SQL template for the final value, in terms of `{local}` and `{carried}`.
    """

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: str
    across_slices: Callable[[str, WindowSpec], Column]
    combined: str


def running_sum(expr: str) -> WindowMeasure:
    """Sum a non-null expression up to and including each row."""
    return WindowMeasure(
        lambda window: F.expr(f"sum({expr})").over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        f"sum({expr})",
        lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        "{local} + coalesce({carried}, 0)",
    )


def running_max(expr: str) -> WindowMeasure:
    """Take the maximum of an expression up to and including each row, ignoring nulls."""
    return WindowMeasure(
        lambda window: F.expr(f"max({expr})").over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        f"max({expr})",
        lambda summary, window: F.max(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        "greatest({local}, {carried})",
    )


def group_aggregate(agg_func: Literal["sum", "min", "max"], expr: str) -> WindowMeasure:
    """Aggregate an expression over the whole group."""
    return WindowMeasure(
        lambda window: F.expr(f"{agg_func}({expr})").over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        f"{agg_func}({expr})",
        lambda summary, window: F.expr(f"{agg_func}({summary})").over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        "{carried}",
    )


def previous_value(column: str) -> WindowMeasure:
    """Lag a column by one row; the result is null for the first row of a group."""
    return WindowMeasure(
        lambda window: F.lag(column).over(window),
        f"max_by({column}, _row)",
        lambda summary, window: F.lag(summary).over(window),
        "IF(_row = 1, {carried}, {local})",
    )


def first_value(column: str) -> WindowMeasure:
    """Take a column's value from the first row of the group."""
    return WindowMeasure(
        lambda window: F.first(column).over(window.rowsBetween(*_CUMULATIVE_FRAME)),
        f"min_by({column}, _row)",
        lambda summary, window: F.first(summary).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        "{carried}",
    )


def with_window_measures(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, WindowMeasure],
    census: DataFrame | None = None,
) -> DataFrame:
    """Add a column for each window measure. `order_by` must have no ties within a group.

    `census` is an optional, cheap table for skew detection, whose groups are at least as large as
    those of `df`. Without it, `df` is materialized so that the count does not compute it twice.
    """
    if census is None:
        df = census = materialize(df)
    oversized = _find_oversized_groups(census, group_by)
    if oversized.isEmpty():
        return _apply_window_by_group(df, group_by, order_by, measures)
    oversized = materialize(oversized)
    if df is not census:
        df = materialize(df)
    regular = _apply_window_by_group(
        join_groups(df, oversized, group_by, "left_anti"), group_by, order_by, measures
    )
    sliced = _apply_window_by_slice(
        join_groups(df, oversized, group_by, "left_semi"), group_by, order_by, measures
    )
    return regular.unionByName(sliced)


def with_rank_counts(
    df: DataFrame,
    group_by: Sequence[str],
    score_cols: Sequence[str],
    descending: bool = False,
    census: DataFrame | None = None,
) -> DataFrame:
    """Count the other rows in the group that sort before, tie with and sort after each row.

    The counts are added as `rivals_before`, `rivals_tied` and `rivals_after`. Null scores sort last.
    An empty `group_by` treats all rows as one group. See `with_window_measures` for `census`.
    """
    if not group_by:
        single_group = df.withColumn("_all", F.lit(0))
        return with_rank_counts(single_group, ["_all"], score_cols, descending).drop(
            "_all"
        )
    if census is None:
        df = census = materialize(df)
    order_by = [
        (F.desc_nulls_last if descending else F.asc_nulls_last)(column)
        for column in score_cols
    ]
    if _find_oversized_groups(census, group_by).isEmpty():
        window = Window.partitionBy(*group_by).orderBy(*order_by)
        ranked = df.withColumns(
            {
                "_before": F.rank().over(window) - 1,
                "_through": F.count("*").over(window),
                "_size": F.count("*").over(window.rowsBetween(*_UNBOUNDED_FRAME)),
            }
        )
    else:
        # Ties can span an entire group, so pre-aggregate to one row per distinct score.
        score_counts = df.groupBy(*group_by, *score_cols).agg(
            F.expr("count(*) AS _tied")
        )
        measures = {
            "_through": running_sum("_tied"),
            "_size": group_aggregate("sum", "_tied"),
        }
        score_counts = with_window_measures(score_counts, group_by, order_by, measures)
        ranked = join_groups(df, score_counts, [*group_by, *score_cols])
        ranked = ranked.withColumn("_before", F.expr("_through - _tied"))
    return ranked.selectExpr(
        *df.columns,
        "bigint(_before) AS rivals_before",
        "_through - _before - 1 AS rivals_tied",
        "_size - _through AS rivals_after",
    )


def rank_within(
    df: DataFrame,
    group_by: Sequence[str],
    score_cols: Sequence[str],
    descending: bool = False,
    name: str = "rank",
    census: DataFrame | None = None,
) -> DataFrame:
    """Rank rows within groups. Ties share a rank and leave a gap; see `with_rank_counts`."""
    ranked = with_rank_counts(df, group_by, score_cols, descending, census)
    return ranked.selectExpr(*df.columns, f"int(rivals_before + 1) AS {name}")


def median_by_group(df: DataFrame, group_by: Sequence[str], column: str) -> DataFrame:
    """Return each group's `value_count`, `minimum` and exact `median` of a column, ignoring nulls."""
    value_counts = (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(*group_by, column)
        .agg(F.expr("count(*) AS _tied"))
    )
    measures = {
        "_through": running_sum("_tied"),
        "_size": group_aggregate("sum", "_tied"),
    }
    spans_midpoint = "2 * (_through - _tied) <= _size AND _size <= 2 * _through"
    return (
        with_window_measures(value_counts, group_by, [column], measures)
        .groupBy(*group_by)
        .agg(
            F.expr("sum(_tied) AS value_count"),
            F.expr(f"min({column}) AS minimum"),
            F.expr(f"avg({column}) FILTER (WHERE {spans_midpoint}) AS median"),
        )
    )


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum group size, in rows, that a single task may sort."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def _find_oversized_groups(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    group_sizes = df.groupBy(*group_by).agg(F.expr("count(*) AS _rows"))
    return group_sizes.filter(f"_rows > {max_group_rows(df.sparkSession)}").drop(
        "_rows"
    )


def _apply_window_by_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumns(
        {name: m.within_slice(window) for name, m in measures.items()}
    )


def _apply_window_by_slice(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    slice_key = [*group_by, "_slice"]
    sliced = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    # Hash partitioning on the slice id would give some tasks several slices and others none.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = sliced.repartitionById(num_partitions, "_slice")
    # Range bounds are sampled, so materialize the slices to keep both reads below consistent.
    partial_results = materialize(
        _apply_window_by_group(
            sliced, slice_key, order_by, {**measures, "_row": running_sum("1")}
        )
    )
    summaries = partial_results.groupBy(*slice_key).agg(
        *[F.expr(f"{m.slice_summary} AS {name}") for name, m in measures.items()]
    )
    slice_window = Window.partitionBy(*group_by).orderBy("_slice")
    carried = summaries.select(
        *slice_key,
        *[
            m.across_slices(name, slice_window).alias(f"_carried_{name}")
            for name, m in measures.items()
        ],
    )
    combined_exprs = [
        m.combined.format(local=name, carried=f"_carried_{name}") + f" AS {name}"
        for name, m in measures.items()
    ]
    return join_groups(partial_results, carried, slice_key).selectExpr(
        *df.columns, *combined_exprs
    )
