"""Checks on delivery contents and merge effects. Input rows must include `file_date`.

Windows here span the versions of a single key, with at most one version per delivery.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.times import due_dates
from gridlake.operators.keys import has_key
from gridlake.operators.snapshots import SnapshotHistory
from gridlake.operators.summaries import union_labelled
from gridlake.sources.feeds import RESULT_KEY


def get_first_rows_per_delivery(df: DataFrame, order_by: str, limit: int) -> DataFrame:
    """Return the first `limit` rows per delivery. Spark applies a partial limit before shuffling."""
    row_number = F.row_number().over(Window.partitionBy("file_date").orderBy(order_by))
    limited_df = (
        df.withColumn("_place", row_number).filter(f"_place <= {limit}").drop("_place")
    )
    return limited_df.orderBy("file_date", order_by)


def get_arrival_status(
    feeds: Mapping[str, DataFrame], file_dates: Sequence[date]
) -> DataFrame:
    """Classify each feed and date as `delivered`, `missing` or `off_schedule`.

    `file_dates` are the dates on which any feed arrived. Every due date in that range is also
    reported. `growth` is the relative change in row count since the feed's previous delivery.
    """
    expected_dates = due_dates(min(file_dates), max(file_dates)) if file_dates else []
    actual_df = union_labelled(
        {name: df.select("file_date") for name, df in feeds.items()}, "feed"
    )
    expected_df = actual_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(feeds))).alias("feed")
    )
    expected_df = expected_df.withColumn(
        "file_date", F.explode(F.lit(expected_dates).cast("ARRAY<DATE>"))
    )
    counts_df = (
        actual_df.selectExpr("*", "false AS due")
        .union(expected_df.selectExpr("*", "true"))
        .groupBy("feed", "file_date")
        .agg(F.expr("count_if(NOT due) AS row_count"), F.expr("bool_or(due) AS due"))
    )
    feed_window = Window.partitionBy("feed", F.expr("row_count > 0")).orderBy(
        "file_date"
    )
    return counts_df.withColumn(
        "previous", F.lag("row_count").over(feed_window)
    ).selectExpr(
        "feed",
        "string(file_date) AS file_date",
        "IF(row_count = 0, 'missing', IF(due, 'delivered', 'off_schedule')) AS status",
        "row_count",
        "try_divide(row_count, previous) - 1 AS growth",
    )


def count_races_by_season(results: DataFrame, races: SnapshotHistory) -> DataFrame:
    """Count races per delivery and season, using the race calendar as of each delivery date."""
    race_ids_df = results.select("file_date", "race_id").distinct()
    return (
        races.attach(race_ids_df, "race_year")
        .groupBy(F.expr("string(file_date) AS file_date"), "race_year")
        .agg(F.expr("count(*) AS races"))
    )


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flag keys in each delivery as `null_key`, `conflict` or `repeat` (harmless duplicates)."""
    distinct_df = df.groupBy(*df.columns).agg(F.expr("count(*) AS copies"))
    key_counts_df = distinct_df.groupBy("file_date", *keys).agg(
        F.expr("sum(copies) AS row_count"), F.expr("count(*) AS distinct_rows")
    )
    violation = F.when(~has_key(keys), "null_key").otherwise(
        F.expr(
            "CASE WHEN distinct_rows > 1 THEN 'conflict' WHEN row_count > 1 THEN 'repeat' END"
        )
    )
    violations_df = key_counts_df.withColumn("problem", violation).filter(
        "problem IS NOT NULL"
    )
    return violations_df.selectExpr(
        "string(file_date) AS file_date", *keys, "problem", "row_count", "distinct_rows"
    )


def count_merge_changes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the inserted, updated, unchanged and duplicate rows in each delivery.

    Rows sharing a key within a delivery must be identical, and `keys` must include `race_id`.
    """
    values = F.struct(*[c for c in df.columns if c not in (*keys, "file_date")])
    previous_values = F.lag(values).over(Window.partitionBy(*keys).orderBy("file_date"))
    distinct_df = df.groupBy(*df.columns).agg(F.expr("count(*) AS copies"))
    return (
        distinct_df.withColumns({"new": values, "old": previous_values})
        .groupBy("file_date")
        .agg(
            F.expr("sum(copies) AS rows_read"),
            F.expr("sum(copies - 1) AS repeats"),
            F.expr("count_if(old IS NULL) AS inserted"),
            F.expr("count_if(old IS NOT NULL AND NOT old <=> new) AS changed"),
            F.expr("count_if(old <=> new) AS unchanged"),
            F.expr("count(DISTINCT race_id) AS races_touched"),
        )
        .withColumn("file_date", F.expr("string(file_date)"))
    )


def get_result_changes(delivered_results: DataFrame) -> DataFrame:
    """Return each result version whose position, points or team differs from the previous one."""
    tracked_cols = ("position", "points", "constructor_id")
    version_window = Window.partitionBy(*RESULT_KEY).orderBy("file_date")
    change_condition = " OR ".join(f"NOT old.{c} <=> {c}" for c in tracked_cols)
    return (
        delivered_results.withColumn(
            "old", F.lag(F.struct("file_date", *tracked_cols)).over(version_window)
        )
        .filter(f"old IS NOT NULL AND ({change_condition})")
        .selectExpr(
            *RESULT_KEY,
            "driver_id",
            "string(file_date) AS file_date",
            "string(old.file_date) AS previous_file_date",
            *[
                expr
                for c in tracked_cols
                for expr in (f"old.{c} AS old_{c}", f"{c} AS new_{c}")
            ],
        )
    )
