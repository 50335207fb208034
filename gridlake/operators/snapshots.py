"""Fact-to-dimension joins against the current snapshot or as of each delivery date."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# At roughly 100 bytes per row, this matches Spark's default 10 MB broadcast threshold.
MAX_BROADCAST_ROWS = 100_000


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one row per `key`.

    Dimensions grow with the data, so joins never force a broadcast. Spark broadcasts a dimension
    only if its measured size allows, and otherwise uses a shuffle join with skew handling.
    """

    rows: DataFrame
    key: str

    def attach(self, facts: DataFrame, *columns: str, how: str = "inner") -> DataFrame:
        """Enrich facts with SQL expressions over the dimension; drop unmatched facts by default."""
        return facts.join(self.rows.selectExpr(self.key, *columns), self.key, how)


@dataclass(frozen=True)
class SnapshotHistory(Dimension):
    """All full snapshots of a dimension, identified by `file_date`. `dates` is ascending.

    `row_count` is the optional total across all snapshots; providing it avoids a count per lookup.
    """

    dates: tuple[date, ...]
    row_count: int | None = None

    def latest(self) -> Dimension:
        """Return the latest snapshot. Filtering on a literal date lets Spark prune the others."""
        latest_date = F.lit(self.dates[-1] if self.dates else None)
        return Dimension(self.rows.filter(F.col("file_date") == latest_date), self.key)

    def attach(self, facts: DataFrame, *columns: str, how: str = "inner") -> DataFrame:
        """Join each fact to the latest snapshot on or before its `file_date`.

        Resolving the snapshot date first turns the as-of join into an equi-join. Spark estimates
        from file size and would broadcast millions of well-compressed rows, so a large history uses
        a sort-merge join instead, which can spill and split skewed partitions.
        """
        versions = self.rows.selectExpr(self.key, "file_date AS _snapshot", *columns)
        row_count = self.rows.count() if self.row_count is None else self.row_count
        if row_count > MAX_BROADCAST_ROWS:
            versions = versions.hint("merge")
        dated_facts = facts.withColumn("_snapshot", self._date_in_force())
        return dated_facts.join(versions, [self.key, "_snapshot"], how).drop(
            "_snapshot"
        )

    def changes(self, columns: Sequence[str]) -> DataFrame:
        """Return the keys `added`, `removed` or `changed` between consecutive snapshots.

        Only `columns` are compared; each is returned as `old_<column>` and `new_<column>`.
        """
        values = f"struct({', '.join(columns)})"
        date_pairs = [
            f"DATE'{earlier}', DATE'{later}'" for earlier, later in pairwise(self.dates)
        ]
        next_date = (
            f"map({', '.join(date_pairs)})[file_date]"
            if date_pairs
            else "CAST(NULL AS DATE)"
        )
        old_df = self.rows.selectExpr(
            self.key, f"{next_date} AS file_date", f"{values} AS old"
        )
        new_df = self.rows.selectExpr(self.key, "file_date", f"{values} AS new")
        has_previous_snapshot = F.col("file_date").isin(list(self.dates[1:]))
        return (
            old_df.filter(has_previous_snapshot)
            .join(new_df.filter(has_previous_snapshot), [self.key, "file_date"], "full")
            .filter("NOT old <=> new")
            .selectExpr(
                self.key,
                "string(file_date) AS file_date",
                "IF(old IS NULL, 'added', IF(new IS NULL, 'removed', 'changed')) AS change",
                *[
                    f"{side}.{c} AS {side}_{c}"
                    for c in columns
                    for side in ("old", "new")
                ],
            )
        )

    def spells(self, columns: Sequence[str]) -> DataFrame:
        """Build SCD Type 2 rows: one per key and run of consecutive snapshots with equal `columns`.

        `valid_from` is inclusive; `valid_to` is exclusive and null for the current version. Each
        window partition covers a single key, so its size is bounded by the number of snapshots.
        """
        snapshot_dates = F.lit(list(self.dates)).cast("ARRAY<DATE>")
        position = F.array_position(snapshot_dates, F.col("file_date"))
        window = Window.partitionBy(self.key, *columns).orderBy("file_date")
        return (
            self.rows.withColumns(
                {"_number": position, "_spell": position - F.rank().over(window)}
            )
            .groupBy(self.key, *columns, "_spell")
            .agg(
                F.expr("min(file_date) AS valid_from"),
                F.get(snapshot_dates, F.expr("int(max(_number))")).alias("valid_to"),
            )
            .drop("_spell")
        )

    def _date_in_force(self) -> Column:
        cases = [
            f"WHEN file_date >= DATE'{day}' THEN DATE'{day}'"
            for day in reversed(self.dates)
        ]
        return F.expr(f"CASE {' '.join(cases)} END" if cases else "CAST(NULL AS DATE)")
