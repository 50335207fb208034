"""Scores and counts based on finishing position. A null position means the car was unclassified."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORED_PLACES = 10
PODIUM_PLACES = 3


def position_score(
    position_col: str = "position", top_n: int = SCORED_PLACES
) -> Column:
    """Score a finish from `top_n` for a win down to 1, or null outside the first `top_n` positions.

    The official points scale changed over the years; this score is comparable across eras.
    """
    return F.expr(
        f"IF({position_col} <= {top_n}, try_subtract({top_n + 1}, {position_col}), NULL)"
    )


def finished_within(top_n: int, position_col: str = "position") -> Column:
    """Return whether a car was classified in the first `top_n` positions; never null."""
    return F.expr(f"coalesce({position_col} BETWEEN 1 AND {top_n}, false)")


def count_wins(position_col: str = "position") -> Column:
    """Count the first-place finishes in a group."""
    return F.expr(f"count_if({position_col} = 1)")
