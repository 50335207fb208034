"""Formatting helpers for person names and column names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(name_col: str) -> Column:
    """Concatenate the forename and surname of a name struct; null if either is missing."""
    return F.expr(f"concat({name_col}.forename, ' ', {name_col}.surname)")


def to_snake_case(field_name: str) -> str:
    """Convert a source field name such as `fastestLapTime` to `fastest_lap_time`."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", field_name).lower()
