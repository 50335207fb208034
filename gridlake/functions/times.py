"""Helpers for start times, lap times and weekly delivery windows.

All timestamps are UTC and computed from epoch offsets, independent of the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Deliveries are due every 168 hours, on Sundays at 22:00 UTC. The anchor is one such boundary.
WINDOW_LENGTH = timedelta(hours=168)
WINDOW_ANCHOR = datetime(2021, 3, 14, 22, tzinfo=timezone.utc)

_TIME_OF_DAY_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_LAP_TIME_PATTERN = r"\A[0-9]{1,2}:[0-5][0-9]\.[0-9]{3}\z"


def start_timestamp(date_col: str, time_col: str) -> Column:
    """Combine a date with an `HH:mm:ss` string. Malformed times return null, not midnight."""
    return F.expr(
        f"""CASE WHEN {time_col} RLIKE r'{_TIME_OF_DAY_PATTERN}' THEN timestamp_seconds(
                unix_date({date_col}) * 86400L
                + try_cast(substr({time_col}, 1, 2) AS INT) * 3600
                + try_cast(substr({time_col}, 4, 2) AS INT) * 60
                + try_cast(substr({time_col}, 7, 2) AS INT)) END"""
    )


def lap_time_ms(time_col: str) -> Column:
    """Parse a lap time such as `1:20.982` into milliseconds. Malformed values return null."""
    return F.expr(f"""CASE WHEN {time_col} RLIKE r'{_LAP_TIME_PATTERN}' THEN
                try_cast(substring_index({time_col}, ':', 1) AS INT) * 60000
                + try_cast(substr({time_col}, -6, 2) AS INT) * 1000
                + try_cast(substr({time_col}, -3) AS INT) END""")


def window_columns(
    timestamp_col: str,
    length: timedelta = WINDOW_LENGTH,
    anchor: datetime = WINDOW_ANCHOR,
) -> dict[str, Column]:
    """Return the bounds and delivery date of the tumbling window containing a timestamp.

    The start is inclusive and the end exclusive. Unlike `F.window`, this keeps null-timestamp rows.
    """
    window_seconds = int(length.total_seconds())
    epoch_seconds = f"unix_seconds({timestamp_col})"
    start = f"{epoch_seconds} - pmod({epoch_seconds} - {int(anchor.timestamp())}, {window_seconds})"
    end = f"{start} + {window_seconds}"
    return {
        "window_start": F.expr(f"timestamp_seconds({start})"),
        "window_end": F.expr(f"timestamp_seconds({end})"),
        "batch_date": F.expr(
            f"string(date_from_unix_date(int(floor(({end}) / 86400))))"
        ),
    }


def due_timestamp(file_date_col: str) -> Column:
    """Return the scheduled delivery timestamp for a date column."""
    return F.expr(
        f"timestamp_seconds(unix_date({file_date_col}) * 86400L + {WINDOW_ANCHOR.hour * 3600})"
    )


def due_time(file_date: date) -> datetime:
    """Return the scheduled delivery time for a date."""
    return datetime.combine(file_date, WINDOW_ANCHOR.timetz())


def due_dates(start_date: date, end_date: date) -> list[date]:
    """List the scheduled delivery dates from `start_date` to `end_date`, inclusive."""
    days = (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [day for day in days if not (due_time(day) - WINDOW_ANCHOR) % WINDOW_LENGTH]


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def window_ends(start: datetime, end: datetime) -> list[datetime]:
    """List the end times of the complete weekly windows between `start` and `end`."""
    start, end = as_utc(start), as_utc(end)
    return [
        start + WINDOW_LENGTH * (week + 1)
        for week in range((end - start) // WINDOW_LENGTH)
    ]
