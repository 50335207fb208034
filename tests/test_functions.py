"""Tests for column expressions on boundary and invalid values."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from gridlake.functions.names import full_name, to_snake_case
from gridlake.functions.scoring import count_wins, finished_within, position_score
from gridlake.functions.times import (
    WINDOW_ANCHOR,
    due_time,
    lap_time_ms,
    start_timestamp,
    window_columns,
    window_ends,
)
from tests.compare import assert_rows, to_tuples


def test_full_name_is_null_if_either_part_is_null(spark):
    names = [(("Ada ", "Lee"),), (("Ada", None),), (("", ""),), (None,)]
    df = spark.createDataFrame(names, "name STRUCT<forename: STRING, surname: STRING>")
    assert_rows(df.select(full_name("name")), [("Ada  Lee",), (None,), (" ",), (None,)])


def test_converts_field_names_to_snake_case():
    assert [to_snake_case(name) for name in ("fastestLapTime", "raceId", "q1")] == [
        "fastest_lap_time",
        "race_id",
        "q1",
    ]


def test_scores_and_wins(spark):
    df = spark.createDataFrame([(1,), (10,), (11,), (0,), (None,)], "position INT")
    assert_rows(
        df.select("position", position_score(), finished_within(3)),
        [
            (1, 10, True),
            (10, 1, False),
            (11, None, False),
            (0, 11, False),
            (None, None, False),
        ],
    )
    assert to_tuples(df.select(count_wins())) == [(1,)]


def test_start_timestamp_requires_valid_date_and_time(spark):
    invalid_times = [
        None,
        "",
        "\\N",
        "TBC",
        "14:10",
        "25:61:00",
        "24:00:00",
        " 14:10:00",
        "14:10:00\n",
    ]
    rows = [(date(2021, 3, 14), time) for time in ["02:30:09", *invalid_times]] + [
        (None, "14:10:00")
    ]
    df = spark.createDataFrame(rows, "day DATE, time STRING")
    assert_rows(
        df.select(start_timestamp("day", "time")),
        [(datetime(2021, 3, 14, 2, 30, 9),), *[(None,)] * (len(invalid_times) + 1)],
    )


def test_parses_only_well_formed_lap_times(spark):
    invalid_times = [
        None,
        "",
        "1:60.000",
        "1:20.98",
        "100:20.982",
        "1:20.982\n",
        "١:20.982",
    ]
    cases = {"1:20.982": 80982, "12:00.001": 720001, **dict.fromkeys(invalid_times)}
    df = spark.createDataFrame([(text,) for text in cases], "text STRING")
    assert_rows(df.select("text", lap_time_ms("text")), cases.items())


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    pre_epoch = datetime(1965, 5, 2, 21, tzinfo=timezone.utc)
    timestamps = [
        WINDOW_ANCHOR - timedelta(microseconds=1),
        WINDOW_ANCHOR,
        pre_epoch,
        None,
    ]
    df = spark.createDataFrame(
        [(timestamp,) for timestamp in timestamps], "moment TIMESTAMP"
    )
    assert_rows(
        df.withColumns(window_columns("moment")).drop("moment"),
        [
            (datetime(2021, 3, 7, 22), datetime(2021, 3, 14, 22), "2021-03-14"),
            (datetime(2021, 3, 14, 22), datetime(2021, 3, 21, 22), "2021-03-21"),
            (datetime(1965, 4, 25, 22), datetime(1965, 5, 2, 22), "1965-05-02"),
            (None, None, None),
        ],
    )


def test_window_ends_returns_only_complete_windows():
    ends = window_ends(datetime(2021, 3, 14, 22), datetime(2021, 4, 4, 21))
    assert ends == [due_time(date(2021, 3, 21)), due_time(date(2021, 3, 28))]
    assert window_ends(WINDOW_ANCHOR, WINDOW_ANCHOR - timedelta(days=30)) == []
