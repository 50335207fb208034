"""Test raw file ingestion and upload parsing. All malformed inputs here are synthetic."""

from __future__ import annotations

import json
import random
import re
from datetime import date

import pytest

from gridlake.plans import ingest
from gridlake.sources import feeds, raw, uploads
from gridlake.sources.archive import UPLOADS_SCHEMA, Archive
from gridlake.tables.schemas import build_quarantine_spec
from gridlake.tables.table import Table
from tests.archives import WEEK_1, WEEK_2
from tests.compare import assert_rows, assert_same_table, local_path


@pytest.fixture
def deliver(lake):
    def write_and_ingest(feed, file_date, text):
        path = local_path(lake.raw.path(feed, file_date))
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
        ingest.ingest_feed(lake, feed, file_date)
        return lake.table(feed).read()

    return write_and_ingest


@pytest.fixture
def upload(spark):
    return lambda feed, body: spark.createDataFrame(
        [(1, feed.name, "upload", body, WEEK_1)], UPLOADS_SCHEMA
    )


@pytest.mark.parametrize("feed", feeds.FEEDS, ids=lambda feed: feed.name)
def test_landing_and_reading_is_an_exact_round_trip(spark, lake, awkward, feed):
    archive = Archive(spark, awkward)
    assert lake.raw.land(feed, archive.rows(feed)) == archive.dates(feed)
    landed = lake.raw.read(feed, WEEK_1)
    archived = archive.read(feed, WEEK_1)
    assert sorted(landed.collect(), key=repr) == sorted(archived.collect(), key=repr)


def generate_special_char_strings(seed, count, max_tokens):
    """Return random strings built from characters and tokens that are special in CSV or JSON."""
    rng = random.Random(seed)
    tokens = [
        *'",\\{}[]:# \t\r\n\0\x7f\ufeff\uffff\u2028a1.-é😀',
        '"name":',
        "null",
        "1e999",
    ]
    return [
        "".join(rng.choices(tokens, k=rng.randint(1, max_tokens))) for _ in range(count)
    ]


@pytest.mark.parametrize("feed", [feeds.RACES, feeds.CONSTRUCTORS, feeds.QUALIFYING])
def test_raw_files_preserve_special_characters(spark, tmp_path, feed):
    first, *_, last = feed.fields_of_type("STRING")
    key = next(iter(feed.fields))
    rows = [
        {key: n, first: text, last: text}
        for n, text in enumerate(generate_special_char_strings(1, 3000, 5))
    ]
    df = spark.createDataFrame(rows, feed.schema)
    raw.write_files(df, feed, str(tmp_path / "feed"))
    assert_same_table(raw.read_files(spark, feed, str(tmp_path / "feed")), df)


@pytest.mark.parametrize("times", [["1:30\n.000"], ["1:30.000\r", "1:31.000"]])
def test_raw_files_preserve_line_breaks_in_lap_times(spark, database, tmp_path, times):
    laps = spark.createDataFrame(
        [(1, 1, 1, 1, time, 1) for time in times], feeds.LAP_TIMES.schema
    )
    folder = str(tmp_path / "laps")
    raw.write_files(laps, feeds.LAP_TIMES, folder)
    assert_same_table(raw.read_files(spark, feeds.LAP_TIMES, folder), laps)
    for _ in range(2):
        assert_same_table(
            spark.table(database.register_feed(feeds.LAP_TIMES, folder)), laps
        )


@pytest.mark.parametrize(
    ("header_end", "first_name"), [("\n", '"Unclosed'), ("\r\n", "Plain")]
)
def test_malformed_races_csv_line_does_not_affect_other_rows(
    deliver, header_end, first_name
):
    lines = [
        f"{n},2020,1,1,{'Cup' if n else first_name},2020-05-03,\\N,u"
        for n in range(100)
    ]
    body = ",".join(feeds.RACES.fields) + header_end + "\n".join(lines)
    assert_rows(deliver(feeds.RACES, WEEK_1, body).select("race_id"), zip(range(100)))


def test_raw_coordinate_is_null_unless_finite_decimal(deliver):
    cases = {"51.5": 51.5, "-.5e1": -5.0}
    cases |= dict.fromkeys(["51.5d", "12F", "0x1p3", "NaN", "1e999"])
    lines = [f"{n},ref,name,town,land,{text},2.5,3,u" for n, text in enumerate(cases)]
    stored = deliver(
        feeds.CIRCUITS, WEEK_1, "\n".join([",".join(feeds.CIRCUITS.fields), *lines])
    )
    expected = [(n, value, 2.5) for n, value in enumerate(cases.values())]
    assert_rows(stored.select("circuit_id", "latitude", "longitude"), expected)


def test_truncated_raw_json_document_fails_ingestion(lake, deliver):
    with pytest.raises(Exception, match="unreadable JSON document: .*pit_stops.json"):
        deliver(feeds.PIT_STOPS, WEEK_1, '[{"raceId": 1, "lap": 3},\n{"raceId": 1, "la')
    assert not lake.table(feeds.PIT_STOPS).exists()


def test_short_and_long_csv_lines_parse_consistently(upload):
    fields = ["a," * 50, "a," * 15_000, 'a""' * 15_000]
    lines = [f'1,"{field}' for field in fields]
    lines += [f'1,"{field}",x' + ",y" * 30_000 for field in fields]
    parsed = uploads.parse_untyped_csv(
        upload(feeds.CIRCUITS, "\n".join(lines)), feeds.CIRCUITS
    )
    expected = [
        (field.replace('""', '"'), third) for third in (None, "x") for field in fields
    ]
    assert_rows(parsed.select("_c1", "_c2"), expected)


def test_json_line_with_trailing_text_is_malformed(upload):
    valid_json = '{"resultId":1,"raceId":2,"driverId":3,"constructorId":4}'
    lines = [
        valid_json + suffix
        for suffix in (',"points":5', ',"complete":true}', "]", ",1")
    ]
    files = upload(feeds.RESULTS, "\n".join(lines))
    assert_rows(
        uploads.validate_result_lines(files).select("reason"), [("malformed",)] * 4
    )
    assert_rows(
        uploads.parse_uploads(files, feeds.RESULTS).select("resultId"), [(None,)] * 4
    )
    assert uploads.profile_json_fields(files, [feeds.RESULTS]).isEmpty()


def test_json_profile_counts_duplicate_field_once_per_record(upload):
    files = upload(feeds.RESULTS, '{"resultId":1,"x":1,"x":2}')
    field_profile = uploads.profile_json_fields(files, [feeds.RESULTS])
    assert_rows(field_profile.select("field", "records"), [("resultId", 1), ("x", 1)])


@pytest.mark.parametrize("feed", [feeds.LAP_TIMES, feeds.DRIVERS, feeds.RESULTS])
def test_each_malformed_line_yields_exactly_one_row(upload, feed):
    body = "\n".join(
        [
            *generate_special_char_strings(2, 3000, 12),
            "1," * 50_000,
            "[" * 5000,
            '{"a":' * 5000,
            "9" * 5000,
        ]
    )
    lines = [line for line in re.split(r"\r?\n", body) if line.strip(" ")]
    files = upload(feed, body)
    assert uploads.parse_uploads(files, feed).toArrow().num_rows == len(lines)
    assert uploads.validate_result_lines(files).filter("reason IS NULL").isEmpty()
    assert uploads.profile_json_fields(files, [feed]).count() < 10


def test_landed_delivery_is_never_overwritten(spark, lake, awkward):
    circuits = Archive(spark, awkward).rows(feeds.CIRCUITS)
    lake.raw.land(feeds.CIRCUITS, circuits)
    with pytest.raises(FileExistsError):
        lake.raw.land(feeds.CIRCUITS, circuits)


def test_duplicate_rows_do_not_exceed_document_row_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(raw, "ROWS_PER_DOCUMENT", 10)
    duplicates = spark.createDataFrame(
        [(1, 2, "1", 3, None, None, 4)] * 25, feeds.PIT_STOPS.schema
    )
    raw.write_files(duplicates.coalesce(1), feeds.PIT_STOPS, str(tmp_path / "stops"))
    documents = [json.loads(path.read_text()) for path in tmp_path.glob("stops/part-*")]
    assert sorted(map(len, documents)) == [5, 10, 10]


def test_raw_results_with_invalid_values_or_keys_are_not_dropped(deliver):
    lines = [
        '{"resultId": 1, "raceId": 1, "driverId": 1, "points": 4.5, "fastestLapSpeed": "201.5"}',
        '{"resultId": "\\\\N", "raceId": 1, "driverId": 2, "points": 3}',
        '{"resultId": 3, "raceId"',
    ]
    stored = deliver(feeds.RESULTS, WEEK_1, "\n".join(lines))
    assert_rows(
        stored.select("result_id", "driver_id", "points", "fastest_lap_speed"),
        [(1, 1, 4.5, None), (None, 2, 3, None), (None, None, None, None)],
    )


def test_conflicting_pit_stops_are_quarantined_until_corrected(lake, deliver):
    def to_json(*laps):
        stops = [{"raceId": 1, "driverId": 1, "stop": 1, "lap": lap} for lap in laps]
        return json.dumps(stops, indent=1)

    quarantine = Table(
        lake.processed, build_quarantine_spec(lake.table(feeds.PIT_STOPS).spec)
    )
    assert_rows(
        deliver(feeds.PIT_STOPS, WEEK_1, to_json(5, 5)).select("stop", "lap"),
        [("1", 5)],
    )
    assert_rows(deliver(feeds.PIT_STOPS, WEEK_2, to_json(6, 7)).select("lap"), [(5,)])
    assert_rows(quarantine.read().select("lap"), [(6,), (7,)])
    assert_rows(deliver(feeds.PIT_STOPS, WEEK_2, to_json(7)).select("lap"), [(7,)])
    assert quarantine.read().isEmpty()


def test_invalid_csv_field_is_null_without_affecting_other_fields(upload):
    body = '\r\n  \r\nheader\r\n"1",2.5,\\N,,"a, ""b"" ",2020-02-30,\\N,u,extra\r\n2,,,,,2020-02-29'
    assert_rows(
        uploads.parse_uploads(upload(feeds.RACES, body), feeds.RACES).drop("file_date"),
        [
            (1, None, None, None, 'a, "b" ', None, "\\N", "u"),
            (2, None, None, None, None, date(2020, 2, 29), None, None),
        ],
    )


def test_uploaded_coordinate_is_null_unless_finite_decimal(upload):
    body = "header\n1,,,,,NaN,Inf\n2,,,,,-1.5,1e2\n3,,,,,51.5d,12F\n4,,,,,0x1p3,1e999"
    circuits = uploads.parse_uploads(upload(feeds.CIRCUITS, body), feeds.CIRCUITS)
    assert_rows(circuits.select("lat", "lng"), [(-1.5, 100), *[(None, None)] * 3])


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ('[{"lap": "2", "stop": 2},\n {"lap": 3}]', [("2", None), (None, 3)]),
        ('\n{"lap": 3}\n', [(None, 3)]),
        ("[\n]", []),
        (" \n", []),
        ('[{"lap": 3}, {"la', [(None, None)]),
        ('{"lap": 3}, {"lap": 4}', [(None, None)]),
        ('[{"lap":1},{"lap":2}],"total":2', [(None, None)]),
    ],
)
def test_json_document_yields_row_per_object_or_null_row_if_malformed(
    upload, body, expected
):
    stops = uploads.parse_uploads(upload(feeds.PIT_STOPS, body), feeds.PIT_STOPS)
    assert_rows(stops.select("stop", "lap"), expected)


def test_each_result_line_is_either_accepted_or_rejected(upload, tmp_path):
    keys = '"resultId": 1, "raceId": 2, "driverId": 3, "constructorId"'
    lines = [
        f'{{{keys}: 4, "points": null}}',
        "",
        f'{{{keys}: "4", "points": "x"}}',
        f'{{{keys}: 4, "points": "1.5"}}',
        f"{{{keys}: 4}} and more",
        f"{{{keys}: 9223372036854775808}}",
        f'{{{keys}: 4, "points": 1.5}}',
    ]
    files = upload(feeds.RESULTS, "\r\n".join(lines))
    accepted, rejected = uploads.quarantine_invalid_result_lines(
        files, str(tmp_path / "screened")
    )
    assert_rows(accepted, [(1, 1, lines[0]), (1, 7, lines[6])])
    assert_rows(
        rejected.select("line_no", "reason"),
        [(3, "bad_key"), (4, "bad_points"), (5, "malformed"), (6, "bad_key")],
    )
