"""Builders for small test archives. All names, ids and malformed files are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Mapping
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gridlake.sources.feeds import FEEDS

WEEK_1 = date(2021, 3, 21)
WEEK_2 = date(2021, 3, 28)
WEEK_4 = date(2021, 4, 11)
WEEK_5 = date(2021, 4, 18)
MIDWEEK = date(2021, 3, 31)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "FLOAT": pa.float32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
}
_NAME_STRUCT = pa.struct([("forename", pa.string()), ("surname", pa.string())])
_UPLOAD_FIELDS = {
    "fileId": "BIGINT",
    "feed": "STRING",
    "file_name": "STRING",
    "body": "STRING",
}


def write_table(path: Path, fields: Mapping[str, str], rows: list[dict]) -> None:
    """Write one Parquet file. Missing fields are null, and `file_date` defaults to `WEEK_1`."""
    columns = {**fields, "file_date": "DATE"}
    schema = pa.schema(
        [
            (column, _ARROW_TYPES.get(dtype, _NAME_STRUCT))
            for column, dtype in columns.items()
        ]
    )
    dated_rows = [{"file_date": WEEK_1, **row} for row in rows]
    pq.write_table(pa.Table.from_pylist(dated_rows, schema), path)


def write(folder: Path, **tables: list[dict]) -> str:
    """Write an archive and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    schemas = {feed.name: feed.fields for feed in FEEDS} | {
        "landing_files": _UPLOAD_FIELDS
    }
    for name in {*schemas, *tables}:
        write_table(folder / f"{name}.parquet", schemas[name], tables.get(name, []))
    return str(folder)


def result(file_date: date, *values: object) -> dict:
    """Build a result row from its id, race, driver, team, position and points."""
    fields = ("resultId", "raceId", "driverId", "constructorId", "position", "points")
    return {"file_date": file_date, **dict(zip(fields, values, strict=True))}


def make_two_week_feeds() -> dict[str, list[dict]]:
    """Build feeds with four drivers, two teams and three races, small enough to verify by hand."""
    days = (WEEK_1, WEEK_2)
    seasons = {100: 2020, 101: 2020, 2000: 2021}
    return {
        "circuits": [
            {"file_date": day, "circuitId": 1, "location": "Town"} for day in days
        ],
        "races": [
            {
                "file_date": day,
                "raceId": race,
                "year": year,
                "circuitId": 1,
                "name": f"R{race}",
            }
            for day in days
            for race, year in seasons.items()
        ],
        "constructors": [
            {"file_date": day, "constructorId": team, "name": name}
            for day in days
            for team, name in ((1, "Apex"), (2, "Borea"))
        ],
        "drivers": [
            {
                "file_date": day,
                "driverId": n,
                "name": {"forename": "D", "surname": str(n)},
            }
            for day in days
            for n in (1, 2, 3, 4)
        ],
        "results": [
            result(WEEK_1, 1, 100, 1, 1, 1, 25),
            result(WEEK_1, 2, 100, 2, 2, 2, 18),
            result(WEEK_1, 3, 100, 3, 2, 3, 12.5),
            result(WEEK_1, 4, 100, 4, 1, None, 0),
            result(WEEK_1, 5, 101, 2, 2, 1, 25),
            result(WEEK_1, 6, 101, 1, 1, 2, 18),
            result(WEEK_1, 7, 101, 3, 2, 11, 0),
            result(WEEK_1, 9, 101, 4, 1, 5, 10),
            result(WEEK_1, 8, 101, 4, 1, 4, 12),
            result(WEEK_2, 3, 100, 3, 2, None, 0),
            result(WEEK_2, 10, 2000, 1, 1, 1, 25),
        ],
        "pit_stops": [
            {"file_date": day, "raceId": 100, "driverId": driver, "stop": "1", "lap": 5}
            for day in days
            for driver in (1, None)
        ],
        "lap_times": [
            {"file_date": day, "raceId": 100, "driverId": 1, "lap": 1} for day in days
        ],
    }


def make_edge_case_feeds(seed: int = 7) -> dict[str, list[dict]]:
    """Generate feeds from small pools of edge-case values, so that edge cases often combine.

    The feeds have different delivery dates, one of which is outside the weekly schedule.
    """
    rng = random.Random(seed)
    race_ids = [-5, 0, 1, 2, 3, 4, 5, 6, 1500, 1501, 2999, 2**62]
    driver_ids = [-1, *range(1, 13), 2**63 - 1]
    team_ids = [1, 2, 3, 4, 9_000_000_000]
    texts = (
        None,
        "",
        "\\N",
        " a ",
        'say "hi", ok',
        "é",
        "é",
        "back\\",
        "#",
        "a\nb",
        "a\r\nb",
    )

    def pick(*values: object) -> object:
        return rng.choice(values)

    def sample(values: list, fraction: float) -> list:
        return [value for value in values if rng.random() < fraction]

    def make_rows(
        days: tuple[date, ...], keys: list, fraction: float, build
    ) -> list[dict]:
        return [
            {"file_date": day, **build(key)}
            for day in days
            for key in sample(keys, fraction)
        ]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + sample(rows, 0.1)
        rng.shuffle(rows)
        return rows

    def make_circuit(key: int) -> dict:
        coords = {
            "lat": pick(None, -0.25, 1e-9),
            "lng": pick(None, 179.5),
            "alt": pick(None, -3),
        }
        text_fields = ("circuitRef", "name", "location", "country", "url")
        return {
            "circuitId": key,
            **coords,
            **{name: pick(*texts) for name in text_fields},
        }

    def make_race(key: int) -> dict:
        return {
            "raceId": key,
            "year": pick(
                2020, 2020, 2020, 2019, 2019, 2021, 2011, 2010, 2000 + key % 7
            ),
            "round": pick(None, 1, 2, 2, 3, 5),
            "circuitId": pick(1, 1, 2, 3, 99),
            "name": pick(
                "Lantern Finale", "Lantern Finale", "lantern finale", pick(*texts)
            ),
            "date": pick(
                None, date(2020, 3, 8), date(2020, 11, 1), date(1965, 5, 2), WEEK_1
            ),
            "time": pick(
                "22:00:00",
                "21:59:59",
                "02:30:00",
                None,
                "24:00:00",
                "22:00:00\n",
                "TBC",
            ),
        }

    def make_team(key: int) -> dict:
        name = pick("Apex", "apex", "Apex ", "Borea", "", None)
        return {"constructorId": key, "name": name, "nationality": pick(*texts)}

    def make_driver(key: int) -> dict:
        name = {
            "forename": pick("A", "A", "a"),
            "surname": pick(None, "", "Z", str(key), str(key)),
        }
        return {
            "driverId": key,
            "name": pick(None, *[name] * 9),
            "number": pick(None, 7, 7),
            "code": pick(*texts),
            "dob": pick(None, date(1999, 2, 28)),
            "nationality": pick(None, "X", "X", "Y"),
        }

    def make_result(key: tuple[int, tuple[int, int]]) -> dict:
        index, (race_id, driver_id) = key
        return {
            "resultId": index - 20,
            "raceId": pick(*[race_id] * 19, 1),
            "driverId": pick(*[driver_id] * 19, 1),
            "constructorId": pick(*team_ids),
            "grid": pick(None, -1, 0, 1, 2, 10, 11),
            "position": pick(None, 0, 1, 1, 2, 3, 4, 10, 11),
            "positionText": pick(*texts),
            "positionOrder": pick(None, 1, 2, 3, 4),
            "points": pick(None, None, 0.0, 0.5, 4.5, 25.0, -1.5),
            "laps": pick(None, 0, 5, 6, 7),
            "time": pick(*texts),
            "milliseconds": pick(None, 600, 700),
            "fastestLapSpeed": pick(None, 201.337),
        }

    def make_pit_stop(car: tuple[int, int]) -> dict:
        return {
            "raceId": car[0],
            "driverId": pick(None, *[car[1]] * 7),
            "stop": pick(None, "1", "1", "01", "2", ""),
            "lap": pick(None, 0, 1, 2, 3, 4, 9),
            "duration": pick(None, None, pick(*texts)),
            "milliseconds": pick(None, 20, 21, 21, 25, 2**31 - 1),
        }

    def make_lap(key: tuple[int, int, int]) -> dict:
        return {
            **dict(zip(("raceId", "driverId", "lap"), key)),
            "position": pick(None, 1, 2, 5),
            "time": pick(None, "", "\\N", '1,"2"', " 1:00.000", "1:30.000\r"),
            "milliseconds": pick(
                *[100] * 12, 101, 104, 107, 108, pick(None, 0, 99, 2**31 - 1)
            ),
        }

    def make_qualifying(key: tuple[int, tuple[int, int]]) -> dict:
        index, (race_id, driver_id) = key
        times = (
            "1:20.982",
            "01:20.982",
            "1:19.000",
            "1:60.000",
            "1:20.982\n",
            "１:20.982",
        )
        times += ("", None)
        ids = {
            "qualifyId": index,
            "raceId": race_id,
            "driverId": driver_id,
            "constructorId": 1,
        }
        return {**ids, "q1": pick(*times), "q2": pick(*times), "q3": pick(*times)}

    cars = [(race_id, driver_id) for race_id in race_ids for driver_id in driver_ids]
    timed_cars = [car for car in cars if car[0] in (-5, 1, 2, 1500, 2**62)]
    laps = [(*car, lap) for car in sample(timed_cars, 0.9) for lap in range(0, 7)]
    weekly = (WEEK_1, WEEK_2, WEEK_5)
    return {
        "circuits": make_rows((WEEK_1, WEEK_4), [1, 2, 3, 4, 5, 6], 0.9, make_circuit),
        "races": make_rows((WEEK_1, MIDWEEK, WEEK_5), race_ids, 0.9, make_race),
        "constructors": make_rows((WEEK_1, WEEK_5), team_ids, 0.9, make_team),
        "drivers": make_rows(weekly, driver_ids, 0.9, make_driver),
        "results": add_duplicates(
            make_rows((*weekly, MIDWEEK), list(enumerate(cars * 2)), 0.3, make_result)
        ),
        "pit_stops": add_duplicates(
            make_rows(weekly, timed_cars * 2, 0.5, make_pit_stop)
        ),
        "lap_times": add_duplicates(
            make_rows((WEEK_1, WEEK_2, WEEK_4, WEEK_5), laps, 0.45, make_lap)
        ),
        "qualifying": add_duplicates(
            make_rows(weekly, list(enumerate(cars * 2)), 0.3, make_qualifying)
        ),
        "landing_files": _make_edge_case_uploads(rng),
    }


def _make_edge_case_uploads(rng: random.Random) -> list[dict]:
    csv_values = (
        "1",
        '"2"',
        "-3",
        "2.5",
        "99999999999",
        "\\N",
        "",
        '""',
        '" a, ""b"" "',
        "é",
        "n/a",
    )
    csv_values += ("2020-02-29", "2021-02-29")
    json_values = (1, 1, 1, -3, 99999999999, None, "2", "\\N", "", "é\n", True)
    json_values += ("2020-02-29", "2021-02-29")

    def make_record(feed) -> dict:
        field_names = [
            name for name in [*feed.fields, "extra", "RaceId"] if rng.random() < 0.9
        ]
        row = {name: rng.choice(json_values) for name in field_names}
        for name in feed.fields_of_type("INT", "FLOAT"):
            row[name] = rng.choice([row.get(name), 7, 2.5, 2.0, [1], {"raceId": 5}])
        if rng.random() < 0.6:
            row.update(dict.fromkeys(feed.fields_of_type("BIGINT"), 4))
            row["name"] = rng.choice(
                [{"forename": "A", "surname": 5}, {"surname": "B"}, {}]
            )
        return row

    def make_body(feed) -> str:
        count = rng.choice([0, 1, 2, 8, 8])
        if feed.format.source == "csv":
            lines = [
                ",".join(rng.choices(csv_values, k=rng.randint(1, 11)))
                for _ in range(count)
            ]
        elif "multiLine" in feed.format.options:
            rows = [make_record(feed) for _ in range(count)]
            text = json.dumps(
                rng.choice([rows, rows + [7, None], make_record(feed)]), indent=1
            )
            return rng.choice(
                [text, text, f"\n {text}\r\n", text[:-2], f"{text} x", "", " \n"]
            )
        else:
            json_lines = [json.dumps(make_record(feed)) for _ in range(count)]
            lines = [
                rng.choice([*[t] * 8, f" {t} ", t[:-1], t + t, f"[{t}]", "5"])
                for t in json_lines
            ]
        for blank in ("", "  "):
            lines.insert(rng.randint(0, len(lines)), blank)
        return rng.choice(["\n", "\r\n"]).join(lines)

    return [
        {
            "fileId": file_id,
            "feed": rng.choice([*[feed.name] * 9, feed.name.upper()]),
            "file_name": f"upload_{file_id % 5}",
            "body": make_body(feed),
            "file_date": rng.choice([WEEK_1, WEEK_2]),
        }
        for file_id, feed in enumerate(FEEDS * 20)
    ]
