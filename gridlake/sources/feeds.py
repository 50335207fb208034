"""Definitions of the eight source feeds: file formats, schemas and column mappings."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.names import full_name, to_snake_case
from gridlake.functions.times import start_timestamp

# Regular expressions that a CSV field must match to be cast to each type.
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_TYPE_PATTERNS = {
    "INT": _INTEGER_PATTERN,
    "BIGINT": _INTEGER_PATTERN,
    "DOUBLE": r"[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "DATE": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def csv_cast_sql(expr: str, dtype: str) -> str:
    """Return SQL that casts a CSV field to `dtype`, yielding null for invalid values."""
    if dtype == "STRING":
        return f"nullif({expr}, '')"
    return rf"IF({expr} RLIKE r'\A{_TYPE_PATTERNS[dtype]}\z', try_cast({expr} AS {dtype}), NULL)"


def finite_or_null_sql(expr: str) -> str:
    """Return SQL that replaces non-finite floating-point values, such as overflows, with null."""
    return f"IF(abs({expr}) < double('Infinity'), {expr}, NULL)"


@dataclass(frozen=True, eq=False)
class FileFormat:
    """A Spark data source format and its reader options."""

    source: str
    options: Mapping[str, str]


# Options for standard CSV (quotes are escaped by doubling) and strict JSON.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "dateFormat": "yyyy-MM-dd",
}
JSON_DIALECT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "dateFormat": "yyyy-MM-dd",
}

# CSV is read line by line so that a malformed line cannot corrupt other rows. A multiline JSON
# file is read by a single task; the other formats are splittable.
CSV_WITH_HEADER = FileFormat("csv", {**CSV_DIALECT, "header": "true"})
CSV_LINES = FileFormat("csv", CSV_DIALECT)
JSON_LINES = FileFormat("json", JSON_DIALECT)
JSON_DOCUMENTS = FileFormat("json", {**JSON_DIALECT, "multiLine": "true"})


@dataclass(frozen=True, eq=False)
class Feed:
    """The definition of a source feed.

    Attributes:
        name: Feed name, also used for its archive table and processed table.
        path: File or folder path relative to the delivery folder.
        fields: Source fields and their types, in file order. Types are never inferred.
        renamed: Column name overrides. All other fields are converted to snake case.
        derived: Processed columns computed from other columns.
    """

    name: str
    path: str
    format: FileFormat
    fields: Mapping[str, str]
    renamed: Mapping[str, str] = field(default_factory=dict)
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        """The declared schema of the source files, as a DDL string."""
        return to_ddl(self.fields)

    def fields_of_type(self, *dtypes: str) -> list[str]:
        """List the source fields that have one of the given types."""
        return [name for name, dtype in self.fields.items() if dtype in dtypes]

    def as_delivered(self, df: DataFrame) -> DataFrame:
        """Normalize archived rows to match raw files, where empty CSV strings are read as null."""
        if self.format.source != "csv":
            return df
        string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
        return df.withColumns(
            {name: F.expr(f"nullif({name}, '')") for name in string_cols}
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Rename source columns to their processed names and add the derived columns."""
        renamed_df = df.toDF(
            *[self.renamed.get(name, to_snake_case(name)) for name in df.columns]
        )
        return renamed_df.withColumns(
            {name: derive() for name, derive in self.derived.items()}
        )


# The file names, fields and types below match the upstream deliveries.
CIRCUITS = Feed(
    "circuits",
    "circuits.csv",
    CSV_WITH_HEADER,
    {
        "circuitId": "BIGINT",
        "circuitRef": "STRING",
        "name": "STRING",
        "location": "STRING",
        "country": "STRING",
        "lat": "DOUBLE",
        "lng": "DOUBLE",
        "alt": "INT",
        "url": "STRING",
    },
    renamed={"lat": "latitude", "lng": "longitude", "alt": "altitude"},
)
RACES = Feed(
    "races",
    "races.csv",
    CSV_WITH_HEADER,
    {
        "raceId": "BIGINT",
        "year": "INT",
        "round": "INT",
        "circuitId": "BIGINT",
        "name": "STRING",
        "date": "DATE",
        "time": "STRING",
        "url": "STRING",
    },
    renamed={"year": "race_year"},
    derived={"race_timestamp": lambda: start_timestamp("date", "time")},
)
CONSTRUCTORS = Feed(
    "constructors",
    "constructors.json",
    JSON_LINES,
    {
        "constructorId": "BIGINT",
        "constructorRef": "STRING",
        "name": "STRING",
        "nationality": "STRING",
        "url": "STRING",
    },
)
DRIVERS = Feed(
    "drivers",
    "drivers.json",
    JSON_LINES,
    {
        "driverId": "BIGINT",
        "driverRef": "STRING",
        "number": "INT",
        "code": "STRING",
        "name": "STRUCT<forename: STRING, surname: STRING>",
        "dob": "DATE",
        "nationality": "STRING",
        "url": "STRING",
    },
    derived={"name": lambda: full_name("name")},
)
RESULTS = Feed(
    "results",
    "results.json",
    JSON_LINES,
    {
        "resultId": "BIGINT",
        "raceId": "BIGINT",
        "driverId": "BIGINT",
        "constructorId": "BIGINT",
        "number": "INT",
        "grid": "INT",
        "position": "INT",
        "positionText": "STRING",
        "positionOrder": "INT",
        "points": "FLOAT",
        "laps": "INT",
        "time": "STRING",
        "milliseconds": "INT",
        "fastestLap": "INT",
        "rank": "INT",
        "fastestLapTime": "STRING",
        "fastestLapSpeed": "FLOAT",
        "statusId": "STRING",
    },
)
PIT_STOPS = Feed(
    "pit_stops",
    "pit_stops.json",
    JSON_DOCUMENTS,
    {
        "raceId": "BIGINT",
        "driverId": "BIGINT",
        "stop": "STRING",
        "lap": "INT",
        "time": "STRING",
        "duration": "STRING",
        "milliseconds": "INT",
    },
)
LAP_TIMES = Feed(
    "lap_times",
    "lap_times",
    CSV_LINES,
    {
        "raceId": "BIGINT",
        "driverId": "BIGINT",
        "lap": "INT",
        "position": "INT",
        "time": "STRING",
        "milliseconds": "INT",
    },
)
QUALIFYING = Feed(
    "qualifying",
    "qualifying",
    JSON_DOCUMENTS,
    {
        "qualifyId": "BIGINT",
        "raceId": "BIGINT",
        "driverId": "BIGINT",
        "constructorId": "BIGINT",
        "number": "INT",
        "position": "INT",
        "q1": "STRING",
        "q2": "STRING",
        "q3": "STRING",
    },
)

# Dimensions arrive as full snapshots with one row per key; fact feeds are incremental.
DIMENSION_KEYS = {
    CIRCUITS: "circuit_id",
    RACES: "race_id",
    CONSTRUCTORS: "constructor_id",
    DRIVERS: "driver_id",
}
DIMENSIONS = tuple(DIMENSION_KEYS)
FACTS = (RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
FEEDS = DIMENSIONS + FACTS

# CAR_KEY identifies one driver in one race. The others are the merge keys of the fact feeds.
CAR_KEY = ("race_id", "driver_id")
RESULT_KEY = ("result_id", "race_id")
PIT_STOP_KEY = (*CAR_KEY, "stop")
LAP_KEY = (*CAR_KEY, "lap")
QUALIFYING_KEY = ("qualify_id", "race_id")
