"""Schemas, merge keys and partitioning of every stored table."""

from __future__ import annotations

from gridlake.functions.names import to_snake_case
from gridlake.sources import feeds
from gridlake.sources.feeds import Feed
from gridlake.tables.table import TableSpec

# Fact tables are partitioned by blocks of consecutive race ids, so a weekly load touches few
# partitions without the millions of tiny directories that partitioning by race would create.
# The modulo bounds the partition count for any id range. Changing either value needs a full reload.
RACES_PER_BLOCK = 1000
MAX_RACE_BLOCKS = 4096


def race_block_partitioning(max_blocks: int) -> dict[str, str]:
    """Return the `TableSpec` arguments to partition into at most `max_blocks` race blocks."""
    return {
        "partition_by": "race_block",
        "partition_value": f"coalesce(int(pmod(race_id DIV {RACES_PER_BLOCK}, {max_blocks})), -1)",
    }


RACE_BLOCK_PARTITIONING = race_block_partitioning(MAX_RACE_BLOCKS)

AUDIT_COLUMNS = {
    "data_source": "STRING",
    "file_date": "STRING",
    "ingestion_date": "TIMESTAMP",
}
_DROPPED_FIELDS = ("url", "statusId")


def stored_fields(feed: Feed) -> dict[str, str]:
    """Return the processed column names and types of a feed, excluding dropped fields."""
    return {
        feed.renamed.get(name, to_snake_case(name)): dtype
        for name, dtype in feed.fields.items()
        if name not in _DROPPED_FIELDS
    }


def _build_dimension_spec(feed: Feed, **dtypes: str) -> TableSpec:
    return TableSpec(
        feed.name, {**stored_fields(feed), **dtypes, **AUDIT_COLUMNS}, snapshot=True
    )


def _build_fact_spec(
    feed: Feed, keys: tuple[str, ...], serial: str | None = None
) -> TableSpec:
    columns = {**stored_fields(feed), **AUDIT_COLUMNS}
    sort_by = ("file_date", "race_id")
    return TableSpec(
        feed.name,
        columns,
        keys,
        sort_by=sort_by,
        merged=True,
        serial=serial,
        **RACE_BLOCK_PARTITIONING,
    )


def _build_standings_spec(name: str, *competitor_cols: str) -> TableSpec:
    columns = {
        "race_year": "INT",
        **dict.fromkeys(competitor_cols, "STRING"),
        "total_points": "DOUBLE",
        "wins": "BIGINT",
        "rank": "INT",
    }
    return TableSpec(
        name, columns, ("race_year", *competitor_cols), partition_by="race_year"
    )


def build_quarantine_spec(spec: TableSpec) -> TableSpec:
    """Return the table spec for rows rejected by a merge into `spec`, partitioned by delivery."""
    return TableSpec(f"{spec.name}_quarantine", spec.columns, partition_by="file_date")


PROCESSED = {
    feeds.CIRCUITS: _build_dimension_spec(feeds.CIRCUITS),
    feeds.RACES: TableSpec(
        feeds.RACES.name,
        {
            "race_id": "BIGINT",
            "race_year": "INT",
            "round": "INT",
            "circuit_id": "BIGINT",
            "name": "STRING",
            "ingestion_date": "TIMESTAMP",
            "race_timestamp": "TIMESTAMP",
        },
        partition_by="race_year",
        snapshot=True,
    ),
    feeds.CONSTRUCTORS: _build_dimension_spec(feeds.CONSTRUCTORS),
    feeds.DRIVERS: _build_dimension_spec(feeds.DRIVERS, name="STRING"),
    feeds.RESULTS: _build_fact_spec(
        feeds.RESULTS, feeds.RESULT_KEY, serial="result_id"
    ),
    feeds.PIT_STOPS: _build_fact_spec(feeds.PIT_STOPS, feeds.PIT_STOP_KEY),
    feeds.LAP_TIMES: _build_fact_spec(feeds.LAP_TIMES, feeds.LAP_KEY, serial="lap"),
    feeds.QUALIFYING: _build_fact_spec(
        feeds.QUALIFYING, feeds.QUALIFYING_KEY, serial="qualify_id"
    ),
}

# Partitioned by season, because the standings and most reports read whole seasons.
RACE_RESULTS = TableSpec(
    "race_results",
    {
        "race_id": "BIGINT",
        "race_year": "INT",
        "race_name": "STRING",
        "race_date": "TIMESTAMP",
        "circuit_location": "STRING",
        "driver_name": "STRING",
        "driver_number": "INT",
        "driver_nationality": "STRING",
        "team": "STRING",
        "grid": "INT",
        "fastest_lap": "INT",
        "race_time": "STRING",
        "points": "FLOAT",
        "position": "INT",
        "file_date": "STRING",
        "created_date": "TIMESTAMP",
    },
    keys=("race_id", "driver_name"),
    partition_by="race_year",
    sort_by=("file_date", "race_id"),
    merged=True,
    read_by=("race_year", "driver_name", "IF(driver_name IS NULL, race_id, NULL)"),
)
# Tracks every season under which a delivery has submitted a race for merging into `RACE_RESULTS`.
RACE_SEASONS = TableSpec(
    "race_seasons",
    {"race_id": "BIGINT", "race_year": "INT", "file_date": "STRING"},
    partition_by="file_date",
)
DRIVER_STANDINGS = _build_standings_spec(
    "driver_standings", "driver_name", "driver_nationality"
)
CONSTRUCTOR_STANDINGS = _build_standings_spec("constructor_standings", "team")
SCORED_RESULTS = TableSpec(
    "calculated_race_results",
    {
        "race_year": "INT",
        "team_name": "STRING",
        "driver_id": "BIGINT",
        "driver_name": "STRING",
        "race_id": "BIGINT",
        "position": "INT",
        "points": "INT",
        "calculated_points": "INT",
        "created_date": "TIMESTAMP",
        "updated_date": "TIMESTAMP",
    },
    keys=feeds.CAR_KEY,
    sort_by=("race_year",),
    merged=True,
    delivered="date_from_unix_date(int(unix_seconds(nvl(updated_date, created_date)) DIV 86400))",
    serial="driver_id",
    **RACE_BLOCK_PARTITIONING,
)
RACE_WEEKENDS = TableSpec(
    "race_weekends",
    {
        **dict.fromkeys((*feeds.CAR_KEY, "constructor_id"), "BIGINT"),
        **dict.fromkeys(("qualifying_position", "grid", "position"), "INT"),
        "points": "FLOAT",
        "laps": "BIGINT",
        "best_lap_ms": "INT",
        "stops": "BIGINT",
        "first_stop_lap": "INT",
        "pit_ms": "BIGINT",
        "file_date": "STRING",
        "created_date": "TIMESTAMP",
    },
    keys=feeds.CAR_KEY,
    sort_by=feeds.CAR_KEY,
    merged=True,
    serial="driver_id",
    **RACE_BLOCK_PARTITIONING,
)
STANDINGS = (DRIVER_STANDINGS, CONSTRUCTOR_STANDINGS)
MARTS = (RACE_RESULTS, *STANDINGS, SCORED_RESULTS)

WINDOW_LOG = TableSpec(
    "window_log",
    {
        "file_date": "STRING",
        "table_name": "STRING",
        "status": "STRING",
        "row_count": "BIGINT",
    },
    partition_by="file_date",
)
