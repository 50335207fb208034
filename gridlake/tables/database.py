"""Catalog databases and their table-level operations."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gridlake import storage
from gridlake.sources.feeds import Feed
from gridlake.sources.raw import get_read_options_by_path

# Prefix of the empty marker file in each directory this library creates. The application ID follows.
_OWNERSHIP_MARKER_PREFIX = "_made_by_gridlake_in_"


def sql_literal(value: object) -> str:
    """Format a value as a SQL literal for DDL clauses that do not accept expressions."""
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a valid database or table name")
    return name


@dataclass(frozen=True)
class Database:
    """A database in the Spark catalog whose tables are stored under `location`."""

    spark: SparkSession
    name: str
    location: str

    def __post_init__(self) -> None:
        _validate_identifier(self.name)

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Database:
        """Return a uniquely named database in a scratch directory."""
        location = f"{storage.create_scratch_folder(spark, prefix)}/tables"
        return cls(spark, f"{prefix}_{uuid4().hex[:12]}", location)

    def qualified(self, table: str) -> str:
        """Return the qualified name of a table in this database."""
        return f"{self.name}.{_validate_identifier(table)}"

    def create(self) -> None:
        """Create the database if needed, adding an ownership marker if its directory is new."""
        if self.spark.catalog.databaseExists(self.name):
            return
        if not storage.exists(self.spark, self.location):
            storage.touch(self.spark, self._own_marker)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {sql_literal(self.location)}"
        )

    def check_resettable(self) -> None:
        """Raise PermissionError unless the database is absent or gridlake created its directory."""
        spark, catalog = self.spark, self.spark.catalog
        if catalog.databaseExists(self.name):
            catalog_path = storage.qualify_path(
                spark, catalog.getDatabase(self.name).locationUri
            )
            if catalog_path != storage.qualify_path(spark, self.location):
                raise PermissionError(
                    f"the database {self.name} belongs to {catalog_path}"
                )
        if storage.exists(spark, self.location):
            if not storage.find(spark, self.location, f"{_OWNERSHIP_MARKER_PREFIX}*"):
                raise PermissionError(
                    f"{self.location} is not a layer that gridlake made"
                )

    def reset(self) -> None:
        """Drop the database and its tables, then recreate it empty at the same location.

        Files are deleted only if this application created the directory. A directory from an
        earlier application is renamed to `<location>.retired-<time>` for its owner to delete.
        """
        self.check_resettable()
        if storage.exists(self.spark, self._own_marker):
            self.create()
        elif storage.exists(self.spark, self.location):
            backup_path = (
                f"{self.location}.retired-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}"
            )
            storage.move(self.spark, self.location, backup_path)
        self.spark.sql(f"DROP DATABASE IF EXISTS {self.name} CASCADE")
        self.create()

    def register_feed(self, feed: Feed, path: str) -> str:
        """Create or replace an external table over a feed's raw files and return its name.

        Multiline CSV records need different read options. If there are any, the returned name is a
        view over the external tables `<name>_part0` and `<name>_part1`.
        """
        self.create()
        name = self.qualified(feed.name)
        options_by_path = get_read_options_by_path(self.spark, feed, path)
        tables = (
            [name]
            if len(options_by_path) == 1
            else [f"{name}_part{i}" for i in range(len(options_by_path))]
        )
        for table in dict.fromkeys([name, *tables]):
            self._forget(table)
        for table, (location, options) in zip(tables, options_by_path.items()):
            options_sql = ", ".join(
                f"{key} {sql_literal(value)}" for key, value in options.items()
            )
            self.spark.sql(
                f"CREATE TABLE {table} ({feed.schema}) USING {feed.format.source} "
                f"OPTIONS ({options_sql}) LOCATION {sql_literal(location)}"
            )
        if tables != [name]:
            union_sql = " UNION ALL ".join(f"SELECT * FROM {table}" for table in tables)
            self.spark.sql(f"CREATE VIEW {name} AS {union_sql}")
        return name

    def save_managed(self, table: str, df: DataFrame) -> DataFrame:
        """Create or overwrite a managed Parquet table from a DataFrame and read it back."""
        self.create()
        df.write.saveAsTable(self.qualified(table), "parquet", "overwrite")
        return self.spark.table(self.qualified(table))

    def save_external(self, table: str, df: DataFrame, path: str) -> DataFrame:
        """Save a DataFrame as an external Parquet table at a new path and read it back."""
        if storage.list_names(self.spark, path):
            raise FileExistsError(path)
        self.create()
        df.write.saveAsTable(self.qualified(table), "parquet", path=path)
        return self.spark.table(self.qualified(table))

    def _forget(self, table: str) -> None:
        """Drop a view or external table from the catalog without deleting any files."""
        if self.spark.catalog.tableExists(table):
            table_type = self.spark.catalog.getTable(table).tableType
            if table_type not in ("EXTERNAL", "VIEW"):
                raise PermissionError(
                    f"{table} is not external, so a drop would delete its data"
                )
            self.spark.sql(
                f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {table}"
            )

    @property
    def _own_marker(self) -> str:
        return f"{self.location}/{_OWNERSHIP_MARKER_PREFIX}{self.spark.sparkContext.applicationId}"
