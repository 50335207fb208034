"""Typed, partitioned Parquet tables in the catalog.

Every write is an append or a dynamic partition overwrite. Spark stages the new files and commits
them only after every task has succeeded, so a lost executor or a failed job leaves the table
unchanged. A table must have a single writer at a time. The commit itself is not atomic; if it is
interrupted, the next write raises an error. For upserts by key, see `tables.merged`.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake import storage
from gridlake.operators.joins import join_groups
from gridlake.operators.layout import cluster_for_write
from gridlake.sources.feeds import to_ddl
from gridlake.tables.database import Database, sql_literal

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SINGLE_PARTITION = "part"


@dataclass(frozen=True)
class TableSpec:
    """The schema, keys and storage layout of a table.

    Attributes:
        columns: Column names and types, in order. Rows are cast to these types on write.
        keys: The primary key columns.
        partition_by: The partition column, which must have bounded cardinality. Defaults to a
            constant column, since Spark can only overwrite safely at the partition level.
        partition_value: SQL expression that derives an INT partition column from the key, if the
            partition column is not in `columns`.
        sort_by: The sort order within files, which lets readers skip row groups.
        snapshot: Whether an overwrite replaces the whole table rather than individual partitions.
        merged: Whether rows are upserted by key, which requires a `MergedTable`.
        delivered: SQL expression for the date of the delivery that last wrote a row.
        serial: An integer key column whose values tend to be close together. It only affects
            the performance of key-based operations, never their results.
        read_by: SQL expressions over the key and partition that group row versions on read,
            chosen to match the usual downstream grouping. Defaults to `key_run`.
    """

    name: str
    columns: Mapping[str, str]
    keys: Sequence[str] = ()
    partition_by: str | None = None
    partition_value: str | None = None
    sort_by: Sequence[str] = ()
    snapshot: bool = False
    merged: bool = False
    delivered: str = "file_date"
    serial: str | None = None
    read_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not self.partition_by:
            object.__setattr__(self, "partition_by", _SINGLE_PARTITION)
            object.__setattr__(self, "partition_value", "0")

    @property
    def partition(self) -> str:
        """SQL expression that computes the partition value from the declared columns."""
        return self.partition_value or self.partition_by

    @property
    def key_run(self) -> list[str]:
        """SQL expressions that bucket up to 64 adjacent keys differing only in `serial`."""
        return [
            f"shiftright({key}, 6)" if key == self.serial else key for key in self.keys
        ]

    @property
    def stored_columns(self) -> dict[str, str]:
        """The storage schema, with the partition column last."""
        data_cols = {
            c: dtype for c, dtype in self.columns.items() if c != self.partition_by
        }
        return {
            **data_cols,
            self.partition_by: self.columns.get(self.partition_by, "INT"),
        }

    def typed(self, df: DataFrame) -> DataFrame:
        """Select the declared columns by name and cast them to their declared types."""
        return df.selectExpr(
            *[f"CAST({c} AS {dtype}) AS {c}" for c, dtype in self.columns.items()]
        )

    def stored_form(self, df: DataFrame) -> DataFrame:
        """Align `df` with the storage schema, since inserts resolve columns by position."""
        *data_cols, partition_col = self.stored_columns
        return self.typed(df).selectExpr(
            *data_cols, f"{self.partition} AS {partition_col}"
        )

    def within(self, partitions: Collection | None) -> Column:
        """Build a filter that matches the given partitions, or all partitions if None.

        Without a partition filter, Spark does not estimate a partitioned table's size and
        assumes it is huge.
        """
        column = F.col(self.partition_by)
        if partitions is None:
            return column.isNull() | column.isNotNull()
        values = sorted(value for value in partitions if value is not None)
        if values and all(isinstance(value, int) for value in values):
            # A SQL string passes thousands of values to the JVM in a single call.
            predicate = F.expr(
                f"{self.partition_by} IN ({', '.join(map(str, values))})"
            )
        else:
            predicate = column.isin(values)
        return predicate | column.isNull() if None in partitions else predicate


@dataclass(frozen=True)
class Table:
    """A database table defined by a `TableSpec` and created on first write."""

    database: Database
    spec: TableSpec

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the table."""
        return self.database.spark

    @property
    def name(self) -> str:
        """The qualified table name."""
        return self.database.qualified(self.spec.name)

    @property
    def location(self) -> str:
        """The directory that holds the table's files."""
        return f"{self.database.location}/{self.spec.name}"

    def exists(self) -> bool:
        """Return whether the table exists in the catalog or in storage."""
        return self.spark.catalog.tableExists(self.name) or storage.exists(
            self.spark, self.location
        )

    def create(self) -> None:
        """Create the table if missing, registering any existing files as an external table."""
        if self.spark.catalog.tableExists(self.name):
            return
        location_exists = storage.exists(self.spark, self.location)
        self.database.create()
        # As a table option, the overwrite mode applies to all writers regardless of session config.
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(self.spec.stored_columns)}) "
            "USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic', compression '{storage.HIGH_COMPRESSION_CODEC}') "
            f"PARTITIONED BY ({self.spec.partition_by}) "
            + (f"LOCATION {sql_literal(self.location)}" if location_exists else "")
        )
        if location_exists:
            self.spark.catalog.recoverPartitions(self.name)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the declared columns from all or some partitions. A missing table reads as empty."""
        if not self.exists():
            return self.spark.sql(_empty_table_sql(self.spec.columns))
        self.create()
        df = self.spark.table(self.name).filter(self.spec.within(partitions))
        return df.selectExpr(*self.spec.columns)

    def partitions(self) -> set:
        """Return the partition values registered in the catalog."""
        if not self.exists():
            return set()
        self.create()
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {self._partition_named(folder) for (folder,) in partition_rows}

    def files(self) -> dict[object, dict[str, int]]:
        """Return the path and size of each data file, by partition."""
        partition_files: dict[object, dict[str, int]] = {}
        for path, size in storage.find(self.spark, self.location, "*=*/part-*").items():
            partition_files.setdefault(self._partition_named(path.split("/")[-2]), {})[
                path
            ] = size
        return partition_files

    def partitions_of(self, df: DataFrame) -> Counter:
        """Count the rows of `df` per target partition."""
        partitions_df = df.selectExpr(f"{self.spec.partition} AS place")
        return Counter(dict(partitions_df.groupBy("place").count().collect()))

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self._insert(self._clustered(df, self.partitions_of(df)), overwrite=False)

    def overwrite(
        self,
        df: DataFrame,
        vacated: Collection = (),
        sizes: Counter | None = None,
        shuffle: bool = True,
    ) -> None:
        """Overwrite the partitions present in `df`, or the whole table if it is a snapshot.

        `vacated` lists additional partitions to replace, which are dropped if they get no rows.
        `sizes` optionally gives row counts per partition, used to split skewed partitions. With
        `shuffle=False`, each task writes one file for every partition it has rows for.
        """
        if shuffle:
            self._replace(self._clustered(df, sizes), vacated)
        else:
            self._replace(self._sorted(self.spec.stored_form(df)), vacated)

    def write_partition(
        self, value: object, df: DataFrame, overwrite: bool = True
    ) -> None:
        """Write `df` to a single table partition without a shuffle."""
        partition_df = df.withColumn(self.spec.partition_by, F.lit(value))
        self._insert(self._sorted(self.spec.stored_form(partition_df)), overwrite)

    def replace_groups(self, df: DataFrame, by: str) -> None:
        """Replace all rows whose `by` value appears in `df`. `by` must determine the partition."""
        sizes = self.partitions_of(df)
        if self.partitions():
            target_df = self.read(sizes)
            df = _anti_join(target_df, df, by).union(self.spec.typed(df))
            sizes = sizes + self.partitions_of(target_df)
        self.overwrite(df, sizes=sizes)

    def delete_groups(self, df: DataFrame, by: str) -> None:
        """Delete all rows whose `by` value appears in `df`. `by` must determine the partition."""
        if self.partitions():
            affected_partitions = self.partitions_of(df)
            remaining_df = _anti_join(self.read(affected_partitions), df, by)
            self.overwrite(
                remaining_df, affected_partitions, self.partitions_of(remaining_df)
            )

    def drop_partitions(self, partitions: Collection) -> None:
        """Drop the given partitions, ignoring a missing table or partition."""
        if not partitions or not (
            existing := self.partitions().intersection(partitions)
        ):
            return
        if self.spark.catalog.getTable(self.name).tableType == "EXTERNAL":
            self._empty_partitions(existing)
        self._forget(existing)

    def forget_empty_partitions(self) -> None:
        """Drop empty partitions from the catalog, as partition recovery restores dropped ones."""
        if registered := self.partitions():
            self._forget(registered.difference(self.partitions_of(self.read())))

    def _forget(self, partitions: Collection) -> None:
        if clauses := ", ".join(map(self._partition_clause, partitions)):
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {clauses}")

    def _empty_partitions(self, partitions: Collection) -> None:
        """Truncate partitions, since dropping them leaves an external table's files in place."""
        data_cols = {
            c: t for c, t in self.spec.columns.items() if c != self.spec.partition_by
        }
        # An INSERT can only target the null partition under the legacy cast rules.
        session = self.spark.newSession()
        session.conf.set("spark.sql.storeAssignmentPolicy", "LEGACY")
        session.conf.set("spark.sql.legacy.skipTypeValidationOnAlterPartition", "true")
        for value in partitions:
            clause = self._partition_clause(_NULL_PARTITION if value is None else value)
            session.sql(
                f"INSERT OVERWRITE {self.name} {clause} {_empty_table_sql(data_cols)}"
            )

    def _partition_clause(self, value: object) -> str:
        return f"PARTITION ({self.spec.partition_by} = {sql_literal(value)})"

    def _partition_named(self, folder: str) -> object:
        value = unquote(folder.partition("=")[2])
        if value == _NULL_PARTITION:
            return None
        return (
            int(value)
            if self.spec.stored_columns[self.spec.partition_by] == "INT"
            else value
        )

    def _clustered(self, df: DataFrame, sizes: Counter | None) -> DataFrame:
        aligned_df = self.spec.stored_form(df)
        if self.spec.partition_by == _SINGLE_PARTITION:
            return aligned_df
        return self._sorted(
            cluster_for_write(aligned_df, self.spec.partition_by, sizes)
        )

    def _sorted(self, aligned_df: DataFrame) -> DataFrame:
        return aligned_df.sortWithinPartitions(
            self.spec.partition_by, *self.spec.sort_by
        )

    def _replace(self, aligned_df: DataFrame, vacated: Collection) -> None:
        """Overwrite partitions, then drop snapshot or `vacated` partitions that received no rows.

        Each write generates new file names, so a partition with unchanged files received no rows.
        """
        old_files = self.files() if self.spec.snapshot or vacated else {}
        self._insert(aligned_df, overwrite=True)
        if old_files:
            unchanged = {
                p for p, files in self.files().items() if files == old_files.get(p)
            }
            self.drop_partitions(
                unchanged if self.spec.snapshot else unchanged & set(vacated)
            )

    def _insert(self, aligned_df: DataFrame, overwrite: bool) -> None:
        self.create()
        self._refuse_interrupted_swap()
        aligned_df.write.insertInto(self.name, overwrite)
        if aligned_df.sparkSession is not self.spark:
            self.spark.catalog.refreshTable(self.name)

    def _refuse_interrupted_swap(self) -> None:
        """Raise if an earlier overwrite was interrupted mid-commit, as partitions may be missing."""
        for marker in storage.find(
            self.spark, self.location, ".spark-staging-*/_SUCCESS"
        ):
            raise OSError(
                f"a write to {self.name} was cut off while replacing partitions; move those left "
                f"in {marker.rpartition('/')[0]} into place and remove that folder, then run again"
            )


def _empty_table_sql(columns: Mapping[str, str]) -> str:
    nulls = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
    )
    return f"SELECT {nulls} WHERE false"


def _anti_join(left_df: DataFrame, right_df: DataFrame, by: str) -> DataFrame:
    return join_groups(left_df, right_df.select(by).distinct(), [by], "left_anti")
