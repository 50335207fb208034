"""Merge-on-read tables, where the cost of an upsert scales with the number of changed rows.

Corrections are spread across the full history, so rewriting the affected partitions would
rewrite the whole table every week. Instead, a merged table consists of two tables and a view:

- `<name>_base` holds the initial load and all compacted changes.
- `<name>_changes` holds one partition, called a generation, for each subsequent merge.
- `<name>` uses a single anti join to expose the rows not superseded by a later generation.

Until it is compacted, a merge can also be rolled back by dropping its generation.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.operators.joins import broadcast_if_small
from gridlake.operators.keys import has_key, split_cross_batch_keys
from gridlake.operators.layout import (
    BUCKET_COLUMN,
    bundled,
    bucket_for_write,
    cluster_into_files,
)
from gridlake.operators.merge import matched_rows
from gridlake.operators.summaries import union_all
from gridlake.storage import HIGH_COMPRESSION_CODEC, size_in_bytes, staged
from gridlake.tables.database import Database
from gridlake.tables.table import Table, TableSpec

TARGET_FILE_BYTES = 128 << 20

# Up to this size on disk, the keys of the changes table are small enough to broadcast.
FEW_CHANGES_BYTES = 1 << 20
# Up to this size on disk, shuffling a whole table is faster than first finding its updated keys.
SMALL_TABLE_BYTES = 16 << 20
# Up to this size on disk, a single task can sort all row versions in a partition.
SMALL_PARTITION_BYTES = 4 << 20

# Takes the matched target rows, the source rows and the merge keys; returns the rows to write.
CombineFn = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class MergeImpact:
    """The effect that a merge would have on a table's partitions.

    Attributes:
        incoming: The number of source keys per target partition.
        vacated: The partitions from which an existing row would move to another partition.
        ambiguous: Whether any source rows share a key that contains no nulls. These duplicates are
            excluded from `incoming` and `vacated`.
    """

    incoming: Counter
    vacated: frozenset
    ambiguous: bool

    @property
    def touched(self) -> frozenset:
        """The partitions affected by the merge."""
        return self.vacated.union(self.incoming)


class AmbiguousMergeError(ValueError):
    """Raised when multiple source rows share a merge key, making the result ambiguous."""


@dataclass(frozen=True)
class MergedTable:
    """A keyed merge-on-read table in a database, created on first write.

    A row with a null key column only replaces its own copy from the same `file_date`. It is
    therefore inserted once per delivery, no matter how many times that delivery is merged.
    """

    database: Database
    spec: TableSpec

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the table."""
        return self.database.spark

    @property
    def name(self) -> str:
        """The qualified name of the view of current rows."""
        return self.database.qualified(self.spec.name)

    @property
    def base(self) -> Table:
        """The base table, which holds most rows and uses the layout in the spec."""
        return Table(self.database, replace(self.spec, name=f"{self.spec.name}_base"))

    @property
    def changes(self) -> Table:
        """The uncompacted changes. A `removed` row is a tombstone that hides earlier versions."""
        spec = TableSpec(
            f"{self.spec.name}_changes",
            {**self.spec.stored_columns, "removed": "BOOLEAN", "generation": "STRING"},
            partition_by="generation",
            sort_by=(self.spec.partition_by, *self.spec.sort_by),
        )
        return Table(self.database, spec)

    def exists(self) -> bool:
        """Return whether the table exists in the catalog or in storage."""
        return self.base.exists()

    def create(self) -> None:
        """Create the table if it is not in the catalog, registering any existing data files."""
        if not self.spark.catalog.tableExists(self.name):
            self.base.create()
            self.changes.forget_empty_partitions()
            self.changes.create()
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self.name} AS {self._current_rows()}"
            )

    def generations(self) -> list[str]:
        """List the uncompacted generations, oldest first, as `<number>-<delivery>`."""
        if not self.exists():
            return []
        self.create()
        return sorted(self.changes.partitions())

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current rows of all or selected partitions. A missing table reads as empty."""
        if not self.generations():
            return self.base.read(partitions)
        changed_bytes = size_in_bytes(self.spark, self.changes.location)
        if changed_bytes <= FEW_CHANGES_BYTES:
            return self._view(partitions)
        spec = self.spec
        history = self._history(partitions)
        total_bytes = size_in_bytes(self.spark, self.base.location) + changed_bytes
        if not spec.serial or total_bytes <= SMALL_TABLE_BYTES:
            return self._current(history)
        # Keys written only once need no deduplication, so their rows skip the shuffle.
        single_version, multi_version = split_cross_batch_keys(
            history, spec.key_run, spec.serial, "generation"
        )
        return (
            single_version.filter("NOT removed")
            .selectExpr(*spec.columns)
            .union(self._current(multi_version))
        )

    def read_among(
        self, partitions: Collection, key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read the current rows selected by `key_filter`, which must use only key and partition.

        The filter runs before deduplication, so only versions of the selected keys are compared.
        """
        if not self.generations():
            return key_filter(self.base.read(partitions)).selectExpr(*self.spec.columns)
        return self._current(key_filter(self._history(partitions)))

    def written_by(self, delivery: date) -> DataFrame:
        """Read the current rows of one delivery, skipping the history if it was merged last."""
        latest = self.generations()[-1:]
        if latest and _get_delivery_date(latest[0]) == str(delivery):
            return (
                self.changes.read(latest)
                .filter("NOT removed")
                .selectExpr(*self.spec.columns)
            )
        df = self._view(None) if latest else self.base.read()
        return df.filter(f"{self.spec.delivered} = '{delivery}'")

    def versions(self, partitions: Collection | None = None) -> DataFrame:
        """Read every stored row version in all or selected partitions, without a join."""
        return self._history(partitions).selectExpr(*self.spec.columns)

    def tally(self) -> DataFrame:
        """Return partial counts in a `stored` column that sum to the current row count.

        Unless rows were deleted, each null-free key ever written has exactly one current row.
        """
        if self.spec.serial and self.generations():
            if self.changes.read().filter("removed").isEmpty():
                history = self._history(None)
                key_not_null = has_key(self.spec.keys)
                key_counts = self._key_runs(history.filter(key_not_null)).selectExpr(
                    "keys AS stored"
                )
                return key_counts.union(
                    self._current(history.filter(~key_not_null)).selectExpr("1")
                )
        return self.read().selectExpr("1 AS stored")

    def bundle(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Bucket rows so one shuffle serves both per-key operations and the write; see `bundled`.

        Rows with equal `by` values (by default, their key) get the same `BUCKET_COLUMN` value.
        """
        by = by or self.spec.key_run
        if self._is_empty():
            return bucket_for_write(
                df, self.spec.partition, by, self.base.partitions_of(df)
            )
        return bundled(df, by)

    def fill(
        self, df: DataFrame, sizes: Counter | None = None, shuffle: bool = True
    ) -> None:
        """Write the initial load of an empty table; see `Table.overwrite`."""
        self.create()
        self.base.overwrite(df, sizes=sizes, shuffle=shuffle)

    def merge(
        self,
        source: DataFrame,
        combine: CombineFn | None = None,
        delivery: date | None = None,
        moved_from: Collection | None = None,
    ) -> MergeImpact:
        """Upsert the source rows by key and return the impact on the table's partitions.

        Matched rows are replaced in full without being read, unless `combine` is given to resolve
        them. See `footprint` for `moved_from`.

        Raises:
            AmbiguousMergeError: If the source has duplicate keys. Nothing is written in that case.
        """
        with staged(source, HIGH_COMPRESSION_CODEC) as source:
            impact = self.footprint(source, moved_from)
            if impact.ambiguous:
                raise AmbiguousMergeError(
                    f"rows for {self.name} share a key {tuple(self.spec.keys)}"
                )
            self.merge_within(impact, source, combine, delivery)
        return impact

    def footprint(
        self,
        source: DataFrame,
        moved_from: Collection | None = None,
        unambiguous: bool = False,
    ) -> MergeImpact:
        """Check the source for duplicate keys and find the partitions that a merge would affect.

        Existing keys are read only if a row can change partition, that is, if the partition column
        is a regular non-key column. `moved_from` limits that lookup to the given partitions.
        If `unambiguous` is set, the duplicate check is skipped and each row counts as one key.
        """
        spec, keys = self.spec, list(self.spec.keys)
        if unambiguous:
            source_keys = source.selectExpr(
                *keys, f"{spec.partition} AS _to", "false AS _clash"
            )
        elif impact := self.quick_footprint(source):
            return impact
        else:
            null_key_partition = F.when(~has_key(keys), F.expr(spec.partition)).alias(
                "_apart"
            )
            source_keys = (
                source.groupBy(*keys, null_key_partition)
                .agg(
                    F.expr("count(*) AS _rows"),
                    F.expr(f"first({spec.partition}) AS _to"),
                )
                .withColumn("_clash", has_key(keys) & F.expr("_rows > 1"))
            )
        events = source_keys.selectExpr(
            "_to AS place", "IF(_clash, 'clashes', 'arrives') AS event"
        )
        if self._can_move and (moved_from is None or moved_from):
            moved_rows = self._leaving(moved_from, source_keys.filter("NOT _clash"))
            events = events.union(moved_rows.selectExpr(spec.partition, "'leaves'"))
        event_counts = events.groupBy("place", "event").count().collect()
        incoming, outgoing, duplicates = (
            Counter(
                {
                    partition: count
                    for partition, event, count in event_counts
                    if event == event_type
                }
            )
            for event_type in ("arrives", "leaves", "clashes")
        )
        return MergeImpact(incoming, frozenset(outgoing), bool(duplicates))

    def quick_footprint(self, source: DataFrame) -> MergeImpact | None:
        """Compute the merge impact from key bitmaps.

        Return None if the table does not support this fast path or the source has duplicate keys.
        """
        if not self.spec.serial or self._can_move:
            return None
        counts = (
            self._key_runs(source).groupBy("place").sum("keys", "repeats").collect()
        )
        if any(num_duplicates for _, _, num_duplicates in counts):
            return None
        return MergeImpact(
            Counter({partition: num_keys for partition, num_keys, _ in counts}),
            frozenset(),
            False,
        )

    def merge_within(
        self,
        impact: MergeImpact,
        source: DataFrame,
        combine: CombineFn | None = None,
        delivery: date | None = None,
        shuffle: bool = True,
    ) -> None:
        """Merge deduplicated rows with a known impact. `shuffle` is not needed after `bundle`."""
        if not impact.incoming:
            return
        if self._is_empty():
            self.fill(source, impact.incoming, shuffle)
            return
        spec, keys = self.spec, list(self.spec.keys)
        updates, moved_rows = spec.typed(source), None
        if combine:
            existing = self.read_among(
                impact.touched,
                lambda versions: matched_rows(
                    versions, updates, keys, impact.incoming.total()
                ),
            )
            updates = combine(existing, updates, keys)
        if impact.vacated:
            source_keys = updates.selectExpr(*keys, f"{spec.partition} AS _to")
            moved_rows = self._leaving(impact.vacated, source_keys)
        self._add_generation(updates, moved_rows, delivery)

    def change(
        self,
        updates: DataFrame,
        removed: DataFrame | None = None,
        delivery: date | None = None,
    ) -> None:
        """Upsert the deduplicated `updates` and delete the `removed` rows in a single write."""
        if self._is_empty():
            self.fill(updates)
        else:
            self._add_generation(updates, removed, delivery)

    def undo_since(self, delivery: date) -> None:
        """Roll back all merges from `delivery` onward. They must not have been compacted."""
        for generation in reversed(self.generations()):
            if _get_delivery_date(generation) >= str(delivery):
                self.changes.drop_partitions([generation])
        if (
            not self.base.read()
            .filter(f"{self.spec.delivered} >= '{delivery}'")
            .isEmpty()
        ):
            self.base.drop_partitions(self.base.partitions())

    def compact(
        self, target_bytes: int = TARGET_FILE_BYTES, before: date | None = None
    ) -> set:
        """Compact changes and small files into the base table and return the rewritten partitions.

        The current rows are unchanged. A partition is rewritten only if it has changes or at least
        two files below half of `target_bytes`. Merges from the delivery `before` onward stay
        uncompacted so that they can be rolled back. Generations are dropped last and oldest first,
        so an interruption at any point leaves every current row visible.
        """
        generations = list(
            takewhile(
                lambda gen: not before or _get_delivery_date(gen) < str(before),
                self.generations(),
            )
        )
        change_counts = (
            self.base.partitions_of(self.changes.read(generations))
            if generations
            else Counter()
        )
        change_files = self.changes.files()
        changed_bytes = sum(
            sum(change_files.get(generation, {}).values()) for generation in generations
        )
        sizes = {
            partition: list(files.values())
            for partition, files in self.base.files().items()
        }
        fragmented = [
            p for p in sizes if sum(2 * size < target_bytes for size in sizes[p]) > 1
        ]

        def estimate_bytes(partition: object) -> int:
            added_bytes = changed_bytes * change_counts[partition] // total_changes
            return sum(sizes.get(partition, ())) + added_bytes

        total_changes = max(change_counts.total(), 1)
        rewrite_sizes = {
            partition: estimate_bytes(partition)
            for partition in [*change_counts, *fragmented]
        }
        if rewrite_sizes:
            self.base.overwrite(
                self._compacted(rewrite_sizes, generations, target_bytes),
                rewrite_sizes,
                shuffle=False,
            )
        for generation in generations:
            self.changes.drop_partitions([generation])
        return set(rewrite_sizes)

    def _leaving(self, partitions: Collection, source_keys: DataFrame) -> DataFrame:
        """Read the current rows in `partitions` whose keys move to a different partition, `_to`.

        Few rows move, so candidates are first filtered on the leading key column alone.
        """
        keys = list(self.spec.keys)
        partition_changed = f"NOT _to <=> {self.spec.partition}"
        leading_keys = broadcast_if_small(
            source_keys.selectExpr(f"{keys[0]} AS _lead", "_to").distinct()
        )
        join_condition = F.expr(f"{keys[0]} = _lead AND {partition_changed}")
        candidates = self.read_among(
            partitions, lambda df: df.join(leading_keys, join_condition, "semi")
        )
        return candidates.join(source_keys, keys).filter(partition_changed)

    def _compacted(
        self, sizes: Mapping[object, int], generations: Collection, target_bytes: int
    ) -> DataFrame:
        """Return the compacted rows, repartitioned for writing. `sizes` holds bytes per partition.

        Small partitions are deduplicated within their write task. Large ones are deduplicated
        beforehand, across multiple tasks.
        """
        spec = self.spec
        threshold = min(SMALL_PARTITION_BYTES, target_bytes)
        small_sizes = {
            partition: size for partition, size in sizes.items() if size <= threshold
        }
        file_counts = {
            p: max(size // target_bytes, 1)
            for p, size in sizes.items()
            if size > threshold
        }
        dfs = []
        if file_counts:
            df = spec.stored_form(
                self._current(self._history(file_counts, generations))
            )
            dfs.append(
                cluster_into_files(df, spec.partition_by, file_counts).select(
                    *spec.columns
                )
            )
        if small_sizes:
            parallelism = self.spark.sparkContext.defaultParallelism
            num_tasks = min(
                max(parallelism, sum(small_sizes.values()) // SMALL_PARTITION_BYTES),
                len(small_sizes),
            )
            dfs.append(
                self._current(
                    self._history(small_sizes, generations), [spec.partition], num_tasks
                )
            )
        return union_all(dfs)

    def _add_generation(
        self, updates: DataFrame, removed: DataFrame | None, delivery: date | None
    ) -> None:
        changes_df = self.spec.stored_form(updates).withColumn("removed", F.lit(False))
        if removed is not None:
            tombstones = self.spec.stored_form(removed).withColumn(
                "removed", F.lit(True)
            )
            changes_df = changes_df.union(tombstones)
        sequence_number = (
            int(max(self.generations(), default="0").partition("-")[0]) + 1
        )
        self.changes.write_partition(
            f"{sequence_number:06}-{delivery or ''}", changes_df
        )

    def _view(self, partitions: Collection | None) -> DataFrame:
        df = self.spark.table(self.name).filter(self.spec.within(partitions))
        return df.selectExpr(*self.spec.columns)

    def _history(
        self, partitions: Collection | None, generations: Collection | None = None
    ) -> DataFrame:
        """Union the base and changes tables, with each row's `generation` and `removed` flag."""
        base_df = self.base.read(partitions).selectExpr(
            "*", "false AS removed", "'' AS generation"
        )
        changes_df = self.changes.read(generations).filter(self.spec.within(partitions))
        return base_df.union(changes_df.selectExpr(*base_df.columns))

    def _current(
        self, history: DataFrame, by: Sequence[str] = (), num_tasks: int | None = None
    ) -> DataFrame:
        """Deduplicate to the rows that the view returns, in one shuffle bucketed on `by` or the key."""
        spec = self.spec
        dedup_keys = dict.fromkeys([*spec.keys, spec.partition, self._origin])
        latest_generation = F.max("generation").over(
            Window.partitionBy(BUCKET_COLUMN, *map(F.expr, dedup_keys))
        )
        return (
            bundled(history, by or spec.read_by or spec.key_run, num_tasks)
            .withColumn("_newest", latest_generation)
            .filter("generation = _newest AND NOT removed")
            .selectExpr(*spec.columns)
        )

    @property
    def _can_move(self) -> bool:
        return not (
            self.spec.partition_value or self.spec.partition_by in self.spec.keys
        )

    @property
    def _origin(self) -> str:
        """A SQL expression that distinguishes null-key rows from different deliveries."""
        has_null_key = " OR ".join(f"{key} IS NULL" for key in self.spec.keys)
        delivery_column = (
            "file_date" if "file_date" in self.spec.columns else "generation"
        )
        return f"IF({has_null_key}, {delivery_column}, NULL)"

    def _key_runs(self, df: DataFrame) -> DataFrame:
        """Count the distinct `keys` and the duplicates of null-free keys (`repeats`) per key range.

        Each range is shuffled as a single 64-bit bitmap, with one bit per key.
        """
        spec = self.spec
        range_columns = [
            F.expr(f"{expr} AS _run{i}") for i, expr in enumerate(spec.key_run)
        ]
        num_keys = F.expr(
            f"nvl(bit_count(bit_or(shiftleft(1L, int({spec.serial} & 63)))), 1)"
        )
        num_duplicates = F.greatest(F.count_if(has_key(spec.keys)) - num_keys, F.lit(0))
        grouped = df.groupBy(*range_columns, F.expr(f"{spec.partition} AS place"))
        return grouped.agg(num_keys.alias("keys"), num_duplicates.alias("repeats"))

    def _is_empty(self) -> bool:
        return not self.base.partitions() and not self.generations()

    def _current_rows(self) -> str:
        """Return the SQL query for the current rows, with all merges applied."""
        spec = self.spec
        columns = ", ".join(spec.stored_columns)
        generation_filter = "generation > ''"
        origin = f"{self._origin} AS origin"
        dedup_keys = list(dict.fromkeys([*spec.keys, spec.partition_by]))
        join_condition = " AND ".join(
            f"later.{c} <=> version.{c}" for c in [*dedup_keys, "origin"]
        )
        return f"""
            SELECT {columns}
            FROM (
                SELECT *, {origin}
                FROM (SELECT {columns}, '' AS generation FROM {self.base.name}
                      UNION ALL
                      SELECT {columns}, generation FROM {self.changes.name}
                      WHERE {generation_filter} AND NOT removed)
            ) AS version
            LEFT ANTI JOIN (
                SELECT DISTINCT {", ".join(dedup_keys)}, {origin}, generation
                FROM {self.changes.name} WHERE {generation_filter}
            ) AS later ON {join_condition} AND later.generation > version.generation"""


def open_table(database: Database, spec: TableSpec) -> Table | MergedTable:
    """Return a `MergedTable` if `spec.merged` is set, otherwise a `Table`."""
    return MergedTable(database, spec) if spec.merged else Table(database, spec)


def _get_delivery_date(generation: str) -> str:
    """Return the date of the delivery that wrote a generation, or '' if none was specified."""
    return generation.partition("-")[2]
