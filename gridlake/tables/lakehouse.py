"""The raw, processed and presentation layers of a lakehouse under one root directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake import storage
from gridlake.operators.snapshots import Dimension
from gridlake.operators.summaries import union_all, union_labelled
from gridlake.session import limit_task_sizes
from gridlake.sources.feeds import DIMENSION_KEYS, DIMENSIONS, FEEDS, Feed
from gridlake.sources.raw import RawZone
from gridlake.tables.database import Database
from gridlake.tables.merged import MergedTable, open_table
from gridlake.tables.run_log import RunLog
from gridlake.tables.schemas import MARTS, PROCESSED, RACE_WEEKENDS
from gridlake.tables.table import Table, TableSpec


class Lakehouse:
    """Raw deliveries, the processed tables loaded from them and the downstream marts.

    All state is stored under `root`, so a new application can open the same root and resume. The
    tables are available to SQL in the databases `<name>_processed` and `<name>_presentation`.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "racing") -> None:
        self.spark = limit_task_sizes(spark)
        self.root = storage.qualify_path(spark, str(root))
        self.raw = RawZone(spark, f"{self.root}/raw")
        self.processed = Database(spark, f"{name}_processed", f"{self.root}/processed")
        self.presentation = Database(
            spark, f"{name}_presentation", f"{self.root}/presentation"
        )
        # Store each log inside the layer it describes, so that a reset clears both together.
        self.ingest_log = RunLog(spark, f"{self.processed.location}/run_log")
        self.transform_log = RunLog(spark, f"{self.presentation.location}/run_log")

    @classmethod
    def scratch(cls, spark: SparkSession, root: str | None = None) -> Lakehouse:
        """Open a lakehouse with unique database names, by default in a new scratch directory."""
        return cls(
            spark,
            root or storage.create_scratch_folder(spark, "lake"),
            f"lake_{uuid4().hex[:12]}",
        )

    def table(self, feed: Feed) -> Table | MergedTable:
        """Return the processed table for a feed."""
        return open_table(self.processed, PROCESSED[feed])

    def mart(self, spec: TableSpec) -> Table | MergedTable:
        """Return a table in the presentation layer."""
        return open_table(self.presentation, spec)

    def tables(self) -> list[Table | MergedTable]:
        """Return the eight processed tables and the four marts of the weekly job."""
        return [*map(self.table, FEEDS), *map(self.mart, MARTS)]

    def merged_tables(self) -> list[MergedTable]:
        """Return the existing tables that are merged by key."""
        tables = [*self.tables(), self.mart(RACE_WEEKENDS)]
        return [table for table in tables if table.spec.merged and table.exists()]

    def dimensions(self, feeds: Sequence[Feed] = DIMENSIONS) -> dict[Feed, Dimension]:
        """Return the current dimensions from the processed layer."""
        return {
            feed: Dimension(self.table(feed).read(), DIMENSION_KEYS[feed])
            for feed in feeds
        }

    def attach(self) -> None:
        """Register every stored table in the catalog so that it can be queried with SQL."""
        for table in [*self.tables(), self.mart(RACE_WEEKENDS)]:
            if table.exists():
                table.create()

    def check_resettable(self) -> None:
        """Raise PermissionError if either layer's directory was not created by this library."""
        self.processed.check_resettable()
        self.presentation.check_resettable()

    def reset(self) -> None:
        """Clear the processed and presentation layers before a full reload, keeping raw files.

        Either both layers are reset or neither is. See `Database.reset` for how old files are handled.
        """
        self.check_resettable()
        self.presentation.reset()
        self.processed.reset()

    def require_raw_files(self, file_dates: Iterable[date]) -> None:
        """Raise FileNotFoundError if any feed loaded from these deliveries has no raw files."""
        for file_date in file_dates:
            loaded, present = self.ingest_log.statuses(file_date), self.raw.delivered(
                file_date
            )
            if missing := [
                feed.name
                for feed in FEEDS
                if feed.name in loaded and feed not in present
            ]:
                raise FileNotFoundError(
                    f"delivery {file_date} has no raw {', '.join(missing)}"
                )

    def run_history(self) -> DataFrame:
        """Return the logged status of every step of every delivery."""
        logs = {
            "processed": self.ingest_log.read(),
            "presentation": self.transform_log.read(),
        }
        return union_labelled(logs, "layer")

    def totals(self, tables: Iterable[Table | MergedTable] | None = None) -> DataFrame:
        """Return control totals for stored tables: `row_count`, `seasons` and `points_sum`.

        Every table gets a row, even if it does not exist. All tables are aggregated in a single
        shuffle, and column pruning skips the reads for totals that the caller does not select.
        """
        table_dfs, zero_rows_sql = [], []
        for table in self.tables() if tables is None else tables:
            layer = "processed" if table.database == self.processed else "presentation"
            columns = table.spec.columns
            points_expr = next(
                (name for name in ("points", "total_points") if name in columns), "NULL"
            )
            zero_rows_sql.append(
                f"('{layer}', '{table.spec.name}', 0, int(NULL), double(NULL))"
            )
            if (
                table.spec.merged
                and points_expr == "NULL"
                and "race_year" not in columns
            ):
                df = table.tally()
            else:
                df = table.read().selectExpr("*", "1 AS stored")
            table_dfs.append(
                df.selectExpr(
                    f"'{layer}' AS layer",
                    f"'{table.spec.name}' AS table_name",
                    "stored",
                    f"int({'race_year' if 'race_year' in columns else 'NULL'}) AS season",
                    f"double({points_expr}) AS points",
                )
            )
        zeros_df = self.spark.sql(f"VALUES {', '.join(zero_rows_sql)}").toDF(
            *table_dfs[0].columns
        )
        return (
            union_all([*table_dfs, zeros_df.coalesce(1)])
            .groupBy("layer", "table_name")
            .agg(
                F.expr("sum(stored) AS row_count"),
                F.expr("bigint(size(collect_set(season))) AS seasons"),
                F.expr("sum(points) AS points_sum"),
            )
        )
