"""Ingestion of club uploads into dedicated tables, with per-file record reconciliation."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.names import to_snake_case
from gridlake.operators.keys import has_key, last_by_key
from gridlake.operators.summaries import union_all
from gridlake.plans.ingest import with_audit_columns
from gridlake.session import run_concurrently
from gridlake.sources.feeds import DIMENSION_KEYS, FEEDS, Feed
from gridlake.sources.uploads import parse_uploads
from gridlake.storage import materialize, drop_materialized
from gridlake.tables.database import Database
from gridlake.tables.merged import MergedTable
from gridlake.tables.schemas import (
    AUDIT_COLUMNS,
    PROCESSED,
    race_block_partitioning,
    build_quarantine_spec,
)
from gridlake.tables.table import Table, TableSpec

DATA_SOURCE = "club_upload"

# Each upload has a few rows from arbitrary races, so more blocks would only create small files.
UPLOAD_BLOCKS = 32
_BY_BLOCK = race_block_partitioning(UPLOAD_BLOCKS)


def upload_table(feed: Feed) -> TableSpec:
    """Return a feed's upload table spec: all its fields, plus source file and audit columns."""
    fields = {
        feed.renamed.get(name, to_snake_case(name)): dtype
        for name, dtype in feed.fields.items()
    }
    columns = {**fields, "file_id": "BIGINT", "file_name": "STRING", **AUDIT_COLUMNS}
    if feed in DIMENSION_KEYS:
        return TableSpec(feed.name, columns, (DIMENSION_KEYS[feed],), merged=True)
    return TableSpec(feed.name, columns, PROCESSED[feed].keys, merged=True, **_BY_BLOCK)


def load_uploads(uploads: DataFrame, database: Database) -> DataFrame:
    """Upsert uploads into one table per feed in date order, and return a per-file load report.

    Records that are `malformed` or have a `null_key` are quarantined with their source file and
    reason. Among the valid records, the latest per key (by date, file and offset) is `stored` and
    the rest are `superseded`. Each file's status is `empty`, `damaged` or `clean`.
    """
    database.create()
    outcomes = run_concurrently(
        database.spark, lambda feed: _load_feed(uploads, feed, database), FEEDS
    )
    counts = union_all(outcomes).groupBy("file_id")
    counts = counts.pivot("outcome", ["malformed", "null_key", "usable", "stored"]).sum(
        "count"
    )
    files = uploads.filter(F.col("feed").isin([feed.name for feed in FEEDS]))
    return (
        files.selectExpr("fileId AS file_id", "feed")
        .join(counts, "file_id", "left")
        .fillna(0)
        .withColumn("records", F.expr("malformed + null_key + usable"))
        .selectExpr(
            "file_id",
            "feed",
            "IF(records = 0, 'empty', IF(records > usable, 'damaged', 'clean')) AS status",
            "records",
            "malformed",
            "null_key",
            "usable - stored AS superseded",
            "stored",
        )
    )


def _load_feed(uploads: DataFrame, feed: Feed, database: Database) -> DataFrame:
    """Parse one feed's files once, load them, and return record counts by file and `outcome`."""
    spec = upload_table(feed)
    table = MergedTable(database, spec)
    fields = list(spec.columns)[: len(feed.fields)]
    rejected_spec = replace(
        spec, columns={**spec.columns, "place": "INT", "reason": "STRING"}
    )
    quarantine = Table(database, build_quarantine_spec(rejected_spec))

    parsed_df = parse_uploads(
        uploads, feed, ["fileId", "file_name", "offset", "record IS NULL"]
    )
    records = parsed_df.toDF(
        *fields, "file_id", "file_name", "place", "unreadable", "file_date"
    )
    reason = F.when(F.col("unreadable"), "malformed").when(
        ~has_key(spec.keys), "null_key"
    )
    records = materialize(
        records.withColumn("reason", reason), partition_by="file_date"
    )

    table.create()
    rejected_counts = (
        records.groupBy("file_date")
        .agg(F.count("reason"))
        .orderBy("file_date")
        .collect()
    )
    for file_date, rejected_count in rejected_counts:
        delivery_df = with_audit_columns(
            records.filter(F.col("file_date") == file_date), DATA_SOURCE, file_date
        )
        if rejected_count:
            quarantine.write_partition(
                file_date, delivery_df.filter("reason IS NOT NULL")
            )
        latest_df = last_by_key(
            delivery_df.filter("reason IS NULL"), spec.keys, "struct(file_id, place)"
        )
        table.change(latest_df, delivery=file_date)

    input_counts = records.groupBy(
        "file_id", F.expr("coalesce(reason, 'usable') AS outcome")
    ).count()
    input_counts = materialize(input_counts)
    drop_materialized(records)
    return input_counts.union(
        table.read().groupBy("file_id", F.lit("stored").alias("outcome")).count()
    )
