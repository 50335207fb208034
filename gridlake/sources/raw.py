"""The raw zone: CSV and JSON files in their source formats, organized by delivery date."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake import storage
from gridlake.operators.summaries import union_all
from gridlake.sources.feeds import (
    FEEDS,
    JSON_DOCUMENTS,
    Feed,
    csv_cast_sql,
    to_ddl,
    finite_or_null_sql,
)

# Keep non-splittable files small, because each is read by a single task.
ROWS_PER_DOCUMENT = 10_000
ROWS_PER_GZIP_FILE = 250_000

# Subfolder for CSV rows with embedded line breaks. Only these CSV files are read as multiline.
MULTILINE = "multiline"

_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}


def read_files(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """Read a file or folder using a feed's schema. Values of the wrong type become null.

    A malformed line affects only one row. A truncated JSON document would lose all of its rows,
    so reading one raises an error.
    """
    # Spark's CSV reader would accept Java literals such as `51.5d` and `0x1p3` as doubles.
    double_cols = feed.fields_of_type("DOUBLE") if feed.format.source == "csv" else []
    schema = to_ddl({**feed.fields, **dict.fromkeys(double_cols, "STRING")})
    df = union_all(
        spark.read.load(read_path, feed.format.source, schema, **options)
        for read_path, options in get_read_options_by_path(spark, feed, path).items()
    )
    for name in double_cols:
        df = df.withColumn(
            name, F.expr(finite_or_null_sql(csv_cast_sql(name, "DOUBLE")))
        )
    if feed.format is JSON_DOCUMENTS:
        is_parsed_sql = " OR ".join(f"{name} IS NOT NULL" for name in feed.fields)
        error_sql = (
            "raise_error(concat('unreadable JSON document: ', _metadata.file_path))"
        )
        df = df.filter(f"IF({is_parsed_sql}, true, {error_sql})")
    return df


def get_read_options_by_path(
    spark: SparkSession, feed: Feed, path: str
) -> dict[str, Mapping[str, str]]:
    """Map each of a feed's input paths to its reader options."""
    options = {path: feed.format.options}
    if feed.format.source == "csv" and storage.find(spark, path, MULTILINE):
        options[f"{path}/{MULTILINE}"] = {
            **feed.format.options,
            "multiLine": "true",
            "lineSep": "\n",
        }
    return options


def write_files(
    df: DataFrame,
    feed: Feed,
    folder: str,
    partition_by: Sequence[str] = (),
    gzipped: bool = False,
) -> None:
    """Write a DataFrame to a new folder in a feed's format, partitioned by `partition_by`."""
    df = df.selectExpr(*feed.fields, *partition_by)
    gzip_options = (
        {**_FAST_GZIP_OPTIONS, "maxRecordsPerFile": ROWS_PER_GZIP_FILE}
        if gzipped
        else {}
    )
    if feed.format is JSON_DOCUMENTS:
        writer = _to_json_documents(df, feed, partition_by).write.options(
            **gzip_options
        )
        writer.partitionBy(*partition_by).option("maxRecordsPerFile", 1).text(folder)
    elif feed.format.source == "csv":
        _write_csv(df, feed, folder, partition_by, gzip_options)
    else:
        df.write.partitionBy(*partition_by).options(
            **feed.format.options, **gzip_options
        ).json(folder)


def _write_csv(
    df: DataFrame,
    feed: Feed,
    folder: str,
    partition_by: Sequence[str],
    options: Mapping[str, object],
) -> None:
    """Write CSV in one scan, routing rows with line breaks to the `MULTILINE` subfolder."""
    spark = df.sparkSession
    folder = storage.qualify_path(spark, folder)
    if storage.exists(spark, folder):
        raise FileExistsError(folder)
    staging_path = f"{storage.create_scratch_folder(spark, 'csv', folder.rpartition('/')[0])}/files"
    row_text = F.concat_ws("", *feed.fields_of_type("STRING"))
    writer = df.withColumn(
        "broken", row_text.contains("\n") | row_text.contains("\r")
    ).write
    writer = writer.options(
        **feed.format.options, **_PRESERVE_WHITESPACE_OPTIONS, **options
    )
    writer.partitionBy(*partition_by, "broken").csv(staging_path)
    for is_multiline, suffix in (("false", ""), ("true", f"/{MULTILINE}")):
        for path in storage.find(
            spark, staging_path, "*/" * len(partition_by) + f"broken={is_multiline}"
        ):
            partition_path = path.removeprefix(staging_path).rpartition("/")[0]
            storage.move(spark, path, f"{folder}{partition_path}{suffix}")
    storage.touch(spark, f"{folder}/_SUCCESS")


def _to_json_documents(
    df: DataFrame, feed: Feed, partition_by: Sequence[str]
) -> DataFrame:
    """Serialize rows as JSON arrays of at most `ROWS_PER_DOCUMENT` objects, one object per line.

    Rows are chunked by position rather than by value, so duplicates cannot push a document over
    the limit. Each task serializes its own partition, without a shuffle.
    """
    # Arrow's list aggregation needs a grouping key, so add a constant for unpartitioned output.
    max_rows = ROWS_PER_DOCUMENT
    keys = [*partition_by, "constant"]

    def concat_json_objects(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, max_rows):
                groups = pa.table(batch.slice(start, max_rows)).group_by(
                    keys, use_threads=False
                )
                chunks = groups.aggregate([("text", "list")])
                bodies = pc.binary_join(
                    chunks["text_list"], pa.scalar(",\n", batch["text"].type)
                )
                yield from chunks.select(keys).append_column(
                    "text", bodies
                ).to_batches()

    json_df = df.selectExpr(
        *partition_by,
        "0 AS constant",
        f"to_json(struct({', '.join(feed.fields)})) AS text",
    )
    documents_df = json_df.mapInArrow(concat_json_objects, json_df.schema.toNullable())
    return documents_df.selectExpr(*partition_by, r"concat('[\n', text, '\n]') AS text")


@dataclass(frozen=True)
class RawZone:
    """A folder with one subfolder per delivery: `<root>/<yyyy-MM-dd>/<feed path>`."""

    spark: SparkSession
    root: str

    def path(self, feed: Feed, file_date: date) -> str:
        """Return a feed's path for a delivery date."""
        return f"{self.root}/{file_date}/{feed.path}"

    def dates(self) -> list[date]:
        """List the dates of all delivery folders in ascending order."""
        folders = storage.find(self.spark, self.root, "????-??-??")
        return sorted(
            date.fromisoformat(folder.rpartition("/")[2]) for folder in folders
        )

    def delivered(self, file_date: date, feeds: Sequence[Feed] = FEEDS) -> list[Feed]:
        """Return the feeds in a delivery, or an empty list if it is missing or withdrawn."""
        if storage.exists(self.spark, f"{self.root}/withdrawn/{file_date}"):
            return []
        existing_names = storage.list_names(self.spark, f"{self.root}/{file_date}")
        return [feed for feed in feeds if feed.path in existing_names]

    def withdraw(self, file_date: date) -> None:
        """Mark a delivery as withdrawn. Its files are retained but treated as missing."""
        storage.touch(self.spark, f"{self.root}/withdrawn/{file_date}")

    def read(self, feed: Feed, file_date: date) -> DataFrame:
        """Read a feed's files for a delivery date."""
        return read_files(self.spark, feed, self.path(feed, file_date))

    def land(self, feed: Feed, df: DataFrame) -> list[date]:
        """Write archived rows as one raw delivery per `file_date` and return the dates written.

        All deliveries are staged in one scan, then each folder is renamed into place. Raw files
        are never overwritten: landing an existing delivery raises an error. Files are gzipped
        because plain text is about nine times the size of the archive.
        """
        staging_path = f"{storage.create_scratch_folder(self.spark, 'landing', self.root)}/{feed.name}"
        write_files(df, feed, staging_path, ["file_date"], gzipped=True)
        partitions = list_date_partitions(self.spark, staging_path)
        for file_date, folder in partitions.items():
            storage.move(self.spark, folder, self.path(feed, file_date))
        return list(partitions)


def list_date_partitions(spark: SparkSession, folder: str) -> dict[date, str]:
    """Map dates to partition paths, in date order, for a folder partitioned by one date column."""
    names = [name for name in storage.list_names(spark, folder) if "=" in name]
    return {
        date.fromisoformat(name.partition("=")[2]): f"{folder}/{name}" for name in names
    }
