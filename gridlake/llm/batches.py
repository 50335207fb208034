"""Helpers for running NumPy and Arrow code over a DataFrame in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 4 << 20
CHUNK_BYTES = 2 << 20

Columns = Mapping[str, Any]


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Every task holds several copies of a batch off-heap, and the default is 64 MB.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about `chunk_bytes` bytes of `text`."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(lengths)[:-1] // chunk_bytes)
        ):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's batches. Output columns may be lists or any array type."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, output_schema)
        # Python workers are reused and would otherwise retain peak memory from earlier jobs.
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_texts(
    docs: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each chunk of documents."""
    return map_batches(docs, lambda batches: map(func, iter_chunks(batches)), schema)


def group_by_bucket(
    buckets: np.ndarray, bucket_ids: np.ndarray, **values: np.ndarray
) -> Columns:
    """Group values into one list per bucket. `buckets` must be sorted in ascending order.

    Shuffling lists costs a few bytes per value, versus a few dozen with one row per value.
    """
    downcast_ids = bucket_ids.astype(np.min_scalar_type(int(bucket_ids.max(initial=0))))
    order = np.argsort(downcast_ids, kind="stable")
    offsets = np.append(np.searchsorted(bucket_ids[order], buckets), len(order))
    return {
        name: to_list_array(column[order], offsets) for name, column in values.items()
    }


def map_buckets(
    bucketed_df: DataFrame, func: Callable[..., Columns], schema: str
) -> DataFrame:
    """Shuffle by `bucket` and call `func` on each bucket with one flattened array per column."""
    output_schema = arrow_schema(schema)

    def process_bucket(table: pa.Table) -> pa.Table:
        names = [name for name in table.column_names if name != "bucket"]
        values = {name: pc.list_flatten(table[name]).to_numpy() for name in names}
        return pa.Table.from_pydict(func(**values), output_schema)

    # Partition by bucket id, since hash partitioning would spread buckets unevenly across tasks.
    keyed_df = bucketed_df.withColumn("bucket", bucketed_df["bucket"].cast("int"))
    partitioned_df = keyed_df.repartitionById(
        _shuffle_partitions(bucketed_df), "bucket"
    )
    return partitioned_df.groupBy("bucket").applyInArrow(process_bucket, schema)


def bucket_count(df: DataFrame, num_values: int, bucket_values: int = 1 << 20) -> int:
    """Return a multiple of the shuffle partition count that keeps buckets small."""
    num_partitions = _shuffle_partitions(df)
    return num_partitions * (num_values // (bucket_values * num_partitions) + 1)


def hash_to_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Hash 64-bit keys to bucket ids, spreading similar keys across all buckets."""
    bits = keys.view(np.uint64)
    return (((bits ^ (bits >> 32)) * 0x9E3779B97F4A7C15) >> 24).view(
        np.int64
    ) % num_buckets


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive lists with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of `texts`, which must not contain nulls."""
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
