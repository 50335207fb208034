"""Tests for the batch size limits and even bucket distribution that all operators rely on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from gridlake.llm import batches
from tests.llm.corpora import get_physical_plan


def test_map_batches_limits_batch_size(spark):
    df = (
        spark.newSession()
        .range(3000, numPartitions=1)
        .selectExpr("repeat('a', 5000) AS text")
    )
    sizes_df = batches.map_batches(
        df, lambda it: ({"size": [b.nbytes]} for b in it), "size long"
    )
    assert max(size for (size,) in sizes_df.collect()) < 1.1 * batches.BATCH_BYTES


def test_map_buckets_shuffles_once_and_distributes_buckets_evenly(spark):
    ids_df = spark.range(10_000, numPartitions=3)
    num_buckets = batches.bucket_count(ids_df, 10_000, bucket_values=500)

    def assign_buckets(batch_iter):
        for batch in batch_iter:
            ids = batch["id"].to_numpy()
            buckets = batches.hash_to_buckets(ids, num_buckets)
            yield {
                "bucket": np.unique(buckets),
                **batches.group_by_bucket(np.unique(buckets), buckets, ids=ids),
            }

    bucketed_df = batches.map_batches(
        ids_df, assign_buckets, "bucket long, ids array<long>"
    )
    sums_df = batches.map_buckets(
        bucketed_df, lambda ids: {"total": [ids.sum()]}, "total long"
    )
    assert get_physical_plan(sums_df).count("Exchange") == 1
    task_stats = (
        sums_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("total"))
        .collect()
    )
    assert [row[1] for row in task_stats] == [3] * 8
    assert sum(row[2] for row in task_stats) == sum(range(10_000))
