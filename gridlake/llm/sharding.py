"""Size-bounded sharding using extendible hashing (Fagin et al., 1979).

A shard contains the documents whose hashed ID starts with its prefix. A shard that is too large
splits on the next bit without affecting other shards. As the corpus grows, only overflowing shards
get new IDs, and any document can be located with a single directory lookup.

A shard ID is a leading 1 bit followed by the prefix: 1 is the whole corpus, and the children of
shard `n` are `2n` and `2n + 1`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.operators.joins import broadcast_if_small
from gridlake.storage import materialize, drop_materialized

HASH_BITS = 62
BITS_PER_PASS = 12


@dataclass(frozen=True)
class ShardPlan:
    """The shard layout of a corpus.

    Attributes:
        shards: One row per `shard`, with its `prefix`, local `depth`, `shard_docs`, `shard_bytes`
            and `oversized` flag.
        directory: Maps each `slot` (a `depth`-bit prefix) to its `owners`. A slot has one shard,
            unless a very large document forces splits beyond the directory's capped depth.
        depth: The directory's global depth, capped at a size of four slots per shard.
    """

    shards: DataFrame
    directory: DataFrame
    depth: int


def plan_shards(docs: DataFrame, max_bytes: int = 16 << 20) -> ShardPlan:
    """Split the corpus until no shard has more than `max_bytes` of UTF-8 text.

    Text is read once to compute sizes. Each later pass resolves `BITS_PER_PASS` levels from partial
    sums, so two passes are enough for millions of shards. Hashing on `doc_id` avoids skew from a
    large source or group of duplicates; rows with a null ID are hashed by their text.

    Null text counts as zero bytes. A single document, or rows that share an ID, cannot be split:
    if they alone exceed the limit, they get their own shard, flagged `oversized`. Empty input
    produces no shards.
    """
    size_bytes = F.coalesce(F.octet_length("text"), F.lit(0))
    entries = materialize(
        docs.select(_document_hash(docs).alias("hash"), size_bytes.alias("bytes"))
    )
    pass_results, pending = [], entries
    for top in range(0, HASH_BITS, BITS_PER_PASS):
        bottom = min(top + BITS_PER_PASS, HASH_BITS)
        pass_results.append(
            materialize(_compute_bucket_sizes(pending, top, bottom, max_bytes))
        )
        buckets_to_split = pass_results[-1].filter(f"splits AND depth = {bottom}")
        if buckets_to_split.isEmpty():
            break
        pending = entries.join(
            buckets_to_split,
            _hash_prefix(F.col("hash"), bottom) == F.col("shard"),
            "semi",
        )

    shards = materialize(
        _select_leaf_buckets(reduce(DataFrame.union, pass_results), max_bytes)
    )
    drop_materialized(entries, *pass_results)
    num_shards, max_depth = shards.selectExpr(
        "count(*)", "coalesce(max(depth), 0)"
    ).first()
    global_depth = min(max_depth, num_shards.bit_length() + 1)
    return ShardPlan(
        shards, materialize(_build_directory(shards, global_depth)), global_depth
    )


def assign_shards(docs: DataFrame, plan: ShardPlan) -> DataFrame:
    """Add or replace the `shard` column, which is null for new documents whose bucket was empty."""
    directory = plan.directory
    doc_hash = _document_hash(docs)
    join_condition = _hash_prefix(doc_hash, plan.depth) == directory["slot"]
    matching_shards = F.filter(
        directory["owners"], lambda shard: F.bin(doc_hash).startswith(F.bin(shard))
    )
    return (
        docs.join(broadcast_if_small(directory), join_condition, "left")
        .withColumn("shard", F.get(matching_shards, 0))
        .drop(directory["slot"], directory["owners"])
    )


def write_shards(docs: DataFrame, plan: ShardPlan, folder: str) -> DataFrame:
    """Write documents to `folder/shard=<id>` and read them back. `folder` must not exist yet."""
    sharded_docs = assign_shards(docs, plan)
    sharded_docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(folder)


def _document_hash(docs: DataFrame) -> Column:
    raw_hash = F.xxhash64(
        docs["doc_id"].cast("long"), F.when(docs["doc_id"].isNull(), docs["text"])
    )
    return F.shiftrightunsigned(raw_hash, 64 - HASH_BITS).bitwiseOR(1 << HASH_BITS)


def _hash_prefix(doc_hash: Column, depth: int) -> Column:
    return F.shiftright(doc_hash, HASH_BITS - depth)


def _compute_bucket_sizes(
    entries: DataFrame, top: int, bottom: int, max_bytes: int
) -> DataFrame:
    """Compute the size and `splits` flag of every bucket from depth `top` to `bottom` inclusive."""
    deepest_buckets = entries.groupBy(
        _hash_prefix(F.col("hash"), bottom).alias("deepest")
    ).agg(
        F.expr("count(*) AS shard_docs"),
        F.expr("sum(bytes) AS shard_bytes"),
        F.expr("min(hash) AS lowest"),
        F.expr("max(hash) AS highest"),
    )
    return (
        deepest_buckets.withColumn(
            "depth", F.expr(f"explode(sequence({top}, {bottom}))")
        )
        .groupBy(F.expr(f"shiftright(deepest, {bottom} - depth) AS shard"), "depth")
        .agg(
            F.expr("sum(shard_docs) AS shard_docs"),
            F.expr("sum(shard_bytes) AS shard_bytes"),
            F.expr(
                f"sum(shard_bytes) > {max_bytes} AND min(lowest) < max(highest) AS splits"
            ),
        )
    )


def _select_leaf_buckets(buckets: DataFrame, max_bytes: int) -> DataFrame:
    """Return the unsplit buckets that are either the root or a child of a split bucket."""
    children = buckets.filter("splits").selectExpr(
        "explode(array(2 * shard, 2 * shard + 1)) AS shard"
    )
    reachable = children.union(buckets.filter("depth = 0").select("shard"))
    return (
        buckets.filter("NOT splits")
        .join(reachable, "shard", "semi")
        .selectExpr(
            "shard",
            "substr(bin(shard), 2) AS prefix",
            "depth",
            "shard_docs",
            "shard_bytes",
            f"shard_bytes > {max_bytes} AS oversized",
        )
    )


def _build_directory(shards: DataFrame, depth: int) -> DataFrame:
    """Map each directory slot to the shards whose prefixes cover it or fall within it."""
    start_slot, end_slot = (
        f"shiftleft({shard}, {depth} - depth)" for shard in ("shard", "shard + 1")
    )
    slots_expr = f"""IF(depth <= {depth}, sequence({start_slot}, {end_slot} - 1),
                   array(shiftright(shard, depth - {depth})))"""
    shard_slots = shards.selectExpr("shard", f"explode({slots_expr}) AS slot")
    return shard_slots.groupBy("slot").agg(F.expr("collect_list(shard) AS owners"))
