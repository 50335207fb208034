"""Tests for sharding by extendible hashing, compared with a reference that splits one bucket at a time."""

from __future__ import annotations

from collections import Counter

import pytest
import xxhash

from gridlake.llm import sharding
from gridlake.llm.sharding import assign_shards, plan_shards, write_shards
from tests.llm.corpora import documents, make_edge_case_documents, generate_text


def reference_shards(rows, max_bytes, prefix=""):
    def hash_bits(doc_id):
        return f"{xxhash.xxh64_intdigest(doc_id.to_bytes(8, 'little', signed=True), 42):064b}"

    bucket = [
        (doc_id, text) for doc_id, text in rows if hash_bits(doc_id).startswith(prefix)
    ]
    if len(bucket) < 2 or sum(len(text.encode()) for _, text in bucket) <= max_bytes:
        return {doc_id: int(f"1{prefix}", 2) for doc_id, _ in bucket}
    return reference_shards(bucket, max_bytes, f"{prefix}0") | reference_shards(
        bucket, max_bytes, f"{prefix}1"
    )


def get_shard_assignments(spark, rows, max_bytes):
    docs_df = documents(spark, rows)
    return dict(
        assign_shards(docs_df, plan_shards(docs_df, max_bytes))
        .select("doc_id", "shard")
        .collect()
    )


@pytest.mark.parametrize("bits_per_pass", [5, 12])
def test_shard_assignments_match_reference(spark, monkeypatch, bits_per_pass):
    monkeypatch.setattr(sharding, "BITS_PER_PASS", bits_per_pass)
    rows = [
        (
            doc_id,
            generate_text(0, 30) if doc_id % 3 else generate_text(doc_id, doc_id % 200),
        )
        for doc_id in range(400)
    ]
    assert get_shard_assignments(spark, rows, 1500) == reference_shards(rows, 1500)


def test_adding_documents_splits_only_overflowing_shards(spark):
    rows = [(doc_id, "x" * 100) for doc_id in range(340)]
    before = get_shard_assignments(spark, rows[:300], 2000)
    after = get_shard_assignments(spark, rows, 2000)
    assert all(
        f"{after[doc_id]:b}".startswith(f"{shard:b}")
        for doc_id, shard in before.items()
    )
    assert 0 < sum(after[doc_id] != shard for doc_id, shard in before.items()) < 150


def test_directory_size_stays_bounded_with_oversized_document(spark):
    rows = [(doc_id, "x" * (1 if doc_id else 9000)) for doc_id in range(3000)]
    plan = plan_shards(documents(spark, rows), 5000)
    assert plan.shards.selectExpr("max(depth)").first()[0] >= 10
    assert plan.directory.count() <= 4 * plan.shards.count()
    assert get_shard_assignments(spark, rows, 5000) == reference_shards(rows, 5000)


def test_write_shards_preserves_all_edge_case_rows(spark, tmp_path):
    docs_df = documents(
        spark, [(*row, "old") for row in make_edge_case_documents()], "shard string"
    )
    plan = plan_shards(docs_df, 1000)
    written_df = write_shards(docs_df, plan, str(tmp_path / "shards"))
    assert Counter(written_df.drop("shard").collect()) == Counter(
        docs_df.drop("shard").collect()
    )

    bytes_by_shard = Counter()
    for row in written_df.collect():
        bytes_by_shard[row.shard] += len((row.text or "").encode())
    shards = plan.shards.collect()
    assert {row.shard: row.shard_bytes for row in shards} == dict(bytes_by_shard)
    assert [row.shard_docs for row in shards if row.shard_bytes > 1000] == [1, 1]
    assert all(row.oversized == (row.shard_bytes > 1000) for row in shards)
    assert len(list((tmp_path / "shards").glob("shard=*"))) == len(shards)
    with pytest.raises(Exception, match="already exists"):
        write_shards(docs_df, plan, str(tmp_path / "shards"))


def test_empty_input(spark, tmp_path):
    plan = plan_shards(documents(spark, []))
    assert plan.shards.collect() == []
    assert (
        write_shards(documents(spark, []), plan, str(tmp_path / "none")).collect() == []
    )
