import random

import pytest
from pyspark.sql import functions as F

from tarmac.llm.sharding import ShardDirectory
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import collect_by_id, documents, make_edge_case_documents


def compute_expected_shards(
    rows: list[tuple], max_bytes: int, shard: int = 1
) -> dict[int, int]:
    """Map each document id to its expected shard, given (id, hash, size) rows."""
    if sum(size for _, _, size in rows) <= max_bytes or len(rows) == 1:
        return {doc_id: shard for doc_id, _, _ in rows}
    child_rows = [
        [row for row in rows if (row[1] >> 64 - shard.bit_length()) & 1 == bit]
        for bit in (0, 1)
    ]
    return compute_expected_shards(
        child_rows[0], max_bytes, 2 * shard
    ) | compute_expected_shards(child_rows[1], max_bytes, 2 * shard + 1)


def make_variable_length_texts(n_docs: int) -> dict[int, str]:
    rng = random.Random(0)
    return {
        doc_id: "é" * rng.choice((0, 1, 5, 20, 20, 240, 600))
        for doc_id in range(n_docs)
    }


@pytest.mark.parametrize("max_bytes", [1, 1000, 10**9])
def test_splits_only_oversized_shards(strained, max_bytes):
    docs = documents(strained, make_variable_length_texts(300))
    rows = docs.select("doc_id", F.xxhash64("doc_id"), F.octet_length("text")).collect()
    routed = ShardDirectory.build(docs, max_bytes).route(docs)
    assert collect_by_id(routed, "shard") == compute_expected_shards(rows, max_bytes)


def test_shard_at_size_limit_is_not_split(spark):
    docs = documents(spark, {1: "abc", 2: "de"})
    assert collect_sorted_rows(ShardDirectory.build(docs, 5).shards) == [(1, 0, 5, 2)]
    assert ShardDirectory.build(docs, 4).shards.count() == 2


def test_corpus_growth_moves_documents_only_to_descendant_shards(spark):
    small_df, large_df = (
        documents(spark, make_variable_length_texts(n_docs)) for n_docs in (200, 230)
    )
    before, after = (
        collect_by_id(ShardDirectory.build(docs, 4000).route(small_df), "shard")
        for docs in (small_df, large_df)
    )
    assert all(
        bin(after[doc_id]).startswith(bin(shard)) for doc_id, shard in before.items()
    )
    assert 0 < sum(after[doc_id] != shard for doc_id, shard in before.items()) < 150


@pytest.mark.parametrize(
    "n_old, n_new, max_bytes",
    [(0, 40, 2000), (3, 100, 500), (200, 30, 1000), (50, 0, 1000)],
)
def test_incremental_update_matches_full_rebuild(strained, n_old, n_new, max_bytes):
    docs = documents(strained, make_variable_length_texts(n_old + n_new))
    old_docs = docs.filter(F.col("doc_id") < n_old)
    new_docs = docs.filter(F.col("doc_id") >= n_old)
    directory = ShardDirectory.build(old_docs, max_bytes)
    extended = directory.extended(directory.route(old_docs), new_docs)
    rebuilt = ShardDirectory.build(docs, max_bytes)
    assert (collect_sorted_rows(extended.shards), extended.depth) == (
        collect_sorted_rows(rebuilt.shards),
        rebuilt.depth,
    )


def test_incremental_update_reads_only_overflowing_shards(spark, tmp_path):
    old_docs = documents(spark, make_variable_length_texts(100))
    new_docs = documents(spark, {1000: "x" * 4000})
    directory = ShardDirectory.build(old_docs, 4000)
    written_df = directory.write(old_docs, str(tmp_path / "shards"))
    target_shard = directory.route(new_docs).first().shard
    other_shard_files = [
        file
        for file in tmp_path.glob("shards/*/*.parquet")
        if file.parent.name != f"shard={target_shard}"
    ]
    # Deliberately corrupt the other shards' files so that reading any of them fails the test.
    for file in other_shard_files:
        file.write_bytes(bytes(file.stat().st_size))
    assert len(other_shard_files) > 5
    assert collect_sorted_rows(
        directory.extended(written_df, new_docs).shards
    ) == collect_sorted_rows(
        ShardDirectory.build(old_docs.union(new_docs), 4000).shards
    )


def test_writes_all_edge_case_rows_with_one_file_per_shard(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    directory = ShardDirectory.build(docs, 20_000)
    written_df = directory.write(docs, str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df.drop("shard")) == collect_sorted_rows(
        docs.drop("shard")
    )
    shards = directory.shards.collect()
    assert sorted(
        file.parent.name for file in tmp_path.glob("shards/*/*.parquet")
    ) == sorted(f"shard={row.shard}" for row in shards)
    assert all(row.shard_bytes <= 20_000 or row.shard_rows == 1 for row in shards)
