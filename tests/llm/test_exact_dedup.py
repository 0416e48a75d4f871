import hashlib

import pytest

from tarmac.llm.exact_dedup import DigestIndex
from tarmac.sources.versions import HadoopFileSystem
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_edge_case_documents,
)


def test_deduplicates_new_batch_against_persisted_index(spark, tmp_path):
    first_result = DigestIndex(spark, str(tmp_path), buckets=3).add(
        documents(spark, {1: "a", 2: "a", 3: "b", 4: None})
    )
    reopened_index = DigestIndex(spark.newSession(), f"{tmp_path}/", buckets=50)
    batch = documents(spark, {10: "a", 11: "", 12: "c", 13: "c", 14: "A", 15: "a "})
    expected = {
        10: (2, False),
        11: (4, False),
        12: (13, False),
        13: (13, True),
        14: (14, True),
        15: (15, True),
    }
    assert collect_by_id(reopened_index.add(batch), "keep_id", "kept") == expected
    assert collect_by_id(reopened_index.add(batch), "keep_id", "kept") == expected
    assert sorted(row.keep_id for row in reopened_index.entries().collect()) == [
        2,
        3,
        4,
        13,
        14,
        15,
    ]
    assert collect_by_id(first_result, "keep_id", "group_size") == {
        1: (2, 2),
        2: (2, 2),
        3: (3, 1),
        4: (4, 1),
    }


def test_index_is_bucketed_sorted_and_not_shuffled_in_join(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    index.add(documents(spark, {doc_id: str(doc_id) for doc_id in range(200)}))
    files = list(tmp_path.glob("*/*.parquet"))
    assert len(files) == 4
    for file in files:
        digests = [row.digest for row in spark.read.parquet(str(file)).collect()]
        assert digests == sorted(digests)
    plan = get_physical_plan(index.unseen(spark.read.parquet(str(files[0]))))
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_compaction_limits_file_count_and_preserves_entries(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=2, files_per_bucket=2)
    file_counts = []
    for batch_id in range(4):
        result = index.add(
            documents(
                spark, {1000 * batch_id + i: str(i) for i in range(30 * batch_id + 30)}
            )
        )
        file_counts.append(len(index.entries().inputFiles()))
    assert file_counts == [2, 4, 2, 4] and len(index.superseded()) == 1
    assert collect_by_id(result, "keep_id") == {
        3000 + i: 1000 * (i // 30) + i for i in range(120)
    }


def test_rebucketing_is_atomic(spark, tmp_path, monkeypatch):
    def fail_commit(*_):
        raise OSError("Stopped before the commit")

    index = DigestIndex(spark, str(tmp_path), buckets=2)
    index.add(documents(spark, {doc_id: str(doc_id) for doc_id in range(100)}))
    entries = collect_sorted_rows(index.entries())
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HadoopFileSystem, "write_text", fail_commit)
        index.compact(5)
    assert (index.buckets, collect_sorted_rows(index.entries())) == (2, entries)

    DigestIndex(spark, str(tmp_path)).compact(5)
    assert (
        index.buckets,
        len(index.entries().inputFiles()),
        collect_sorted_rows(index.entries()),
    ) == (5, 5, entries)
    assert collect_by_id(
        index.add(documents(spark, {200: "7", 201: "new"})), "keep_id"
    ) == {200: 7, 201: 201}


def test_skewed_group_preserves_all_rows(spark, tmp_path):
    texts = {
        doc_id: "hot" if doc_id % 3 == 0 else str(doc_id) for doc_id in range(3000)
    }
    result = collect_by_id(
        DigestIndex(spark, str(tmp_path)).add(documents(spark, texts)),
        "keep_id",
        "group_size",
    )
    assert result == {
        doc_id: (2997, 1000) if doc_id % 3 == 0 else (doc_id, 1) for doc_id in texts
    }


def test_handles_edge_case_rows(spark, tmp_path):
    texts = {doc_id: text or "" for doc_id, text in EDGE_CASE_TEXTS.items()}
    max_id_by_text = {text: doc_id for doc_id, text in sorted(texts.items())}
    result = collect_by_id(
        DigestIndex(spark, str(tmp_path / "it's here")).add(
            make_edge_case_documents(spark)
        ),
        "keep_id",
        "text_sha256",
    )
    assert result == {
        doc_id: (max_id_by_text[text], hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in texts.items()
    }
