import math

import pytest
from pyspark.sql import functions as F

from tarmac.llm.quality import resample_by_importance
from tarmac.llm.queries import read_corpus_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_edge_case_documents,
    prose,
    table,
    with_conflicting_columns,
)


def test_keeps_high_quality_and_drops_low_quality_held_out_documents(spark, sample_dir):
    labels = read_corpus_table(spark, sample_dir, "labels")
    is_held_out = F.col("doc_id") % 3 == 0
    result = resample_by_importance(
        read_corpus_table(spark, sample_dir), labels.filter(~is_held_out)
    )
    held_out_df = result.join(labels.filter(is_held_out), "doc_id")
    keep_rate_by_quality = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_quality[1] > 0.97
    assert keep_rate_by_quality[0] < 0.15


def test_selects_top_k_sampling_keys_regardless_of_partitioning(strained):
    texts = {
        doc_id: prose(doc_id, 30).replace(" ", " $$ " if doc_id % 4 == 0 else " ")
        for doc_id in range(120)
    }
    labels = table(
        strained, "labels", [(doc_id, int(doc_id % 4 > 0), 0) for doc_id in range(60)]
    )
    docs = documents(strained, texts)
    result = collect_by_id(
        resample_by_importance(docs, labels, keep=50), "sampling_key", "draw", "kept"
    )
    ranked_ids = sorted(result, key=lambda doc_id: -result[doc_id][0])
    assert [result[doc_id][1:] for doc_id in ranked_ids] == [
        (rank, rank <= 50) for rank in range(1, 121)
    ]
    assert all(doc_id % 4 for doc_id in ranked_ids[:50])
    repartitioned_result = collect_by_id(
        resample_by_importance(docs.repartition(7), labels, keep=50),
        "sampling_key",
        "draw",
        "kept",
    )
    assert repartitioned_result == result


def test_noise_is_gumbel_distributed_and_depends_on_seed(spark):
    docs = documents(spark, dict.fromkeys(range(4000), "same text"))
    labels = table(spark, "labels", [])
    first_run, second_run = (
        collect_by_id(
            resample_by_importance(docs, labels, keep=2000, seed=seed),
            "sampling_key",
            "kept",
        )
        for seed in (0, 1)
    )
    for bound in (-1, 0, 2):
        empirical_cdf = sum(key < bound for key, _ in first_run.values()) / 4000
        assert empirical_cdf == pytest.approx(math.exp(-math.exp(-bound)), abs=0.03)
    assert sum(
        first_run[doc_id][1] and second_run[doc_id][1] for doc_id in first_run
    ) == pytest.approx(1000, abs=100)


def test_keeps_all_nonblank_texts_without_valid_labels(spark):
    labels = table(
        spark, "labels", [(None, 1, 1), (2, None, None), (99, 0, 0), (4, 7, 0)]
    )
    result = collect_by_id(
        resample_by_importance(
            make_edge_case_documents(spark), with_conflicting_columns(labels)
        ),
        "kept",
    )
    assert result == {
        doc_id: bool((text or "").split()) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
