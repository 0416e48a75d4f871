import duckdb
import pytest

import corpus_pipeline
from tarmac.llm import queries, reference_sql
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    collect_by_id,
    apply_random_edits,
    make_edge_case_documents,
    prose,
    write_corpus,
)
from tests.test_recovery import losing_executor_data

PIECE_SCHEMA = "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint"
EXPECTED_SCHEMAS = {
    queries.quality_selection: "doc_id:bigint,n_grams:bigint,log_weight:double,sampling_key:double,draw:bigint",
    queries.exact_duplicates: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    queries.shard_assignments: "doc_id:bigint,n_bytes:bigint,shard:bigint,depth:int,shard_bytes:bigint",
    queries.archived_pages: "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,refers_to:",
    queries.texts_without_repeated_lines: "doc_id:bigint,text:string,n_lines:int,n_removed:int",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.benchmark_contamination: "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string",
    queries.packed_sequences: PIECE_SCHEMA,
    queries.near_duplicates: "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    queries.repeated_substrings: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    corpus_pipeline.run: PIECE_SCHEMA,
}
REFERENCE_QUERIES = {
    queries.exact_duplicates: reference_sql.EXACT_DUPLICATES,
    queries.benchmark_contamination: reference_sql.BENCHMARK_CONTAMINATION,
    queries.near_duplicates: reference_sql.NEAR_DUPLICATES,
}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_empty_result_with_expected_schema(spark, tmp_path, query):
    result = query(spark, write_corpus(tmp_path))
    assert result.schema.simpleString().startswith(f"struct<{EXPECTED_SCHEMAS[query]}")
    assert result.collect() == []


@pytest.mark.parametrize("query", REFERENCE_QUERIES)
def test_queries_match_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(REFERENCE_QUERIES[query]).to_arrow_table()
    result = query(spark, sample_dir)
    assert result.columns == expected.column_names
    assert_rows_equal(result, collect_sorted_rows(expected))


@pytest.mark.parametrize(
    "query",
    [queries.exact_duplicates, queries.archived_pages, queries.repeated_substrings],
)
def test_lost_shuffle_output_is_recomputed(spark, tiny_dir, query):
    expected = collect_sorted_rows(query(spark, tiny_dir))
    with losing_executor_data(spark):
        assert_rows_equal(query(spark, tiny_dir), expected)


def test_pipeline_applies_every_stage(spark, tmp_path):
    texts = {doc_id: prose(doc_id, 200) for doc_id in range(60)}
    low_quality_texts = {
        100 + i: prose(100 + i, 100).replace(" ", "### ") for i in range(10)
    }
    benchmark_text = prose(999, 12)
    injected_texts = {
        200: texts[1],
        201: apply_random_edits(texts[2], 0, 1),
        202: f"{prose(202, 150)} {benchmark_text}",
    }
    labels = [
        (doc_id, int(doc_id < 100), 0) for doc_id in (*range(10, 50), *range(100, 105))
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=(texts | low_quality_texts | injected_texts).items(),
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )
    assert collect_by_id(
        corpus_pipeline.run(spark, data_dir), "piece"
    ).keys() == texts.keys() - {1} | {200}


def test_interrupted_pipeline_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    calls = []

    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.filter("doc_id > 1")

    def fail_once_stage(spark, docs, sf_dir):
        calls.append("second")
        return docs.filter(
            "doc_id > 2"
            if calls.count("second") > 1
            else "assert_true(doc_id < 3) IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", fail_once_stage)]
    )
    data_dir = write_corpus(tmp_path, documents=[(1, "a"), (2, "b"), (3, "c")])
    output_dir = str(tmp_path / "output")
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    assert collect_sorted_rows(corpus_pipeline.run(spark, data_dir, output_dir)) == [
        (3, "c")
    ]
    assert calls == ["first", "second", "second"]

    (other_data_dir := tmp_path / "other").mkdir()
    with pytest.raises(ValueError, match="holds a result for"):
        corpus_pipeline.run(spark, write_corpus(other_data_dir), output_dir)


@pytest.mark.parametrize(
    "stage, dropped",
    [
        ("quality", {-1, 0, 1, 8}),
        ("exact_dedup", {-(2**63), -1, 0}),
        ("near_dedup", {4}),
        ("decontamination", {2}),
    ],
)
def test_filter_stages_leave_retained_edge_case_rows_unchanged(
    spark, tmp_path, stage, dropped
):
    docs = make_edge_case_documents(spark).select(
        "label", "text", "count", "doc_id", "kept", "row", "members"
    )
    result = dict(corpus_pipeline.STAGES)[stage](
        spark, docs, write_corpus(tmp_path, benchmark=[(1, "One")])
    )
    assert result.dtypes == docs.dtypes
    expected = {
        doc_id: (text, "kept")
        for doc_id, text in EDGE_CASE_TEXTS.items()
        if doc_id not in dropped
    }
    assert (
        collect_by_id(result.select("doc_id", "text", "kept"), "text", "kept")
        == expected
    )


def test_packing_stage_handles_edge_case_rows(spark, tmp_path):
    packed = corpus_pipeline.pack_sequences(
        spark, make_edge_case_documents(spark), str(tmp_path)
    )
    lengths = collect_by_id(packed.filter("piece = 0"), "length")
    assert lengths.keys() == EDGE_CASE_TEXTS.keys()
    assert (lengths[-1], lengths[0], lengths[6]) == (1, 1, 2048)
