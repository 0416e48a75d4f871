"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the warehouse directory containing the
``labels`` and ``benchmark`` tables. All but the last return the filtered documents with their schema unchanged.
Every stage drops rows with a null id, treats rows that share an id as one document, passes extra columns through
regardless of their names, processes text without truncation, and returns an empty result for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.corpus import filter_documents_by_id
from tarmac.llm.decontamination import find_contamination
from tarmac.llm.exact_dedup import DigestIndex
from tarmac.llm.near_dedup import group_near_duplicates
from tarmac.llm.quality import resample_by_importance
from tarmac.llm.queries import tokenize_and_pack, read_corpus_table
from tarmac.llm.scratch import load_or_compute
from tarmac.workspace import new_run_dir


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents similar to those labelled good by importance resampling. Null and blank texts are dropped."""
    resampled_df = resample_by_importance(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return filter_documents_by_id(docs, resampled_df.filter("kept"))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping the largest id. Null and empty texts are treated as equal."""
    return filter_documents_by_id(
        docs,
        DigestIndex(spark, new_run_dir(spark, "digest-index")).add(docs).filter("kept"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, 0.8 similarity). Blank texts are kept."""
    return filter_documents_by_id(docs, group_near_duplicates(docs).filter("kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and blank texts are kept."""
    contamination_df = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return filter_documents_by_id(docs, contamination_df.filter("n_hit = 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, splitting longer documents. A null text counts as one token."""
    return tokenize_and_pack(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each result is written as Parquet and read by the next stage.

    Results are written to ``output``, which defaults to a new directory in the shared workspace. Passing the
    directory of an interrupted run over the same tables resumes it after the last completed stage.
    """
    output = output or new_run_dir(spark, "pipeline")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = load_or_compute(
            spark,
            f"{output}/{name}",
            partial(stage, spark, docs, sf_dir),
            source=str(sf_dir),
        )
    return docs
