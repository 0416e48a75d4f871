"""Queries that run each corpus operator on a full warehouse table with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.decontamination import find_contamination
from tarmac.llm.exact_dedup import DigestIndex
from tarmac.llm.line_dedup import deduplicate_lines
from tarmac.llm.near_dedup import group_near_duplicates
from tarmac.llm.packing import pack_pieces
from tarmac.llm.quality import resample_by_importance
from tarmac.llm.sharding import ShardDirectory, text_bytes
from tarmac.llm.substring_dedup import remove_repeated_substrings
from tarmac.llm.tokens import tokenize_into_pieces
from tarmac.llm.toxicity import score_toxicity, train_toxicity_model
from tarmac.llm.web_archives import (
    read_index,
    read_records,
    with_originals,
    write_packages,
)
from tarmac.sources.warehouse import get_table_path
from tarmac.workspace import new_run_dir


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, table))


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to high-quality examples and sample as many as exceed the quality threshold."""
    return resample_by_importance(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all documents to a new digest index and identify the document to keep for each distinct text."""
    return DigestIndex(spark, new_run_dir(spark, "digest-index")).add(
        read_corpus_table(spark, data_dir)
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards of at most 32 MiB of text and return each document's shard assignment."""
    docs = read_corpus_table(spark, data_dir)
    directory = ShardDirectory.build(docs)
    sharded_docs = directory.write(docs, new_run_dir(spark, "shards"))
    assignments = sharded_docs.select(
        "doc_id", text_bytes().alias("n_bytes"), "shard"
    ).join(directory.shards, "shard")
    return assignments.select(
        "doc_id", "n_bytes", "shard", "depth", "shard_bytes", "shard_rows"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in ZIP packages, storing duplicate payloads as revisit records, and read back their metadata."""
    packages = write_packages(
        read_corpus_table(spark, data_dir, "pages"), new_run_dir(spark, "packages")
    )
    records = read_records(read_index(packages)).withColumn(
        "n_bytes", F.length("payload").cast("bigint")
    )
    return with_originals(
        records.drop("payload"), ["page_id", "n_bytes", "payload_digest"]
    ).select(
        "page_id",
        F.coalesce("original.n_bytes", "n_bytes").alias("payload_bytes"),
        F.coalesce("original.payload_digest", "payload_digest").alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
        "url",
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one word, in every document."""
    return deduplicate_lines(read_corpus_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity using a model trained with a 20% holdout."""
    docs = read_corpus_table(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into as few 2,048-token sequences as possible."""
    return tokenize_and_pack(read_corpus_table(spark, data_dir))


def tokenize_and_pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's placement and token id checksum. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    pieces = tokenize_into_pieces(
        docs,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.85."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir), shingle_words=3, threshold=0.85
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings and summarise the removed and retained text per document."""
    return remove_repeated_substrings(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
