"""Helpers for normalizing document tables and for joining, filtering and sampling them by id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.scratch import stored


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the maximum text value for each id.

    The duplicate check reads only the id column, so texts are not shuffled when ids are already unique.
    """
    df = df.filter(F.col(id_column).isNotNull())
    if df.groupBy(id_column).count().filter("count > 1").count() == 0:
        return df
    row = F.col("row")
    max_row = F.max_by(row, F.struct(row[text_column], F.to_json(row)))
    return (
        df.select(F.struct("*").alias("row"))
        .groupBy(row[id_column])
        .agg(max_row.alias("row"))
        .select("row.*")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicating by id and replacing null texts with empty strings."""
    return deduplicate_by_id(docs.select("doc_id", "text")).select(
        F.col("doc_id").cast("bigint"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def join_by_id(
    texts: DataFrame, metadata: DataFrame, how: str = "inner", id_column: str = "doc_id"
) -> DataFrame:
    """Sort-merge join ``texts`` to ``metadata`` by id. Metadata grows with the corpus, so it is never broadcast."""
    return texts.join(metadata.hint("merge"), id_column, how)


def filter_documents_by_id(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``selected``, preserving all columns and their order."""
    selected_ids = selected.select("doc_id").hint("merge").alias("wanted")
    return (
        deduplicate_by_id(docs)
        .alias("docs")
        .join(selected_ids, F.col("docs.doc_id") == F.col("wanted.doc_id"), "left_semi")
    )


def sample_per_label(
    texts: DataFrame, labels: DataFrame, label_column: str, max_per_class: int
) -> DataFrame:
    """Sample up to ``max_per_class`` documents for each of labels 0 and 1, returning ``doc_id`` and ``label``.

    The sample is deterministic and has a broadcast hint because its size is bounded. Other label values are
    treated as missing, and a document with both labels gets label 1.
    """
    valid_labels = (
        labels.select(
            F.col("doc_id").cast("bigint"),
            F.col(label_column).try_cast("int").alias("label"),
        )
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
    )
    negatives, positives = (
        valid_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        for label in (0, 1)
    )
    return F.broadcast(stored(negatives.union(positives)))
