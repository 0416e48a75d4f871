"""Quality filtering by importance resampling (Xie et al., 2023).

Two generative models are fitted on hashed unigram and bigram counts: one on the target text, labelled high quality,
and one on the whole raw corpus. A document's importance weight is its likelihood ratio under the two models.
Adding Gumbel noise to the log weights and taking the top k samples k documents without replacement, in
proportion to their weights.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.arrays import (
    PUNCTUATION_BYTE_CLASSES,
    Texts,
    rebatch_by_size,
    combine_hashes,
    counts_to_indices,
    hash_words,
)
from tarmac.llm.corpus import sample_per_label, select_texts
from tarmac.llm.scratch import stored
from tarmac.operators.ordered import OrderedGroups, before, row_count

# Pseudocount per bucket of the target model, scaled proportionally for the raw model, to limit the effect of rare n-grams.
_SMOOTHING = 10.0


def resample_by_importance(
    docs: DataFrame,
    labels: DataFrame,
    keep: int | None = None,
    buckets: int = 2**14,
    max_labelled: int = 50_000,
    seed: int = 0,
) -> DataFrame:
    """Sample ``keep`` documents, weighted by similarity to those with ``quality`` 1 in ``labels``.

    The target model is fitted on at most ``max_labelled`` positive examples, and the raw model on all
    documents. N-gram log ratios are centred on the threshold that best separates the positive examples from
    at most ``max_labelled`` negative ones, so high-quality text is not penalised for its length. ``keep``
    defaults to the number of documents above that threshold. If either class has no examples, the threshold
    is 0 and all documents are kept by default.

    Returns one row per document with ``doc_id``, ``n_grams``, ``log_weight``, ``sampling_key``, ``draw`` (one-based
    sampling rank, ties broken by smallest id) and ``kept``. The noise depends only on the id and ``seed``. Null or
    blank texts have no n-grams, rank last and are never kept. See ``tarmac.llm`` for the handling of null and
    duplicate ids, extra columns and empty tables.
    """
    texts = select_texts(docs)
    examples = sample_per_label(texts, labels, "quality", max_labelled)
    log_ratios = _fit_log_ratios(
        texts.join(examples, "doc_id", "left").fillna({"label": 0}), buckets
    )
    scores = stored(_sum_log_ratios(texts, log_ratios).withColumn("corpus", F.lit(0)))
    has_text = F.col("n_grams") > 0
    threshold = _find_decision_threshold(
        scores.filter(has_text).join(examples, "doc_id")
    )
    weights = scores.withColumn(
        "log_weight", F.col("log_ratio") - (threshold or 0.0) * F.col("n_grams")
    )
    if keep is None:
        keep = weights.filter(
            has_text & (F.lit(threshold is None) | (F.col("log_weight") > 0))
        ).count()

    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2**52
    keyed = weights.withColumn(
        "sampling_key", F.col("log_weight") - F.log(-F.log(uniform))
    )
    # The whole corpus is a single group, so rank it in slices.
    ranking = OrderedGroups(
        keyed, ["corpus"], [~has_text, -F.col("sampling_key"), "doc_id"]
    )
    rank = F.col("earlier") + 1
    return ranking.scan(keyed, earlier=before(row_count())).select(
        "doc_id",
        "n_grams",
        "log_weight",
        "sampling_key",
        rank.alias("draw"),
        (has_text & (rank <= keep)).alias("kept"),
    )


def hash_ngrams(column: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram of word and punctuation tokens.

    All bigrams of two identical tokens share one bucket, so repetition is detected regardless of the token.
    """
    tokens = hash_words(Texts.of(column), PUNCTUATION_BYTE_CLASSES)
    row_idx, positions = counts_to_indices(tokens.counts)
    bigram_ends = np.flatnonzero(positions)
    first = tokens.values[bigram_ends - 1]
    second = tokens.values[bigram_ends]
    hashes = np.concatenate(
        [tokens.values, np.where(first == second, 0, combine_hashes(first, second))]
    )
    return np.concatenate([row_idx, row_idx[bigram_ends]]), (
        ((hashes >> 32) * buckets) >> 32
    ).astype(np.int64)


def _fit_log_ratios(texts: DataFrame, buckets: int) -> np.ndarray:
    """Return each bucket's smoothed log probability ratio of target texts (``label`` 1) to all texts."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * buckets, np.int64)
        for batch in rebatch_by_size(batches):
            row_idx, bucket_idx = hash_ngrams(batch["text"], buckets)
            counts += np.bincount(
                bucket_idx + buckets * batch["label"].to_numpy()[row_idx],
                minlength=2 * buckets,
            )
        non_target, target = counts.reshape(2, buckets)
        totals = pa.record_batch(
            {"bucket": np.arange(buckets), "raw": non_target + target, "target": target}
        )
        yield totals.filter(non_target + target > 0)

    partial_counts = texts.mapInArrow(
        count_ngrams, "bucket bigint, raw bigint, target bigint"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    raw = totals["raw"].to_numpy()
    target = totals["target"].to_numpy()
    expected = raw * (target.sum() / max(raw.sum(), 1))
    log_ratios = np.zeros(buckets)
    log_ratios[totals["bucket"].to_numpy()] = np.log(
        (target + _SMOOTHING) / (expected + _SMOOTHING)
    )
    return log_ratios


def _sum_log_ratios(texts: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            row_idx, bucket_idx = hash_ngrams(batch["text"], len(log_ratios))
            n_grams = np.bincount(row_idx, minlength=batch.num_rows)
            log_ratio = np.bincount(
                row_idx, log_ratios[bucket_idx], batch.num_rows
            ).astype(float)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_grams": n_grams, "log_ratio": log_ratio}
            )

    return texts.mapInArrow(
        score_batches, "doc_id bigint, n_grams bigint, log_ratio double"
    )


def _find_decision_threshold(examples: DataFrame) -> float | None:
    """Return the lowest threshold on the log ratio per n-gram that minimises misclassified ``examples``.

    Returns None if none beats predicting all positive. ``examples`` is collected to the driver, so it must be bounded.
    """
    table = examples.select(
        (F.col("log_ratio") / F.col("n_grams")).alias("level"), "label"
    ).toArrow()
    is_positive = table["label"].to_numpy() == 1
    scores, score_idx = np.unique(table["level"].to_numpy(), return_inverse=True)
    error_deltas = np.cumsum(np.bincount(score_idx, np.where(is_positive, 1, -1)))[:-1]
    if not is_positive.any() or error_deltas.min(initial=0) == 0:
        return None
    best_idx = error_deltas.argmin()
    return float(scores[best_idx : best_idx + 2].mean())
