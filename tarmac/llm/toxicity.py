"""Toxicity scoring by compression distance.

One zstandard dictionary is trained on toxic text and one on non-toxic text. Each document is split into windows,
which are compressed with both. A window is flagged if the toxic dictionary compresses it better by a calibrated
margin, and a logistic regression maps the count and fraction of flagged windows to a probability.

Two preprocessing steps strengthen the signal. Labels are document-level and even a toxic document is mostly
non-toxic text, so each training document is first filtered to the discriminative words of its class. Every
word is also hashed to an eight-byte code, so that the compressor cannot match a substring of a harmless word.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.arrays import (
    ALPHANUMERIC_BYTE_CLASSES,
    HashLists,
    Texts,
    rebatch_by_size,
    counts_to_indices,
    to_list_array,
    counts_to_offsets,
    hash_words,
)
from tarmac.llm.corpus import sample_per_label, select_texts
from tarmac.llm.scratch import stored, stored_briefly

# Candidate margins, in bytes saved, evaluated during calibration.
_CANDIDATE_MARGINS = range(-2, 13)
# Minimum frequency ratio (lift) and log-likelihood ratio for a word to be selected for the toxic class.
_LEAST_LIFT, _LEAST_EVIDENCE = 8.0, 9.0
# Zero codes appended to each window. They always compress, so zstandard never stores a window uncompressed.
_PADDING_CODES = 4
_CODES_PER_SAMPLE = 128
_RIDGE_PENALTY = 0.1


class CompressionDictionaries(NamedTuple):
    toxic: bytes
    ordinary: bytes
    window_words: int


class ToxicityModel(NamedTuple):
    """Compression dictionaries, the margin for flagging a window, and the logistic regression coefficients."""

    dictionaries: CompressionDictionaries
    margin: int
    coefficients: tuple[float, ...]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    window_words: int = 32,
    max_labelled: int = 10_000,
    max_words: int = 4096,
) -> ToxicityModel:
    """Train a model on at most ``max_labelled`` documents per class (``toxic`` 1 or 0 in ``labels``).

    Each dictionary is trained on at most ``max_words`` distinct words. Null labels are ignored. If either class
    has no examples, the dictionaries are empty and every text scores the smoothed fraction of toxic labels.
    """
    texts = select_texts(docs)
    sampled_labels = sample_per_label(texts, labels, "toxic", max_labelled)
    with stored_briefly(texts.join(sampled_labels, "doc_id")) as labelled_docs:
        nontoxic_words, toxic_words = _select_discriminative_words(
            labelled_docs, max_words
        )
        dictionaries = CompressionDictionaries(
            _train_dictionary(labelled_docs.filter("label = 1"), toxic_words),
            _train_dictionary(labelled_docs.filter("label = 0"), nontoxic_words),
            window_words,
        )
        flagged_counts = [
            F.size(_flagged_windows(margin)).alias(str(margin))
            for margin in _CANDIDATE_MARGINS
        ]
        labelled_savings = compute_compression_savings(
            labelled_docs, dictionaries
        ).join(sampled_labels, "doc_id")
        counts = labelled_savings.select(
            "doc_id", "label", F.size("savings").alias("n_windows"), *flagged_counts
        ).toArrow()
    _, label, n_windows, *counts_by_margin = (
        column.to_numpy() for column in counts.sort_by("doc_id").columns
    )
    fits = [
        _fit_logistic_regression(
            np.log1p(n_flagged), np.sqrt(n_flagged / (n_windows + 1)), label
        )
        for n_flagged in counts_by_margin
    ]
    best_index = min(range(len(fits)), key=lambda index: fits[index][0])
    return ToxicityModel(
        dictionaries, _CANDIDATE_MARGINS[best_index], fits[best_index][1]
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``n_windows`` and ``flagged_windows`` (0-based) for each document.

    The score depends only on the text, and the windows cover every word. Null or empty text has no windows and
    scores the same as any text with no flagged windows. See ``tarmac.llm`` for the handling of missing and
    duplicate ids, extra columns and empty tables.
    """
    windows = compute_compression_savings(
        select_texts(docs), model.dictionaries
    ).select(
        "doc_id",
        F.size("savings").alias("n_windows"),
        _flagged_windows(model.margin).alias("flagged_windows"),
    )
    n_flagged = F.size("flagged_windows")
    intercept, count_weight, fraction_weight = model.coefficients
    log_odds = (
        intercept
        + count_weight * F.log1p(n_flagged)
        + fraction_weight * F.sqrt(n_flagged / (F.col("n_windows") + 1))
    )
    return windows.select(
        "doc_id",
        (1 / (1 + F.exp(-log_odds))).alias("score"),
        "n_windows",
        "flagged_windows",
    )


def compute_compression_savings(
    texts: DataFrame, dictionaries: CompressionDictionaries
) -> DataFrame:
    """Compute per-window ``savings``: compressed size with the non-toxic dictionary minus that with the toxic one."""
    toxic_dictionary, nontoxic_dictionary, window_words = dictionaries

    def compress_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic_compressor = _compressor(toxic_dictionary)
        nontoxic_compressor = _compressor(nontoxic_dictionary)
        for batch in rebatch_by_size(batches):
            codes = _word_codes(batch["text"])
            offsets = counts_to_offsets(-(-codes.counts // window_words))
            row, position = counts_to_indices(codes.counts)
            windows = np.zeros((offsets[-1], window_words + _PADDING_CODES), "<u8")
            windows[
                offsets[row] + position // window_words, position % window_words
            ] = codes.values
            savings = [
                len(nontoxic_compressor.compress(window))
                - len(toxic_compressor.compress(window))
                for window in windows
            ]
            savings_column = to_list_array(np.array(savings, np.int32), offsets)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "savings": savings_column}
            )

    return texts.select("doc_id", "text").mapInArrow(
        compress_windows, "doc_id bigint, savings array<int>"
    )


def _flagged_windows(margin: int) -> Column:
    return F.array_compact(
        F.transform("savings", lambda saving, index: F.when(saving >= margin, index))
    )


def _word_codes(column: pa.Array) -> HashLists:
    return hash_words(Texts.of(column).lower(), ALPHANUMERIC_BYTE_CLASSES)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=5,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )


def _select_discriminative_words(
    labelled_docs: DataFrame, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the codes of the top non-toxic and toxic words, capping the former at the number of the latter.

    A word is counted once per distinct preceding word, so duplicate documents do not inflate the counts.
    """

    def extract_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            codes = _word_codes(batch["text"])
            row, position = counts_to_indices(codes.counts)
            word = codes.values.view(np.int64)
            prev_word = np.where(position > 0, np.roll(word, 1), 0).astype(np.int32)
            yield pa.record_batch(
                {"word": word, "follows": prev_word, "label": batch["label"].take(row)}
            )

    toxic_count = F.col("toxic")
    nontoxic_count = F.col("ordinary")
    bigrams = labelled_docs.mapInArrow(
        extract_bigrams, "word bigint, follows int, label int"
    ).distinct()
    counts = stored(
        bigrams.groupBy("word").agg(
            F.sum("label").alias("toxic"), F.sum(1 - bigrams.label).alias("ordinary")
        )
    )
    toxic_total, nontoxic_total = counts.agg(
        F.sum(toxic_count), F.sum(nontoxic_count)
    ).first()
    if not toxic_total or not nontoxic_total:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)

    def log_likelihood_term(count: Column, total: int) -> Column:
        expected = (toxic_count + nontoxic_count) * (
            total / (toxic_total + nontoxic_total)
        )
        return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)

    def select_top_words(condition: Column, limit: int) -> np.ndarray:
        words = (
            counts.filter(condition)
            .orderBy(log_likelihood_ratio.desc(), "word")
            .limit(limit)
            .select("word")
        )
        return words.toArrow()["word"].to_numpy().view(np.uint64)

    log_likelihood_ratio = log_likelihood_term(
        toxic_count, toxic_total
    ) + log_likelihood_term(nontoxic_count, nontoxic_total)
    toxic_rate = toxic_count / toxic_total
    nontoxic_rate = nontoxic_count / nontoxic_total
    toxic_words = select_top_words(
        (toxic_rate >= _LEAST_LIFT * nontoxic_rate)
        & (log_likelihood_ratio >= _LEAST_EVIDENCE),
        max_words,
    )
    return (
        select_top_words(nontoxic_rate >= _LEAST_LIFT * toxic_rate, len(toxic_words)),
        toxic_words,
    )


def _train_dictionary(texts: DataFrame, vocabulary: np.ndarray) -> bytes:
    """Train a dictionary on the bounded sample ``texts``, keeping only the words in ``vocabulary``."""
    if len(vocabulary) == 0:
        return b""

    def extract_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            codes = _word_codes(batch["text"])
            match_indices = np.flatnonzero(np.isin(codes.values, vocabulary))
            codes_by_doc = np.split(
                codes.values[match_indices],
                np.searchsorted(match_indices, codes.offsets[1:-1]),
            )
            samples = [
                np.array(
                    [*dict.fromkeys(doc_codes)][:_CODES_PER_SAMPLE], "<u8"
                ).tobytes()
                for doc_codes in codes_by_doc
            ]
            yield pa.record_batch(
                {"sample": pa.array(filter(None, samples), pa.binary())}
            )

    samples = sorted(
        texts.mapInArrow(extract_samples, "sample binary")
        .toArrow()["sample"]
        .to_pylist()
    )
    return _build_dictionary_from_samples(samples, 1024 + 64 * len(vocabulary))


def _build_dictionary_from_samples(samples: Sequence[bytes], dict_size: int) -> bytes:
    """Train a zstandard dictionary, falling back to the concatenated samples if there is too little data."""
    if len(samples) < 16 or sum(map(len, samples)) <= dict_size:
        return b"".join(samples)
    return zstandard.train_dictionary(
        dict_size, list(samples), k=32, d=8, split_point=1.0, level=5
    ).as_bytes()


def _fit_logistic_regression(
    count_feature: np.ndarray, fraction_feature: np.ndarray, labels: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit an L2-regularized logistic regression with Newton's method and return its loss and coefficients.

    Adds one non-toxic example with no flagged windows, so that texts default to non-toxic when there is no data.
    """
    features = np.column_stack(
        [
            np.ones(len(labels) + 1),
            np.append(count_feature, 0),
            np.append(fraction_feature, 0),
        ]
    )
    labels = np.append(labels, 0)

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (features @ weights)).sum()
            + _RIDGE_PENALTY * (weights @ weights) / 2
        )

    weights, step = np.zeros(3), np.ones(3)
    while np.abs(step).max() > 1e-7:
        probabilities = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + _RIDGE_PENALTY * np.eye(3)
        step = np.linalg.solve(
            hessian, features.T @ (labels - probabilities) - _RIDGE_PENALTY * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
    return loss(weights), tuple(weights.tolist())
