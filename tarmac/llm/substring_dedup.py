"""Exact substring deduplication (Lee et al., 2022) using a distributed suffix sort.

An n-byte substring is a duplicate if two suffixes share it as a prefix, and such suffixes are adjacent once
sorted. Suffixes are range-partitioned on their leading bytes using sampled boundaries, each bucket is sorted
with multikey quicksort, and the suffixes at the bucket edges are compared across partitions.

Shuffling n bytes for every byte of the corpus is too expensive, so suffixes are grouped into runs that share
their text and an anchor (see ``suffixes.iter_anchored_runs``), and the sort key is prefixed with the anchor. A
run with a unique anchor contains no duplicates and is filtered out before the sort. When the runs of one anchor
span a partition boundary, as they do for a very common passage, they are sorted again with longer anchors, and
finally as individual suffixes. Hashes only prune candidates; every removal is verified by comparing bytes.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tarmac import settings
from tarmac.llm.arrays import (
    Texts,
    rebatch_by_size,
    counts_to_indices,
    to_list_array,
    counts_to_offsets,
)
from tarmac.llm.corpus import join_by_id, select_texts
from tarmac.llm.groups import aggregate_groups, salted_join
from tarmac.llm.scratch import stored, stored_briefly
from tarmac.llm.suffixes import iter_anchored_runs, multikey_quicksort

_START_FIELDS = {"doc_id": pa.int64(), "start": pa.int32()}
_RUN_POSITIONS_SCHEMA = pa.schema(
    _START_FIELDS
    | {"length": pa.int32(), "anchor_offset": pa.int32(), "anchor": pa.int64()}
)
_RUNS_SCHEMA = pa.schema(
    _START_FIELDS | {"anchor_offset": pa.int32(), "context": pa.binary()}
)
_MATCHES_SCHEMA = pa.schema(
    _START_FIELDS | {"length": pa.int32(), "context": pa.binary()}
)
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
_SECTION_BYTES = 2**17
_SUFFIX_BATCH_SIZE = 2**19


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 100, bucket_runs: int = 100_000
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that has an earlier occurrence.

    Occurrences are ordered by document id, then by offset, and may overlap. Substrings never span documents.
    All matches are computed against the original input, so the first occurrence is kept unless another
    duplicate covers it. ``bucket_runs`` is the target number of runs per bucket and does not affect the result.

    Returns one row per document with ``doc_id``, ``n_bytes``, ``spans`` (the merged removed ranges as ``start``
    and ``end``) and ``kept`` (the remaining bytes; a span may split a multi-byte character). Null text is treated
    as empty, and text shorter than ``min_bytes`` is unchanged. See ``tarmac.llm`` for the handling of missing
    and duplicate ids, extra columns and empty tables.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = select_texts(docs).withColumn("text", F.col("text").cast("binary"))
    min_anchor_size, *larger_anchor_sizes = sorted(
        {-(-min_bytes // 3), -(-min_bytes * 5 // 6), min_bytes}
    )
    runs = _find_candidate_runs(texts, min_bytes, min_anchor_size)
    runs_with_context = _with_context(runs, texts, min_bytes)
    pass_results = [
        _find_repeated_spans(
            runs_with_context, runs.count() // bucket_runs, min_bytes, min_anchor_size
        )
    ]
    is_unresolved = F.col("context").isNotNull()
    for anchor_bytes in larger_anchor_sizes:
        with stored_briefly(
            _reanchor_runs(
                pass_results[-1].where(is_unresolved), min_bytes, anchor_bytes
            )
        ) as runs:
            pass_results.append(
                _find_repeated_spans(
                    runs, runs.count() // bucket_runs, min_bytes, anchor_bytes
                )
            )

    # Only individual suffixes from the bucket edges remain, already deduplicated within each bucket.
    row_number = F.row_number().over(
        Window.partitionBy("context").orderBy("doc_id", "start")
    )
    boundary_duplicates = (
        pass_results[-1]
        .where(is_unresolved)
        .withColumn("turn", row_number)
        .where("turn > 1")
        .drop("turn")
    )
    duplicates = (
        reduce(DataFrame.union, pass_results)
        .where(~is_unresolved)
        .union(boundary_duplicates)
    )
    duplicates_by_doc = duplicates.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "length")).alias("repeats")
    )
    return (
        join_by_id(texts, duplicates_by_doc, "left")
        .withColumn("repeats", F.coalesce("repeats", F.array()))
        .mapInArrow(_remove_spans, _RESULT_SCHEMA)
    )


def _find_candidate_runs(
    texts: DataFrame, prefix_bytes: int, anchor_bytes: int
) -> DataFrame:
    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            for row, *position_columns, anchor_hash in iter_anchored_runs(
                Texts.of(batch["text"]), prefix_bytes, anchor_bytes
            ):
                yield pa.record_batch(
                    [
                        batch["doc_id"].take(row),
                        *position_columns,
                        anchor_hash.view(np.int64),
                    ],
                    _RUN_POSITIONS_SCHEMA,
                )

    with stored_briefly(
        texts.mapInArrow(extract_runs, from_arrow_schema(_RUN_POSITIONS_SCHEMA))
    ) as runs:
        shared_anchors = aggregate_groups(runs, ["anchor"], at_least=2)
        return stored(
            salted_join(runs, shared_anchors, ["anchor"], "left_semi").drop("anchor")
        )


def _with_context(runs: DataFrame, texts: DataFrame, prefix_bytes: int) -> DataFrame:
    """Add ``context``, the bytes covered by a run's suffixes. Long texts are joined in overlapping sections."""

    def extract_context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, size=_SECTION_BYTES):
            row = pc.list_parent_indices(batch["runs"]).to_numpy()
            start, length, anchor_offset = (
                field.to_numpy() for field in batch["runs"].flatten().flatten()
            )
            context = (
                Texts.of(batch["text"])
                .cut(row, start % _SECTION_BYTES, length)
                .column()
            )
            yield pa.record_batch(
                [batch["doc_id"].take(row), start, anchor_offset, context], _RUNS_SCHEMA
            )

    runs_by_section = runs.groupBy(
        "doc_id", (F.col("start") - F.col("start") % _SECTION_BYTES).alias("section")
    ).agg(F.collect_list(F.struct("start", "length", "anchor_offset")).alias("runs"))
    return (
        texts.withColumn(
            "section",
            F.explode(F.sequence(F.lit(0), F.length("text"), F.lit(_SECTION_BYTES))),
        )
        .withColumn(
            "text",
            F.substring(
                "text", F.col("section") + 1, _SECTION_BYTES + 2 * prefix_bytes
            ),
        )
        .join(runs_by_section.hint("merge"), ["doc_id", "section"])
        .mapInArrow(extract_context, from_arrow_schema(_RUNS_SCHEMA))
    )


def _reanchor_runs(
    unresolved_runs: DataFrame, prefix_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Regroup the suffixes of unresolved runs into shorter runs using longer anchors."""

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "context"):
            contexts = Texts.of(batch["context"])
            context_starts = batch["start"].to_numpy()
            for row, start, length, anchor_offset, _ in iter_anchored_runs(
                contexts, prefix_bytes, anchor_bytes
            ):
                context = contexts.cut(row, start, length).column()
                yield pa.record_batch(
                    [
                        batch["doc_id"].take(row),
                        context_starts[row] + start,
                        anchor_offset,
                        context,
                    ],
                    _RUNS_SCHEMA,
                )

    return unresolved_runs.mapInArrow(split_runs, from_arrow_schema(_RUNS_SCHEMA))


def _find_repeated_spans(
    runs: DataFrame, n_full_buckets: int, prefix_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return duplicate spans (null ``context``) and runs unresolved at bucket boundaries (non-null ``context``)."""

    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if bucket := list(batches):
            bucket = pa.concat_batches(bucket).sort_by(
                [("doc_id", "ascending"), ("start", "ascending")]
            )
            yield from _compare_adjacent_suffixes(bucket, prefix_bytes, anchor_bytes)

    sort_key = F.concat(
        F.substring("context", F.col("anchor_offset") + 1, anchor_bytes), "context"
    )
    n_partitions = max(n_full_buckets + 1, settings.shuffle_tasks(runs.sparkSession))
    return stored(
        runs.repartitionByRange(n_partitions, sort_key, "doc_id", "start")
        .select("doc_id", "start", sort_key.alias("key"))
        .mapInArrow(sort_bucket, from_arrow_schema(_MATCHES_SCHEMA))
    )


def _compare_adjacent_suffixes(
    bucket: pa.RecordBatch, prefix_bytes: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Sort a bucket to find duplicates. It must be in corpus order so that the earliest occurrence sorts first.

    A run equal to its predecessor is a duplicate in its entirety. The suffixes of distinct runs that share an
    anchor are then sorted within each anchor group, in batches of bounded size.
    """
    keys = Texts.of(bucket["key"])
    doc_id = bucket["doc_id"].to_numpy()
    start = bucket["start"].to_numpy()
    length = np.diff(keys.offsets) - anchor_bytes
    packed_starts = counts_to_offsets(np.diff(doc_id) != 0) << 32 | start

    def build_match_batch(
        run_indices: np.ndarray, offset: np.ndarray | int, span_length: np.ndarray | int
    ) -> pa.RecordBatch:
        starts, ends = _merge_intervals(
            packed_starts[run_indices] + offset,
            packed_starts[run_indices] + offset + span_length,
        )
        parent_run = np.searchsorted(packed_starts, starts, "right") - 1
        return pa.record_batch(
            [
                doc_id[parent_run],
                starts % 2**32,
                ends - starts,
                pa.nulls(len(parent_run)),
            ],
            _MATCHES_SCHEMA,
        )

    order, is_duplicate = multikey_quicksort(
        keys.data, keys.offsets[:-1], keys.offsets[1:], np.array([0, len(start)])
    )
    yield build_match_batch(order[is_duplicate], 0, length[order[is_duplicate]])

    distinct_runs = order[~is_duplicate]
    anchors = pc.binary_slice(bucket["key"], 0, anchor_bytes).take(distinct_runs)
    group_ids = counts_to_offsets(
        pc.not_equal(anchors[1:], anchors[:-1]).to_numpy(zero_copy_only=False)
    )
    n_suffixes = np.bincount(
        group_ids, length[distinct_runs] - prefix_bytes + 1
    ).astype(np.int64)
    is_unresolved = n_suffixes > _SUFFIX_BATCH_SIZE
    is_unresolved[[0, -1]] = True
    unresolved_runs = distinct_runs[is_unresolved[group_ids]]
    context = pc.binary_replace_slice(
        bucket["key"].take(unresolved_runs), 0, anchor_bytes, b""
    )
    yield pa.record_batch(
        [
            doc_id[unresolved_runs],
            start[unresolved_runs],
            length[unresolved_runs],
            context,
        ],
        _MATCHES_SCHEMA,
    )

    needs_sort = ~is_unresolved & (np.bincount(group_ids) > 1)
    runs = distinct_runs[needs_sort[group_ids]]
    run_groups = group_ids[needs_sort[group_ids]]
    runs = runs[np.lexsort((runs, run_groups))]
    run_offsets = counts_to_offsets(np.bincount(group_ids)[needs_sort])
    suffix_offsets = counts_to_offsets(n_suffixes[needs_sort])
    batch_starts = np.flatnonzero(
        np.diff(4 * suffix_offsets[:-1] // _SUFFIX_BATCH_SIZE, prepend=-1)
    )
    for low, high in pairwise([*batch_starts, len(run_offsets) - 1]):
        batch_runs = runs[run_offsets[low] : run_offsets[high]]
        parent_run, offset = counts_to_indices(length[batch_runs] - prefix_bytes + 1)
        positions = keys.offsets[batch_runs][parent_run] + anchor_bytes + offset
        order, is_duplicate = multikey_quicksort(
            keys.data,
            positions,
            positions + prefix_bytes,
            suffix_offsets[low : high + 1] - suffix_offsets[low],
        )
        yield build_match_batch(
            batch_runs[parent_run[order[is_duplicate]]],
            offset[order[is_duplicate]],
            prefix_bytes,
        )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's duplicate ranges into spans and concatenate the remaining bytes."""
    for batch in rebatch_by_size(batches):
        texts, duplicates = Texts.of(batch["text"]), batch["repeats"].flatten()
        # Leave a one-position gap between documents so that spans never merge across them.
        doc_offsets = texts.offsets + np.arange(batch.num_rows + 1)
        starts = (
            np.repeat(doc_offsets[:-1], batch["repeats"].value_lengths())
            + duplicates.field("start").to_numpy()
        )
        starts, ends = _merge_intervals(
            starts, starts + duplicates.field("length").to_numpy()
        )
        span_offsets = np.searchsorted(starts, doc_offsets)
        row, _ = counts_to_indices(np.diff(span_offsets))

        retained_ranges = zip(
            [0, *(ends - row).tolist()], [*(starts - row).tolist(), len(texts.data)]
        )
        retained_bytes = b"".join(
            texts.data[start:end] for start, end in retained_ranges
        )
        spans = pa.StructArray.from_arrays(
            [starts - doc_offsets[row], ends - doc_offsets[row]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(texts.offsets),
                "spans": to_list_array(spans, span_offsets),
                "kept": Texts(
                    retained_bytes,
                    texts.offsets - counts_to_offsets(ends - starts)[span_offsets],
                ).column(),
            }
        )
