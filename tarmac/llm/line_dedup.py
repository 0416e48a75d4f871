"""Remove duplicate and near-duplicate lines with a deletion-neighbourhood join (Bocek et al., 2007).

A variant of a line has up to k wildcards. A wildcard is either a deleted word or a gap where another line may
have an extra word. Two lines are within k edits if and only if they share a variant with wildcards at the same
positions. All lines that share a variant are therefore near-duplicates, and each is compared only with the
earliest one, regardless of group size. The word-level edit distance of those pairs is then verified.

Most lines have no near-duplicate, so a cheaper join filters them out first. When a variant is split into k + 1
segments, at least one has no wildcard, so a line that shares no segment with another needs no variants.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.arrays import (
    WHITESPACE_BYTE_CLASSES,
    Texts,
    rebatch_by_size,
    combine_hashes,
    counts_to_indices,
    to_list_array,
    counts_to_offsets,
    hash_words,
)
from tarmac.llm.corpus import join_by_id, select_texts
from tarmac.llm.groups import aggregate_groups, salted_join
from tarmac.llm.scratch import stored, stored_briefly

_LINE_KEY = ["doc_id", "line_no"]


def deduplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 6
) -> DataFrame:
    """Remove every line within ``max_edits`` word insertions, deletions or substitutions of an earlier line.

    Lines are split on line feeds and words on ASCII whitespace. Lines are ordered by document id, then line
    number, and a removed line still counts as an earlier line. Lines with fewer than ``min_words`` words must
    match word for word, because a single edit would change too much of them. Blank lines are kept. A line of
    n words that shares a segment has about (2n)^k / k! variants, so keep ``max_edits`` small.

    Returns one row per document with ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and
    ``removed_lines`` (zero-based). A null or empty text is one blank line. See ``tarmac.llm`` for how null and
    duplicate ids, extra columns and empty tables are handled.
    """
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and less than min_words")
    texts = select_texts(docs)
    with stored_briefly(
        _with_line_text(_find_candidate_lines(texts, max_edits, min_words), texts)
    ) as lines:
        duplicates = stored(
            _verify_pairs(
                _find_earliest_variant_matches(lines, max_edits), lines, max_edits
            )
        )
    duplicates_by_doc = duplicates.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("line_no")).alias("removed_lines")
    )
    return (
        join_by_id(texts, duplicates_by_doc, "left")
        .withColumn("removed_lines", F.coalesce("removed_lines", F.array()))
        .mapInArrow(
            _remove_lines,
            "doc_id bigint, text string, n_lines int, removed_lines array<int>",
        )
        .select(
            "doc_id",
            "text",
            "n_lines",
            F.size("removed_lines").alias("n_removed"),
            "removed_lines",
        )
    )


def is_within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    if max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    first_mismatch = next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]), None
    )
    return first_mismatch is None or any(
        is_within_edit_distance(
            left[first_mismatch + left_skip :],
            right[first_mismatch + right_skip :],
            max_edits - 1,
        )
        for left_skip, right_skip in ((1, 1), (1, 0), (0, 1))
    )


class _Lines(NamedTuple):
    """Tokenized lines, with prefix sums for hashing any word span shifted by a given number of gaps."""

    first_word: np.ndarray
    n_words: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, max_edits: int) -> "_Lines":
        words = hash_words(Texts.of(column), WHITESPACE_BYTE_CLASSES)
        _, positions = counts_to_indices(words.counts)
        prefix_sums = np.zeros((max_edits + 1, len(positions) + 1), np.uint64)
        for gaps, row in enumerate(prefix_sums):
            np.cumsum(combine_hashes(words.values, positions + gaps), out=row[1:])
        return cls(words.offsets[:-1], words.counts, prefix_sums)

    def stretch(
        self,
        line_idx: np.ndarray,
        start: np.ndarray | int,
        end: np.ndarray,
        gaps: np.ndarray | int,
    ) -> np.ndarray:
        offset = self.first_word[line_idx]
        return self.sums[gaps, offset + end] - self.sums[gaps, offset + start]

    def segments(self, min_words: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield line indices, their segment keys and the variant gap count. A short line is a single segment."""
        short_idx = np.flatnonzero((self.n_words > 0) & (self.n_words < min_words))
        yield short_idx, self.stretch(short_idx, 0, self.n_words[short_idx], 0), 0
        n_segments = len(self.sums)
        for gaps, segment in np.ndindex(n_segments, n_segments):
            lengths = self.n_words + gaps
            for gaps_before in (
                [0]
                if segment == 0
                else [gaps] if segment == n_segments - 1 else range(gaps + 1)
            ):
                start = lengths * segment // n_segments - gaps_before
                end = lengths * (segment + 1) // n_segments - gaps_before
                line_idx = np.flatnonzero(
                    (self.n_words >= min_words) & (start >= 0) & (end <= self.n_words)
                )
                yield line_idx, combine_hashes(
                    self.stretch(line_idx, start[line_idx], end[line_idx], gaps_before),
                    lengths[line_idx],
                ), gaps

    def variants(self, gap_mask: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield line indices and keys for each unedited line, plus its g-gap variants if ``gap_mask`` has bit g set."""
        line_idx = np.arange(len(self.n_words))
        yield line_idx, combine_hashes(
            self.stretch(line_idx, 0, self.n_words, 0), self.n_words
        )
        line_idx = np.flatnonzero(gap_mask)
        cursor = np.zeros_like(line_idx)
        gaps = np.zeros_like(line_idx)
        prefix_hash = np.zeros(len(line_idx), np.uint64)
        for _ in range(len(self.sums) - 1):
            # Add wildcards left to right: even choices insert a gap before a word, odd choices delete the word.
            parent, choice = counts_to_indices(
                2 * (self.n_words[line_idx] - cursor) + 1
            )
            line_idx = line_idx[parent]
            cursor = cursor[parent]
            gaps = gaps[parent]
            prefix_hash = prefix_hash[parent] + self.stretch(
                line_idx, cursor, cursor + choice // 2, gaps
            )
            cursor = cursor + (choice + 1) // 2
            gaps = gaps + 1 - choice % 2
            key = combine_hashes(
                prefix_hash
                + self.stretch(line_idx, cursor, self.n_words[line_idx], gaps),
                self.n_words[line_idx] + gaps,
            )
            selected = np.flatnonzero((gap_mask[line_idx] >> gaps) & 1)
            yield line_idx[selected], key[selected]


def _find_candidate_lines(
    texts: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Find lines with a shared segment. Bit g of ``gap_counts`` is set if variants with g gaps may match."""

    def generate_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            doc_lines = pc.split_pattern(batch["text"], "\n")
            row_idx, line_no = counts_to_indices(doc_lines.value_lengths().to_numpy())
            lines = _Lines.of(doc_lines.flatten(), max_edits)
            line_hashes = lines.stretch(
                np.arange(len(row_idx)), 0, lines.n_words, 0
            ).view(np.int64)
            for line_idx, key, gaps in lines.segments(min_words):
                yield pa.record_batch(
                    {
                        "segment": key.view(np.int64),
                        "doc_id": batch["doc_id"].take(row_idx[line_idx]),
                        "line_no": line_no[line_idx].astype(np.int32),
                        "whole": line_hashes[line_idx],
                        "gaps": np.full(len(line_idx), gaps, np.int32),
                    }
                )

    schema = "segment bigint, doc_id bigint, line_no int, whole bigint, gaps int"
    with stored_briefly(texts.mapInArrow(generate_segments, schema)) as segments:
        lines_differ = (F.min("whole") != F.max("whole")).alias("lines_differ")
        shared_segments = aggregate_groups(
            segments,
            ["segment"],
            lines_differ,
            F.min("gaps").alias("fewest_gaps"),
            at_least=2,
        )
        may_match = F.col("lines_differ") & (
            F.col("gaps") + F.col("fewest_gaps") <= max_edits
        )
        gap_mask = F.bit_or(
            F.when(may_match, F.expr("shiftleft(1, gaps)")).otherwise(0)
        ).alias("gap_counts")
        return stored(
            salted_join(segments.drop("whole"), shared_segments, ["segment"])
            .groupBy(*_LINE_KEY)
            .agg(gap_mask)
        )


def _with_line_text(lines: DataFrame, texts: DataFrame) -> DataFrame:
    lines_by_doc = lines.groupBy("doc_id").agg(
        F.collect_list(F.struct("line_no", "gap_counts")).alias("wanted")
    )
    return (
        join_by_id(texts, lines_by_doc)
        .select(
            "doc_id", "wanted", F.explode(F.array(F.split("text", "\n"))).alias("lines")
        )
        .select("doc_id", "lines", F.inline("wanted"))
        .select(
            *_LINE_KEY,
            "gap_counts",
            F.col("lines")[F.col("line_no")].cast("binary").alias("line")
        )
    )


def _find_earliest_variant_matches(lines: DataFrame, max_edits: int) -> DataFrame:
    """Pair each line with the ``earliest`` line for each of its variants, excluding self-matches."""

    def generate_variants(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(
            batches, "line", max(2**19 >> 7 * max(max_edits - 1, 0), 1)
        ):
            for line_idx, key in _Lines.of(batch["line"], max_edits).variants(
                batch["gap_counts"].to_numpy()
            ):
                yield batch.select(_LINE_KEY).take(line_idx).append_column(
                    "variant", pa.array(key.view(np.int64))
                )

    with stored_briefly(
        lines.mapInArrow(
            generate_variants, "doc_id bigint, line_no int, variant bigint"
        )
    ) as variants:
        shared_variants = aggregate_groups(
            variants,
            ["variant"],
            F.min(F.struct(*_LINE_KEY)).alias("earliest"),
            at_least=2,
        )
        matches = salted_join(variants, shared_variants, ["variant"]).filter(
            F.struct(*_LINE_KEY) > F.col("earliest")
        )
        return stored(matches.select(*_LINE_KEY, "earliest").distinct())


def _verify_pairs(pairs: DataFrame, lines: DataFrame, max_edits: int) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "line"):
            line_pairs = zip(
                batch["line"].to_pylist(), batch["earlier_line"].to_pylist()
            )
            mask = [
                line == earlier
                or is_within_edit_distance(line.split(), earlier.split(), max_edits)
                for line, earlier in line_pairs
            ]
            yield batch.select(_LINE_KEY).filter(pa.array(mask))

    earlier_lines = lines.select(
        F.struct(*_LINE_KEY).alias("earliest"), F.col("line").alias("earlier_line")
    )
    pairs_with_text = salted_join(
        pairs.join(lines, _LINE_KEY),
        earlier_lines,
        ["earliest"],
        sizes=aggregate_groups(pairs, ["earliest"]),
    )
    return pairs_with_text.select(*_LINE_KEY, "line", "earlier_line").mapInArrow(
        verify, "doc_id bigint, line_no int"
    )


def _remove_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        doc_lines = pc.split_pattern(batch["text"], "\n")
        removed = batch["removed_lines"]
        doc_offsets = doc_lines.offsets.to_numpy()
        keep_mask = np.ones(doc_offsets[-1], bool)
        keep_mask[
            np.repeat(doc_offsets[:-1], removed.value_lengths().to_numpy())
            + removed.flatten().to_numpy()
        ] = False
        remaining = to_list_array(
            doc_lines.flatten().filter(keep_mask),
            counts_to_offsets(keep_mask)[doc_offsets],
        )
        text = pc.binary_join(remaining, pa.scalar("\n", batch["text"].type))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": text,
                "n_lines": doc_lines.value_lengths(),
                "removed_lines": removed,
            }
        )
