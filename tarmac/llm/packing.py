"""Bin-pack token pieces into sequences using exact subset-sum matches, then best-fit decreasing.

Pieces of the same length are interchangeable, so the packing plan is built from a histogram of piece lengths.
The histogram has at most ``max_tokens`` entries regardless of corpus size, and planning globally lets any piece
fill a gap left by any other. The plan is a list of patterns, each with the number of sequences that use it.
Spark ranks the pieces within each length and joins them to the placements derived from those patterns.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.groups import with_group_row_number
from tarmac.llm.scratch import stored

_MAX_COMPLEMENT_PIECES = 3
_PLACEMENT_SCHEMA = pa.schema(
    dict.fromkeys(
        ["length", "first_rank", "end_rank", "sequence", "copies", "offset"], pa.int64()
    )
)


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences. ``pieces`` maps each piece length to its count per sequence."""

    pieces: Counter
    repeats: int


def pack_pieces(pieces: DataFrame, max_tokens: int = 2048) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and contiguous ``offset``, replacing those columns if present.

    ``pieces`` must be unique on ``doc_id`` and ``piece``, as produced by ``tokenize_into_pieces``. Other columns are
    preserved. Equal-length pieces are ordered by a hash of that key, so the result is independent of partitioning.
    Empty input returns no rows. Raises ValueError if any ``length`` is null or outside 1 to ``max_tokens``.
    """
    spark, row = pieces.sparkSession, F.col("row")
    rows = stored(
        pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    )
    rows = rows.select(
        "row",
        row["doc_id"].alias("doc_id"),
        row["piece"].alias("piece"),
        row["length"].alias("size"),
    )
    valid_length = F.when(F.col("size").between(1, max_tokens), F.col("size"))
    counts = dict(rows.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {max_tokens}")

    # Safe to broadcast: the number of patterns and placements is bounded by ``max_tokens``, not by data volume.
    placements = spark.createDataFrame(
        pa.Table.from_pylist(
            [*_places(plan_sequences(counts, max_tokens))], _PLACEMENT_SCHEMA
        )
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    join_condition = (
        (F.col("size") == F.col("length"))
        & (relative_rank >= 0)
        & (F.col("rank") < F.col("end_rank"))
    )
    return (
        with_group_row_number(rows, "size", ["doc_id", "piece"], "rank")
        .join(F.broadcast(placements), join_condition)
        .select(
            "row.*",
            (
                F.col("sequence")
                + F.call_function("div", relative_rank, F.col("copies"))
            ).alias("sequence_id"),
            (F.col("offset") + relative_rank % F.col("copies") * F.col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated binary ``ids`` and ordered ``doc_ids`` and ``offsets``."""
    pieces = F.col("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "pieces"
            )
        )
        .select(
            "sequence_id",
            F.aggregate(
                pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            pieces["doc_id"].alias("doc_ids"),
            pieces["offset"].alias("offsets"),
        )
    )


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that together cover ``counts[length]`` pieces of each length.

    Each sequence starts with the longest remaining piece and greedily adds the longest that fits until up to three
    pieces fill the gap exactly. The pattern is then repeated as often as the counts allow, which exhausts or nearly
    exhausts one length. Pieces from sequences that cannot be filled exactly are repacked with best-fit decreasing.
    """
    available = _SubsetSumIndex(counts, capacity)
    full_patterns = []
    residuals = Counter()
    while lengths := available.take_longest(capacity):
        pieces, gap = Counter(), capacity
        while lengths:
            pieces.update(lengths)
            gap -= sum(lengths)
            lengths = available.take_complement(gap) or available.take_longest(gap)
        extra_repeats = min(
            available.count(length) // copies for length, copies in pieces.items()
        )
        for length, copies in pieces.items():
            available.add(length, -extra_repeats * copies)
        if gap == 0:
            full_patterns.append(PackingPattern(pieces, extra_repeats + 1))
        else:
            residuals.update(
                {
                    length: (extra_repeats + 1) * copies
                    for length, copies in pieces.items()
                }
            )
    return full_patterns + best_fit_decreasing(residuals, capacity)


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign pieces, longest first, to the smallest gap that fits. Identical sequences are filled as a batch."""
    patterns_by_gap: dict[int, list[PackingPattern]] = defaultdict(list)
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap = min(
                (
                    gap
                    for gap, patterns in patterns_by_gap.items()
                    if patterns and gap >= length
                ),
                default=capacity,
            )
            pieces, repeats = (
                patterns_by_gap[gap].pop()
                if gap < capacity
                else PackingPattern(Counter(), remaining)
            )
            copies = min(gap // length, remaining)
            n_filled = min(repeats, remaining // copies)
            patterns_by_gap[gap - copies * length].append(
                PackingPattern(pieces + Counter({length: copies}), n_filled)
            )
            if pieces and n_filled < repeats:
                patterns_by_gap[gap].append(PackingPattern(pieces, repeats - n_filled))
            remaining -= n_filled * copies
    return [pattern for patterns in patterns_by_gap.values() for pattern in patterns]


class _SubsetSumIndex:
    """Counts of unassigned pieces, with an incrementally maintained subset-sum table over their lengths.

    ``_ways[n, total]`` counts the subsets of n available pieces (up to three) whose lengths sum to ``total``.
    The table is indexed directly by sum. No subset needs more than three pieces of a length, so only those are indexed.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self._counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_COMPLEMENT_PIECES + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.add(length, count)

    def count(self, length: int) -> int:
        return int(self._counts[length])

    def add(self, length: int, delta: int) -> None:
        n_indexed = min(self.count(length), _MAX_COMPLEMENT_PIECES)
        self._counts[length] += delta
        indexed_delta = min(self.count(length), _MAX_COMPLEMENT_PIECES) - n_indexed
        for _ in range(indexed_delta):
            for size in range(_MAX_COMPLEMENT_PIECES, 0, -1):
                self._ways[size, length:] += self._ways[size - 1, :-length]
        for _ in range(-indexed_delta):
            for size in range(1, _MAX_COMPLEMENT_PIECES + 1):
                self._ways[size, length:] -= self._ways[size - 1, :-length]

    def take_longest(self, gap: int) -> list[int]:
        longest_fit = np.flatnonzero(self._counts[: gap + 1])[-1:].tolist()
        for length in longest_fit:
            self.add(length, -1)
        return longest_fit

    def take_complement(self, gap: int) -> list[int]:
        """Remove the fewest pieces (at most three) that sum to ``gap`` and return their lengths, or [] if none do."""
        sizes = np.flatnonzero(self._ways[1:, gap]) + 1
        return self._take(int(sizes[0]), gap) if len(sizes) else []

    def _take(self, size: int, total: int) -> list[int]:
        """Remove ``size`` pieces summing to ``total``, preferring similar lengths to save short pieces for small gaps."""
        if size == 0:
            return []
        lengths = np.arange(-(-total // size), total + 1)
        lengths = lengths[
            (self._counts[lengths] > 0) & (self._ways[size - 1, total - lengths] > 0)
        ]
        for length in lengths.tolist():
            self.add(length, -1)
            if self._ways[size - 1, total - length]:
                return [length, *self._take(size - 1, total - length)]
            self.add(length, 1)
        raise AssertionError("The index lists a sum that the pieces do not make")


def _places(patterns: list[PackingPattern]) -> Iterator[dict]:
    """Yield one placement per pattern and length, mapping a range of piece ranks to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for pieces, repeats in patterns:
        offset = 0
        for length, copies in sorted(pieces.items(), reverse=True):
            end_rank = next_rank[length] + copies * repeats
            yield dict(
                zip(
                    _PLACEMENT_SCHEMA.names,
                    (length, next_rank[length], end_rank, sequence_id, copies, offset),
                )
            )
            next_rank[length] = end_rank
            offset += length * copies
        sequence_id += repeats
