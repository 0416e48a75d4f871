"""Task-local suffix operations: grouping suffixes into runs by shared anchor, and sorting them."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tarmac.llm.arrays import (
    STEP,
    Texts,
    sliding_uint64_view,
    counts_to_indices,
    mix64,
    counts_to_offsets,
)

_BLOCK_BYTES = 2**16
_DIGIT_BYTES = 7
# Masks for the text bits of a digit, indexed by the bytes remaining in the string (8 means more than one digit).
_TEXT_MASKS = np.array(
    [2**64 - 2 ** (64 - 8 * min(remaining, _DIGIT_BYTES)) for remaining in range(9)],
    np.uint64,
)


class SuffixRuns(NamedTuple):
    """Runs of consecutive suffixes sharing an anchor. Each covers ``length`` bytes from ``start`` in text ``row``."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor_offset: np.ndarray
    anchor_hash: np.ndarray


def iter_anchored_runs(
    texts: Texts, prefix_bytes: int, anchor_bytes: int
) -> Iterator[SuffixRuns]:
    """Assign every suffix of at least ``prefix_bytes`` bytes to exactly one run.

    A suffix's anchor is its minimizer: the leftmost substring of length ``anchor_bytes`` with the smallest hash
    in its first ``prefix_bytes`` bytes. It depends only on that prefix, so equal prefixes have equal anchors.
    """
    start_limits = np.maximum(texts.offsets[1:] - prefix_bytes + 1, texts.offsets[:-1])
    text_boundaries = np.sort(np.concatenate([texts.offsets, start_limits]))
    for block_start in range(0, len(texts.data) - prefix_bytes + 1, _BLOCK_BYTES):
        hashes = _sliding_hashes(
            texts.data[block_start : block_start + _BLOCK_BYTES + prefix_bytes - 1],
            anchor_bytes,
        )
        minimizers = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(1, prefix_bytes - anchor_bytes + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        is_boundary = np.ones(len(minimizers) + 1, bool)
        is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
        is_boundary[
            text_boundaries[
                slice(
                    *np.searchsorted(
                        text_boundaries, [block_start, block_start + len(minimizers)]
                    )
                )
            ]
            - block_start
        ] = True
        run_offsets = np.flatnonzero(is_boundary)
        row = (
            np.searchsorted(texts.offsets, block_start + run_offsets[:-1], "right") - 1
        )
        valid_runs = np.flatnonzero(block_start + run_offsets[:-1] < start_limits[row])
        row = row[valid_runs]
        run_starts = run_offsets[valid_runs]
        anchor_starts = minimizers[run_starts].astype(np.uint32)
        length = np.diff(run_offsets)[valid_runs] + prefix_bytes - 1
        yield SuffixRuns(
            row,
            block_start + run_starts - texts.offsets[row],
            length,
            anchor_starts - run_starts,
            hashes[anchor_starts],
        )


def multikey_quicksort(
    data: bytes, starts: np.ndarray, ends: np.ndarray, group_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings ``data[start:end]`` within each ``group_offsets`` range (Bentley and Sedgewick, 1997).

    Returns the stable sort indices and a mask, in sorted order, of the strings that equal their predecessor.
    Each partition is split three ways on a seven-byte digit, and only the strings equal to the pivot advance
    to the next digit. The split is vectorized across all unsorted partitions.
    """
    uint64_view = sliding_uint64_view(data)
    rng = np.random.default_rng(0)
    order = np.empty(len(starts), np.int64)
    is_duplicate = np.zeros(len(starts), bool)
    indices = np.arange(len(starts))
    partition_starts = group_offsets[:-1]
    sizes = np.diff(group_offsets)
    depths = np.zeros_like(sizes)
    is_sorted = sizes < 2
    while True:
        output_mask = np.repeat(is_sorted, sizes)
        partition, rank = counts_to_indices(sizes[is_sorted])
        output_positions = partition_starts[is_sorted][partition] + rank
        order[output_positions], is_duplicate[output_positions] = (
            indices[output_mask],
            rank > 0,
        )
        indices = indices[~output_mask]
        partition_starts = partition_starts[~is_sorted]
        sizes = sizes[~is_sorted]
        depths = depths[~is_sorted]
        if len(indices) == 0:
            return order, is_duplicate

        position = starts[indices] + np.repeat(depths, sizes)
        remaining = np.minimum(ends[indices] - position, 8)
        digits = (
            uint64_view[position].byteswap() & _TEXT_MASKS[remaining]
        ) | remaining.view(np.uint64)
        offsets = counts_to_offsets(sizes)[:-1]
        pivots = digits[offsets + rng.integers(sizes)]
        item_pivots = np.repeat(pivots, sizes)
        is_less = digits < item_pivots
        is_equal = digits == item_pivots
        n_less = np.add.reduceat(is_less, offsets)
        n_equal = np.add.reduceat(is_equal, offsets)

        indices = np.concatenate(
            [indices[is_less], indices[is_equal], indices[digits > item_pivots]]
        )
        partition_starts = np.concatenate(
            [
                partition_starts,
                partition_starts + n_less,
                partition_starts + n_less + n_equal,
            ]
        )
        depths = np.concatenate([depths, depths + _DIGIT_BYTES, depths])
        sizes = np.concatenate([n_less, n_equal, sizes - n_less - n_equal])
        is_sorted = sizes < 2
        is_sorted[len(pivots) : 2 * len(pivots)] |= (pivots & 0xFF) <= _DIGIT_BYTES


def _sliding_hashes(data: bytes, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` bytes."""
    initial_width = min(width, 8)
    hashes = mix64(
        sliding_uint64_view(data)[: len(data) - initial_width + 1]
        << 8 * (8 - initial_width)
    )
    for step in _doubling_steps(initial_width, width):
        hashes = hashes[:-step] * np.uint64(pow(int(STEP), step, 2**64)) + hashes[step:]
    return hashes


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from ``width`` to ``target_width``, combining two windows per step."""
    while width < target_width:
        yield (step := min(width, target_width - width))
        width += step
