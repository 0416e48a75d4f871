"""Executor-side NumPy helpers for processing Arrow text batches as bytes, words and hashes."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

# Byte-to-class lookup tables. A word is a run of bytes with the same nonzero class.
WHITESPACE_BYTE_CLASSES = bytes(
    0 if bytes([byte]).isspace() else 1 for byte in range(256)
)
ALPHANUMERIC_BYTE_CLASSES = bytes(
    1 if byte > 127 or bytes([byte]).isalnum() else 0 for byte in range(256)
)
PUNCTUATION_BYTE_CLASSES = bytes(
    2 * is_non_space - is_alnum
    for is_non_space, is_alnum in zip(
        WHITESPACE_BYTE_CLASSES, ALPHANUMERIC_BYTE_CLASSES
    )
)

# The increment and the two multipliers of the SplitMix64 generator.
STEP, _FIRST_FACTOR, _SECOND_FACTOR = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class Texts(NamedTuple):
    """Texts stored in a contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from an Arrow string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased and all other bytes unchanged."""
        return self._replace(data=self.data.lower())

    def column(self) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())

    def cut(
        self, row_indices: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "Texts":
        """Extract short, possibly overlapping byte slices from the texts."""
        max_length = int(lengths.max(initial=1))
        windows = sliding_window_view(
            np.frombuffer(self.data + bytes(max_length), np.uint8), max_length
        )
        slices = windows[self.offsets[row_indices] + starts][
            np.arange(max_length, dtype=lengths.dtype) < lengths[:, None]
        ]
        return Texts(slices.tobytes(), counts_to_offsets(lengths))


class HashLists(NamedTuple):
    """One list of 64-bit hashes per text, stored as a flat array with offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 2**19
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about ``size`` bytes of text to bound memory usage. Individual texts are never split."""
    for batch in batches:
        byte_offsets = counts_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        split_indices = np.flatnonzero(np.diff(byte_offsets // size, prepend=-1))
        for start, end in pairwise([*split_indices, batch.num_rows]):
            yield batch.slice(start, end - start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in a flat array, followed by the final end offset."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's parent list index and its position within that list."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - counts_to_offsets(counts)[parent_indices],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_FACTOR
    values = (values ^ (values >> 27)) * _SECOND_FACTOR
    return values ^ (values >> 31)


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash each ordered (hash, integer) pair."""
    return mix64(hashes + values.astype(np.uint64) * STEP)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding the end of the data."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def hash_words(texts: Texts, class_table: bytes) -> HashLists:
    """Return each text's word hashes in order. Words are hashed in full, regardless of length."""
    byte_classes = np.frombuffer(texts.data.translate(class_table), np.uint8)
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[word_runs]
    lengths = np.diff(boundaries)[word_runs]

    word_indices, chunk_indices = counts_to_indices((lengths + 7) >> 3)
    remaining_bytes = lengths[word_indices] - 8 * chunk_indices
    excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
    chunk_hashes = combine_hashes(
        mix64(
            sliding_uint64_view(texts.data)[starts[word_indices] + 8 * chunk_indices]
            << excess_bits
        ),
        remaining_bytes,
    )
    prefix_sums = np.cumsum(chunk_hashes)[remaining_bytes <= 8]
    return HashLists(
        np.diff(prefix_sums, prepend=np.uint64(0)),
        np.searchsorted(starts, texts.offsets),
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
