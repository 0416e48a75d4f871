"""Shingle sets and their sketches: MinHash signatures, and parity bitmaps that bound the symmetric difference."""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tarmac.llm.arrays import (
    WHITESPACE_BYTE_CLASSES,
    STEP,
    HashLists,
    Texts,
    counts_to_indices,
    mix64,
    counts_to_offsets,
    hash_words,
)


def extract_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of ``width`` words, with ASCII letters lowercased.

    A text with fewer than ``width`` words has one shingle, and a blank text has none.
    """
    words = text.lower().split()
    return set(zip(*(words[i:] for i in range(min(width, len(words))))))


def hash_shingles(column: pa.Array, width: int) -> HashLists:
    """Return the sorted hashes of each text's shingles, as defined by ``extract_shingles``."""
    words = hash_words(Texts.of(column).lower(), WHITESPACE_BYTE_CLASSES)
    n_shingles = np.maximum(words.counts - width + 1, words.counts > 0)
    row_idx, positions = counts_to_indices(n_shingles)
    shingle_start = words.offsets[row_idx] + positions
    text_end = words.offsets[row_idx + 1]
    hashes = np.zeros(len(row_idx), np.uint64)
    for i in range(width):
        hashes = hashes * STEP + np.where(
            shingle_start + i < text_end,
            words.values.take(shingle_start + i, mode="clip"),
            0,
        )
    hashes = mix64(hashes)
    offsets = counts_to_offsets(n_shingles)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    distinct_mask = (positions == 0) | (hashes != np.roll(hashes, 1))
    return HashLists(hashes[distinct_mask], counts_to_offsets(distinct_mask)[offsets])


def compute_signatures(shingle_sets: HashLists, n_hashes: int) -> np.ndarray:
    """Compute one MinHash signature per set using ``n_hashes`` multiplicative hashes. Empty sets get all zeros."""
    non_empty = np.flatnonzero(shingle_sets.counts)
    starts = shingle_sets.offsets[non_empty]
    values = shingle_sets.values.astype(np.uint32) | 1
    multipliers = (
        mix64(np.arange(1, n_hashes + 1, dtype=np.uint64) * STEP).astype(np.uint32) | 1
    )
    signatures = np.zeros((n_hashes, len(shingle_sets.counts)), np.uint64)
    permuted = np.empty_like(values)
    for row, multiplier in zip(signatures, multipliers):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    return signatures.T


def set_digest(hashes: np.ndarray) -> bytes:
    return hashlib.sha256(hashes.tobytes()).digest()[:16]


def parity_bits(hashes: np.ndarray) -> bytes:
    """Build a parity bitmap in which each element flips the bit selected by its hash.

    The size is a power of two, with two to four bits per element and a minimum of 64 bits.
    """
    n_bits = max(1 << (2 * len(hashes) - 1).bit_length(), 64)
    return np.packbits(
        np.bincount((hashes & (n_bits - 1)).astype(np.int64), minlength=n_bits) & 1
    ).tobytes()


def symmetric_difference_lower_bound(left: bytes, right: bytes) -> int:
    """Return a lower bound on the size of two sets' symmetric difference, given their ``parity_bits``.

    Shared elements cancel out when the bitmaps are XORed.
    """
    size = min(len(left), len(right))
    xor_bits = 0
    concatenated = left + right
    for start in range(0, len(concatenated), size):
        xor_bits ^= int.from_bytes(concatenated[start : start + size])
    return xor_bits.bit_count()
