"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Callable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tarmac.llm.arrays import (
    Texts,
    rebatch_by_size,
    counts_to_indices,
    counts_to_offsets,
)
from tarmac.llm.corpus import select_texts

_TOKEN_ID_DTYPE = np.dtype("<u4")
_WORD_CACHE_SIZE = 500_000
_WORDS_PER_CALL = 512
_SEPARATOR = " \x07 "
# A plain word is Latin-1 letters, which Unicode normalization preserves, plus optional trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"


class _Encoder:
    """Caching tokenizer wrapper that runs in a Python worker.

    A tokenizer that marks word ends and drops whitespace encodes words independently of their context. In that
    case each distinct word is encoded once and stored in a bounded cache. If the tokenizer is also
    case-insensitive and splits on punctuation, "Word", "word," and "word." share the encoding of their stem.
    """

    def __init__(
        self, tokenizer: Tokenizer, word_ends: np.ndarray, known: dict[str, bytes]
    ) -> None:
        self._tokenizer = tokenizer
        self._word_ends = word_ends
        self._known = known
        self._by_word = word_ends.any() and not self._whole(" \t\n\v\f\r")
        normalizes_words = all(
            self._whole(f"Zéq{mark}") == self._whole(f"zéq {mark}")
            for mark in _PUNCTUATION
        )
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._by_stem = normalizes_words and all(
            token.content.strip(_LETTERS + _PUNCTUATION) for token in added_tokens
        )
        self._separator = np.frombuffer(self._whole(_SEPARATOR), _TOKEN_ID_DTYPE)

    def encode(self, texts: pa.Array) -> Texts:
        """Return the token ids of each text as bytes."""
        if not self._by_word:
            return Texts.of(
                pa.array(
                    [self._whole(text) for text in texts.to_pylist()], pa.large_binary()
                )
            )
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        encoded_words = Texts.of(self._words(words.dictionary).take(words.indices))
        return Texts(
            encoded_words.data, encoded_words.offsets[word_lists.offsets.to_numpy()]
        )

    def _words(self, words: pa.Array) -> pa.Array:
        is_plain = (
            pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & self._by_stem
        )
        plain_words = words.filter(is_plain)
        stems = pc.ascii_rtrim(plain_words, _PUNCTUATION)
        punctuation = pc.utf8_ltrim(plain_words, _LETTERS)
        encoded_parts = self._remembered(
            pc.ascii_lower(stems), self._stems
        ), self._remembered(punctuation, self._separated)
        plain_ids = pc.binary_join_element_wise(
            *encoded_parts, pa.scalar(b"", pa.large_binary())
        )
        other_ids = self._remembered(words.filter(~is_plain), self._separated)
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, other_ids]).take(indices)

    def _remembered(
        self, words: pa.Array, encode: Callable[[list[str]], list[bytes]]
    ) -> pa.Array:
        """Return the token ids of each word, encoding only the distinct words missing from the cache."""
        words = words.dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._known.get, distinct_words))
        for miss_indices in batched(
            [index for index, cached in enumerate(ids) if cached is None],
            _WORDS_PER_CALL,
        ):
            for index, encoded in zip(
                miss_indices, encode([distinct_words[index] for index in miss_indices])
            ):
                ids[index] = encoded
                if len(self._known) < _WORD_CACHE_SIZE and len(encoded) <= 64:
                    self._known[distinct_words[index]] = encoded
        return pa.array(ids, pa.large_binary()).take(words.indices)

    def _stems(self, stems: list[str]) -> list[bytes]:
        """Encode alphabetic stems in one call. Only the last token of each stem has an end-of-word marker."""
        ids = self._ids(" ".join(stems))
        return self._cut(stems, ids, np.flatnonzero(self._word_ends[ids]) + 1, 0)

    def _separated(self, words: list[str]) -> list[bytes]:
        """Encode arbitrary words in one call by appending a separator to each."""
        ids = self._ids(_SEPARATOR.join([*words, ""]))
        return self._cut(words, ids, np.flatnonzero(np.isin(ids, self._separator)), 1)

    def _cut(
        self, words: list[str], ids: np.ndarray, ends: np.ndarray, gap: int
    ) -> list[bytes]:
        """Split ``ids`` into words ``gap`` tokens apart. Encode words individually unless each has exactly one end."""
        if len(ends) != len(words):
            return list(map(self._whole, words))
        data = ids.tobytes()
        gap_bytes = gap * _TOKEN_ID_DTYPE.itemsize
        return [
            data[prev_end + gap_bytes : end]
            for prev_end, end in pairwise(
                [-gap_bytes, *(ends * _TOKEN_ID_DTYPE.itemsize).tolist()]
            )
        ]

    def _whole(self, text: str) -> bytes:
        return self._ids(text).tobytes()

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, _TOKEN_ID_DTYPE)


def _word_ends(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask, indexed by token id, of the tokens that have the end-of-word suffix."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
    is_word_end[
        [
            token_id
            for token, token_id in vocabulary.items()
            if suffix and token.endswith(suffix)
        ]
    ] = True
    return is_word_end


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize into rows of ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids`` (little-endian uint32).

    Each document is encoded using the ``tokenizers`` file, without adding special tokens, and ``end_id`` is
    appended, so null or empty text yields one token. Only documents longer than ``max_tokens`` are split, into
    pieces of that length plus a remainder. The file is read once and broadcast to the executors. See
    ``tarmac.llm`` for the handling of missing and duplicate ids, extra columns and empty tables.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Each worker loads a broadcast value only once, so the word cache is shared across its tasks.
    encoder_state = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, _word_ends(tokenizer), {})
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(*encoder_state.value)
        for batch in rebatch_by_size(batches, size=2**22):
            encoded = encoder.encode(batch["text"])
            ids = np.insert(
                np.frombuffer(encoded.data, _TOKEN_ID_DTYPE),
                encoded.offsets[1:] // _TOKEN_ID_DTYPE.itemsize,
                end_id,
            )
            n_tokens = np.diff(encoded.offsets) // _TOKEN_ID_DTYPE.itemsize + 1
            row, piece = counts_to_indices(-(-n_tokens // max_tokens))
            length = np.minimum(n_tokens[row] - piece * max_tokens, max_tokens)
            buffers = [
                None,
                pa.py_buffer(_TOKEN_ID_DTYPE.itemsize * counts_to_offsets(length)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": piece * max_tokens,
                    "length": length,
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(row), buffers
                    ).cast(pa.binary()),
                }
            )

    return select_texts(docs).mapInArrow(
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )
