import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from tarmac.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_pieces,
    plan_sequences,
)
from tarmac.llm.queries import packed_sequences, read_corpus_table
from tarmac.llm.tokens import tokenize_into_pieces
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_edge_case_documents,
    prose,
)


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_expected_pieces(
    texts: dict, tokenizer_path: str, max_len: int
) -> dict[tuple, bytes]:
    """Encode each text in full and return the token ids keyed by (doc_id, piece, start)."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = {}
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        pieces |= {
            (doc_id, start // max_len, start): ids[start : start + max_len].tobytes()
            for start in range(0, len(ids), max_len)
        }
    return pieces


def count_gapless_sequences(rows: list, capacity: int) -> int:
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_packs_entire_sample_with_little_padding(spark, sample_dir):
    rows = packed_sequences(spark, sample_dir).collect()
    expected = compute_expected_pieces(
        collect_by_id(read_corpus_table(spark, sample_dir), "text"),
        get_tokenizer_path(),
        2048,
    )
    assert sorted(row[:5] for row in rows) == sorted(
        (*key, len(ids) // 4, zlib.crc32(ids)) for key, ids in expected.items()
    )
    assert (
        count_gapless_sequences(rows, 2048)
        <= sum(row.length for row in rows) / 2048 + 2
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_token_ids_match_full_text_encoding(spark, name):
    rows = pack_pieces(
        tokenize_into_pieces(
            make_edge_case_documents(spark), get_tokenizer_path(name), 100
        ),
        100,
    ).collect()
    assert {row[:3]: row.ids for row in rows} == compute_expected_pieces(
        EDGE_CASE_TEXTS, get_tokenizer_path(name), 100
    )
    count_gapless_sequences(rows, 100)


def test_per_word_encoding_matches_full_text_encoding(spark):
    rng = random.Random(0)
    alphabet = [*"aAsΣİ1.' \t\n\v\f\r\x07\x1c\x85  ̸́가😀", "<|endoftext|>", "'ll"]
    texts = {
        doc_id: "".join(rng.choices(alphabet, k=doc_id % 30)) for doc_id in range(2000)
    }
    rows = tokenize_into_pieces(documents(spark, texts), get_tokenizer_path()).collect()
    assert {row[:3]: row.ids for row in rows} == compute_expected_pieces(
        texts, get_tokenizer_path(), 2048
    )


@pytest.mark.parametrize("added", [[], [AddedToken("Ja.", normalized=False)]])
def test_stem_reuse_across_word_variants_preserves_token_ids(spark, tmp_path, added):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    tokenizer_path = str(tmp_path / "tokenizer.json")
    tokenizer.add_tokens(added)
    tokenizer.save(tokenizer_path)
    template = "{0} J{0} j{0} J{0}. {0}A,! A{0}z?; .{0} A.{0} it'{0}: <|ENDOFTEXT|>{0}"
    texts = {
        code_point: template.format(chr(code_point)) for code_point in range(0x1000)
    }
    rows = tokenize_into_pieces(documents(spark, texts), tokenizer_path).collect()
    assert {row[:3]: row.ids for row in rows} == compute_expected_pieces(
        texts, tokenizer_path, 2048
    )


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    texts = {
        doc_id: prose(doc_id, doc_id % 40) if doc_id % 3 else "a hot length"
        for doc_id in range(600)
    }
    packed = pack_pieces(
        tokenize_into_pieces(documents(spark, texts), get_tokenizer_path(), 64), 64
    )
    rows = packed.collect()
    sequences = collect_by_id(assemble_sequences(packed), "ids")
    assert count_gapless_sequences(rows, 64) == len(sequences)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_preserves_extra_columns_and_rejects_oversized_pieces(spark):
    pieces = spark.range(1, 4).select(
        F.col("id").alias("doc_id"),
        F.lit(0).alias("piece"),
        F.col("id").alias("length"),
    )
    conflicting_df = pieces.withColumns(
        {name: F.lit(name) for name in ("rank", "size", "row", "copies", "offset")}
    )
    rows = pack_pieces(conflicting_df, 3).collect()
    assert count_gapless_sequences(rows, 3) == 2
    assert {(row.rank, row.size, row.row, row.copies) for row in rows} == {
        ("rank", "size", "row", "copies")
    }
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(pieces, 2)


def test_exact_fit_uses_fewer_sequences_than_best_fit_decreasing():
    length_counts = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert (
        sum(repeats for _, repeats in best_fit_decreasing(length_counts, 100)) == 1100
    )
    assert sum(repeats for _, repeats in plan_sequences(length_counts, 100)) == 900


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_packs_each_piece_once_within_capacity(length_counts):
    for plan in (
        plan_sequences(length_counts, 40),
        best_fit_decreasing(length_counts, 40),
    ):
        packed_counts = Counter()
        for pieces, repeats in plan:
            assert repeats > 0 and 0 < sum(pieces.elements()) <= 40
            packed_counts.update(
                {length: copies * repeats for length, copies in pieces.items()}
            )
        assert packed_counts == length_counts
