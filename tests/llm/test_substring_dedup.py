import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarmac.llm.arrays import counts_to_offsets
from tarmac.llm.queries import read_corpus_table, repeated_substrings
from tarmac.llm.substring_dedup import remove_repeated_substrings
from tarmac.llm.suffixes import multikey_quicksort
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    prose,
)


def brute_force_substring_dedup(texts: dict, min_length: int) -> dict[int, tuple]:
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", duplicate_mask)
        ]
        result[doc_id] = (
            len(data),
            spans,
            bytes(byte for byte, masked in zip(data, duplicate_mask) if not masked),
        )
    return result


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = brute_force_substring_dedup(
        collect_by_id(read_corpus_table(spark, sample_dir), "text"), 100
    )
    result = repeated_substrings(spark, sample_dir)
    assert collect_by_id(result, *result.columns[1:]) == {
        doc_id: (
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, (n_bytes, spans, deduplicated) in expected.items()
    }


def test_handles_min_length_overlaps_and_document_boundaries(spark):
    texts = {
        1: "abcde",
        2: "fghij",
        3: "-abcd+cdefg",
        4: "=abcde=fghij",
        5: "zzzzz",
        6: "yyyyyy",
    }
    deduplicated = collect_by_id(
        remove_repeated_substrings(documents(spark, texts), 5), "kept"
    )
    assert deduplicated == {
        1: b"abcde",
        2: b"fghij",
        3: b"-abcd+cdefg",
        4: b"==",
        5: b"zzzzz",
        6: b"y",
    }


@pytest.mark.parametrize("size", [1, 13, 100])
def test_passages_spanning_many_buckets_match_brute_force(spark, size):
    rng, passage = random.Random(size), prose(0, 60)
    texts = [
        f"{prose(seed, seed % 30)} {passage[seed % 50 :]} {prose(-seed, seed % 20)}"
        for seed in range(1, 150)
    ]
    texts += [
        apply_random_edits(prose(500, 200), seed, seed % 6) for seed in range(40)
    ] + [prose(600, 18)] * 300
    texts += ["".join(rng.choices("ab\0", [30, 1, 1], k=400)) for _ in range(20)]
    texts = dict(zip(rng.sample(range(10_000), len(texts)), texts))
    result = remove_repeated_substrings(
        documents(spark, texts), size, bucket_runs=30_000 // size
    )
    assert collect_by_id(
        result, "n_bytes", "spans", "kept"
    ) == brute_force_substring_dedup(texts, size)


def test_long_single_character_run_keeps_first_byte(spark):
    result = remove_repeated_substrings(documents(spark, {1: "a" * 300_000 + "end"}))
    assert collect_by_id(result, "spans", "kept") == {
        1: ([{"start": 1, "end": 300_000}], b"aend")
    }


def test_edge_case_documents_match_brute_force(spark):
    result = remove_repeated_substrings(make_edge_case_documents(spark))
    assert collect_by_id(
        result, "n_bytes", "spans", "kept"
    ) == brute_force_substring_dedup(EDGE_CASE_TEXTS, 100)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"", b"\0", b"a", b"\xff", b"a" * 7]), max_size=6
        ).map(b"".join)
    )
)
def test_multikey_quicksort_is_stable(strings):
    offsets = counts_to_offsets(np.array([len(string) for string in strings], np.int64))
    order, is_tied = multikey_quicksort(
        b"".join(strings), offsets[:-1], offsets[1:], np.array([0, len(strings)])
    )
    assert order.tolist() == sorted(range(len(strings)), key=strings.__getitem__)
    assert is_tied.tolist() == [
        prev == curr for prev, curr in zip([None, *sorted(strings)], sorted(strings))
    ]
