import math
import random
import re

import pytest

from tarmac.llm.decontamination import find_contamination
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    prose,
    table,
    with_conflicting_columns,
)


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(
    text: str | None,
    items: list[tuple],
    size: int = 10,
    width: int = 3,
    containment: float = 1.0,
):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text))
        for item_id, item_text in items
        if split_words(item_text)
    ):
        window_len = min(size, len(item_words))
        ngram_len = min(width, window_len)
        for item_start in range(len(item_words) - window_len + 1):
            for doc_start in range(len(words) - window_len + 1):
                offsets = range(window_len - ngram_len + 1)
                n_matches = sum(
                    words[doc_start + i :][:ngram_len]
                    == item_words[item_start + i :][:ngram_len]
                    for i in offsets
                )
                if n_matches >= math.ceil(containment * len(offsets)):
                    hit_positions.update(range(doc_start, doc_start + window_len))
                    matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in matched_ids if item_id is not None),
    )


def test_window_matching_boundary_cases(spark):
    items = [
        (9, "a b c d e f g h i j k"),
        (10, "Short item"),
        (11, "École"),
        (12, "?!"),
        (13, None),
    ]
    texts = {
        1: "x A-b_c, d e f g h i J x",
        2: "a b c d e f g h i",
        3: "short ITEM a b c d e f g h i j k short item",
        4: "école shortitem",
        5: "École",
    }
    result = find_contamination(
        documents(spark, texts), table(spark, "benchmark", items)
    )
    assert collect_by_id(result, "n_words", "n_hit", "item_ids") == {
        1: (12, 10, ["9"]),
        2: (9, 0, []),
        3: (15, 15, ["10", "9"]),
        4: (2, 0, []),
        5: (1, 1, ["11"]),
    }
    assert collect_by_id(result, "occurrences")[1] == [{"start": 1, "length": 10}]


@pytest.mark.parametrize(
    "size, width, containment", [(10, 3, 1.0), (5, 1, 1.0), (6, 8, 1.0), (9, 2, 0.5)]
)
def test_random_texts_match_brute_force_without_broadcasts(
    strained, size, width, containment
):
    rng = random.Random(size)
    items = [(item_id, prose(item_id, 1 + item_id)) for item_id in range(16)]
    items += [(100 + i, " ".join(rng.choices("ab", k=12))) for i in range(3)]
    texts = {doc_id: " ".join(rng.choices("ab", k=40)) for doc_id in range(20)}
    for doc_id in range(20, 70):
        texts[doc_id] = (
            f"{prose(doc_id, doc_id % 4)} {apply_random_edits(rng.choice(items)[1], doc_id, doc_id % 3)}"
        )
    benchmark = table(strained, "benchmark", items)
    result = find_contamination(
        documents(strained, texts), benchmark, size, width, containment
    )
    expected = {
        doc_id: brute_force_contamination(text, items, size, width, containment)
        for doc_id, text in texts.items()
    }
    assert collect_by_id(result, "n_words", "n_hit", "item_ids") == expected


def test_handles_edge_case_rows(spark):
    suffix = " ".join(EDGE_CASE_TEXTS[6].split()[-11:])
    items = [
        (1, suffix),
        (1, suffix),
        (1, prose(1, 10)),
        (None, "ONE"),
        (2, None),
        (3, ""),
    ]
    result = find_contamination(
        make_edge_case_documents(spark),
        with_conflicting_columns(table(spark, "benchmark", items)),
    )
    actual = collect_by_id(result, "n_words", "n_hit", "item_ids")
    assert actual.pop(6) == (30_000, 11, ["1"])
    assert actual == {
        doc_id: brute_force_contamination(text, items)
        for doc_id, text in EDGE_CASE_TEXTS.items()
        if doc_id != 6
    }


def test_shared_preamble_reports_each_item_once(spark):
    preamble = " ".join(f"preamble{i}" for i in range(30))
    items = [
        (
            item_id,
            f"{preamble if item_id % 3 == 0 else ''} q{item_id} {prose(item_id, 12)}",
        )
        for item_id in range(90)
    ]
    texts = {
        1: f"{preamble} " * 200,
        2: f"{preamble} and {items[1][1]}",
        3: prose(3, 12),
        4: prose(1000, 50),
    }
    preamble_item_ids = [str(item_id) for item_id in range(0, 90, 3)]
    actual = collect_by_id(
        find_contamination(documents(spark, texts), table(spark, "benchmark", items)),
        "n_hit",
        "item_ids",
    )
    assert actual == {
        1: (6000, sorted(preamble_item_ids)),
        2: (43, sorted([*preamble_item_ids, "1"])),
        3: (12, ["3"]),
        4: (0, []),
    }
