import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tarmac.llm.line_dedup import deduplicate_lines, is_within_edit_distance
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    prose,
)


def levenshtein(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_word != right_word),
                )
            )
    return row[-1]


def brute_force_line_dedup(texts: dict, max_edits: int, min_words: int) -> dict:
    def is_near_duplicate(left: list, right: list) -> bool:
        comparable = (
            min(len(left), len(right)) >= min_words
            and abs(len(left) - len(right)) <= max_edits
        )
        return left == right or (comparable and levenshtein(left, right) <= max_edits)

    seen_lines, result = [], {}
    for doc_id, text in sorted(texts.items()):
        lines, removed = (text or "").split("\n"), []
        for line_no, words in enumerate(line.encode().split() for line in lines):
            if words and any(
                is_near_duplicate(words, seen_line) for seen_line in seen_lines
            ):
                removed.append(line_no)
            seen_lines.append(words)
        result[doc_id] = (
            "\n".join(
                line for line_no, line in enumerate(lines) if line_no not in removed
            ),
            removed,
        )
    return result


def test_detects_each_edit_type_and_keeps_first_occurrence(spark):
    texts = {
        1: "a b c d e f g\n\nshort line",
        2: "a b c X e f g\n\na b c d e f\nX a b c d e f g\nshort  line\nshort lines",
        3: "b a c d e f g\na b c X e f Y",
    }
    result = collect_by_id(
        deduplicate_lines(documents(spark, texts)), "text", "n_lines", "n_removed"
    )
    assert result == {
        1: (texts[1], 3, 0),
        2: ("\nshort lines", 6, 4),
        3: ("b a c d e f g", 2, 1),
    }


@pytest.mark.parametrize(
    "max_edits, min_words", [(0, 1), (1, 2), (1, 6), (2, 3), (3, 5)]
)
def test_random_lines_match_brute_force(spark, max_edits, min_words):
    rng = random.Random(max_edits)

    def make_random_line() -> str:
        if rng.random() < 0.4:
            return " ".join(rng.choices("abcde", k=rng.randrange(10)))
        template_seed = rng.randrange(60)
        return apply_random_edits(
            prose(template_seed, 3 + template_seed % 12),
            rng.randrange(1000),
            rng.randrange(4),
        )

    texts = {
        doc_id: "\n".join(make_random_line() for _ in range(6))
        for doc_id in rng.sample(range(1000), 60)
    }
    result = deduplicate_lines(documents(spark, texts), max_edits, min_words)
    assert collect_by_id(result, "text", "removed_lines") == brute_force_line_dedup(
        texts, max_edits, min_words
    )


def test_keeps_one_copy_of_templated_line_shared_by_all_documents(spark):
    texts = {
        doc_id: f"{prose(doc_id, 9)}\nthis page was seen {doc_id} times so far"
        for doc_id in range(2000)
    }
    result = collect_by_id(deduplicate_lines(documents(spark, texts)), "removed_lines")
    assert result == {doc_id: [1] if doc_id else [] for doc_id in texts}


def test_handles_edge_case_rows(spark):
    assert collect_by_id(
        deduplicate_lines(make_edge_case_documents(spark)), "text", "removed_lines"
    ) == brute_force_line_dedup(EDGE_CASE_TEXTS, 1, 6)


@given(st.text("abc", max_size=7), st.text("abc", max_size=7), st.integers(0, 3))
def test_bounded_edit_distance_matches_levenshtein(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        levenshtein(list(left), list(right)) <= max_edits
    )
