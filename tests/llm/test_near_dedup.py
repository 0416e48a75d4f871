import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarmac.llm.components import find_connected_components
from tarmac.llm.lsh_forest import Forest
from tarmac.llm.minhash import (
    symmetric_difference_lower_bound,
    parity_bits,
    hash_shingles,
    extract_shingles,
    compute_signatures,
)
from tarmac.llm.near_dedup import group_near_duplicates
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    prose,
)


def components_of(ids: list[int], edges: list[tuple]) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(members) for node, members in components.items()}


def brute_force_near_dedup(
    texts: dict, width: int, threshold: float
) -> dict[int, tuple]:
    shingles = {}
    min_jaccard = Fraction(str(threshold))
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            b" ".join(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
    nonempty_ids = [doc_id for doc_id in shingles if shingles[doc_id]]
    edges = [
        (a, b)
        for a, b in combinations(nonempty_ids, 2)
        if len(shingles[a] & shingles[b])
        >= min_jaccard * len(shingles[a] | shingles[b])
    ]
    return {
        doc_id: (len(shingles[doc_id]), component_id)
        for doc_id, component_id in components_of(list(shingles), edges).items()
    }


def make_near_duplicate_texts() -> dict[int, str]:
    """Generate clusters with similarities around the threshold, transitive chains, shared boilerplate and short texts."""
    texts = [
        prose(0, 150),
        *(apply_random_edits(prose(0, 150), seed, seed % 9) for seed in range(200)),
    ]
    texts += [
        apply_random_edits(prose(1, 100), seed, 1 + seed % 3) for seed in range(60)
    ]
    texts += [
        apply_random_edits(prose(2 + seed % 20, 120), seed, seed % 7)
        for seed in range(120)
    ]
    texts += [
        " ".join(prose(50, 500).split()[start : start + 100])
        for start in range(0, 400, 6)
    ]
    texts += [
        f"{prose(60, 80)} {prose(100 + seed // 2, 4 + seed % 20)}" for seed in range(80)
    ]
    texts += ["a", "A", "a b", "a  B", "b a", "a a a a a a", "a a a a a a a a", "", " "]
    return dict(zip(random.Random(0).sample(range(10_000), len(texts)), texts))


@pytest.mark.parametrize(
    "width, threshold, forest",
    [
        (3, 0.85, None),
        (5, 0.8, None),
        (3, 0.85, Forest.for_similarity(0.85, region_size=2)),
    ],
)
def test_components_match_brute_force(spark, width, threshold, forest):
    texts = make_near_duplicate_texts()
    result = group_near_duplicates(documents(spark, texts), width, threshold, forest)
    assert collect_by_id(
        result, "n_shingles", "component_id"
    ) == brute_force_near_dedup(texts, width, threshold)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 2))

    text_specs = {1: ("a", 20), 2: ("a", 17), 3: ("b", 100), 4: ("b", 84)}
    docs = documents(
        spark, {doc_id: make_text(*spec) for doc_id, spec in text_specs.items()}
    )
    assert collect_by_id(group_near_duplicates(docs, 3, 0.85), "kept") == {
        1: True,
        2: False,
        3: True,
        4: True,
    }


def test_handles_edge_case_rows(spark):
    result = group_near_duplicates(make_edge_case_documents(spark))
    assert collect_by_id(
        result, "n_shingles", "component_id"
    ) == brute_force_near_dedup(EDGE_CASE_TEXTS, 5, 0.8)


def test_merges_chain_and_star_components_across_tasks(spark):
    ids = random.Random(0).sample(range(-5000, 5000), 1500)
    edges = [
        *pairwise(ids[:600]),
        *((ids[600], leaf) for leaf in ids[601:1200]),
        *zip(ids[1200::2], ids[1201::2]),
    ]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["one", "other"]))
    assert collect_by_id(
        find_connected_components(edges_df, links_per_task=300), "component_id"
    ) == components_of(ids, edges)


def test_minhash_collision_rate_approximates_jaccard_similarity():
    texts = [
        text for seed in range(200) for text in (prose(seed, 85), prose(seed, 100))
    ]
    shingles = [extract_shingles(text.encode(), 3) for text in texts]
    similarity = np.mean(
        [
            len(subset) / len(superset)
            for subset, superset in zip(shingles[::2], shingles[1::2])
        ]
    )
    signatures = compute_signatures(hash_shingles(pa.array(texts), 3), 420)
    matches = signatures[::2] == signatures[1::2]
    assert matches.mean() == pytest.approx(similarity, abs=0.01)
    assert matches.reshape(-1, 7).all(axis=1).mean() == pytest.approx(
        similarity**7, abs=0.02
    )


@settings(deadline=None)
@given(
    st.lists(st.text("aAbé\0 \n", max_size=40), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_hashed_shingle_counts_match_exact_counts(texts, width):
    shingle_counts = hash_shingles(pa.array(texts), width).counts
    assert shingle_counts.tolist() == [
        len(extract_shingles(text.encode(), width)) for text in texts
    ]


@given(st.sets(st.integers(0, 600)), st.sets(st.integers(0, 600), min_size=30))
def test_parity_bits_never_overestimate_symmetric_difference(left, right):
    bits = (parity_bits(np.array(list(values), np.uint64)) for values in (left, right))
    assert symmetric_difference_lower_bound(*bits) <= len(left ^ right)
