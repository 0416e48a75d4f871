"""Cluster near-duplicate documents with a MinHash LSH forest, verifying every edge on the full shingle sets.

1. Documents with identical shingle sets are collapsed into one representative.
2. The forest generates candidate pairs. Each document is first compared with its nearest neighbour and, under
   a hot root, with its hub. This connects most of a cluster with about two comparisons per document.
3. All other pairs that share a root are then checked, but only if they would merge two components. Under hot
   roots an exact prefix filter finds those pairs, so no edge is lost to the region size limit.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.arrays import rebatch_by_size, to_list_array
from tarmac.llm.components import find_connected_components
from tarmac.llm.corpus import join_by_id, select_texts
from tarmac.llm.groups import aggregate_groups, salted_join
from tarmac.llm.lsh_forest import (
    Forest,
    labels,
    select_nearest_pairs,
    find_candidate_pairs,
    find_shared_roots,
)
from tarmac.llm.minhash import (
    symmetric_difference_lower_bound,
    parity_bits,
    set_digest,
    hash_shingles,
    extract_shingles,
)
from tarmac.llm.prefix_filter import (
    find_cross_component_pairs,
    find_hub_pairs,
    build_prefix_index,
)
from tarmac.llm.scratch import stored, stored_briefly


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    forest: Forest | None = None,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Each document is represented by its distinct shingles of ``shingle_words`` words, split on ASCII whitespace
    and with ASCII letters lowercased; a shorter text is one shingle. Two documents share an edge if their
    Jaccard similarity is at least ``threshold``, compared using integer arithmetic. ``component_id`` is the
    smallest id in the connected component, and that document is kept. There are no false positive edges. The
    default forest misses a pair exactly at the threshold with probability below 1 in 100,000, and more similar
    pairs far less often.

    A null or blank text has no shingles and matches nothing. See ``tarmac.llm`` for how null and duplicate ids,
    extra columns and empty tables are handled.
    """
    if not (0 < threshold <= 1 and shingle_words >= 1):
        raise ValueError(
            "threshold must be in (0, 1], and a shingle needs at least one word"
        )
    forest = forest or Forest.for_similarity(threshold)
    texts = select_texts(docs)
    sketches = stored(_compute_sketches(texts, shingle_words, forest))
    non_empty = sketches.filter("n_shingles > 0")
    digest_groups = aggregate_groups(
        non_empty, ["digest"], F.min("doc_id").alias("doc_id")
    )
    with stored_briefly(
        join_by_id(non_empty, digest_groups, "left_semi")
    ) as representatives:
        components = _find_components(
            representatives,
            texts,
            shingle_words,
            Fraction(threshold).limit_denominator(10**6),
            forest,
        )

    digest_components = _with_component_id(digest_groups, components).select(
        "digest", "component_id"
    )
    assigned = salted_join(
        non_empty.select("doc_id", "n_shingles", "digest"),
        digest_components,
        ["digest"],
        sizes=digest_groups,
    )
    return (
        assigned.select("doc_id", "n_shingles", "component_id")
        .union(
            sketches.filter("n_shingles = 0").select("doc_id", "n_shingles", "doc_id")
        )
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def _compute_sketches(texts: DataFrame, width: int, forest: Forest) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            shingle_sets = hash_shingles(batch["text"], width)
            hashes_by_doc = np.split(shingle_sets.values, shingle_sets.offsets[1:-1])
            roots, tails = labels(shingle_sets, forest)
            label_offsets = forest.trees * np.arange(batch.num_rows + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": shingle_sets.counts,
                    "digest": [set_digest(hashes) for hashes in hashes_by_doc],
                    "parity": [parity_bits(hashes) for hashes in hashes_by_doc],
                    "roots": to_list_array(roots, label_offsets),
                    "tails": to_list_array(tails, label_offsets),
                }
            )

    schema = "doc_id bigint, n_shingles bigint, digest binary, parity binary, roots array<bigint>, tails array<bigint>"
    return texts.mapInArrow(sketch_batches, schema)


def _find_components(
    sketches: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    forest: Forest,
) -> DataFrame:
    """Find the connected component of every document with an edge. Input shingle sets must be distinct."""
    entries = find_shared_roots(sketches, forest)
    pairs = find_candidate_pairs(entries, forest)
    candidate_ids = entries.groupBy("doc_id").agg(F.max("crowded").alias("crowded"))
    features = candidate_ids.join(
        sketches.select("doc_id", "n_shingles", "parity"), "doc_id"
    )
    with stored_briefly(
        join_by_id(texts.withColumn("text", F.col("text").cast("binary")), features)
    ) as candidate_docs:
        prefix_index = build_prefix_index(
            candidate_docs.filter("crowded").select("doc_id", "text"), width, threshold
        )
        initial_pairs = stored(
            select_nearest_pairs(pairs).union(find_hub_pairs(prefix_index)).distinct()
        )
        edges = _verify_pairs(initial_pairs, candidate_docs, width, threshold)
        components = find_connected_components(edges)

        left_components, right_components = (
            components.toDF(side, f"{side}_component") for side in ("one", "other")
        )
        cross_component_pairs = (
            pairs.join(left_components, "one", "left")
            .join(right_components, "other", "left")
            .filter(
                F.coalesce("one_component", "one")
                != F.coalesce("other_component", "other")
            )
            .select("one", "other")
            .union(
                find_cross_component_pairs(_with_component_id(prefix_index, components))
            )
        )
        remaining_pairs = cross_component_pairs.select(
            F.greatest("one", "other").alias("one"),
            F.least("one", "other").alias("other"),
        )
        new_edges = _verify_pairs(
            stored(remaining_pairs.distinct()), candidate_docs, width, threshold
        )
    return (
        components
        if new_edges.isEmpty()
        else find_connected_components(edges.union(new_edges))
    )


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def _verify_pairs(
    pairs: DataFrame, docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Keep the pairs that meet the Jaccard threshold. Texts are joined only for pairs that pass the parity filter."""
    numerator, denominator = threshold.as_integer_ratio()

    def meets_threshold(total_size: int, difference: int) -> bool:
        return denominator * (total_size - difference) >= numerator * (
            total_size + difference
        )

    def may_match(left: dict, right: dict) -> bool:
        difference = max(
            symmetric_difference_lower_bound(left["parity"], right["parity"]),
            abs(left["n_shingles"] - right["n_shingles"]),
        )
        return meets_threshold(left["n_shingles"] + right["n_shingles"], difference)

    def is_match(left: dict, right: dict) -> bool:
        left_shingles = extract_shingles(left["text"], width)
        right_shingles = extract_shingles(right["text"], width)
        return meets_threshold(
            len(left_shingles) + len(right_shingles),
            len(left_shingles ^ right_shingles),
        )

    pairs = _filter_pairs(
        pairs, docs.select("doc_id", F.struct("n_shingles", "parity")), may_match
    )
    return _filter_pairs(pairs, docs.select("doc_id", F.struct("text")), is_match)


def _filter_pairs(
    pairs: DataFrame, features: DataFrame, predicate: Callable[[dict, dict], bool]
) -> DataFrame:
    """Join ``features`` (an id and a struct) to both sides of each pair and keep pairs that satisfy ``predicate``."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            feature_pairs = zip(batch["one_facts"], batch["other_facts"])
            mask = [
                predicate(left.as_py(), right.as_py()) for left, right in feature_pairs
            ]
            yield batch.select(["one", "other"]).filter(pa.array(mask, pa.bool_()))

    if pairs.isEmpty():
        return pairs
    with_left_features = join_by_id(
        features.toDF("one", "one_facts"), pairs, id_column="one"
    )
    sizes = aggregate_groups(pairs, ["other"])
    with_features = salted_join(
        with_left_features,
        features.toDF("other", "other_facts"),
        ["other"],
        sizes=sizes,
    )
    return stored(with_features.mapInArrow(filter_batches, "one bigint, other bigint"))
