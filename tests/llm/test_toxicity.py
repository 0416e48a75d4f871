import random
import zlib

import pytest

from tarmac.llm.queries import read_corpus_table, toxicity_scores
from tarmac.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_edge_case_documents,
    prose,
    table,
    write_corpus,
)

# Synthetic toxic words, built from the same syllables as the non-toxic vocabulary.
TOXIC_WORDS = ["bacedifo", "guhajeki", "lomunape", "quirosuta", "vewixozu"]


def insulting(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    for index in rng.sample(range(n_words), max(2, n_words // 50)):
        words[index] = rng.choice(TOXIC_WORDS)
    return " ".join(words)


TEXTS = {
    doc_id: (prose if doc_id % 6 else insulting)(doc_id, 20 + doc_id % 200)
    for doc_id in range(900)
}
LABELS = [(doc_id, 1, int(doc_id % 6 == 0)) for doc_id in TEXTS]


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity_model(
        documents(spark, TEXTS), table(spark, "labels", LABELS[:600])
    )


def test_classifies_unseen_documents(spark, model):
    scores = collect_by_id(score_toxicity(documents(spark, TEXTS), model), "score")
    assert [doc_id for doc_id in range(600, 900) if scores[doc_id] >= 0.5] == list(
        range(600, 900, 6)
    )


def test_scores_last_window_of_long_text_and_ignores_partial_word_matches(spark, model):
    non_toxic = prose(1, 32_000)
    texts = {
        1: f"{non_toxic} {TOXIC_WORDS[0].upper()}!",
        2: f"{non_toxic} {TOXIC_WORDS[0]}ba",
        3: non_toxic,
    }
    assert collect_by_id(
        score_toxicity(documents(spark, texts), model), "flagged_windows"
    ) == {1: [1000], 2: [], 3: []}


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    held_out_ids = {
        doc_id for doc_id in TEXTS if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    flipped_labels = [
        (doc_id, 1, toxic ^ (doc_id in held_out_ids)) for doc_id, _, toxic in LABELS
    ]
    corpus_dirs = [
        write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=TEXTS.items(), labels=labels
        )
        for labels in (LABELS, flipped_labels)
    ]
    scores, flipped_scores = (
        collect_by_id(toxicity_scores(spark, path), "held_out", "score", "predicted")
        for path in corpus_dirs
    )
    assert scores == flipped_scores
    assert {doc_id for doc_id, row in scores.items() if row[0]} == held_out_ids


def test_held_out_accuracy_on_sample_beats_all_negative_baseline(spark, sample_dir):
    labels = read_corpus_table(spark, sample_dir, "labels")
    rows = (
        toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert (
        sum(row.predicted != row.toxic for row in rows)
        <= sum(row.toxic for row in rows) / 2
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(4, 1, 0), (None, 1, 1), (6, None, None)], [(0, 1, 1), (8, 1, 0), (8, 1, 0)]],
)
def test_degenerate_model_scores_edge_case_documents_as_non_toxic(spark, labels):
    docs = make_edge_case_documents(spark)
    scores = collect_by_id(
        score_toxicity(
            docs, train_toxicity_model(docs, table(spark, "labels", labels))
        ),
        "score",
    )
    assert scores.keys() == EDGE_CASE_TEXTS.keys()
    assert all(0 < score < 0.5 for score in scores.values())


def test_trained_model_scores_edge_case_documents_as_non_toxic(spark, model):
    assert all(
        0 < score < 0.5
        for score in collect_by_id(
            score_toxicity(make_edge_case_documents(spark), model), "score"
        ).values()
    )
