"""Test quality model inference against brute-force enumeration, and predictions on held-out documents."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from subferry.llm.crf import LinearChainCRF
from subferry.llm.quality import (
    QUALITY_THRESHOLD,
    is_held_out,
    score_quality,
    train_quality_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_dataframe,
    prose,
    records,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def junk(chance: random.Random, lines: int = 4) -> str:
    """Generate low-quality text by deliberately corrupting random prose."""
    text = prose(chance, lines)
    repeated_words = "\n".join(f"{line.split()[1]} " * 30 for line in text.splitlines())
    all_caps = text.upper().replace(" ", "!! ")
    return chance.choice(
        [all_caps, text.replace(" ", " | "), text.replace(" ", "$$ "), repeated_words]
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(10)
    labels = [(doc_id, int(rng.random() < 0.7)) for doc_id in range(500)]
    rows = [
        (doc_id, (prose if is_good else junk)(rng, rng.randrange(1, 9)))
        for doc_id, is_good in labels
    ]
    edge_case_labels = [(None, 0), (0, None), (1, 7), (9999, 0), labels[2]]
    return with_conflicting_columns(
        make_dataframe(spark, [*rows, rows[3], (None, None)])
    ), make_dataframe(spark, labels + edge_case_labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(corpus) -> LinearChainCRF:
    return train_quality_model(*corpus, max_documents=300)


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(10, 2))
    model = LinearChainCRF(rng.normal(size=(3, 2)), 0.3, rng.normal(size=(2, 2)))
    expected = []
    for chain in np.split(features, [1, 6]):
        padded = np.vstack([chain[:1], chain, chain[-1:]])
        emissions = [
            (padded[i : i + 3] * model.weights).sum() + model.bias
            for i in range(len(chain))
        ]
        states = np.array(list(product((0, 1), repeat=len(chain))))
        potentials = np.exp(
            states @ emissions
            + model.transitions[states[:, :-1], states[:, 1:]].sum(axis=1)
        )
        expected += list(potentials @ states / potentials.sum())
    assert model.marginals(features, np.array([1, 0, 5, 4])) == pytest.approx(expected)


def test_long_chain_marginals_match_naive_forward_backward():
    rng = np.random.default_rng(1)
    lengths = np.array([257, 3, 1024, 0, 1025, 256, 3001])
    emissions = rng.normal(scale=3, size=lengths.sum())
    model = LinearChainCRF(
        np.array([[0.0], [1.0], [0.0]]), 0.0, np.array([[4.0, -3.0], [-5.0, 3.5]])
    )

    def compute_messages(potentials: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        incoming = np.ones_like(potentials)
        for i in range(1, len(potentials)):
            incoming[i] = (incoming[i - 1] * potentials[i - 1]) @ transitions
            incoming[i] /= incoming[i].sum()
        return incoming

    expected = []
    transitions = np.exp(model.transitions)
    for potentials in np.split(np.exp(np.outer(emissions, [0, 1])), np.cumsum(lengths)):
        beliefs = (
            compute_messages(potentials, transitions)
            * potentials
            * compute_messages(potentials[::-1], transitions.T)[::-1]
        )
        expected += list(beliefs[:, 1] / beliefs.sum(axis=1))
    assert model.marginals(emissions[:, None], lengths) == pytest.approx(expected)


def test_classifies_held_out_documents_accurately(corpus, model):
    documents_df, labels_df = corpus
    scored_df = score_quality(
        documents_df.drop("quality").filter(is_held_out(F.col("doc_id"))), model
    )
    labeled_rows = records(
        scored_df.join(labels_df.filter("quality IN (0, 1)"), "doc_id")
    )
    assert len(labeled_rows) > 80
    assert sum(
        (row["score"] >= QUALITY_THRESHOLD) == row["quality"] for row in labeled_rows
    ) >= 0.98 * len(labeled_rows)


def test_training_ignores_held_out_labels(corpus, model):
    documents_df, labels_df = corpus
    flipped = F.when(is_held_out(F.col("doc_id")), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    retrained_model = train_quality_model(
        documents_df.repartition(3),
        labels_df.withColumn("quality", flipped),
        max_documents=300,
    )
    assert retrained_model.weights == pytest.approx(model.weights)


def test_score_is_fraction_of_bytes_in_good_lines(spark, model):
    rng = random.Random(11)
    good_text = prose(rng, 4000)
    bad_text = prose(rng, 4000).replace(" ", " | ")
    (row,) = records(
        score_quality(make_dataframe(spark, [(1, f"{good_text}\n\n{bad_text}")]), model)
    )
    assert row["score"] == pytest.approx(
        len(good_text.encode()) / len((good_text + bad_text).encode()), abs=0.01
    )
    assert [score > 0.5 for score in row["line_scores"][3990:4010:19]] == [True, False]


def test_edge_case_scores_are_in_range_and_blank_texts_score_zero(spark, model):
    rows = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    actual = records(
        score_quality(
            with_conflicting_columns(make_dataframe(spark, rows), "score"), model
        )
    )
    assert len(actual) == len(rows) and len(
        {(row["text"], row["score"]) for row in actual}
    ) == len(EDGE_CASE_TEXTS)
    assert all(0 <= row["score"] <= bool((row["text"] or "").strip()) for row in actual)
    assert_conflicting_columns_preserved(actual)


def test_model_trained_without_labels_returns_neutral_score(spark):
    untrained_model = train_quality_model(
        make_dataframe(spark, []), make_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert score_quality(
        make_dataframe(spark, [(1, "Any text.")]), untrained_model
    ).first().score == pytest.approx(0.5)
    assert score_quality(make_dataframe(spark, []), untrained_model).isEmpty()
