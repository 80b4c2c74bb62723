"""Tests for language identification. The two toy languages are synthetic."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_dataframe,
    read_rows,
    with_conflicting_columns,
)
from tests.support.tables import collect_sorted_rows
from viewtally.llm.language import network
from viewtally.llm.language.identification import (
    fit_language_model,
    identify_languages,
    position_labels,
)
from viewtally.llm.queries import language_predictions


def make_language_text(lang, seed, num_words):
    """Generate text in one of two languages with equal letter frequencies but opposite order."""
    rng = random.Random(seed)
    letters = "abcde" * 3 if lang == "up" else "edcba" * 3
    return " ".join(
        letters[rng.randrange(5) :][: rng.randint(3, 7)] for _ in range(num_words)
    )


DOCS = [
    (n, make_language_text(lang, n, 30), lang)
    for n, lang in enumerate(["up"] * 150 + ["down"] * 30)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_dataframe(spark, DOCS), max_documents=60, steps=80)


def random_network():
    rng = np.random.default_rng(1)
    weights = network.Weights(
        *(param.astype(float) for param in network.init_weights(3, 4, rng))
    )
    symbols = rng.integers(4, size=(7, 5))
    symbols[4:, 0] = network.PADDING
    return weights, symbols, rng


def test_backpropagation_matches_finite_differences():
    weights, symbols, rng = random_network()
    labels = rng.integers(3, size=5)
    _, gradients = network.loss_and_gradients(weights, symbols, labels)
    for name, param in weights._asdict().items():
        delta = rng.normal(0, 1e-6, param.shape)
        loss_plus, loss_minus = (
            network.loss_and_gradients(
                weights._replace(**{name: perturbed}), symbols, labels
            )[0]
            for perturbed in (param + delta, param - delta)
        )
        expected = (getattr(gradients, name) * delta).sum()
        assert (loss_plus - loss_minus) / 2 == pytest.approx(expected, rel=1e-5, abs=0)


def test_network_is_bidirectional_and_ignores_padding():
    weights, symbols, _ = random_network()
    padded_probs = network.position_probabilities(weights, symbols[:, :1])
    assert np.allclose(
        padded_probs[:, :4], network.position_probabilities(weights, symbols[:4, :1])
    )
    assert not padded_probs[:, 4:].any()
    for position in (0, 3):
        modified = symbols[:, :1].copy()
        modified[position] = 9
        assert not np.allclose(
            network.position_probabilities(weights, modified)[:, 1], padded_probs[:, 1]
        )


def test_model_learns_letter_order(spark, model):
    unseen = [
        (n, make_language_text(lang, 1000 + n, 6), lang)
        for n, lang in enumerate(["up", "down"] * 40)
    ]
    rows = identify_languages(make_dataframe(spark, unseen), model).collect()
    assert all(
        row["lang_pred"] == row["lang"] and 0.8 < row["score"] <= 1 for row in rows
    )


def test_scores_every_position_of_long_text(spark, model):
    head = make_language_text("up", 1, 40_000)
    tail = make_language_text("down", 2, 120_000)
    docs = identify_languages(make_dataframe(spark, [(1, head + tail)]), model)
    row = docs.withColumn("labels", position_labels("text", model)).first()
    assert row["lang_probabilities"] == pytest.approx(
        {"down": 0.75, "up": 0.25}, abs=0.02
    )
    true_labels = np.repeat([1, 0], [len(head), len(tail)])
    assert (np.frombuffer(row["labels"], np.uint8) == true_labels).mean() > 0.98


def test_language_is_undetermined_without_letters_or_trained_model(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 😂 ?"),
        (4, "abcd"),
        (4, "abcd"),
        (None, "dcba"),
    ]
    docs = make_dataframe(spark, rows)
    predictions = identify_languages(docs, model).selectExpr(
        "doc_id", "lang_pred", "score > 0"
    )
    identified_rows = [(4, "up", True), (4, "up", True), (None, "down", True)]
    assert (
        collect_sorted_rows(predictions)
        == [(n, "und", False) for n in (1, 2, 3)] + identified_rows
    )
    untrained_predictions = identify_languages(docs, fit_language_model(docs)).select(
        "lang_pred", "score"
    )
    assert collect_sorted_rows(untrained_predictions) == [("und", 0)] * 6
    assert_conflicting_columns_preserved(
        identify_languages(with_conflicting_columns(docs), model)
    )


def test_held_out_labels_do_not_leak_into_training(spark, corpus):
    held_out_ids = {n for n, _, _ in DOCS if zlib.crc32(str(n).encode()) % 4 == 2}
    docs = [
        (doc[0], "zzz " * 20, "leak") if doc[0] in held_out_ids else doc for doc in DOCS
    ]
    result = language_predictions(spark, corpus(documents=docs)).collect()
    assert {row["lang_pred"] for row in result} == {"up", "down"}
    assert {row["doc_id"] for row in result if row["held_out"]} == held_out_ids


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    true_labels = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = language_predictions(spark, sample_dir).filter("held_out").collect()
    assert (
        np.mean([row["lang_pred"] == true_labels[row["doc_id"]] for row in rows]) > 0.95
    )
