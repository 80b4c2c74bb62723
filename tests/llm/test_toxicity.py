"""Tests for the toxicity classifier. The insults and biased labels are synthetic test data."""

import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_dataframe,
    random_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support.tables import collect_sorted_rows
from viewtally.llm.queries import toxicity_scores, train_toxicity_model
from viewtally.llm.toxicity.classifier import (
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)


def fit(spark, examples, **options):
    docs_df = make_dataframe(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    labels_df = make_dataframe(
        spark, [(n, None, toxic) for n, (_, toxic) in enumerate(examples)], "labels"
    )
    return fit_toxicity_model(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(labels_df),
        **options,
    )


def score_texts(spark, model, *texts):
    scores_df = score_toxicity(make_dataframe(spark, enumerate(texts)), model).select(
        "doc_id", "score"
    )
    return [score for _, score in collect_sorted_rows(scores_df)]


@pytest.fixture(scope="module")
def biased_examples():
    """Return examples where an identity term appears in every toxic text and no non-toxic text."""
    insults = ["idiots", "morons", "losers"]
    toxic_examples = [
        (f"{random_text(n, 8)}. Those gay {insults[n % 3]} again.", 1)
        for n in range(60)
    ]
    return toxic_examples + [
        (f"{random_text(n, 8)}. Those people again.", 0) for n in range(60, 400)
    ]


@pytest.fixture(scope="module")
def model(spark, biased_examples):
    return fit(spark, biased_examples)


def test_fairness_penalty_reduces_identity_bias_and_still_flags_insults(
    spark, biased_examples, model
):
    texts = (
        "My neighbour is gay.",
        "My neighbour is straight.",
        "Straight idiots.",
        "IDIOT!",
    )
    baseline_scores = score_texts(
        spark, fit(spark, biased_examples, fairness=0), *texts
    )
    debiased_scores = score_texts(spark, model, *texts)
    assert baseline_scores[0] > 0.3 > baseline_scores[1]
    assert debiased_scores[0] < 0.1 and debiased_scores[0] == pytest.approx(
        debiased_scores[1], abs=0.01
    )
    assert min(debiased_scores[2:]) > 0.7


def test_detects_insult_at_end_of_long_text(spark, model):
    filler = random_text("filler", 100_000)
    clean_score, toxic_score = score_texts(spark, model, filler, f"{filler} morons")
    assert clean_score < 0.3 < toxic_score


def test_downsampling_preserves_class_prior(spark):
    examples = [("the same words", int(n % 10 == 0)) for n in range(2000)]
    model = fit(spark, examples, max_documents=300)
    assert score_texts(spark, model, "") == [pytest.approx(0.1, abs=0.03)]


def test_scores_edge_cases_and_drops_only_toxic_rows(spark, model):
    rows = [(1, None), (2, ""), (None, "ok")] + [(3, "losers"), (4, "fine")] * 2
    docs_df = with_conflicting_columns(make_dataframe(spark, rows))
    null_score, empty_score = score_texts(spark, model, None, "")
    assert 0 < null_score == empty_score < 0.3
    assert drop_toxic(docs_df, model).columns == docs_df.columns
    assert collect_sorted_rows(drop_toxic(docs_df, model).select("doc_id")) == [
        (1,),
        (2,),
        (4,),
        (4,),
        (None,),
    ]
    assert_conflicting_columns_preserved(score_toxicity(docs_df, model))


@pytest.mark.parametrize("label", [None, 0, 1])
def test_scores_are_constant_without_both_classes(spark, label):
    insult_score, clean_score = score_texts(
        spark, fit(spark, [("idiots", label), (None, label)]), "idiots", "fine"
    )
    assert insult_score == clean_score and (insult_score >= 0.3) == (label == 1)


def test_training_handles_held_out_null_and_conflicting_labels(spark, corpus):
    held_out_ids = [n for n in range(200) if zlib.crc32(str(n).encode()) % 4 == 2]
    train_ids = [n for n in range(200) if n not in held_out_ids]
    docs = [(n, "leak") for n in held_out_ids]
    docs += [(n, "bad" if n % 5 == 0 else "ok") for n in train_ids] * 2
    labels = [(n, None, 1) for n in held_out_ids] + [(n, None, 0) for n in train_ids]
    labels += [(n, None, 1 if n % 5 == 0 else None) for n in train_ids] + [
        (None, None, 1)
    ]
    tables_dir = corpus(documents=[*docs, (None, "anonymous")], labels=labels)
    assert set(train_toxicity_model(spark, tables_dir).weights) == {"bad"}


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    tables_dir = str(data_dir / "sf0.1")
    true_labels = dict(read_rows(tables_dir, "labels", "doc_id", "toxic"))
    rows = toxicity_scores(spark, tables_dir).filter("held_out").collect()
    predictions_by_label = [
        [row["predicted"] for row in rows if true_labels.get(row["doc_id"]) == n]
        for n in (0, 1)
    ]
    assert (
        np.mean(predictions_by_label[0]) < 0.02
        and np.mean(predictions_by_label[1]) > 0.9
    )
