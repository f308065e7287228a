"""Tests for the toxicity classifier chain on held-out documents. The toxic words are synthetic."""

import random

import numpy as np
import pytest

from tests.helpers import create_df
from tests.llm.corpora import (
    documents,
    prose,
    records,
    with_conflicting_columns,
    random_words,
)
from tickvane.llm import toxicity
from tickvane.llm.linear import SparseRows, fit_logistic
from tickvane.llm.toxicity import ChainSettings, drop_toxic, fit_chain, score_toxicity

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"
INSULTS = ["blorgish", "snarfy", "dolt"]
THREATS = ["smashing", "zonk", "krunch"]


def generate_labelled_text(doc_id: int) -> tuple[str, int, int, int]:
    rng = random.Random(doc_id)
    is_insult = rng.random() < 0.2
    is_threat = rng.random() < 0.15
    words = random_words(rng.randint(20, 200), doc_id)
    words += rng.choices(INSULTS, k=2 * is_insult) + rng.choices(
        THREATS, k=2 * is_threat
    )
    return (
        " ".join(rng.sample(words, len(words))),
        int(is_insult),
        int(is_threat),
        int(is_insult or is_threat),
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(doc_id, *generate_labelled_text(doc_id)) for doc_id in range(900)]
    edge_case_labels = [
        (0, None, None, None),
        (None, 1, 1, 1),
        (5000, 1, 1, 1),
        (900, 1, 1, 1),
    ]
    labels = create_df(
        spark,
        [(row[0], *row[2:]) for row in rows[:600]] * 2 + edge_case_labels,
        LABELS_SCHEMA,
    )
    return documents(spark, [*(row[:2] for row in rows), (900, None)]), labels


@pytest.fixture(scope="module")
def chain(corpus):
    return fit_chain(
        with_conflicting_columns(corpus[0], "target_0"),
        with_conflicting_columns(corpus[1]),
        CATEGORIES,
    )


def test_per_category_accuracy_on_held_out_documents(corpus, chain):
    scored_rows = records(
        score_toxicity(corpus[0].where("doc_id BETWEEN 600 AND 899"), chain)
    )
    predicted = np.array(
        [[row[f"p_{name}"] >= 0.5 for name in CATEGORIES] for row in scored_rows]
    )
    assert (
        predicted == [generate_labelled_text(row["doc_id"])[1:] for row in scored_rows]
    ).mean(axis=0).min() >= 0.99


def test_last_classifier_uses_earlier_category_predictions(chain):
    assert chain.links["toxic"].weights[-2:].min() > 1


def test_later_classifiers_train_on_out_of_fold_predictions(spark, monkeypatch):
    rng, fit_calls = random.Random(0), []
    docs = documents(
        spark, [(n, " ".join(random_words(40, n, vocabulary=4000))) for n in range(200)]
    )
    random_labels = create_df(
        spark, [(n, rng.randint(0, 1), 0, 0) for n in range(200)], LABELS_SCHEMA
    )

    def spy(features, labels, penalty):
        fit_calls.append(
            (features.values[features.columns == features.width - 1], labels)
        )
        return fit_logistic(features, labels, penalty)

    monkeypatch.setattr(toxicity, "fit_logistic", spy)
    overfit_chain = fit_chain(
        docs, random_labels, ["insult", "toxic"], ChainSettings(min_evidence=0)
    )
    scored_train_rows = records(
        score_toxicity(docs.join(random_labels, "doc_id"), overfit_chain)
    )
    assert (
        np.mean(
            [(row["p_insult"] >= 0.5) == row["insult"] for row in scored_train_rows]
        )
        > 0.95
    )
    assert np.mean((fit_calls[-1][0] >= 0.5) == fit_calls[0][1]) < 0.65


def test_training_sample_is_independent_of_partitioning(corpus):
    settings = ChainSettings(training_rows=200)
    chain_a, chain_b = (
        fit_chain(corpus[0].repartition(n), corpus[1], ["toxic"], settings)
        for n in (1, 5)
    )
    assert np.array_equal(
        chain_a.links["toxic"].weights, chain_b.links["toxic"].weights
    )


def test_edge_case_rows_are_scored_and_filtered(spark, chain):
    long_text = prose(300_000, 1)
    texts = [
        None,
        "",
        " ?! ",
        long_text,
        long_text + " “BLORGISH” snarfy, dolt!" * 3,
        "harmless",
        "harmless",
    ]
    docs = with_conflicting_columns(
        documents(spark, list(zip([0, 1, 2, 3, 4, None, None], texts))), "p_toxic"
    )
    scores = [row["p_toxic"] for row in records(score_toxicity(docs, chain))]
    assert scores[:3] == [0, 0, 0]
    assert [score >= 0.5 for score in scores[3:]] == [False, True, False, False]
    assert records(drop_toxic(docs, chain, ["toxic"])) == [
        row for row in records(docs) if row["doc_id"] != 4
    ]


def test_chain_fitted_without_labels_drops_no_rows(spark, corpus):
    untrained_chain = fit_chain(
        documents(spark, []), create_df(spark, [], LABELS_SCHEMA), CATEGORIES
    )
    assert drop_toxic(corpus[0], untrained_chain, CATEGORIES).count() == 901
    assert score_toxicity(documents(spark, []), untrained_chain).collect() == []


def test_fit_logistic_converges_to_regularized_optimum():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(300, 6))
    labels = (dense[:, 0] + rng.normal(size=300) > 1).astype(float)
    features = SparseRows(
        np.zeros(0, int), np.zeros(0, int), np.zeros(0), 300, 0
    ).beside(dense)
    model = fit_logistic(features, labels, penalty=2)
    residuals = model.probabilities(features) - labels
    assert np.r_[
        residuals @ dense + 2 * model.weights, residuals.sum()
    ] == pytest.approx(0, abs=0.05)
