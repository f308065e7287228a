"""Fitted trees have no fixed expected values, so these tests check invariants that any correct fit must satisfy."""

import json
import math
import os
from dataclasses import replace

import numpy as np
import pytest
from pytest import approx
from tickvane.models import series_trees
from tickvane.models.inputs import select_available_features
from tickvane.models.settings import FULL_MODEL
from tickvane.operators.features import IS_TRAINING, build_training_table
from tickvane.plans import features
from tickvane.plans.files_sql import HISTORY_INGEST


def generate_zigzag_closes(length: int, seed: int = 0) -> np.ndarray:
    """Return closes that alternate up and down by random amounts, so the last return alone determines the label."""
    return (
        1000
        + (
            np.random.default_rng(seed).uniform(0.5, 5, length)
            * (-1) ** np.arange(length)
        ).cumsum()
    )


def compute_accuracy(scored_df) -> float:
    return scored_df.selectExpr("avg(int(pred = label))").first()[0]


def test_missing_features_are_logged_as_warnings(spark, awkward_dir, caplog):
    df = spark.range(1).selectExpr("id", "1D AS close", "2D AS macd")
    assert select_available_features(
        df, ["macd", "volume", "close"], ["id"]
    ).columns == ["id", "macd", "close"]
    features.feature_alignment(spark, awkward_dir)
    assert "volume" in caplog.messages[0]
    assert caplog.messages[1:] == [
        "Run 2 needs features that are not computed: ['RSI_14', None, 'close ']"
    ]


def test_series_trees_learn_feature_interaction_and_generalize():
    inputs = np.random.default_rng(0).normal(size=(6000, 4))
    inputs[:, 3] = 7
    labels = ((inputs[:, 0] > 0) != (inputs[:, 1] > 0.5)).astype(int)
    model = series_trees.fit(inputs[:1000], labels[:1000], np.arange(1000), FULL_MODEL)
    assert len(model["leaves"]) == 600 * 16
    assert (
        np.mean((series_trees.predict(model, inputs[1000:]) >= 0.5) == labels[1000:])
        > 0.95
    )


def test_single_series_tree_takes_one_newton_step():
    inputs = np.repeat([[0.0], [1.0]], 8, axis=0)
    labels = np.repeat([0, 1], 8)
    model = series_trees.fit(
        inputs, labels, np.arange(16), replace(FULL_MODEL, trees=1, row_sample=1)
    )
    step = 0.03 * (8 * 0.5) / (8 * 0.25 + 1)
    assert series_trees.predict(model, inputs[[0, -1]]) == approx(
        1 / (1 + np.exp([step, -step]))
    )
