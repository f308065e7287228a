"""Tests for the cost of distributed training on a long series. All rows are synthetic."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import SMALL_BOOSTING_SETTINGS
from tickvane.models import boosting, series_trees


@pytest.mark.parametrize(
    ("depth", "has_room", "passes_per_tree"),
    [(4, True, 2), (3, True, 2), (4, False, 4)],
)
def test_growing_two_levels_per_pass_matches_local_fit(
    spark, monkeypatch, depth, has_room, passes_per_tree
):
    rng = np.random.default_rng(0)
    feature_names = list("abcde")
    settings = replace(SMALL_BOOSTING_SETTINGS, depth=depth)
    inputs = rng.normal(size=(900, 5))
    hashes = rng.integers(2**63, size=900)
    labels = (inputs[:, 0] > rng.normal(size=900)).astype(int)
    expected = series_trees.fit(inputs, labels, hashes, settings)

    aggregation_calls = []
    original_summed = boosting._summed
    monkeypatch.setattr(
        boosting,
        "_summed",
        lambda *args: aggregation_calls.append(args) or original_summed(*args),
    )
    if not has_room:
        monkeypatch.setattr(boosting, "_PAIRED_BYTES", 0)
    columns = {
        **dict(zip(feature_names, inputs.T, strict=True)),
        "label": labels,
        "hash": hashes,
        "number": [0] * 900,
    }
    df = spark.createDataFrame(pa.table(columns))
    bin_edges = expected["cuts"].reshape(1, 5, -1)
    [model] = boosting.grow_trees(
        df,
        900,
        feature_names,
        bin_edges,
        settings,
        scaling=(expected["mean"], expected["scale"]),
    )
    assert len(aggregation_calls) == 1 + passes_per_tree * settings.trees
    assert np.array_equal(model.splits.ravel(), expected["splits"])
    assert np.array_equal(model.leaves.ravel(), expected["leaves"])
