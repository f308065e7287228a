"""Test that array-based features match those computed with window functions. All quotes are synthetic."""

import pytest

from tests.comparison import assert_same_rows
from tests.helpers import make_price_history, make_quotes, random_walk
from tickvane.functions.indicators import has_all_features
from tickvane.operators import timeline, whole_keys
from tickvane.operators.features import (
    CLOSE_COLUMNS,
    compute_all_features,
    with_features,
)
from tickvane.operators.layout import LARGE_KEY_SETTING
from tickvane.session import materialize, overridden
from tickvane.streaming.quotes import FeatureStream


@pytest.mark.parametrize("count_incomplete", [False, True])
def test_array_and_window_features_are_bitwise_identical(
    spark, monkeypatch, count_incomplete
):
    history = make_price_history(
        spark,
        walk=random_walk(150),
        single=[5],
        brief=random_walk(20, 1),
        flat=[7] * 30,
        zeros=[*random_walk(25, 2), 0, *random_walk(9, 3), 0, 0],
        absurd=[*random_walk(22, 4), 1e200, -1e200, *random_walk(25, 5)],
    )
    monkeypatch.setattr(whole_keys, "_ROWS_PER_CALL", 20)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "13"}):
        features_df = compute_all_features(
            history, "quote_id", count_incomplete=count_incomplete
        ).rows
        actual = sorted(map(repr, features_df.collect()))
    windowed = with_features(history).numbered(
        among="true" if count_incomplete else has_all_features(CLOSE_COLUMNS)
    )
    assert actual == sorted(
        map(repr, windowed.rows.select(features_df.columns).collect())
    )


@pytest.mark.parametrize("long_key_rows", ["4", "120"])
def test_chunking_long_series_does_not_change_features(spark, long_key_rows):
    closes = {
        "A": [close * (n % 23 > 0) for n, close in enumerate(random_walk(400))],
        "B": random_walk(190),
        "C": [1],
    }
    expected = (
        with_features(make_price_history(spark, **closes))
        .numbered(among="complete")
        .rows
    )
    with overridden(spark, {LARGE_KEY_SETTING: long_key_rows}):
        chunked = compute_all_features(make_price_history(spark, **closes))
    assert chunked.long is not None
    assert_same_rows(chunked.rows, expected.select(chunked.columns))


def test_streaming_batch_shuffles_once_without_lagged_close_columns(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(
        timeline, "materialize", lambda df: df.explain() or materialize(df)
    )
    stream = FeatureStream(spark, str(tmp_path))
    stream.process(make_quotes(spark, A=random_walk(40)), "first")
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == 1 and "close_1" not in plan
    assert stream.result().count() == 20
