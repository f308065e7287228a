"""Tests for indicators and features on cases that can be verified by hand."""

import math
from datetime import date

import pandas as pd
import pytest
from pytest import approx

from tests.helpers import column, make_price_history, random_walk
from tickvane.functions.indicators import rsi_zone
from tickvane.models.inputs import Scaling
from tickvane.operators import features, indicators


def test_features_of_linearly_increasing_series(spark):
    rows = (
        features.get_complete_feature_rows(make_price_history(spark, ramp=range(1, 26)))
        .rows.orderBy("ts")
        .collect()
    )
    assert [row.label for row in rows] == [1, 1, 1, 1, 0]
    first = rows[0]
    band_half_width = 2 * math.sqrt(35)
    assert (
        first.return_1,
        first.sma_5,
        first.sma_21,
        first.momentum_5,
        first.rsi_14,
    ) == approx((0.05, 19, 11, 5, 100))
    assert (first.bb_lower, first.bb_upper) == approx(
        (11.5 - band_half_width, 11.5 + band_half_width)
    )


def test_features_of_constant_and_too_short_series(spark):
    [row] = features.get_complete_feature_rows(
        make_price_history(spark, flat=[10] * 21, short=[10] * 20)
    ).rows.collect()
    assert (
        row.rsi_14,
        row.macd,
        row.macd_signal,
        row.volatility_5,
        row.bb_lower,
        row.bb_upper,
    ) == (0, 0, 0, 0, 10, 10)


def test_return_is_null_after_zero_close_but_label_is_set(spark):
    df = indicators.with_direction_label(
        indicators.with_return(make_price_history(spark, halted=[10, 0, 5]))
    ).rows
    assert column(df, "return_1") == [None, -1, None]
    assert column(df, "label") == [0, 1, 0]


def test_ema_is_seeded_with_first_close(spark):
    df = indicators.with_exponential_averages(
        make_price_history(spark, steps=[10, 20, 30]), (3,)
    ).rows
    assert column(df, "ema_3") == [10, 15, 22.5]


@pytest.mark.parametrize("spans", [(12, 26, 9), (5, 35, 20)])
def test_signal_line_equals_ema_of_macd_regardless_of_price_level(spark, spans):
    closes = (pd.Series(random_walk(300)) * 1024).round() / 1024
    fast_ema, slow_ema = (
        closes.ewm(span=span, adjust=False).mean() for span in spans[:2]
    )
    expected = (fast_ema - slow_ema).ewm(span=spans[2], adjust=False).mean()
    df = indicators.with_macd(
        make_price_history(spark, lofty=closes + 2**32), *spans
    ).rows
    assert column(df, "macd_signal") == approx(expected.tolist(), abs=1e-11)


def test_rsi_boundary_values_are_neutral(spark):
    df = spark.sql("SELECT explode(array(NULL, 29.9, 30, 70, 70.1)) AS rsi").withColumn(
        "zone", rsi_zone("rsi")
    )
    assert column(df, "zone", "rsi") == [
        None,
        "oversold",
        "neutral",
        "neutral",
        "overbought",
    ]


def test_evaluation_and_drift_require_more_than_80_and_100_complete_rows(spark):
    history = make_price_history(
        spark,
        **{
            f"rows_{num_rows}": [1] * (num_rows + 20) for num_rows in (80, 81, 100, 101)
        },
        new=[1],
    )
    overview = features.build_series_overview(history)
    assert column(overview, "can_evaluate", "complete_rows") == [
        False,
        False,
        True,
        True,
        True,
    ]
    too_short = features.too_short(overview, features.MIN_DRIFT_ROWS)
    assert column(too_short, "rows_lacking", "complete_rows") == [101, 21, 20, 1]


def test_split_at_cutoff_date_excludes_unresolved_row(spark):
    history = make_price_history(spark, ramp=range(1, 26))
    split = features.split_feature_rows(
        history, cutoff=date(2024, 1, 23), resolved_only=True
    )
    assert column(split.rows, "split") == ["train", "train", "holdout", "holdout"]
    assert column(split.rows, "from_end") == [4, 3, 2, 1]


def test_indicator_view_returns_full_history_unless_filtered(spark):
    df = features.get_complete_feature_rows(
        make_price_history(spark, ramp=range(1, 26))
    ).rows
    view = features.build_indicator_view(
        df, indicators=["sma_5"], display_names={"sma_5": "SMA 5"}
    )
    assert view.columns == ["regime", "series_id", "ts", "close", "SMA 5"]
    assert view.count() == 5
    assert features.build_indicator_view(df, regimes=["oversold"]).count() == 0
    assert (
        features.build_indicator_view(
            df, regimes=["overbought"], last_day=date(2024, 1, 22)
        ).count()
        == 2
    )
    with pytest.raises(ValueError, match="sideways"):
        features.build_indicator_view(df, regimes=["sideways"])


def test_scaling_handles_constant_feature_and_empty_training_set(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, 0.1D, 1D), (2, 0.1D, 3D), (3, 1.1D, 5D) AS rows(ts, flat, rising)"
    )
    scaled_df = df.withColumns(
        Scaling.fit(df.where("ts < 3"), ["flat", "rising"]).columns()
    )
    assert column(scaled_df, "z_flat") == approx([0, 0, 1])
    assert column(scaled_df, "z_rising") == [-1, 1, 3]
    assert (
        column(
            df.withColumns(Scaling.fit(df.where("ts < 0"), ["flat"]).columns()),
            "z_flat",
        )
        == [None] * 3
    )
