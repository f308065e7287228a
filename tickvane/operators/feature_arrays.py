"""NumPy implementation of the feature formulas, where lagged closes are array views instead of window columns.

Operations run in the same order as in ``functions.indicators``, so floating-point rounding matches.
"""

import sys
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tickvane.functions.indicators import (
    BOLLINGER_WINDOW,
    BOLLINGER_NUM_STDDEV,
    FAST_SPAN,
    LONG_SMA_WINDOW,
    MOMENTUM_WINDOW,
    RSI_EPSILON,
    RSI_WINDOW,
    SHORT_SMA_WINDOW,
    SIGNAL_SPAN,
    SLOW_SPAN,
    VOLATILITY_WINDOW,
)
from tickvane.operators.price_arrays import TREND_DECAYS, PriceBatch, recent

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _window_mean(values: Sequence[np.ndarray]) -> np.ndarray:
    return reduce(np.add, values) / len(values)


def _window_stddev(values: Sequence[np.ndarray]) -> np.ndarray:
    total, sum_squares = np.zeros((2, len(values[0])))
    for value in values[1:]:
        offset = value - values[0]
        total += offset
        sum_squares += offset**2
    return np.sqrt(np.abs(sum_squares - total**2 / len(values)) / (len(values) - 1))


def numbered_features(
    count_incomplete: bool, rows: pa.Table, prices: PriceBatch
) -> dict:
    """Return the columns of ``rows`` plus trends, features, ``label``, ``complete`` and row numbers."""
    close = prices.quotes.field("close").to_numpy()
    closes = recent(close, LONG_SMA_WINDOW)

    def mask_undefined(
        min_periods: int, values: np.ndarray, divisors: Sequence[np.ndarray] = ()
    ) -> pa.Array:
        null_masks = [
            prices.row_no < min_periods,
            *((divisor == 0)[prices.places] for divisor in divisors),
        ]
        return pa.array(values[prices.places], mask=reduce(np.logical_or, null_masks))

    with np.errstate(all="ignore"):
        returns = recent(close / closes[1] - 1, VOLATILITY_WINDOW)
        deltas = close - closes[1]
        gains, losses = (
            _window_mean(recent((np.abs(delta) + delta) * 0.5, RSI_WINDOW))
            for delta in (deltas, -deltas)
        )
        middle_band = _window_mean(closes[:BOLLINGER_WINDOW])
        band_offset = BOLLINGER_NUM_STDDEV * _window_stddev(closes[:BOLLINGER_WINDOW])
        fast, slow, signal = (
            weight * prices.trends[name] for name, weight in TREND_DECAYS.items()
        )
        fast_lag = (signal - fast) * (SIGNAL_SPAN - 1) / (FAST_SPAN - SIGNAL_SPAN)
        slow_lag = (signal - slow) * (SIGNAL_SPAN - 1) / (SLOW_SPAN - SIGNAL_SPAN)
        features = {
            "return_1": mask_undefined(2, returns[0], closes[1:2]),
            "sma_5": mask_undefined(
                SHORT_SMA_WINDOW, _window_mean(closes[:SHORT_SMA_WINDOW])
            ),
            "sma_21": mask_undefined(LONG_SMA_WINDOW, _window_mean(closes)),
            "volatility_5": mask_undefined(
                VOLATILITY_WINDOW + 1,
                _window_stddev(returns),
                closes[1 : VOLATILITY_WINDOW + 1],
            ),
            "momentum_5": mask_undefined(
                MOMENTUM_WINDOW + 1, close - closes[MOMENTUM_WINDOW]
            ),
            "rsi_14": mask_undefined(
                RSI_WINDOW + 1, 100 - 100 / (1 + gains / (losses + RSI_EPSILON))
            ),
            "macd": slow - fast,
            "macd_signal": slow - fast + fast_lag - slow_lag,
            "bb_upper": mask_undefined(BOLLINGER_WINDOW, middle_band + band_offset),
            "bb_lower": mask_undefined(BOLLINGER_WINDOW, middle_band - band_offset),
        }
    row_no, series_rows = (
        (prices.row_no, prices.length)
        if count_incomplete
        else (prices.sound_so_far, prices.sound_rows)
    )
    return {
        **dict(zip(rows.column_names, rows.columns, strict=True)),
        **prices.trends,
        **features,
        "label": (prices.row_no < prices.length)
        & (np.roll(close, -1) > close)[prices.places],
        "complete": prices.sound,
        "row_no": row_no,
        "series_rows": series_rows,
        "from_end": series_rows - row_no + 1,
    }
