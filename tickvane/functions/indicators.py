"""Technical indicators as SQL expressions over a row's recent closes.

Each formula takes SQL operands, newest first, and returns a SQL string. Unrolling a window into plain
arithmetic keeps it in generated code, and an incomplete window evaluates to null automatically. The same
formulas are used for stored histories, live feeds and hypothetical quotes.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# Model features, in input order.
FEATURES = (
    "close",
    "return_1",
    "sma_5",
    "sma_21",
    "volatility_5",
    "momentum_5",
    "rsi_14",
    "macd",
    "macd_signal",
    "bb_upper",
    "bb_lower",
)

# Window lengths, in rows.
SHORT_SMA_WINDOW = 5
LONG_SMA_WINDOW = 21
VOLATILITY_WINDOW = 5
MOMENTUM_WINDOW = 5
RSI_WINDOW = 14
BOLLINGER_WINDOW = 20
WARMUP_ROWS = LONG_SMA_WINDOW - 1

# Exponential moving average (EMA) spans for MACD and its signal line.
FAST_SPAN = 12
SLOW_SPAN = 26
SIGNAL_SPAN = 9
EMA_SPANS = (FAST_SPAN, SLOW_SPAN, SIGNAL_SPAN)

# Bollinger band width in standard deviations, the epsilon that keeps the RSI divisor positive, and RSI thresholds.
BOLLINGER_NUM_STDDEV = 2
RSI_EPSILON = 1e-12
RSI_OVERBOUGHT_THRESHOLD = 70
RSI_OVERSOLD_THRESHOLD = 30


def _sum_sql(values: Sequence[str]) -> str:
    return f"({' + '.join(values)})"


def mean(values: Sequence[str]) -> str:
    """Return SQL for the arithmetic mean."""
    return f"({_sum_sql(values)} / {len(values)})"


def sample_stddev(values: Sequence[str]) -> str:
    """Return SQL for the sample standard deviation, shifted by the first value to keep precision at high prices."""
    offsets = [f"({value} - {values[0]})" for value in values[1:]]
    sum_of_squares = _sum_sql([f"pow({offset}, 2)" for offset in offsets])
    return f"sqrt(abs({sum_of_squares} - pow({_sum_sql(offsets)}, 2) / {len(values)}) / {len(offsets)})"


def simple_return(close: str, prev_close: str) -> str:
    """Return SQL for the relative change from ``prev_close`` to ``close``, or null if ``prev_close`` is zero."""
    return f"(try_divide({close}, {prev_close}) - 1)"


def volatility(closes: Sequence[str]) -> str:
    """Return SQL for the sample standard deviation of the returns between ``closes``, not annualised."""
    return sample_stddev([simple_return(*pair) for pair in pairwise(closes)])


def momentum(closes: Sequence[str]) -> str:
    """Return SQL for the newest close minus the oldest close."""
    return f"({closes[0]} - {closes[-1]})"


def gain(close: str, prev_close: str) -> str:
    """Return SQL for the increase from ``prev_close`` to ``close``, or 0. Unlike ``greatest``, it propagates nulls."""
    return f"((abs({close} - {prev_close}) + ({close} - {prev_close})) * 0.5D)"


def loss(close: str, prev_close: str) -> str:
    """Return SQL for the decrease from ``prev_close`` to ``close`` as a positive number, or 0."""
    return gain(prev_close, close)


def rsi(closes: Sequence[str]) -> str:
    """Return SQL for the relative strength index of ``closes``, using unsmoothed means. Flat prices yield 0."""
    avg_gain = mean([gain(*pair) for pair in pairwise(closes)])
    avg_loss = mean([loss(*pair) for pair in pairwise(closes)])
    return f"(100 - 100 / (1 + {avg_gain} / ({avg_loss} + {RSI_EPSILON})))"


def bollinger_bands(
    closes: Sequence[str], num_stddev: float = BOLLINGER_NUM_STDDEV
) -> tuple[str, str]:
    """Return SQL for the upper and lower Bollinger bands."""
    middle = mean(closes)
    half_width = f"{num_stddev} * {sample_stddev(closes)}"
    return f"({middle} + {half_width})", f"({middle} - {half_width})"


def decay(span: float) -> float:
    """Return the weight that an EMA with this span gives to its previous value."""
    return 1 - 2 / (span + 1)


def macd(
    ema_gaps: Mapping[int, str], fast: int = FAST_SPAN, slow: int = SLOW_SPAN
) -> str:
    """Return SQL for the fast EMA minus the slow EMA. ``ema_gaps`` maps each span to close minus EMA."""
    return f"({ema_gaps[slow]} - {ema_gaps[fast]})"


def macd_signal(
    ema_gaps: Mapping[int, str],
    fast: int = FAST_SPAN,
    slow: int = SLOW_SPAN,
    signal: int = SIGNAL_SPAN,
) -> str:
    """Return SQL for the MACD signal line (the EMA of MACD), without a second recursion.

    For EMAs with distinct spans s and k that start on the same row,
    ``EMA_s(EMA_k) = EMA_k + (EMA_k - EMA_s) * (s - 1) / (k - s)``, so three EMAs of the close are sufficient.
    """
    if signal in (fast, slow):
        raise ValueError("The signal span must differ from the fast and the slow span.")
    fast_lag, slow_lag = (
        f"({ema_gaps[signal]} - {ema_gaps[span]}) * {signal - 1} / {span - signal}"
        for span in (fast, slow)
    )
    return f"({macd(ema_gaps, fast, slow)} + {fast_lag} - {slow_lag})"


def feature_formulas(
    closes: Sequence[str], ema_gaps: Mapping[int, str]
) -> dict[str, str]:
    """Return SQL for each of ``FEATURES``, given a row's last 21 closes and its close minus EMA for each span."""
    upper, lower = bollinger_bands(closes[:BOLLINGER_WINDOW])
    return {
        "close": closes[0],
        "return_1": simple_return(*closes[:2]),
        "sma_5": mean(closes[:SHORT_SMA_WINDOW]),
        "sma_21": mean(closes[:LONG_SMA_WINDOW]),
        "volatility_5": volatility(closes[: VOLATILITY_WINDOW + 1]),
        "momentum_5": momentum(closes[: MOMENTUM_WINDOW + 1]),
        "rsi_14": rsi(closes[: RSI_WINDOW + 1]),
        "macd": macd(ema_gaps),
        "macd_signal": macd_signal(ema_gaps),
        "bb_upper": upper,
        "bb_lower": lower,
    }


def has_all_features(closes: Sequence[str]) -> str:
    """Return a SQL predicate for rows with every feature: the oldest close exists and no return divides by zero."""
    nonzero_divisors = " AND ".join(
        f"{close} != 0" for close in closes[1 : VOLATILITY_WINDOW + 1]
    )
    return f"({closes[-1]} IS NOT NULL AND {nonzero_divisors})"


def rsi_zone(column: str) -> Column:
    """Classify RSI as 'overbought', 'oversold' or 'neutral'. The thresholds are neutral, and null stays null."""
    value = F.col(column)
    return (
        F.when(value > RSI_OVERBOUGHT_THRESHOLD, "overbought")
        .when(value < RSI_OVERSOLD_THRESHOLD, "oversold")
        .when(value.isNotNull(), "neutral")
    )
