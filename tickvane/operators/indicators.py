"""Adds technical indicators to a timeline with a ``close`` column.

Windows are row-based, so calendar gaps do not matter, and an indicator is null until its window is full.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvane.functions import indicators as formulas
from tickvane.functions.classification import next_close_up_label
from tickvane.operators.timeline import WindowFrame, Running, Timeline

_EPISODE_COLUMNS = (
    "start_ts",
    "end_ts",
    "zone",
    "n_rows",
    "start_close",
    "end_close",
    "extreme_rsi",
    "ongoing",
)


def recent_close_columns(count: int) -> list[str]:
    """Return the column names of the last ``count`` closes, starting with the current row's."""
    return ["close", *(f"close_{lag}" for lag in range(1, count))]


def with_recent_closes(
    history: Timeline, count: int, **extra_shifts: tuple[str, int]
) -> Timeline:
    """Add the ``recent_close_columns`` and any ``extra_shifts`` in one pass, skipping columns that already exist."""
    shifts = {
        name: ("close", -lag) for lag, name in enumerate(recent_close_columns(count))
    } | extra_shifts
    existing_cols = history.columns
    missing = {
        name: shift for name, shift in shifts.items() if name not in existing_cols
    }
    return history.shift(**missing) if missing else history


def with_return(history: Timeline) -> Timeline:
    """Add ``return_1``, the relative change since the previous row."""
    return with_recent_closes(history, 2).with_columns(
        return_1=formulas.simple_return(*recent_close_columns(2))
    )


def with_moving_averages(
    history: Timeline,
    lengths: tuple[int, ...] = (formulas.SHORT_SMA_WINDOW, formulas.LONG_SMA_WINDOW),
) -> Timeline:
    """Add ``sma_<n>``, the mean of the last n closes, for each length."""
    averages = {
        f"sma_{length}": formulas.mean(recent_close_columns(length))
        for length in lengths
    }
    return with_recent_closes(history, max(lengths)).with_columns(**averages)


def with_volatility(
    history: Timeline, length: int = formulas.VOLATILITY_WINDOW
) -> Timeline:
    """Add ``volatility_<n>``, the sample standard deviation of the last n returns."""
    volatility = formulas.volatility(recent_close_columns(length + 1))
    return with_recent_closes(history, length + 1).with_columns(
        **{f"volatility_{length}": volatility}
    )


def with_momentum(
    history: Timeline, length: int = formulas.MOMENTUM_WINDOW
) -> Timeline:
    """Add ``momentum_<n>``, the close minus the close n rows earlier."""
    momentum = formulas.momentum(recent_close_columns(length + 1))
    return with_recent_closes(history, length + 1).with_columns(
        **{f"momentum_{length}": momentum}
    )


def with_rsi(history: Timeline, length: int = formulas.RSI_WINDOW) -> Timeline:
    """Add each row's ``gain`` and ``loss``, ``rsi_<n>`` over the last n rows, and the RSI ``zone``."""
    closes = recent_close_columns(length + 1)
    rsi_col = f"rsi_{length}"
    columns = {
        "gain": formulas.gain(*closes[:2]),
        "loss": formulas.loss(*closes[:2]),
        rsi_col: formulas.rsi(closes),
    }
    return (
        with_recent_closes(history, len(closes))
        .with_columns(**columns)
        .with_columns(zone=formulas.rsi_zone(rsi_col))
    )


def with_bollinger_bands(
    history: Timeline,
    length: int = formulas.BOLLINGER_WINDOW,
    num_stddev: float = formulas.BOLLINGER_NUM_STDDEV,
) -> Timeline:
    """Add ``bb_upper`` and ``bb_lower``: the moving average plus and minus ``num_stddev`` standard deviations."""
    upper, lower = formulas.bollinger_bands(recent_close_columns(length), num_stddev)
    return with_recent_closes(history, length).with_columns(
        bb_upper=upper, bb_lower=lower
    )


def trend_columns(spans: Iterable[int] = formulas.EMA_SPANS) -> dict[int, str]:
    """Map each span to the name of the column that ``with_trends`` adds for it."""
    return {span: f"trend_{span}" for span in spans}


def gaps(spans: Iterable[int] = formulas.EMA_SPANS) -> dict[int, str]:
    """Map each span to a SQL expression for the close minus its exponential moving average (EMA)."""
    return {
        span: f"({formulas.decay(span)!r}D * {name})"
        for span, name in trend_columns(spans).items()
    }


def with_trends(
    history: Timeline, spans: Iterable[int] = formulas.EMA_SPANS
) -> Timeline:
    """Add the state of each EMA: the exponentially decayed sum of all price changes so far.

    The EMAs are derived from it through ``gaps``. Summing changes instead of prices keeps MACD accurate at any
    price level. If these columns already exist, a series' first value is used as its initial state, which lets
    a computation resume from stored rows.
    """
    trend_cols = trend_columns(spans)
    existing_cols = history.columns
    deltas = {
        name: f"coalesce(close - close_1, {name if name in existing_cols else 'NULL'}, 0D)"
        for name in trend_cols.values()
    }
    decays = {name: formulas.decay(span) for span, name in trend_cols.items()}
    return with_recent_closes(history, 2).with_columns(**deltas).discount(**decays)


def with_exponential_averages(history: Timeline, spans: tuple[int, ...]) -> Timeline:
    """Add ``ema_<span>``, seeded with a series' first close and using a smoothing factor of 2 / (span + 1)."""
    averages = {f"ema_{span}": f"close - {gap}" for span, gap in gaps(spans).items()}
    return with_trends(history, spans).with_columns(**averages)


def with_macd(
    history: Timeline,
    fast: int = formulas.FAST_SPAN,
    slow: int = formulas.SLOW_SPAN,
    signal: int = formulas.SIGNAL_SPAN,
) -> Timeline:
    """Add the EMAs, ``macd`` (fast EMA minus slow EMA) and its signal line ``macd_signal``."""
    spans = (fast, slow, signal)
    return with_exponential_averages(history, spans).with_columns(
        macd=formulas.macd(gaps(spans), fast, slow),
        macd_signal=formulas.macd_signal(gaps(spans), *spans),
    )


def with_direction_label(history: Timeline) -> Timeline:
    """Add ``forward_return``, the return to the next row, and ``label``, 1 if that row closes higher."""
    return with_recent_closes(history, 1, next_close=("close", 1)).with_columns(
        forward_return=formulas.simple_return("next_close", "close"),
        label=next_close_up_label(),
    )


def find_zone_episodes(history: Timeline) -> DataFrame:
    """Return one row for each run of consecutive overbought or oversold rows in a series."""
    # Gaps and islands: the running count of rows outside a zone is constant during an episode, so it serves as the episode id.
    with_zone_counts = with_rsi(history).accumulate(
        not_overbought=Running.sum(F.expr("if(zone = 'overbought', 0, 1)")),
        not_oversold=Running.sum(F.expr("if(zone = 'oversold', 0, 1)")),
        last_ts=Running.max("ts", WindowFrame.ALL),
    )
    return (
        with_zone_counts.where("zone != 'neutral'")
        .with_columns(episode="if(zone = 'overbought', not_overbought, not_oversold)")
        .rows.groupBy(*history.keys, "zone", "episode")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("n_rows"),
            F.min_by("close", "ts").alias("start_close"),
            F.max_by("close", "ts").alias("end_close"),
            F.expr("if(zone = 'overbought', max(rsi_14), min(rsi_14))").alias(
                "extreme_rsi"
            ),
            F.bool_or(F.col("ts") == F.col("last_ts")).alias("ongoing"),
        )
        .select(*history.keys, *_EPISODE_COLUMNS)
    )
