"""Price history and technical indicator queries. Each row is one quote from the cleaned feed."""

from pyspark.sql import DataFrame, SparkSession

from tickvane.operators import indicators
from tickvane.operators.history import QUOTE_KEY, build_numbered_history
from tickvane.operators.timeline import Timeline
from tickvane.plans.inputs import read_history
from tickvane.sources.tables import read_table


def _select_with_close(history: Timeline, *columns: str) -> DataFrame:
    return history.rows.select(*QUOTE_KEY, "close", *columns)


def chronological_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the quote feed and number each series chronologically, with a version count for each close."""
    return build_numbered_history(read_table(spark, data_dir, "quotes"))


def simple_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each close's relative change from the previous close."""
    return _select_with_close(
        indicators.with_return(read_history(spark, data_dir)), "return_1"
    )


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5- and 21-row simple moving averages of the close."""
    return _select_with_close(
        indicators.with_moving_averages(read_history(spark, data_dir)),
        "sma_5",
        "sma_21",
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling standard deviation of the last 5 returns."""
    return _select_with_close(
        indicators.with_volatility(read_history(spark, data_dir)), "volatility_5"
    )


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price change over the last 5 rows."""
    return _select_with_close(
        indicators.with_momentum(read_history(spark, data_dir)), "momentum_5"
    )


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-row relative strength index (RSI), with its gains, losses and zone."""
    return _select_with_close(
        indicators.with_rsi(read_history(spark, data_dir)),
        "gain",
        "loss",
        "rsi_14",
        "zone",
    )


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-row EMAs, MACD and its signal line over the full history of each series."""
    return _select_with_close(
        indicators.with_macd(read_history(spark, data_dir)),
        "ema_12",
        "ema_26",
        "macd",
        "macd_signal",
    )


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands two standard deviations above and below the 20-row moving average."""
    return _select_with_close(
        indicators.with_bollinger_bands(read_history(spark, data_dir)),
        "bb_upper",
        "bb_lower",
    )


def direction_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forward return and the training label: whether the next row closes higher."""
    return _select_with_close(
        indicators.with_direction_label(read_history(spark, data_dir)),
        "forward_return",
        "label",
    )


def rsi_zone_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each contiguous period in which a series was overbought or oversold."""
    return indicators.find_zone_episodes(read_history(spark, data_dir))
