"""Builds price histories from the raw quote feed and manually entered quotes (requests)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvane.functions.values import is_finite_sql
from tickvane.operators.joins import skew_safe_join
from tickvane.operators.selection import get_latest_per_key
from tickvane.operators.timeline import Running, Timeline

SERIES_KEY = ("series_id",)
QUOTE_KEY = ("series_id", "ts")

# Each stored row records its latest quote and request, and whether the feed or a file ever ``delivered`` its timestamp.
STORED_SCHEMA = (
    "series_id string, ts timestamp_ntz, close double, quote_id bigint, received_at timestamp_ntz, request_id bigint, "
    "delivered boolean"
)


def is_usable_quote() -> Column:
    """Check that a quote has a series id, a timestamp and a finite close. Zero is a valid close."""
    return F.expr(
        f"series_id IS NOT NULL AND ts IS NOT NULL AND {is_finite_sql('close')}"
    )


def is_valid_request() -> Column:
    """Check that a manually entered quote is usable and has a non-negative close."""
    return is_usable_quote() & (F.col("close") >= 0)


def build_price_history(quotes: DataFrame) -> Timeline:
    """Build a timeline with one close per series and timestamp, keeping the usable quote with the highest ``quote_id``."""
    return Timeline.of(
        quotes.where(is_usable_quote()), SERIES_KEY, "ts", version="quote_id"
    )


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Return the same rows as ``build_price_history``, for callers that do not need them ordered."""
    latest_values = [
        F.max_by(name, "quote_id").alias(name)
        for name in quotes.columns
        if name not in QUOTE_KEY
    ]
    return quotes.where(is_usable_quote()).groupBy(*QUOTE_KEY).agg(*latest_values)


def build_numbered_history(quotes: DataFrame) -> DataFrame:
    """Build the price history with each row's ``row_no`` and the number of distinct ``versions`` received for it."""
    usable_df = quotes.where(is_usable_quote()).withColumn(
        "delivery", F.struct("ts", "quote_id")
    )
    return (
        Timeline.of(usable_df, SERIES_KEY, "delivery", version="quote_id")
        .shift(next_ts=("ts", 1))
        .with_columns(wins="NOT (next_ts <=> ts)")
        .accumulate(
            delivered=Running.count(), row_no=Running.sum(F.col("wins").cast("int"))
        )
        .where("wins")
        .shift(delivered_before=("delivered", -1))
        .with_columns(versions="delivered - coalesce(delivered_before, 0)")
        .rows.select(*QUOTE_KEY, "close", "quote_id", "versions", "row_no")
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Keep the valid request with the highest ``request_id`` for each series and timestamp."""
    return get_latest_per_key(
        requests.where(is_valid_request()).select(*QUOTE_KEY, "close", "request_id"),
        QUOTE_KEY,
        "request_id",
    )


def deduplicate_by_source_priority(df: DataFrame) -> DataFrame:
    """Keep one stored row per series and timestamp: requests override the feed, and the feed overrides files.

    Ties are broken by the highest id for requests and quotes, and by the latest ``revision`` for files.
    """
    close = F.max_by("close", F.struct("request_id", "quote_id", "revision")).alias(
        "close"
    )
    max_aggs = [
        F.max(name).alias(name)
        for name in ("quote_id", "request_id", "delivered", "revision")
    ]
    return df.groupBy(*QUOTE_KEY).agg(
        close, F.max_by("received_at", "quote_id").alias("received_at"), *max_aggs
    )


def validate_additions(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the series' ``last_ts`` and a ``status`` to each request. Only valid, later, unsuperseded quotes are accepted."""
    requests = requests.select("request_id", *QUOTE_KEY, "close").distinct()
    requested_series_df = requests.select("series_id").distinct()
    last_ts_df = (
        history.groupBy("series_id")
        .agg(F.max("ts").alias("last_ts"))
        .join(requested_series_df, "series_id")
    )
    latest_requests_df = deduplicate_requests(requests).select(
        "request_id", F.lit(True).alias("wins")
    )
    status = (
        F.when(~is_valid_request(), "invalid")
        .when(F.col("ts") <= F.col("last_ts"), "not_later")
        .when(F.col("wins"), "accepted")
        .otherwise("superseded")
    )
    flagged_df = requests.join(latest_requests_df, "request_id", "left")
    joined_df = skew_safe_join(
        flagged_df,
        last_ts_df,
        SERIES_KEY,
        fact_count=requested_series_df.count(),
        spread_by="request_id",
        how="left",
    )
    return joined_df.select(
        "request_id", *QUOTE_KEY, "close", "last_ts", status.alias("status")
    )
