"""Queries for the model's features and the views, splits and variants derived from them."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.functions.indicators import FEATURES
from tickvane.functions.values import to_ntz_literal
from tickvane.jobs.feature_store import FeatureStore
from tickvane.models.inputs import Scaling, align_with_runs
from tickvane.operators import features
from tickvane.operators.history import QUOTE_KEY, build_price_history
from tickvane.operators.what_if import compute_what_if_features
from tickvane.plans.inputs import read_history
from tickvane.session import new_workspace_path
from tickvane.sources.tables import read_table


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 11 features and the label for every complete row."""
    return features.get_complete_feature_rows(
        read_history(spark, data_dir)
    ).rows.select(*QUOTE_KEY, *FEATURES, "label")


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest complete feature row for each series."""
    return features.get_latest_features(read_history(spark, data_dir)).drop(
        "last_close"
    )


def series_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' time range and last close, and whether it has enough rows for evaluation and drift detection."""
    return features.build_series_overview(read_history(spark, data_dir))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split complete rows into training and holdout sets, holding out the last 30 rows of each series."""
    split_timeline = features.split_feature_rows(read_history(spark, data_dir))
    return split_timeline.rows.select(*QUOTE_KEY, "from_end", "split", "label")


def indicator_view(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = date(2024, 1, 2),
    last_day: date | None = date(2024, 11, 29),
) -> DataFrame:
    """Return chart data for a date range: close, moving averages and RSI, for each RSI regime filter."""
    quotes = read_table(spark, data_dir, "quotes")
    # The indicators are backward-looking, so quotes after last_day do not need to be read.
    if last_day:
        quotes = quotes.where(
            F.col("ts") < to_ntz_literal(last_day + timedelta(days=1))
        )
    features_df = features.get_complete_feature_rows(build_price_history(quotes)).rows
    return features.build_indicator_view(
        features_df, first_day=first_day, last_day=last_day, regimes=features.REGIMES
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's input matrix, with each feature standardized using statistics from the training rows only."""
    features_df = features.build_training_table(read_history(spark, data_dir)).rows
    scaled_cols = Scaling.fit(features_df.where(features.IS_TRAINING)).columns()
    return features_df.withColumns(scaled_cols).select(
        *QUOTE_KEY, "split", *scaled_cols, "label"
    )


def feature_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each series' latest features with the input order of each stored model run, flagging missing inputs."""
    return align_with_runs(
        latest_features(spark, data_dir), read_table(spark, data_dir, "model_runs")
    )


def what_if_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest features each series would have with each manual quote applied independently."""
    what_if_df = compute_what_if_features(
        read_table(spark, data_dir, "quotes"),
        read_table(spark, data_dir, "manual_quotes"),
    )
    return what_if_df.where("scored_ts IS NOT NULL").select(
        "request_id", "series_id", "scored_ts", *FEATURES
    )


def feature_refresh(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 12, 1)
) -> DataFrame:
    """Build a feature table as of ``cutoff_date`` and refresh it with all later arrivals; ``is_new`` flags added rows."""
    quotes = read_table(spark, data_dir, "quotes")
    is_before_cutoff = F.col("received_at") < to_ntz_literal(cutoff_date)
    store = FeatureStore(spark, new_workspace_path(spark, "features"))
    store.rebuild(quotes.where(is_before_cutoff))
    return store.refresh(quotes.where(~is_before_cutoff))
