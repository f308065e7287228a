"""Prepares the scores of earlier model runs for evaluation, and compares runs and market regimes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvane.functions.classification import (
    DEFAULT_THRESHOLD,
    accuracy,
    brier,
    classify,
    direction_name,
)
from tickvane.functions.indicators import FEATURES
from tickvane.functions.values import is_probability
from tickvane.operators.features import HOLDOUT_ROWS, get_complete_feature_rows
from tickvane.operators.history import (
    QUOTE_KEY,
    SERIES_KEY,
    is_usable_quote,
    build_price_history,
)
from tickvane.operators.indicators import with_direction_label, with_rsi
from tickvane.operators.joins import skew_safe_join, prefilter_by_keys
from tickvane.operators.metrics import confusion
from tickvane.operators.selection import get_last_n_per_key
from tickvane.operators.timeline import Timeline
from tickvane.session import materialize

RUN_KEY = ("run_id",)
RUN_SERIES_KEY = ("run_id", "series_id")


def is_usable_score() -> Column:
    """Return whether a score has a usable quote and a valid probability."""
    return is_usable_quote() & is_probability("proba_up")


def build_score_history(
    model_scores_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> Timeline:
    """Return the latest usable score per run, series and timestamp, with its ``pred`` and next-close direction label."""
    scores = Timeline.of(
        model_scores_df.where(is_usable_score()),
        RUN_SERIES_KEY,
        "ts",
        version="score_id",
    )
    return with_direction_label(scores).with_columns(pred=classify(threshold))


def _get_scored_series_history(
    quotes_df: DataFrame, model_scores_df: DataFrame
) -> Timeline:
    return build_price_history(
        prefilter_by_keys(quotes_df, model_scores_df, SERIES_KEY)
    )


def metrics_by_zone(model_scores_df: DataFrame, quotes_df: DataFrame) -> DataFrame:
    """Compute confusion counts and accuracy per run and RSI zone of the scored quote, using 'unknown' if it has none."""
    zones_df = with_rsi(
        _get_scored_series_history(quotes_df, model_scores_df)
    ).rows.select(*QUOTE_KEY, "zone")
    joined_df = (
        build_score_history(model_scores_df)
        .rows.join(zones_df, list(QUOTE_KEY), "left")
        .fillna({"zone": "unknown"})
    )
    return confusion(joined_df, ["run_id", "zone"]).withColumn("accuracy", accuracy())


def get_recent_scored_features(
    model_scores_df: DataFrame, quotes_df: DataFrame, n: int = HOLDOUT_ROWS
) -> DataFrame:
    """Join scores to complete feature rows and return the last ``n`` matches per run and series."""
    features_df = get_complete_feature_rows(
        _get_scored_series_history(quotes_df, model_scores_df)
    ).rows.select(*QUOTE_KEY, *FEATURES, "label")
    scores_df = build_score_history(model_scores_df).rows.select(
        *RUN_SERIES_KEY, "ts", "pred", "proba_up"
    )
    recent_df = get_last_n_per_key(
        scores_df.join(features_df, list(QUOTE_KEY)), RUN_SERIES_KEY, "ts", n
    )
    return recent_df.select(
        *RUN_SERIES_KEY,
        "ts",
        *FEATURES,
        "label",
        "pred",
        direction_name().alias("direction"),
        "proba_up"
    )


def compare_runs(model_runs_df: DataFrame, model_scores_df: DataFrame) -> DataFrame:
    """Compare each run with the previously trained run on the quotes both scored, using the newer run's labels."""
    run_order_df = model_runs_df.selectExpr(
        "run_id", "struct(trained_at, run_id) AS trained"
    )
    runs = Timeline.single(run_order_df, "trained").shift(
        previous_run_id=("run_id", -1)
    )
    run_pairs_df = runs.rows.where("previous_run_id IS NOT NULL").select(
        "run_id", "previous_run_id"
    )

    scores_df = materialize(
        build_score_history(model_scores_df).rows.select(
            *RUN_SERIES_KEY, "ts", "label", "pred", "proba_up"
        )
    )
    previous_df = scores_df.selectExpr(
        "run_id AS previous_run_id",
        *QUOTE_KEY,
        "pred AS old_pred",
        "proba_up AS old_proba"
    )
    current_df = skew_safe_join(
        scores_df,
        run_pairs_df,
        RUN_KEY,
        fact_count=runs.layout.total_rows,
        spread_by="ts",
    )
    comparison_df = (
        current_df.join(previous_df, ["previous_run_id", *QUOTE_KEY])
        .groupBy("run_id")
        .agg(
            F.count("*").alias("pairs"),
            F.expr("count_if(pred != old_pred) AS flips"),
            F.expr("avg(int(pred = label)) AS accuracy"),
            F.expr("avg(int(old_pred = label)) AS previous_accuracy"),
            brier().alias("brier"),
            brier("old_proba").alias("previous_brier"),
        )
    )
    return run_pairs_df.join(comparison_df, "run_id", "left").fillna(
        0, ["pairs", "flips"]
    )
