"""Evaluation metrics for previous model runs, based on their scores and stored metrics documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickvane.jobs import exports
from tickvane.operators import curves, evaluation, metrics, returns, scores
from tickvane.operators.features import HOLDOUT_ROWS
from tickvane.operators.scores import RUN_KEY, RUN_SERIES_KEY
from tickvane.operators.timeline import Timeline
from tickvane.plans.inputs import read_scores
from tickvane.session import new_workspace_path
from tickvane.sources.metrics_documents import (
    get_latest_metrics,
    select_headline_metrics,
)
from tickvane.sources.tables import read_table


def _read_cutoffs(
    spark: SparkSession, data_dir: str, group_cols: Sequence[str]
) -> Timeline:
    scores_df = read_table(spark, data_dir, "model_scores").where(
        scores.is_usable_score()
    )
    return curves.cutoffs(
        scores.build_score_history(scores_df).rows, group_cols, sized_by=scores_df
    )


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 per run and series."""
    return metrics.confusion_metrics(read_scores(spark, data_dir).rows, RUN_SERIES_KEY)


def agreement_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute specificity, balanced accuracy, Matthews correlation and Cohen's kappa per run and series."""
    return metrics.agreement_metrics(read_scores(spark, data_dir).rows, RUN_SERIES_KEY)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per run and class, with macro and weighted averages."""
    return metrics.classification_report(read_scores(spark, data_dir).rows, RUN_KEY)


def probability_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss and Brier score per run."""
    return metrics.probability_loss(read_scores(spark, data_dir).rows, RUN_KEY)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision-recall trade-off across the candidate thresholds."""
    return metrics.threshold_sweep(read_scores(spark, data_dir).rows, RUN_KEY)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the candidate threshold with the highest accuracy per run and series."""
    return metrics.select_best_threshold(
        read_scores(spark, data_dir).rows, RUN_SERIES_KEY
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve per run, pooled across series."""
    return curves.roc_curve(_read_cutoffs(spark, data_dir, RUN_KEY))


def series_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve per run and series, for charting individual tickers."""
    return curves.roc_curve(_read_cutoffs(spark, data_dir, RUN_SERIES_KEY))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall curve per run, pooled across series."""
    return curves.pr_curve(_read_cutoffs(spark, data_dir, RUN_KEY))


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC, precision-recall AUC and the KS statistic per run and series."""
    return curves.ranking_metrics(_read_cutoffs(spark, data_dir, RUN_SERIES_KEY)).drop(
        "ups"
    )


def pooled_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC, precision-recall AUC and the KS statistic per run, pooled across series."""
    return curves.ranking_metrics(_read_cutoffs(spark, data_dir, RUN_KEY)).drop("ups")


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC and the KS statistic per run to within 0.002, without ranking the scores."""
    return curves.approximate_ranking_metrics(
        read_scores(spark, data_dir).rows, RUN_KEY
    )


def signal_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the compounded signal and buy-and-hold returns per run and series."""
    return returns.signal_return(read_scores(spark, data_dir).rows, RUN_SERIES_KEY)


def signal_return_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the compounded signal return per run and series at each candidate threshold."""
    return returns.signal_return_by_threshold(
        read_scores(spark, data_dir).rows, RUN_SERIES_KEY
    )


def cumulative_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signal and buy-and-hold cumulative growth curves per run and series."""
    growth_df = returns.with_growth(read_scores(spark, data_dir)).rows
    return growth_df.select(
        *RUN_SERIES_KEY,
        "ts",
        "pred",
        "forward_return",
        "signal_growth",
        "buy_hold_growth"
    )


def recent_metric_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all holdout evaluation metrics on the last 30 scores per run and series."""
    return evaluation.metric_panel(
        read_scores(spark, data_dir).last(HOLDOUT_ROWS), RUN_SERIES_KEY
    )


def metrics_by_rsi_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy in the overbought, oversold and neutral RSI zones."""
    return scores.metrics_by_zone(
        read_table(spark, data_dir, "model_scores"),
        read_table(spark, data_dir, "quotes"),
    )


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with the previous run on the quotes both scored, to show whether retraining helped."""
    return scores.compare_runs(
        read_table(spark, data_dir, "model_runs"),
        read_table(spark, data_dir, "model_scores"),
    )


def predictions_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the last 30 scored rows per run and series to CSV, with their features, and read them back."""
    scores_df = read_table(spark, data_dir, "model_scores")
    quotes_df = read_table(spark, data_dir, "quotes")
    return exports.export_predictions(
        scores_df, quotes_df, new_workspace_path(spark, "predictions")
    ).read()


def metrics_json_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export metrics for the last 30 scores per run and series to JSON, and read back the summary metrics."""
    recent_scores = read_scores(spark, data_dir).last(HOLDOUT_ROWS)
    metrics_export = exports.export_metrics(
        recent_scores, RUN_SERIES_KEY, new_workspace_path(spark, "metrics")
    )
    return select_headline_metrics(metrics_export.read(), RUN_SERIES_KEY)


def stored_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary metrics from the latest stored document per run and series."""
    return get_latest_metrics(read_table(spark, data_dir, "metrics_files"))


def stored_vs_recomputed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accuracy and F1 stored at training time with those of the last 30 scores per run and series."""
    recent_scores = read_scores(spark, data_dir).last(HOLDOUT_ROWS)
    return metrics.compare_with_stored_metrics(
        recent_scores, stored_metrics_report(spark, data_dir), RUN_SERIES_KEY
    )
