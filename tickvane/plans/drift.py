"""Drift detection queries for features and returns. "Recent" means a series' last 30 complete rows."""

from pyspark.sql import DataFrame, SparkSession

from tickvane.jobs.monitoring import report_drift
from tickvane.operators import drift
from tickvane.operators.features import split_feature_rows
from tickvane.operators.timeline import Timeline
from tickvane.plans.inputs import read_features, read_history
from tickvane.session import new_workspace_path


def _read_split_features(spark: SparkSession, data_dir: str) -> Timeline:
    return split_feature_rows(read_history(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population stability index (PSI) of recent vs. earlier rows per series and feature, with severity and rank."""
    return report_drift(
        read_features(spark, data_dir), new_workspace_path(spark, "drift")
    )


def quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact decile edges of each feature's baseline, per series."""
    return drift.feature_edges(_read_split_features(spark, data_dir))


def bin_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline and recent counts and proportions per bin, showing where a feature's distribution has shifted."""
    return drift.feature_bins(_read_split_features(spark, data_dir))


def pooled_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact PSI of each feature, pooled across all series."""
    return drift.pooled_drift(_read_split_features(spark, data_dir))


def approx_quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each feature's pooled baseline deciles in a single pass, with a relative rank error of at most 0.001."""
    return drift.approximate_edges(_read_split_features(spark, data_dir))


def approx_pooled_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled PSI of each feature, using approximate bin edges."""
    return drift.approximate_pooled_drift(read_features(spark, data_dir).table)


def monthly_return_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PSI of each series' returns per month, using all earlier months as the baseline."""
    return drift.monthly_return_drift(read_history(spark, data_dir))
