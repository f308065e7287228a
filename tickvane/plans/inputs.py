"""Input loaders and setup helpers shared by several queries."""

from pyspark.sql import SparkSession

from tickvane.jobs.training import train
from tickvane.models.settings import QUICK_MODEL
from tickvane.operators.features import FeatureSet
from tickvane.operators.history import build_price_history
from tickvane.operators.scores import build_score_history
from tickvane.operators.timeline import Timeline
from tickvane.session import new_workspace_path
from tickvane.sources.prediction_log import PredictionLog
from tickvane.sources.tables import read_table


def read_history(spark: SparkSession, data_dir: str) -> Timeline:
    """Read the quote feed and build its price history."""
    return build_price_history(read_table(spark, data_dir, "quotes"))


def read_features(spark: SparkSession, data_dir: str) -> FeatureSet:
    """Compute and materialize the features of the price history."""
    return FeatureSet.of(read_history(spark, data_dir)).materialized()


def read_scores(spark: SparkSession, data_dir: str) -> Timeline:
    """Read the scores of previous model runs, with predicted classes and labels."""
    return build_score_history(read_table(spark, data_dir, "model_scores"))


def train_small_model(features: FeatureSet) -> str:
    """Train and save a small model and return its path, since the data directory does not include a model."""
    model_path = new_workspace_path(features.history.spark, "model")
    train(features.table, model_path, QUICK_MODEL)
    return model_path


def new_prediction_log(spark: SparkSession) -> PredictionLog:
    """Return a prediction log at a new workspace path, with nothing written yet."""
    return PredictionLog(spark, new_workspace_path(spark, "log"))
