"""Queries that run each streaming job to completion by replaying a stored table."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickvane.operators.layout import choose_partition_count
from tickvane.operators.log_reports import RECORD_COLUMNS
from tickvane.plans.inputs import new_prediction_log, train_small_model, read_features
from tickvane.session import new_workspace_path
from tickvane.sources.tables import get_id_column, read_table
from tickvane.streaming.batches import StreamJob, replay
from tickvane.streaming.counts import ClassCountStream, ConfusionStream
from tickvane.streaming.drift import DriftStream
from tickvane.streaming.quotes import (
    FeatureStream,
    HistoryStream,
    PredictionStream,
    QuoteScreen,
)
from tickvane.streaming.uploads import UploadStream


def _replay_stream(job: StreamJob, data_dir: str) -> DataFrame:
    source_df = read_table(job.spark, data_dir, job.source)
    replay(
        source_df,
        get_id_column(job.source),
        partial(
            job.start, partitions=choose_partition_count(job.spark, source_df.count())
        ),
    )
    return job.result()


def stream_late_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming quote as accepted (it advances its series' latest timestamp), late or invalid."""
    return _replay_stream(
        QuoteScreen(spark, new_workspace_path(spark, "screen")), data_dir
    )


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the features of each accepted quote as of its arrival."""
    return _replay_stream(
        FeatureStream(spark, new_workspace_path(spark, "live-features")), data_dir
    )


def stream_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each accepted quote with a saved model and return the prediction log."""
    model_path = train_small_model(read_features(spark, data_dir))
    job = PredictionStream(
        spark,
        new_workspace_path(spark, "live-predictions"),
        model_path,
        new_prediction_log(spark),
    )
    return _replay_stream(job, data_dir).select(
        "quote_id", "series_id", *RECORD_COLUMNS
    )


def stream_quote_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the live feed, including late quotes and revisions, and return the resulting price history."""
    history_df = _replay_stream(
        HistoryStream(spark, new_workspace_path(spark, "live-history")), data_dir
    )
    return history_df.select("series_id", "ts", "close", "quote_id", "received_at")


def stream_drift(
    spark: SparkSession, data_dir: str, frozen_at: date = date(2024, 7, 1)
) -> DataFrame:
    """Measure the drift of each series' latest 30 returns against a baseline of all returns before ``frozen_at``."""
    return _replay_stream(
        DriftStream(spark, new_workspace_path(spark, "live-drift"), frozen_at), data_dir
    )


def stream_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each upload with recognised columns as it arrives and return the stored quotes."""
    return _replay_stream(
        UploadStream(spark, new_workspace_path(spark, "live-uploads")), data_dir
    )


def stream_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running confusion matrix per run and series, with the score still pending its next close."""
    return _replay_stream(
        ConfusionStream(spark, new_workspace_path(spark, "live-confusion")), data_dir
    )


def stream_log_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of up and down predictions per day."""
    return _replay_stream(
        ClassCountStream(spark, new_workspace_path(spark, "live-counts")), data_dir
    )
