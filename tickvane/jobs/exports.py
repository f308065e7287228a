"""Exports results in formats for people and external tools. A rerun replaces an export atomically."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.functions.classification import DEFAULT_THRESHOLD
from tickvane.operators.log_reports import RECORD_COLUMNS
from tickvane.operators.scores import get_recent_scored_features, build_score_history
from tickvane.sources.formats import CSV, JSON
from tickvane.sources.log_files import (
    LOG_FILE_FORMAT,
    to_log_file_rows,
    parse_log_files,
    parse_full_records,
)
from tickvane.sources.metrics_documents import build_documents
from tickvane.sources.prediction_log import PredictionLog, log_records
from tickvane.sources.stored_tables import Table, export_table
from tickvane.sources.text_files import read_files


def export_log_files(spark: SparkSession, source: str, output: str) -> Table:
    """Merge the log files at ``source``, in either layout, into one CSV export. A missing log gives an empty export."""
    return export_table(
        parse_log_files(read_files(spark, source, "log_files", required=False)),
        output,
        CSV,
    )


def export_log(log: PredictionLog, output: str) -> Table:
    """Export the stored prediction log as CSV, keeping its schema."""
    return export_table(log.read(), output, CSV)


def export_log_as_files(log: PredictionLog, output: str) -> str:
    """Export the stored prediction log as log files and return their directory."""
    [export_dir] = export_table(
        to_log_file_rows(log.read()), output, LOG_FILE_FORMAT
    ).folders()
    return export_dir


def import_log_files(spark: SparkSession, source: str, log: PredictionLog) -> None:
    """Append records from the log files at ``source``, skipping those already imported (by position and content)."""
    records_df = parse_full_records(read_files(spark, source, "log_files"))
    record_hash = F.xxhash64("series_id", "line_no", *RECORD_COLUMNS)
    log.append_new(records_df.withColumn("origin_id", record_hash), "file")


def export_predictions(
    model_scores: DataFrame, quotes: DataFrame, output: str
) -> Table:
    """Export the latest scored rows per run and series as CSV, with their features, for inspection."""
    return export_table(get_recent_scored_features(model_scores, quotes), output, CSV)


def export_metrics(
    scored_df: DataFrame, group_cols: Sequence[str], output: str
) -> Table:
    """Export one nested metrics document per group of scored rows, as JSON Lines."""
    return export_table(build_documents(scored_df, group_cols), output, JSON)


def log_scores(
    model_scores: DataFrame,
    log: PredictionLog,
    *,
    threshold: float = DEFAULT_THRESHOLD,
    clock: datetime | None = None
) -> None:
    """Append current scores not yet in the log, classified at ``threshold`` and timestamped with ``clock`` or now."""
    scores_df = build_score_history(model_scores, threshold).rows
    log.append_new(
        log_records(scores_df, origin_id="score_id", threshold=threshold, clock=clock),
        "score",
    )
