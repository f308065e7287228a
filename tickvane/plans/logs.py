"""Prediction log maintenance, usage reports and prediction quality reports."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.jobs import exports
from tickvane.jobs.log_archive import LogArchive
from tickvane.operators import log_reports
from tickvane.plans.inputs import new_prediction_log
from tickvane.session import new_workspace_path
from tickvane.sources.log_files import parse_log_files
from tickvane.sources.tables import read_table, table_path


def _read_input_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log", required=False)


def log_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 100 records of each series, in append order."""
    return log_reports.tail(_read_input_log(spark, data_dir))


def log_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the up and down predictions per series."""
    return log_reports.class_counts(_read_input_log(spark, data_dir))


def log_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each series' last 30 served probabilities against its earlier ones."""
    return log_reports.compute_score_drift(_read_input_log(spark, data_dir))


def log_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged prediction to the next close and flag whether it was correct."""
    outcomes_df = log_reports.with_outcomes(
        _read_input_log(spark, data_dir), read_table(spark, data_dir, "quotes")
    )
    return outcomes_df.select(
        "log_id",
        "series_id",
        "ts",
        "close",
        "pred",
        "next_ts",
        "next_close",
        "outcome",
        "correct",
    )


def live_accuracy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly accuracy metrics for served predictions, along with the share of actual up moves."""
    return log_reports.accuracy_by_month(
        _read_input_log(spark, data_dir), read_table(spark, data_dir, "quotes")
    )


def log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records of all log files, in either layout, to one CSV export and read it back."""
    source_path = table_path(data_dir, "log_files")
    output_path = new_workspace_path(spark, "log-export")
    return exports.export_log_files(spark, source_path, output_path).read()


def log_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all served predictions from the log table and from log files in either layout."""
    files_df = read_table(spark, data_dir, "log_files", required=False)
    return log_reports.union_log_records(
        _read_input_log(spark, data_dir), parse_log_files(files_df)
    )


def log_append(
    spark: SparkSession, data_dir: str, clock: datetime = datetime(2025, 1, 10)
) -> DataFrame:
    """Append the model scores to a persisted copy of the log and return its records."""
    log = new_prediction_log(spark)
    log.adopt(_read_input_log(spark, data_dir))
    exports.log_scores(read_table(spark, data_dir, "model_scores"), log, clock=clock)
    return log.read().select(
        "origin", "origin_id", "series_id", *log_reports.RECORD_COLUMNS
    )


def log_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a new log's size after each of four stages: truncate before it exists, load, truncate and reload."""
    log = new_prediction_log(spark)
    records_df = _read_input_log(spark, data_dir)
    stats_dfs = []
    for stage, should_load in {
        "absent": False,
        "filled": True,
        "cleared": False,
        "refilled": True,
    }.items():
        if should_load:
            log.adopt(records_df)
        else:
            log.clear()
        agg_exprs = [
            "count(*) AS records",
            "min(origin_id) AS first_log_id",
            "max(origin_id) AS last_log_id",
        ]
        stats_dfs.append(log.read().selectExpr(f"'{stage}' AS stage", *agg_exprs))
    return reduce(DataFrame.union, stats_dfs)


def log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and purge the log, then read the archive. ``left_records`` counts rows still in the log's storage."""
    log = new_prediction_log(spark)
    archive = LogArchive(spark, new_workspace_path(spark, "archive"))
    log.adopt(_read_input_log(spark, data_dir))
    archive.take(log)
    remaining_count = (
        F.lit(log.table.store.all_stored_rows(log.table.schema).count())
        .cast("bigint")
        .alias("left_records")
    )
    time_cols = log_reports.RECORD_COLUMNS[:2]
    value_cols = log_reports.RECORD_COLUMNS[2:]
    return archive.read().select(
        F.col("origin_id").alias("log_id"),
        "series_id",
        *time_cols,
        "input_date",
        *value_cols,
        remaining_count,
    )
