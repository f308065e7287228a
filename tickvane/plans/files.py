"""Queries that ingest price files, uploads and manual quotes into the price history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.functions.indicators import FEATURES
from tickvane.functions.values import to_ntz_literal
from tickvane.jobs.history_updates import StoredHistory
from tickvane.jobs.ingest import Ingested, ingest_history
from tickvane.operators.features import get_complete_feature_rows
from tickvane.operators.history import QUOTE_KEY
from tickvane.session import new_workspace_path
from tickvane.sources import price_files
from tickvane.sources.tables import read_table, table_path


def _ingest_history_files(spark: SparkSession, data_dir: str) -> Ingested:
    return ingest_history(
        spark,
        table_path(data_dir, "history_files"),
        new_workspace_path(spark, "ingested"),
    )


def _read_parsed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_files.parse_uploads(read_table(spark, data_dir, "upload_files"))


def _build_stored_history(spark: SparkSession, data_dir: str) -> StoredHistory:
    history = StoredHistory(spark, new_workspace_path(spark, "history"))
    history.initialize(read_table(spark, data_dir, "quotes"))
    return history


def history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the downloaded price files, deduplicating to the close from the latest file and line per series and date."""
    return _ingest_history_files(spark, data_dir).history.select(
        *QUOTE_KEY, "close", "file_id"
    )


def history_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files and lines quarantined during history ingestion, with the rejection reason."""
    return _ingest_history_files(spark, data_dir).rejects


def history_ingest_thousands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the history files treating dots as thousands separators where possible, as required for index levels."""
    parsed_df = price_files.parse_history_files(
        read_table(spark, data_dir, "history_files"), thousands=True
    )
    return price_files.winning_lines(parsed_df).select(*QUOTE_KEY, "close", "grouped")


def upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each upload can be scored: it needs recognised columns, parseable lines and enough dates."""
    return price_files.validate_uploads(_read_parsed_uploads(spark, data_dir))


def upload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected uploads and the unparseable lines of the remaining uploads, so users can fix their files."""
    return price_files.upload_rejects(_read_parsed_uploads(spark, data_dir))


def upload_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features per upload and date, treating each upload as a separate series."""
    features_df = get_complete_feature_rows(
        price_files.upload_history(_read_parsed_uploads(spark, data_dir))
    ).rows
    return features_df.select("upload_id", "ts", "series_id", *FEATURES)


def quote_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert manual quotes into a stored copy of the history and return the result."""
    history = _build_stored_history(spark, data_dir)
    history.upsert(read_table(spark, data_dir, "manual_quotes"))
    return history.read().select(*QUOTE_KEY, "close", "action", "request_id")


def quote_append_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append manual quotes to a stored copy of the history, accepting only newer ones, and return each quote's status."""
    return (
        _build_stored_history(spark, data_dir)
        .extend(read_table(spark, data_dir, "manual_quotes"))
        .drop("close")
    )


def history_compaction(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 12, 1)
) -> DataFrame:
    """Return the history after three merges and two compactions, with each row's physical copy count in ``stored_copies``."""
    quotes = read_table(spark, data_dir, "quotes")
    history = StoredHistory(spark, new_workspace_path(spark, "history"))
    is_before_cutoff = F.col("received_at") < to_ntz_literal(cutoff_date)
    history.merge_quotes(quotes.where(is_before_cutoff))
    history.merge_quotes(quotes.where(~is_before_cutoff))
    history.table.compact()
    history.upsert(read_table(spark, data_dir, "manual_quotes"))
    history.table.compact()
    physical_rows_df = history.table.store.all_stored_rows(history.table.schema)
    copy_counts_df = physical_rows_df.groupBy(*QUOTE_KEY).agg(
        F.count("*").alias("stored_copies")
    )
    return (
        history.read().select(*QUOTE_KEY, "close").join(copy_counts_df, list(QUOTE_KEY))
    )
