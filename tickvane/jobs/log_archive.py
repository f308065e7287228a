"""Moves prediction log records into an archive of log files."""

from pyspark.sql import DataFrame, SparkSession

from tickvane.operators.joins import filter_new_rows
from tickvane.sources.log_files import (
    LOG_FILE_FORMAT,
    to_log_file_rows,
    parse_full_records,
)
from tickvane.sources.prediction_log import LOG_SCHEMA, PredictionLog
from tickvane.sources.store import Snapshot, SnapshotStore, new_part_name
from tickvane.sources.tables import empty_dataframe


class LogArchive:
    """Archive of one prediction log, stored as CSV in the log file layout. Each archival run adds a part."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self.store = SnapshotStore(spark, location)

    def read(self) -> DataFrame:
        """Read all archived records as log files. ``input_date`` is the date of ``ts``, as for any other reader."""
        snapshot = self.store.current()
        return self._records(snapshot, list(snapshot.parts))

    def take(self, log: PredictionLog) -> list[str]:
        """Archive the log's records, then delete them. Return what ``PredictionLog.erase`` could not delete.

        A part is marked 'copied' until the deletion completes. After an interruption, only those parts can contain
        records that are still in the log, so a rerun avoids duplicates without scanning the whole archive.
        """
        snapshot = self.store.current()
        new_records_df = filter_new_rows(
            log.read(), self._records(snapshot, snapshot.names("copied")), "log_id"
        )
        if not new_records_df.isEmpty():
            with self.store.releasing(snapshot) as snapshot:
                snapshot.write(
                    new_part_name("copied"),
                    to_log_file_rows(new_records_df),
                    LOG_FILE_FORMAT,
                )
        undeleted = log.erase()
        if copied_parts := snapshot.names("copied"):
            with self.store.releasing(snapshot) as next_snapshot:
                next_snapshot.parts |= {
                    new_part_name("moved"): next_snapshot.parts.pop(name)
                    for name in copied_parts
                }
        return undeleted

    def _records(self, snapshot: Snapshot, part_names: list[str]) -> DataFrame:
        empty_df = empty_dataframe(self._spark, f"{LOG_SCHEMA}, input_date date")
        if not part_names:
            return empty_df
        raw_df = self._spark.read.text(
            [snapshot.path(name) for name in part_names], wholetext=True
        )
        log_files_df = raw_df.selectExpr(
            "0L AS log_file_id", "string(NULL) AS series_id", "value AS content"
        )
        return parse_full_records(log_files_df).select(empty_df.columns)
