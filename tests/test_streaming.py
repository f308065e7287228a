"""Check exactly-once stream processing across micro-batch boundaries and restarts."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tests.comparison import assert_same_rows, run_sql
from tests.helpers import (
    column,
    day,
    create_df,
    count_rows_by_file,
    count_rows_written_since,
    stopped_before_publishing,
)
from tickvane.plans import streams_sql
from tickvane.sources.tables import SCHEMAS, get_id_column, read_table
from tickvane.streaming.batches import StreamJob, read_landing_stream, replay
from tickvane.streaming.counts import ClassCountStream, ConfusionStream
from tickvane.streaming.drift import DriftStream
from tickvane.streaming.quotes import FeatureStream, HistoryStream, QuoteScreen
from tickvane.streaming.uploads import UploadStream


def replay_with_failures(job: StreamJob, data_dir: str, last_table: str) -> None:
    """Replay the source in two micro-batches, failing each just before its last commit and then restarting."""

    def fail_and_restart(stream_df: DataFrame) -> StreamingQuery:
        with stopped_before_publishing(f"/{last_table}/"):
            job.start(stream_df).awaitTermination()
        return job.start(stream_df)

    replay(
        read_table(job.spark, data_dir, job.source),
        get_id_column(job.source),
        fail_and_restart,
        batches=2,
    )


def process_batches(job: StreamJob, *batches: list[tuple]) -> DataFrame:
    landing_dir = f"{job.location}/landing"
    schema = SCHEMAS[job.source]
    for rows in batches:
        create_df(job.spark, rows, schema).write.mode("append").parquet(landing_dir)
        job.start(
            read_landing_stream(job.spark, landing_dir, schema)
        ).awaitTermination()
    return job.result()


CASES = {
    "screen": (QuoteScreen, "carried", streams_sql.STREAM_LATE_QUOTES),
    "features": (FeatureStream, "carried", streams_sql.STREAM_FEATURES),
    "drift": (
        partial(DriftStream, frozen_at=date(2024, 7, 1)),
        "carried",
        streams_sql.STREAM_DRIFT,
    ),
    "confusion": (ConfusionStream, "carried", streams_sql.STREAM_CONFUSION_COUNTS),
    "history": (HistoryStream, "history", streams_sql.STREAM_QUOTE_UPSERT),
    "uploads": (UploadStream, "rejects", streams_sql.STREAM_UPLOAD_INGEST),
    "class counts": (ClassCountStream, "counts", streams_sql.STREAM_LOG_CLASS_COUNTS),
}


@pytest.mark.parametrize(("create", "last_table", "sql"), CASES.values(), ids=CASES)
def test_stream_recovers_after_failure(
    spark, awkward_dir, tmp_path, create, last_table, sql
):
    job = create(spark, str(tmp_path))
    expected = run_sql(sql, awkward_dir)
    replay_with_failures(job, awkward_dir, last_table)
    assert_same_rows(job.result().select(expected.column_names), expected)


def test_reprocessing_committed_batch_is_idempotent(spark, awkward_dir, tmp_path):
    job = ConfusionStream(spark, str(tmp_path))
    for _ in range(2):
        job.process(read_table(spark, awkward_dir, "model_scores"), "batch-0")
    assert_same_rows(
        job.result(), run_sql(streams_sql.STREAM_CONFUSION_COUNTS, awkward_dir)
    )


def test_single_quote_batch_rewrites_only_its_state_bucket(spark, tmp_path):
    quotes = [
        (100 * offset + series, f"S{series}", day(offset), 1.0 + offset, day(offset))
        for offset in range(21)
        for series in range(64)
    ]
    job = FeatureStream(spark, str(tmp_path), buckets=8)
    process_batches(job, quotes)
    row_counts = count_rows_by_file(tmp_path / "carried")
    folders = set(job.carried.folders())
    assert process_batches(job, [(9000, "S0", day(21), 5.0, day(21))]).count() == 64 + 1
    assert len(folders) - 1 == len(folders & set(job.carried.folders())) == 7
    assert (
        count_rows_written_since(row_counts, tmp_path / "carried")
        < sum(row_counts.values()) / 4
    )


def test_redelivered_quote_keeps_original_status(spark, tmp_path):
    first, second, revision = [
        (quote_id, "A", day(offset), 1.0, day(9))
        for quote_id, offset in enumerate([1, 2, 2])
    ]
    status_df = process_batches(
        QuoteScreen(spark, str(tmp_path)), [first, second], [first, revision], [second]
    )
    assert column(status_df, "status", "quote_id") == ["accepted", "accepted", "late"]


def test_class_counts_deduplicate_records_and_count_late_data_by_event_date(
    spark, tmp_path
):
    recent, late = [
        (record_id, "A", day(offset), None, None, 1, None, None, None)
        for record_id, offset in enumerate([300, 1])
    ]
    assert column(
        process_batches(
            ClassCountStream(spark, str(tmp_path)), [recent], [late, recent]
        ),
        "records",
        "day",
    ) == [1, 1]
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    )


def test_redelivered_upload_is_deduplicated(spark, tmp_path):
    first, second = [
        (upload_id, None, day(0), "prices.csv", "Data,close\n1.1.2024,5\nend")
        for upload_id in (1, 2)
    ]
    job = UploadStream(spark, str(tmp_path))
    assert column(
        process_batches(job, [first], [second, first]), "upload_id", "upload_id"
    ) == [1, 2]
    assert column(job.rejects.read(), "reason", "upload_id") == ["bad_date"] * 2
