"""Command-line interface: ``python -m tickvane COMMAND``. Each command runs one job on the given paths."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickvane.errors import MissingInputError, TickvaneError
from tickvane.functions.classification import DEFAULT_THRESHOLD
from tickvane.functions.indicators import FEATURES
from tickvane.jobs import exports, monitoring, prediction, training
from tickvane.jobs.daily_update import DailyUpdate
from tickvane.jobs.feature_store import FeatureStore
from tickvane.jobs.history_updates import StoredHistory
from tickvane.jobs.ingest import ingest_history, ingested_quotes
from tickvane.jobs.log_archive import LogArchive
from tickvane.models.settings import FULL_MODEL
from tickvane.operators.features import CHART_INDICATORS, REGIMES, FeatureSet
from tickvane.operators.history import build_price_history
from tickvane.session import build_session
from tickvane.sources.formats import PARQUET
from tickvane.sources.metrics_documents import select_headline_metrics
from tickvane.sources.prediction_log import PredictionLog
from tickvane.sources.store import SnapshotStore
from tickvane.sources.stored_tables import DEFAULT_BUCKETS, export_table
from tickvane.sources.tables import SCHEMAS, read_table_at
from tickvane.sources.text_files import read_uploads
from tickvane.streaming.batches import StreamJob, read_landing_stream
from tickvane.streaming.counts import ClassCountStream, ConfusionStream
from tickvane.streaming.drift import DriftStream
from tickvane.streaming.ordered import OrderedStreamJob
from tickvane.streaming.quotes import (
    FeatureStream,
    HistoryStream,
    PredictionStream,
    QuoteScreen,
)
from tickvane.streaming.uploads import UploadStream

Arguments = argparse.Namespace

# Streaming jobs whose only required setting is an output path.
_SIMPLE_STREAM_JOBS = {
    "screen": QuoteScreen,
    "features": FeatureStream,
    "uploads": UploadStream,
    "confusion": ConfusionStream,
    "class-counts": ClassCountStream,
}

_OPTIONS = {
    "files": {
        "required": True,
        "help": "a folder of CSV files, or a Parquet table of them ending in .parquet",
    },
    "quotes": {
        "required": True,
        "help": "the Parquet table of the quote feed, or a stored history or feature table",
    },
    "requests": {"required": True, "help": "the Parquet table of typed-in quotes"},
    "model": {
        "required": True,
        "help": "the location of the model, its metrics and its hold-out predictions",
    },
    "log": {"required": True, "help": "the location of the prediction log"},
    "output": {"required": True, "help": "the location of the results"},
    "landing": {
        "required": True,
        "help": "the folder in which new Parquet files appear",
    },
    "job": {
        "required": True,
        "choices": _SIMPLE_STREAM_JOBS,
        "help": "what to keep current",
    },
    "frozen-at": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the first day after the baseline",
    },
    "run-id": {
        "required": True,
        "type": int,
        "help": "the number of the run that the scores are stored as",
    },
    "every": {
        "help": "keep polling at this interval, such as '1 minute', instead of ending"
    },
    "threshold": {
        "type": float,
        "default": DEFAULT_THRESHOLD,
        "help": "the least probability that predicts a rise",
    },
    "trees": {
        "type": int,
        "default": FULL_MODEL.trees,
        "help": "the number of boosted trees",
    },
    "thousands": {
        "action": "store_true",
        "help": "read dots in prices as thousands separators where they can be",
    },
    "strict": {
        "action": "store_true",
        "help": "fail on an unreadable file or line instead of setting it aside",
    },
    "buckets": {
        "type": int,
        "default": DEFAULT_BUCKETS,
        "help": "the number of parts that series' state is kept in",
    },
    "first-day": {"type": date.fromisoformat, "help": "the first day of the chart"},
    "last-day": {"type": date.fromisoformat, "help": "the last day of the chart"},
    "regimes": {
        "nargs": "+",
        "choices": REGIMES,
        "default": REGIMES,
        "help": "the RSI regimes to chart",
    },
    "indicators": {
        "nargs": "*",
        "choices": FEATURES,
        "default": CHART_INDICATORS,
        "help": "the lines to chart",
    },
    "upsert": {
        "action": "store_true",
        "help": "let typed-in quotes also replace or precede stored ones",
    },
}


def _load_quotes(spark: SparkSession, args: Arguments) -> DataFrame:
    if (history := StoredHistory(spark, args.quotes)).table.exists():
        return history.as_quotes()
    if (feature_store := FeatureStore(spark, args.quotes)).table.exists():
        return feature_store.as_quotes()
    ingested_df = ingested_quotes(spark, args.quotes)
    return (
        read_table_at(spark, args.quotes, "quotes")
        if ingested_df is None
        else ingested_df
    )


def _load_features(spark: SparkSession, args: Arguments) -> FeatureSet:
    feature_store = FeatureStore(spark, args.quotes)
    return (
        feature_store.feature_set()
        if feature_store.table.exists()
        else FeatureSet.of(build_price_history(_load_quotes(spark, args)))
    )


def _build_chart(args: Arguments) -> monitoring.Chart:
    return monitoring.Chart(
        args.first_day, args.last_day, args.regimes, args.indicators
    )


def _print_unused_folders(folders: Sequence[str]) -> None:
    for folder in folders:
        print(f"(unused)\t{folder}")


def _run_stream(job: StreamJob, args: Arguments) -> None:
    job.start(
        read_landing_stream(job.spark, args.landing, SCHEMAS[job.source]), args.every
    ).awaitTermination()


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest price files into a clean history table and quarantine invalid records."""
    ingest_history(
        spark, args.files, args.output, thousands=args.thousands, strict=args.strict
    )


def train(spark: SparkSession, args: Arguments) -> None:
    """Train a model from price files and show its hold-out metrics."""
    settings = replace(FULL_MODEL, trees=args.trees)
    artifacts = training.train_from_files(
        spark, args.files, args.model, settings, thousands=args.thousands
    )
    select_headline_metrics(artifacts.metrics()).show()


def retrain(spark: SparkSession, args: Arguments) -> None:
    """Train a model from quotes and replace the stored one."""
    training.retrain(
        _load_features(spark, args), args.model, replace(FULL_MODEL, trees=args.trees)
    ).show()


def predict(spark: SparkSession, args: Arguments) -> None:
    """Predict and log the next price direction for each series."""
    log = PredictionLog(spark, args.log)
    prediction.predict_latest(
        _load_features(spark, args), args.model, log, threshold=args.threshold
    )


def what_if(spark: SparkSession, args: Arguments) -> None:
    """Generate, log and export what-if predictions for manual quotes."""
    requests_df = read_table_at(spark, args.requests, "manual_quotes")
    log = PredictionLog(spark, args.log)
    predictions_df = prediction.predict_what_if(
        _load_quotes(spark, args), requests_df, args.model, log, upsert=args.upsert
    )
    export_table(predictions_df, args.output, PARQUET)


def predict_files(spark: SparkSession, args: Arguments) -> None:
    """Generate, export and log predictions for every date in the uploaded files."""
    uploads_df = read_uploads(spark, args.files)
    log = PredictionLog(spark, args.log)
    prediction.predict_uploads(
        uploads_df, args.model, args.output, log, threshold=args.threshold
    )


def evaluate(spark: SparkSession, args: Arguments) -> None:
    """Evaluate the stored model on the hold-out set of each series."""
    monitoring.evaluate_holdout(
        _load_features(spark, args), args.model, args.output, threshold=args.threshold
    )


def drift(spark: SparkSession, args: Arguments) -> None:
    """Report drift for each feature and series."""
    monitoring.report_drift(_load_features(spark, args), args.output)


def dashboard(spark: SparkSession, args: Arguments) -> None:
    """Refresh all monitoring tables."""
    features = _load_features(spark, args)
    log_df = PredictionLog(spark, args.log).read()
    monitoring.refresh_dashboard(
        features,
        args.model,
        args.output,
        log_df,
        threshold=args.threshold,
        chart=_build_chart(args),
    )


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Score the full history with the stored model and save the scores under one run ID."""
    prediction.backfill_scores(
        _load_features(spark, args), args.model, args.output, args.run_id
    )


def update_all(spark: SparkSession, args: Arguments) -> None:
    """Merge files, feed and manual quotes into one history, then retrain, predict and refresh the dashboard."""
    feed_df = read_table_at(spark, args.quotes, "quotes")
    requests_df = read_table_at(spark, args.requests, "manual_quotes")
    DailyUpdate(spark, args.output).run(
        args.files,
        feed_df,
        requests_df,
        replace(FULL_MODEL, trees=args.trees),
        _build_chart(args),
    )


def update_features(spark: SparkSession, args: Arguments) -> None:
    """Merge quotes, or incremental changes from a stored history, into a feature table, creating it on first use."""
    feature_store = FeatureStore(spark, args.output)
    history = StoredHistory(spark, args.quotes)
    if history.table.exists():
        feature_store.follow(history)
    else:
        feature_store.update(_load_quotes(spark, args))


def update_history(spark: SparkSession, args: Arguments) -> None:
    """Append or upsert manual quotes into a stored copy of the history, creating it on first use."""
    requests_df = read_table_at(spark, args.requests, "manual_quotes")
    history = StoredHistory(spark, args.output)
    history.initialize(_load_quotes(spark, args))
    if args.upsert:
        history.upsert(requests_df)
    else:
        history.extend(requests_df).groupBy("status").count().show()


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a stored history or feature table and list the folders that can be deleted."""
    tables = [
        store_cls(spark, args.output).table
        for store_cls in (StoredHistory, FeatureStore)
    ]
    if not any(table.exists() for table in tables):
        raise MissingInputError(
            f"There is no stored history or feature table at {args.output}."
        )
    for table in tables:
        _print_unused_folders(table.compact())


def export_log(spark: SparkSession, args: Arguments) -> None:
    """Export the prediction log as log files and print the output folder."""
    print(exports.export_log_as_files(PredictionLog(spark, args.log), args.output))


def import_log(spark: SparkSession, args: Arguments) -> None:
    """Import records from log files into the prediction log."""
    exports.import_log_files(spark, args.files, PredictionLog(spark, args.log))


def archive_log(spark: SparkSession, args: Arguments) -> None:
    """Move prediction log records to an archive of log files and list the log folders that can be deleted."""
    _print_unused_folders(
        LogArchive(spark, args.output).take(PredictionLog(spark, args.log))
    )


def clear_log(spark: SparkSession, args: Arguments) -> None:
    """Truncate the prediction log and list the folders that can be deleted."""
    _print_unused_folders(PredictionLog(spark, args.log).erase())


def stream(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update a table from new files in a landing folder."""
    job_cls = _SIMPLE_STREAM_JOBS[args.job]
    options = {"buckets": args.buckets} if issubclass(job_cls, OrderedStreamJob) else {}
    _run_stream(job_cls(spark, args.output, **options), args)


def stream_history(spark: SparkSession, args: Arguments) -> None:
    """Upsert quotes from a landing folder into a history table."""
    _run_stream(HistoryStream(spark, args.output), args)


def stream_predictions(spark: SparkSession, args: Arguments) -> None:
    """Log a prediction for each new quote in a landing folder."""
    log = PredictionLog(spark, args.log)
    _run_stream(
        PredictionStream(
            spark, args.output, args.model, log, args.threshold, args.buckets
        ),
        args,
    )


def stream_drift(spark: SparkSession, args: Arguments) -> None:
    """Monitor the returns of incoming quotes for drift."""
    _run_stream(DriftStream(spark, args.output, args.frozen_at, args.buckets), args)


def locate(spark: SparkSession, args: Arguments) -> None:
    """List the folders in a location's current snapshot, followed by any unused folders."""
    store = SnapshotStore(spark, args.output)
    snapshot = store.current()
    for name in snapshot.parts:
        print(f"{name}\t{snapshot.path(name)}")
    _print_unused_folders(store.unused_folders())


_COMMANDS: dict[Callable[[SparkSession, Arguments], None], str] = {
    ingest: "files output thousands strict",
    train: "files model trees thousands",
    retrain: "quotes model trees",
    predict: "quotes model log threshold",
    what_if: "quotes requests model log output upsert",
    predict_files: "files model log output threshold",
    evaluate: "quotes model output threshold",
    drift: "quotes output",
    dashboard: "quotes model log output threshold first-day last-day regimes indicators",
    backfill: "quotes model output run-id",
    update_all: "files quotes requests output trees first-day last-day regimes indicators",
    update_features: "quotes output",
    update_history: "quotes requests output upsert",
    compact: "output",
    export_log: "log output",
    import_log: "files log",
    archive_log: "log output",
    clear_log: "log",
    stream: "job landing output every buckets",
    stream_history: "landing output every",
    stream_predictions: "landing model log output threshold every buckets",
    stream_drift: "landing output frozen-at every buckets",
    locate: "output",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickvane", description="Price-direction analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tickvane").setLevel(logging.INFO)
    try:
        args.command(build_session(), args)
    except TickvaneError as error:
        print(f"tickvane: {error}", file=sys.stderr)
        return 1
    return 0
