"""Streaming jobs for the live quote feed: validation, features, predictions, and history table updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.functions.classification import DEFAULT_THRESHOLD
from tickvane.functions.indicators import FEATURES, WARMUP_ROWS
from tickvane.jobs.history_updates import StoredHistory
from tickvane.models.artifacts import Artifacts
from tickvane.models.pooled import DirectionModel
from tickvane.operators.features import TREND_COLUMNS, compute_all_features
from tickvane.operators.history import is_usable_quote
from tickvane.operators.joins import filter_new_rows
from tickvane.sources.files import Location
from tickvane.sources.prediction_log import PredictionLog, log_records
from tickvane.sources.stored_tables import DEFAULT_BUCKETS, Table
from tickvane.sources.tables import double_fields_ddl
from tickvane.streaming.batches import StreamJob
from tickvane.streaming.ordered import QUOTE_STATE_SCHEMA, OrderedStreamJob


class QuoteScreen(OrderedStreamJob):
    """Records one status per quote, even if redelivered: 'accepted', 'late' (including revisions) or 'invalid'."""

    def __init__(
        self, spark: SparkSession, location: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        super().__init__(spark, location, buckets)
        schema = "quote_id bigint, series_id string, ts timestamp_ntz, status string, previous_ts timestamp_ntz"
        self.verdicts = Table(spark, f"{location}/verdicts", schema)

    def advance(self, batch_df: DataFrame, buckets: list[str], token: str) -> DataFrame:
        valid_quotes = self.screened(
            batch_df.where(is_usable_quote()), buckets
        ).materialized()
        status = F.when(F.col("accepted"), "accepted").otherwise("late")
        invalid_df = (
            batch_df.where(~is_usable_quote())
            .distinct()
            .withColumn("status", F.lit("invalid"))
        )
        valid_df = valid_quotes.rows.where("is_new").withColumn("status", status)
        statuses_df = valid_df.unionByName(invalid_df, allowMissingColumns=True)
        self.verdicts.append(
            filter_new_rows(statuses_df, self.verdicts.read(), "quote_id"), token
        )
        return valid_quotes.where("accepted").last(1)

    def result(self) -> DataFrame:
        return self.verdicts.read()


class FeatureStream(OrderedStreamJob):
    """Writes the features of each accepted quote to an append-only table."""

    carried_schema = f"{QUOTE_STATE_SCHEMA}, {double_fields_ddl(TREND_COLUMNS)}"

    def __init__(
        self, spark: SparkSession, location: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        super().__init__(spark, location, buckets)
        schema = f"series_id string, ts timestamp_ntz, quote_id bigint, {double_fields_ddl(FEATURES)}"
        self.features = Table(spark, f"{location}/features", schema)

    def advance(self, batch_df: DataFrame, buckets: list[str], token: str) -> DataFrame:
        accepted_quotes = self.screened(
            batch_df.where(is_usable_quote()), buckets
        ).where("accepted")
        features = compute_all_features(
            accepted_quotes, "quote_id", "ts", "is_new", count_incomplete=True
        )
        projected = features.keep(
            "quote_id",
            "ts",
            *FEATURES,
            *TREND_COLUMNS,
            "is_new",
            "complete",
            "from_end",
        )
        features_df = projected.materialized().rows
        self.emit(features_df.where("is_new AND complete"), token)
        return features_df.where(F.col("from_end") <= WARMUP_ROWS)

    def emit(self, features_df: DataFrame, token: str) -> None:
        """Write the batch's complete feature rows."""
        self.features.append(features_df, token)

    def result(self) -> DataFrame:
        return self.features.read()


class PredictionStream(FeatureStream):
    """Scores each accepted quote and logs the prediction.

    The model version is pinned on the first run, so restarting the stream does not change its predictions.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        model_location: str,
        log: PredictionLog,
        threshold: float = DEFAULT_THRESHOLD,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        super().__init__(spark, location, buckets)
        model_pointer = Location(spark, f"{location}/model-folder.txt")
        if not model_pointer.exists():
            model_pointer.publish_text(Artifacts(spark, model_location).model_folder())
        self.model = DirectionModel.load(spark, model_pointer.read_text())
        self.log = log
        self.threshold = threshold

    def emit(self, features_df: DataFrame, token: str) -> None:
        scored_df = self.model.score(features_df, self.threshold)
        records_df = log_records(
            scored_df, origin_id="quote_id", threshold=self.threshold
        )
        # Other streams may share this log, so prefix the idempotency token with this stream's location.
        self.log.append(records_df, "quote", f"{self.location} {token}")

    def result(self) -> DataFrame:
        return (
            self.log.read()
            .where("origin = 'quote'")
            .withColumnRenamed("origin_id", "quote_id")
        )


class HistoryStream(StreamJob):
    """Merges quotes, including out-of-order ones, into the ``StoredHistory`` at the job's location."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.history = StoredHistory(spark, location)

    def process(self, batch_df: DataFrame, token: str) -> None:
        self.history.merge_quotes(batch_df, token)

    def result(self) -> DataFrame:
        return self.history.read()
