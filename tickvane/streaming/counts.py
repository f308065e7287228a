"""Streaming count aggregations over model scores and logged predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.functions.classification import (
    CONFUSION_CELLS,
    accuracy,
    classify,
    direction_name,
    next_close_up_label,
)
from tickvane.operators.log_reports import HAS_VALID_PREDICTION
from tickvane.operators.scores import RUN_SERIES_KEY, is_usable_score
from tickvane.sources.stored_tables import Table
from tickvane.streaming.batches import StreamJob
from tickvane.streaming.ordered import OrderedStreamJob


class ConfusionStream(OrderedStreamJob):
    """Maintain a confusion matrix per run and series. A score is counted once the next close determines its label.

    The state is one row per run and series, holding the latest (still unlabeled) score and the running counts.
    """

    source = "model_scores"
    keys = RUN_SERIES_KEY
    carried_schema = (
        "run_id bigint, series_id string, score_id bigint, ts timestamp_ntz, close double, proba_up double, "
        "tn bigint, fp bigint, fn bigint, tp bigint"
    )

    def advance(self, batch_df: DataFrame, buckets: list[str], token: str) -> DataFrame:
        accepted = (
            self.screened(batch_df.where(is_usable_score()), buckets)
            .where("accepted")
            .shift(next_close=("close", 1))
        )
        labeled_df = accepted.with_columns(
            label=F.when(F.isnotnull("next_close"), next_close_up_label()),
            pred=classify(),
        ).rows
        latest_score_aggs = [
            F.max_by(name, "ts").alias(name)
            for name in ("score_id", "ts", "close", "proba_up")
        ]
        count_aggs = [
            F.expr(
                f"coalesce(sum({cell}), 0) + count_if(label = {label} AND pred = {pred}) AS {cell}"
            )
            for cell, (label, pred) in CONFUSION_CELLS.items()
        ]
        return labeled_df.groupBy(*self.keys).agg(*latest_score_aggs, *count_aggs)

    def result(self) -> DataFrame:
        counts_df = self.carried.read().withColumn("accuracy", accuracy())
        return counts_df.selectExpr(
            *self.keys, *CONFUSION_CELLS, "accuracy", "ts AS pending_ts"
        )


class ClassCountStream(StreamJob):
    """Maintain daily counts of up and down predictions.

    Each record is counted exactly once, however late it arrives, so deduplication uses no watermark. The IDs
    seen so far are distributed evenly across Spark's state store, which keeps them on disk.
    """

    source = "prediction_log"
    output_mode = "complete"

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.counts = Table(
            spark,
            f"{location}/counts",
            "day date, pred int, direction string, records bigint",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.where(f"logged_at IS NOT NULL AND {HAS_VALID_PREDICTION}")
        records_df = valid_df.selectExpr("log_id", "date(logged_at) AS day", "pred")
        return (
            records_df.distinct()
            .groupBy("day", "pred")
            .agg(F.count("*").alias("records"))
        )

    def process(self, batch_df: DataFrame, token: str) -> None:
        self.counts.replace(batch_df.withColumn("direction", direction_name()))

    def result(self) -> DataFrame:
        return self.counts.read()
