"""Streaming jobs that accept a row only if its timestamp is later than the last accepted one in its series.

A keyed state function would send all rows of a skewed series through a single task. Instead, state is stored
in a table as a few rows per series. Each micro-batch is unioned with that state and processed by the batch
operators, which split skewed series into blocks and keep streaming and batch results consistent by construction.
The state table is bucketed by series, and a micro-batch reads and rewrites only the buckets containing its series.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.operators.history import SERIES_KEY
from tickvane.operators.timeline import WindowFrame, Running, Timeline
from tickvane.sources.stored_tables import DEFAULT_BUCKETS, BucketedTable
from tickvane.sources.tables import get_id_column
from tickvane.streaming.batches import StreamJob

QUOTE_STATE_SCHEMA = "series_id string, quote_id bigint, ts timestamp_ntz, close double"


class OrderedStreamJob(StreamJob):
    """Base class for stateful jobs whose rows arrive in ID order and are grouped into series by ``keys``.

    The number of ``buckets`` is fixed on the first run and should be sized to the number of series.
    """

    keys: tuple[str, ...] = SERIES_KEY
    carried_schema = QUOTE_STATE_SCHEMA

    def __init__(
        self, spark: SparkSession, location: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        super().__init__(spark, location)
        self.carried = BucketedTable(
            spark, f"{location}/carried", self.carried_schema, self.keys, buckets
        )

    @abstractmethod
    def advance(self, batch_df: DataFrame, buckets: list[str], token: str) -> DataFrame:
        """Write the batch's output and return the new state for ``buckets``, such as the latest row per series."""

    def process(self, batch_df: DataFrame, token: str) -> None:
        """Process a micro-batch, committing state last so a retry is either skipped or starts from the same state."""
        if not self.carried.has(token) and (
            buckets := self.carried.buckets_of(batch_df)
        ):
            self.carried.replace_buckets(
                buckets, self.advance(batch_df, buckets, token), token
            )

    def screened(self, incoming_df: DataFrame, buckets: list[str]) -> Timeline:
        """Return the state rows in ``buckets`` followed by the deduplicated incoming rows, flagged ``is_new``.

        ``previous_ts`` is the series' last accepted timestamp before each row. ``accepted`` is true if the row's
        timestamp is later than ``previous_ts``, or if there is none.
        """
        state_df = self.carried.read_buckets(buckets).withColumn("is_new", F.lit(False))
        combined_df = state_df.unionByName(
            incoming_df.withColumn("is_new", F.lit(True)), allowMissingColumns=True
        )
        sequenced_df = combined_df.withColumn(
            "arrival", F.struct("is_new", get_id_column(self.source))
        )
        # A rejected row never raises the running maximum, so that maximum is always an accepted timestamp.
        return (
            Timeline.of(
                sequenced_df, self.keys, "arrival", version=get_id_column(self.source)
            )
            .accumulate(previous_ts=Running.max("ts", WindowFrame.BEFORE))
            .with_columns(accepted="previous_ts IS NULL OR ts > previous_ts")
        )
