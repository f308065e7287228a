"""Shared streaming utilities: the file source, trigger setup and replay of stored tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickvane.errors import ConcurrentWriteError
from tickvane.session import new_workspace_path, overridden
from tickvane.sources.files import Location
from tickvane.sources.formats import PARQUET

REPLAY_BATCHES = 3

# State without a watermark is unbounded, so keep it off the executor heap. Only per-batch changelogs are checkpointed.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_landing_stream(
    spark: SparkSession, landing_dir: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` and its subdirectories."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(landing_dir)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under one location.

    On restart, Spark reprocesses the uncommitted micro-batch with the same rows. ``process`` receives an
    idempotency token that identifies the batch and passes it to its writes so that reprocessing is a no-op.
    """

    # Name of the input table that the stream reads.
    source = "quotes"
    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations before micro-batches are passed to ``process``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, token: str) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. It stops after the available input unless a trigger ``interval`` is given.

        ``partitions`` sets the number of state store partitions, which cannot change after the first run.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.location}/checkpoint")
            .foreachBatch(
                lambda batch_df, batch_id: self.process(batch_df, f"batch-{batch_id}")
            )
            .trigger(**trigger)
        )
        shuffle_settings = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        with overridden(self.spark, _ROCKSDB_STATE_SETTINGS | shuffle_settings):
            return writer.start()


def replay(
    df: DataFrame,
    id_column: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    batches: int = REPLAY_BATCHES,
) -> None:
    """Replay a stored table, unchanged, through a stream in roughly equal batches of ascending IDs, like a backfill.

    The file source orders files by modification time, not by ID. Each batch is therefore moved to the landing
    directory only after the previous one has finished, and the query resumes from its checkpoint each time.
    """
    spark = df.sparkSession
    replay_dir = Location(spark, new_workspace_path(spark, "replay"))
    staging_dir = replay_dir / "staged"
    landing_dir = replay_dir / "landing"
    quantiles = [i / batches for i in range(1, batches + 1)]
    [(upper_bounds,)] = df.agg(
        F.percentile_approx(id_column, quantiles, accuracy=100 * batches)
    ).collect()
    if not upper_bounds:
        return
    batch_col = sum((F.col(id_column) > bound).cast("int") for bound in upper_bounds)
    PARQUET.write(df.withColumn("batch", batch_col), staging_dir.path, ["batch"])

    landing_dir.make_folder()
    for batch_id in sorted(
        int(name.partition("=")[2])
        for name in staging_dir.names()
        if name.startswith("batch=")
    ):
        if not (staging_dir / f"batch={batch_id}").move_to(landing_dir / str(batch_id)):
            raise ConcurrentWriteError(
                f"Could not deliver batch {batch_id} to {landing_dir.path}."
            )
        start_query(
            read_landing_stream(spark, landing_dir.path, df.schema)
        ).awaitTermination()
