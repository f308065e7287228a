"""Parses uploaded price files as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from tickvane.session import materialize
from tickvane.sources import price_files
from tickvane.sources.stored_tables import Table
from tickvane.streaming.batches import StreamJob


class UploadStream(StreamJob):
    """Appends each upload's quotes exactly once, and quarantines rejected uploads and invalid lines with a reason."""

    source = "upload_files"

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.quotes = Table(
            spark,
            f"{location}/quotes",
            "upload_id bigint, ts date, series_id string, close double",
        )
        self.rejects = Table(
            spark, f"{location}/rejects", price_files.UPLOAD_REJECTS_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Parse and deduplicate uploads. Streaming deduplication keeps the upload IDs in Spark's state store."""
        return price_files.parse_uploads(stream_df)

    def process(self, batch_df: DataFrame, token: str) -> None:
        parsed_df = materialize(batch_df)
        self.quotes.append(price_files.upload_history(parsed_df).rows, token)
        self.rejects.append(price_files.upload_rejects(parsed_df), token)

    def result(self) -> DataFrame:
        return self.quotes.read()
