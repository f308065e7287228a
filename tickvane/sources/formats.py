"""File formats for stored results, configured for lossless write/read round trips."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format and its options."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` to ``path``, which must not already exist."""
        df.write.format(self.name).options(**self.options).partitionBy(
            *partition_by
        ).save(path)

    def read(
        self,
        spark: SparkSession,
        paths: list[str],
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read directories in this format. ``schema`` is required for every format except Parquet."""
        return spark.read.load(
            paths, self.name, schema, **self.options, **self.read_options
        )


_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

PARQUET = FileFormat("parquet")

JSON = FileFormat(
    "json", {"ignoreNullFields": "false", **_TIMESTAMP_OPTIONS}, {"mode": "FAILFAST"}
)

CSV = FileFormat(
    "csv",
    {
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        **_TIMESTAMP_OPTIONS,
    },
    # Null is written as an empty field and an empty string as "". The reader only distinguishes the two
    # when nullValue is set to something other than the empty string.
    {"multiLine": "true", "nullValue": "\0null\0", "mode": "FAILFAST"},
)
