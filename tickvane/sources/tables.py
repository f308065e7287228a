"""Input table schemas and readers. Each table is a file or directory at ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickvane.errors import MissingInputError
from tickvane.sources.store import SnapshotStore

SCHEMAS = {
    "quotes": "quote_id bigint, series_id string, ts timestamp_ntz, close double, received_at timestamp_ntz",
    "history_files": "file_id bigint, series_id string, file_name string, content string",
    "upload_files": "upload_id bigint, series_id string, uploaded_at timestamp_ntz, file_name string, content string",
    "manual_quotes": (
        "request_id bigint, series_id string, ts timestamp_ntz, close double, submitted_at timestamp_ntz, "
        "threshold double"
    ),
    "model_runs": "run_id bigint, trained_at timestamp_ntz, feature_cols array<string>",
    "model_scores": "score_id bigint, run_id bigint, series_id string, ts timestamp_ntz, close double, proba_up double",
    "metrics_files": "metrics_id bigint, run_id bigint, series_id string, content string",
    "prediction_log": (
        "log_id bigint, series_id string, logged_at timestamp_ntz, ts timestamp_ntz, close double, pred int, "
        "proba_up double, proba_down double, threshold double"
    ),
    "log_files": "log_file_id bigint, series_id string, content string",
}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in fields.items())


def double_fields_ddl(col_names: Iterable[str]) -> str:
    """Build a DDL schema string in which every column is a double."""
    return to_ddl(dict.fromkeys(col_names, "double"))


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def get_id_column(table_name: str) -> str:
    """Return the ID column of an input table. IDs increase in insertion order."""
    return SCHEMAS[table_name].split()[0]


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_table_at(
    spark: SparkSession, path: str, table_name: str, *, required: bool = True
) -> DataFrame:
    """Read ``path``, either plain Parquet or a Parquet ``SnapshotStore``, with the schema of ``table_name``.

    If the table is missing, raise ``MissingInputError`` when ``required``, otherwise return an empty DataFrame.
    """
    if (store := SnapshotStore(spark, path)).root.exists():
        snapshot = store.current()
        paths = map(snapshot.path, snapshot.parts) if snapshot.number else [path]
        return spark.read.schema(SCHEMAS[table_name]).parquet(*paths)
    if required:
        raise MissingInputError(f"The table {table_name} is not at {path}.")
    return empty_dataframe(spark, SCHEMAS[table_name])


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, *, required: bool = True
) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_table_at(
        spark, table_path(data_dir, table_name), table_name, required=required
    )
