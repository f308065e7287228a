"""CSV prediction logs in three layouts: legacy (no threshold), current (with threshold) and full records."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvane.functions import text
from tickvane.sources.formats import CSV, FileFormat
from tickvane.sources.text_files import spread, with_lines


def _parse_int(cell: Column) -> Column:
    return cell.try_cast("int")


def _encode_text(col_name: str) -> Column:
    """Percent-encode free text, since log files have no quoting. The ``~`` prefix distinguishes "" from null."""
    return F.concat(F.lit("~"), F.url_encode(col_name))


def _decode_text(cell: Column) -> Column:
    return F.when(cell.startswith("~"), F.try_url_decode(F.substr(cell, F.lit(2))))


# Maps each record column to its CSV header name and parser.
FILE_COLUMNS = {
    "logged_at": ("timestamp", text.iso_timestamp),
    "ts": ("data_input", text.iso_date),
    "close": ("ultimo_input", text.plain_number),
    "pred": ("pred_class", _parse_int),
    "proba_up": ("proba_up", text.plain_number),
    "proba_down": ("proba_down", text.plain_number),
    "threshold": ("threshold", text.plain_number),
}

# Additional columns of a stored record. They are written after FILE_COLUMNS, where other readers ignore them.
_EXTRA_COLUMNS = {
    "log_id": ("log_id", lambda cell: cell.try_cast("decimal(38, 0)")),
    "own_series": ("series_code", _decode_text),
    "input_time": ("input_time", text.iso_timestamp),
    "scored_ts": ("scored_time", text.iso_timestamp),
    "origin": ("origin_code", _decode_text),
    "origin_id": ("origin_id", lambda cell: cell.try_cast("bigint")),
}

# Each log file is read as a single value, so limit files to a few megabytes.
LOG_FILE_FORMAT = FileFormat("csv", {**CSV.options, "maxRecordsPerFile": "20000"})

RECORD_SCHEMA = (
    "log_file_id bigint, line_no bigint, series_id string, logged_at timestamp_ntz, ts date, close double, "
    "pred int, proba_up double, proba_down double, threshold double"
)


def parse_log_files(files_df: DataFrame) -> DataFrame:
    """Parse each non-empty data line into ``RECORD_SCHEMA``, matching columns by name. Invalid values become null."""
    return _parse_columns(files_df, FILE_COLUMNS)


def parse_full_records(files_df: DataFrame) -> DataFrame:
    """Like ``parse_log_files``, but with all stored log columns. Lines without a ``log_id`` use the file's series."""
    records_df = _parse_columns(files_df, FILE_COLUMNS | _EXTRA_COLUMNS)
    overrides = {
        "series_id": F.when(F.isnotnull("log_id"), F.col("own_series")).otherwise(
            F.col("series_id")
        ),
        "ts": F.coalesce("input_time", F.col("ts").cast("timestamp_ntz")),
    }
    return (
        records_df.withColumn("input_date", F.col("ts"))
        .withColumns(overrides)
        .drop("own_series", "input_time")
    )


def to_log_file_rows(records_df: DataFrame) -> DataFrame:
    """Convert stored records to the log file layout, for writing with ``LOG_FILE_FORMAT``."""
    exprs = {
        "ts": F.col("ts").cast("date"),
        "input_time": F.col("ts"),
        "own_series": _encode_text("series_id"),
        "origin": _encode_text("origin"),
    }
    layout = FILE_COLUMNS | _EXTRA_COLUMNS
    return records_df.select(
        *(
            exprs.get(column, F.col(column)).alias(name)
            for column, (name, _) in layout.items()
        )
    )


def _parse_columns(
    files_df: DataFrame, columns: Mapping[str, tuple[str, Callable[[Column], Column]]]
) -> DataFrame:
    indices = {
        f"{column}_at": F.array_position("names", name).cast("int") - 1
        for column, (name, _) in columns.items()
    }
    parsed_cols = [
        parse(F.get("cells", f"{column}_at")).alias(column)
        for column, (_, parse) in columns.items()
    ]
    return (
        with_lines(spread(files_df))
        .withColumn("names", F.split("header", ","))
        .withColumns(indices)
        .select(
            "log_file_id",
            "series_id",
            "header_no",
            *indices,
            F.posexplode_outer("lines").alias("place", "line"),
        )
        .where("place >= header_no AND line != ''")
        .withColumn("cells", F.split("line", ","))
        .select(
            "log_file_id", F.expr("place + 1L AS line_no"), "series_id", *parsed_cols
        )
    )
