"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_SLICE_BYTES = 256 * 1024


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def map_texts(
    func: Callable[..., Sequence],
    result_type: str,
    text: Column | str,
    *extra_cols: Column
) -> Column:
    """Apply ``func(texts, *extra_cols)`` as an Arrow UDF. It takes equal-length lists and returns one value per text.

    Texts are passed as UTF-8 bytes in small slices of each Arrow batch, so memory use scales with the longest text
    rather than the batch size. The UDF is marked non-deterministic only so that a filter on it does not recompute it.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def mapped(*columns: pa.Array) -> pa.Array:
        slice_ids = (
            np.cumsum(pc.binary_length(columns[0]).to_numpy(), dtype=np.int64)
            // _SLICE_BYTES
        )
        _, starts, sizes = np.unique(slice_ids, return_index=True, return_counts=True)
        results = [
            pa.array(
                func(*(column.slice(start, size).to_pylist() for column in columns)),
                arrow_type,
            )
            for start, size in zip(starts, sizes, strict=True)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return mapped.asNondeterministic()(to_utf8_bytes(text), *extra_cols)


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct only once."""
    temp_col = "_" * (1 + max(map(len, rows.columns)))
    with_struct_df = rows.withColumn(temp_col, struct_col)
    field_names = with_struct_df.schema[temp_col].dataType.names
    return with_struct_df.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def pack_rows(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack each row into a ``row`` struct so that its column names cannot collide with ``temp_cols``."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_cols.items())
    )


def unpack_rows(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Reverse ``pack_rows``, dropping the temporary columns and adding ``extra_cols``."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    columns |= {name.lower(): column.alias(name) for name, column in extra_cols.items()}
    return rows.select(*columns.values())


def content_hash(row: Column) -> Column:
    """Hash a struct with fields of any type, for use as a tiebreaker between rows with equal keys."""
    return F.xxhash64(row.cast("string"))


def bounded_sample(rows: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return the ``limit`` rows whose unique ``keys`` have the lowest hashes, or all rows if there are fewer.

    Rows are prefiltered with a loose hash threshold, so the final merge processes a multiple of ``limit`` rows
    regardless of the number of partitions.
    """
    key_hash = uniform_hash(*keys)
    return (
        rows.where(key_hash < (2 * limit + 100) / max(rows.count(), 1))
        .orderBy(key_hash, *keys)
        .limit(limit)
    )
