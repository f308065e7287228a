"""Vectorized processing of keys that fit in a task. Spark partitions and sorts them; each call gets many complete keys."""

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Large enough to amortize the overhead of each array operation, and small enough to fit in the CPU cache.
_ROWS_PER_CALL = 10_000


def map_key_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[Column | str],
    compute_fn: Callable[[pa.Table, np.ndarray], Mapping],
    schema: StructType,
) -> DataFrame:
    """Apply ``compute_fn(table, starts)`` to batches of complete keys. It must return the ``schema`` columns by name.

    Each table holds the selected ``columns``, ordered within each key, and ``starts`` flags the first row of each key.
    """
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_key(batches):
            positions = table["_position"].to_numpy()
            if not np.all((positions == 1) | (np.diff(positions, prepend=0) == 1)):
                raise RuntimeError("Rows reached the task out of order.")
            results = compute_fn(
                table.drop_columns("_position").combine_chunks(), positions == 1
            )
            yield from pa.table(
                {name: results[name] for name in arrow_schema.names}
            ).cast(arrow_schema).to_batches()

    return rows.select(
        *columns, row_number_within_key(keys, order).alias("_position")
    ).mapInArrow(process_batches, schema)


def row_number_within_key(keys: Sequence[str], order: str) -> Column:
    """Return the 1-based row number within each key."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(order))


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup record batches into tables that are split only at key boundaries."""
    buffered = []
    for batch in batches:
        key_starts = np.flatnonzero(batch["_position"].to_numpy() == 1)
        if len(key_starts) and sum(map(len, buffered)) >= _ROWS_PER_CALL:
            yield pa.Table.from_batches([*buffered, batch[: key_starts[-1]]])
            buffered = [batch[key_starts[-1] :]]
        else:
            buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered)


def running_and_total_counts(
    counts: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each row, the inclusive running sum and the total of the flags or counts within its key."""
    cumulative = counts.cumsum()
    key_index = starts.cumsum() - 1
    key_offsets = (cumulative - counts)[starts]
    return (
        cumulative - key_offsets[key_index],
        np.diff(key_offsets, append=counts.sum())[key_index],
    )
