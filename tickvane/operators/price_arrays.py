"""Vectorized operations on a price history, for both unsplit series and series split into blocks.

A first pass summarizes each block as one row: its boundary quotes, row count and trends. The summaries determine the
carry-over state each block needs from the other blocks, which is broadcast and joined to the block's first row.
"""

import sys
import zlib
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickvane.functions.indicators import VOLATILITY_WINDOW, WARMUP_ROWS, decay
from tickvane.operators.indicators import trend_columns
from tickvane.operators.layout import BLOCK_COLUMN
from tickvane.operators.recurrence import segmented_discounted_sums
from tickvane.operators.timeline import Timeline
from tickvane.operators.whole_keys import (
    running_and_total_counts,
    map_key_groups,
    row_number_within_key,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TREND_DECAYS = {name: decay(span) for span, name in trend_columns().items()}


class PriceBatch(NamedTuple):
    """A batch of rows with series context. ``places`` indexes them in ``quotes``, which includes overlap from other blocks.

    The other fields hold one value per row, computed over the whole series. ``sound`` is the validity mask described
    in ``map_price_batches``, and ``trends`` match the output of ``with_trends``.
    """

    quotes: pa.StructArray
    places: np.ndarray
    row_no: np.ndarray
    length: np.ndarray
    sound: np.ndarray
    sound_so_far: np.ndarray
    sound_rows: np.ndarray
    trends: dict[str, np.ndarray]


def map_price_batches(
    history: Timeline,
    passthrough_cols: Sequence[str],
    func: Callable[[pa.Table, PriceBatch], Mapping],
    schema: StructType,
    *,
    sound_from: int,
) -> Timeline:
    """Apply ``func`` to each batch and return a timeline of the ``schema`` columns, ordered by ``ts``.

    ``ts`` must increase with the history's order column. ``func`` receives the keys, the quote, ``passthrough_cols``
    and any block number, and passes them through. A row is valid (``PriceBatch.sound``) if its row number is at least
    ``sound_from`` and no return in its volatility window has a previous close of zero.
    """

    def process_batch(rows: pa.Table, starts: np.ndarray) -> Mapping:
        return func(rows, _build_price_batch(sound_from, rows, starts))

    required_cols = {*history.keys, "ts", "close", *TREND_DECAYS, *passthrough_cols}
    columns = [name for name in history.columns if name in required_cols]
    large_df = None
    small_df = map_key_groups(
        history.short, history.keys, history.order, columns, process_batch, schema
    )
    if history.long is not None:
        with_carry_df = history.long.join(
            F.broadcast(_build_block_carries(history, columns, sound_from)),
            BLOCK_COLUMN,
            "left",
        )
        carry = F.when(
            row_number_within_key([BLOCK_COLUMN], history.order) == 1, F.col("_carry")
        ).alias("_carry")
        block_schema = StructType([*schema, history.long.schema[BLOCK_COLUMN]])
        large_df = map_key_groups(
            with_carry_df,
            [BLOCK_COLUMN],
            history.order,
            [*columns, BLOCK_COLUMN, carry],
            process_batch,
            block_schema,
        )
    return Timeline(history.keys, "ts", history.layout, small_df, large_df)


def recent(values: np.ndarray, window_size: int) -> list[np.ndarray]:
    """Return ``values`` at lags 0 to ``window_size - 1``. Callers must mask rows whose window extends outside the series."""
    padded = np.concatenate([np.zeros(window_size, values.dtype), values])
    return [padded[window_size - lag : len(padded) - lag] for lag in range(window_size)]


def to_list_array(values: pa.Array | np.ndarray, list_size: int) -> pa.ListArray:
    """Group consecutive values into lists of length ``list_size``."""
    return pa.ListArray.from_arrays(np.arange(0, len(values) + 1, list_size), values)


def _slice_to_lists(
    values: pa.Array, start_indices: np.ndarray, sizes: np.ndarray
) -> pa.ListArray:
    offsets = np.append(0, sizes.cumsum())
    indices = np.repeat(start_indices - offsets[:-1], sizes) + np.arange(offsets[-1])
    return pa.ListArray.from_arrays(offsets, values.take(indices))


def _to_quote_structs(rows: pa.Table) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [rows[name].combine_chunks() for name in ("ts", "close")], ["ts", "close"]
    )


def _has_valid_returns(close: np.ndarray) -> np.ndarray:
    return reduce(np.logical_and, recent(close != 0, VOLATILITY_WINDOW + 1)[1:])


def _get_initial_trends(first_rows: pa.Table) -> np.ndarray:
    """Return the trend values stored on the first row of each series, defaulting to zero."""
    stored_trends = (
        (
            first_rows[name].fill_null(0.0)
            if name in first_rows.column_names
            else np.zeros(len(first_rows))
        )
        for name in TREND_DECAYS
    )
    return np.column_stack(list(stored_trends))


def _compute_trends(
    close: np.ndarray, starts: np.ndarray, initial_trends: np.ndarray
) -> dict[str, np.ndarray]:
    deltas, sums = np.diff(close, prepend=0), {}
    for (name, decay_factor), initial_values in zip(
        TREND_DECAYS.items(), initial_trends.T, strict=True
    ):
        deltas[starts] = initial_values
        sums[name] = segmented_discounted_sums(deltas, starts, decay_factor)
    return sums


def _build_price_batch(
    sound_from: int, rows: pa.Table, starts: np.ndarray
) -> PriceBatch:
    quotes = _to_quote_structs(rows)
    start_indices = np.flatnonzero(starts)
    quote_indices = np.arange(len(rows))
    row_no, length = running_and_total_counts(np.ones(len(rows), bool), starts)
    if "_carry" not in rows.column_names:
        is_valid = (row_no >= sound_from) & _has_valid_returns(rows["close"].to_numpy())
        trends = _compute_trends(
            rows["close"].to_numpy(),
            starts,
            _get_initial_trends(rows.take(start_indices)),
        )
        return PriceBatch(
            quotes,
            quote_indices,
            row_no,
            length,
            is_valid,
            *running_and_total_counts(is_valid, starts),
            trends,
        )

    serialized_carries = rows["_carry"].take(start_indices).to_pylist()
    carries = pa.concat_tables(
        pa.ipc.open_stream(zlib.decompress(carry)).read_all()
        for carry in serialized_carries
    )
    sizes, (lookbacks, lookaheads, initial_trends, *counts) = (
        length[start_indices],
        carries.columns,
    )
    rows_before, length, valid_before, total_valid = (
        np.repeat(values.to_numpy(), sizes) for values in counts
    )
    chunks = []
    for lookback, start, size, lookahead in zip(
        lookbacks, start_indices, sizes, lookaheads, strict=True
    ):
        quote_indices[start : start + size] += (
            sum(map(len, chunks)) + len(lookback) - start
        )
        chunks += [
            lookback.values.cast(quotes.type),
            quotes[start : start + size],
            lookahead.values.cast(quotes.type),
        ]
    quotes = pa.concat_arrays(chunks)
    row_no = rows_before + row_no
    is_valid = (row_no >= sound_from) & _has_valid_returns(
        quotes.field("close").to_numpy()
    )[quote_indices]
    trends = _compute_trends(
        rows["close"].to_numpy(), starts, np.array(initial_trends.to_pylist())
    )
    return PriceBatch(
        quotes,
        quote_indices,
        row_no,
        length,
        is_valid,
        valid_before + running_and_total_counts(is_valid, starts)[0],
        total_valid,
        trends,
    )


def _build_block_carries(
    history: Timeline, columns: Sequence[str], sound_from: int
) -> DataFrame:
    """Return one row per block with its serialized ``_carry`` state. The number of blocks is bounded."""
    large_df = history.long
    keys = history.keys
    order_col = history.order
    quotes_type = f"array<struct<ts: {dict(large_df.dtypes)['ts']}, close: double>>"
    summary_ddl = f"size bigint, head {quotes_type}, tail {quotes_type}, inner_sound bigint, resumed array<double>, moved array<double>"
    summary_schema = StructType(
        [*large_df.select(*keys, BLOCK_COLUMN).schema, *StructType.fromDDL(summary_ddl)]
    )
    summaries_df = map_key_groups(
        large_df,
        [BLOCK_COLUMN],
        order_col,
        [*columns, BLOCK_COLUMN],
        _summarize_blocks,
        summary_schema,
    )
    carry_schema = large_df.selectExpr(BLOCK_COLUMN, "binary('') AS _carry").schema
    return map_key_groups(
        summaries_df,
        keys,
        BLOCK_COLUMN,
        summaries_df.columns,
        partial(_propagate_carries, sound_from),
        carry_schema,
    )


def _summarize_blocks(rows: pa.Table, starts: np.ndarray) -> dict:
    """Summarize each block: its head and tail quotes, valid row count after the head, and contribution to the trends."""
    start_indices = np.flatnonzero(starts)
    close = rows["close"].to_numpy()
    position, length = running_and_total_counts(np.ones(len(rows), bool), starts)
    first_rows = rows.take(start_indices)
    sizes = length[start_indices]
    overlap_sizes = np.minimum(sizes, WARMUP_ROWS)
    end_indices = start_indices + sizes
    partial_trends = _compute_trends(
        close, starts, np.zeros((len(start_indices), len(TREND_DECAYS)))
    )
    return dict(zip(first_rows.column_names, first_rows.columns, strict=True)) | {
        "size": sizes,
        "head": _slice_to_lists(_to_quote_structs(rows), start_indices, overlap_sizes),
        "tail": _slice_to_lists(
            _to_quote_structs(rows), end_indices - overlap_sizes, overlap_sizes
        ),
        "inner_sound": running_and_total_counts(
            (position > WARMUP_ROWS) & _has_valid_returns(close), starts
        )[1][start_indices],
        "resumed": _get_initial_trends(first_rows).tolist(),
        "moved": np.column_stack(
            [sums[end_indices - 1] for sums in partial_trends.values()]
        ).tolist(),
    }


def _propagate_carries(
    sound_from: int, summaries: pa.Table, starts: np.ndarray
) -> dict:
    """Derive each block's overlap quotes, initial trends and counts from ``_summarize_blocks`` output for whole series."""
    sizes, (heads, tails) = summaries["size"].to_numpy(), (
        summaries[name].combine_chunks() for name in ("head", "tail")
    )
    cumulative_rows, length = running_and_total_counts(sizes, starts)
    lookback_sizes, lookahead_sizes = np.minimum(
        [cumulative_rows - sizes, length - cumulative_rows], WARMUP_ROWS
    )
    # A block shorter than WARMUP_ROWS fits entirely in its head and tail, so adjacent ones cover the overlap without gaps.
    lookbacks = _slice_to_lists(
        tails.values, tails.offsets.to_numpy()[:-1] - lookback_sizes, lookback_sizes
    )
    lookaheads = _slice_to_lists(
        heads.values, heads.offsets.to_numpy()[1:], lookahead_sizes
    )

    trends, partial_trends = (
        np.array(summaries[name].to_pylist()) for name in ("resumed", "moved")
    )
    valid_counts = summaries["inner_sound"].to_numpy().copy()
    decay_factors = np.array(list(TREND_DECAYS.values()))
    for block, lookback_size in enumerate(lookback_sizes):
        close = np.concatenate(
            [quotes[block].values.field("close") for quotes in (lookbacks, heads)]
        )
        valid_counts[block] += _has_valid_returns(close)[
            max(lookback_size, sound_from - 1) :
        ].sum()
        if lookback_size:
            prev_end_trends = (
                trends[block - 1] * decay_factors ** (sizes[block - 1] - 1)
                + partial_trends[block - 1]
            )
            trends[block] = decay_factors * prev_end_trends + (
                close[lookback_size] - close[lookback_size - 1]
            )
    cumulative_valid, total_valid = running_and_total_counts(valid_counts, starts)
    carry = {
        "before": lookbacks,
        "after": lookaheads,
        "trends": to_list_array(trends.ravel(), len(TREND_DECAYS)),
        "rows_before": cumulative_rows - sizes,
        "length": length,
        "sound_before": cumulative_valid - valid_counts,
        "sound_rows": total_valid,
    }
    return {
        BLOCK_COLUMN: summaries[BLOCK_COLUMN],
        "_carry": [
            _serialize_batch(batch)
            for batch in pa.table(carry).to_batches(max_chunksize=1)
        ],
    }


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize to compressed Arrow IPC. Spark sends binary columns to Python much faster than mostly null nested ones."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return zlib.compress(sink.getvalue())
