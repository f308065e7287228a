"""Table-wide aggregation of counts by 64-bit key, returning the totals to each row that contributed the key.

Each row is a chunk, identified by the ``parcel`` column, with counts for about a million keys. These are shuffled as
compressed arrays, one per key range, and the sums are returned in the same order without their keys. Counts are
pre-aggregated per chunk, so a hot key does not skew its range.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickvane.session import materialize, overridden

# Uniformly distributed unsigned keys, possibly with duplicates, and a count for each.
KeyCounts = tuple[np.ndarray, np.ndarray]

_KEYS_PER_RANGE = 2_000_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def aggregate_counts(
    chunks: DataFrame,
    get_key_counts: Callable[[dict], Sequence[KeyCounts]],
    key_count: int,
) -> DataFrame:
    """Return each chunk's ``parcel`` id and its ``sums`` for ``resolve_totals``. ``key_count`` estimates the total keys."""
    num_ranges = max(
        chunks.sparkSession.sparkContext.defaultParallelism,
        key_count // _KEYS_PER_RANGE + 1,
    )

    def partition_counts(row: dict) -> Iterator[tuple]:
        keys, counts = map(np.concatenate, zip(*get_key_counts(row), strict=True))
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts)
        range_starts = np.searchsorted(
            keys,
            np.arange(num_ranges, dtype=np.uint64)
            * np.uint64((2**64 - 1) // num_ranges),
        )
        for range_id, (start, end) in enumerate(pairwise([*range_starts, len(keys)])):
            # Emit the first range even if it is empty, so that every chunk appears in the result.
            if start < end or not range_id:
                deltas = np.diff(keys[start:end], prepend=np.uint64(0))
                yield row["parcel"], range_id, _compress_uint64(
                    deltas
                ), _compress_uint64(counts[start:end])

    def sum_range(partial_counts: pa.Table) -> pa.Table:
        keys = (
            _decompress_uint64(deltas).cumsum()
            for deltas in partial_counts["gaps"].to_pylist()
        )
        sums = resolve_totals(
            list(
                zip(
                    keys,
                    map(_decompress_uint64, partial_counts["counts"].to_pylist()),
                    strict=True,
                )
            )
        )
        return partial_counts.select(["parcel", "range"]).append_column(
            "sums", pa.array(map(_compress_uint64, sums), pa.binary())
        )

    return materialize_and_free_shuffles(
        map_chunks(
            chunks,
            partition_counts,
            "parcel bigint, range int, gaps binary, counts binary",
        )
        .repartitionById(num_ranges, "range")
        .groupBy("range")
        .applyInArrow(sum_range, "parcel bigint, range int, sums binary")
        .groupBy("parcel")
        .agg(
            F.array_sort(F.collect_list(F.struct("range", "sums")))["sums"].alias(
                "sums"
            )
        )
    )


def resolve_totals(
    key_counts: Sequence[KeyCounts], sums: list[bytes] | None = None
) -> list[np.ndarray]:
    """Return per-key totals for each entry of ``key_counts``: table-wide if given the chunk's ``sums``, else local."""
    keys, counts = zip(*key_counts, strict=True)
    _, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    key_totals = (
        np.concatenate([*map(_decompress_uint64, sums)])
        if sums
        else np.bincount(inverse, np.concatenate(counts))
    )
    return np.split(
        key_totals.astype(np.int64)[inverse], np.cumsum([*map(len, keys)])[:-1]
    )


def map_chunks(
    chunks: DataFrame, func: Callable[[dict], Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over one chunk at a time. It must produce at least one row per chunk."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(len(batch)):
                rows = func(batch.slice(index, 1).to_pylist()[0])
                yield pa.record_batch(
                    [*map(list, zip(*rows, strict=True))], schema=arrow_schema
                )

    return chunks.mapInArrow(map_batches, schema)


def beside(chunks: DataFrame, other: DataFrame) -> DataFrame:
    """Sort-merge join on ``parcel``. Rows are far larger than Spark estimates, so neither side may be broadcast."""
    return chunks.join(other.hint("merge"), "parcel")


def materialize_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark delete its shuffle files. Nothing else may depend on those shuffles."""
    with overridden(df.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        # Spark reads this setting when a DataFrame is created, so create a new one here.
        return materialize(df.select("*"))


def _compress_uint64(values: np.ndarray) -> bytes:
    """Compress each byte plane as a separate zstd block, since most planes contain only zeros."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj(8 * len(values))
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    blocks = [
        compressor.compress(plane.tobytes()) + compressor.flush(flush_mode)
        for plane in planes
    ]
    return b"".join(blocks) + compressor.flush()


def _decompress_uint64(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return planes.T.flatten().view("<u8")
