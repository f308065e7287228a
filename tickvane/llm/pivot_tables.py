"""Similarity search over 64-bit fingerprints using a table of Hamming distances to reference fingerprints (pivots).

By the triangle inequality, two fingerprints within d bits of each other differ by at most d in their distance to any
pivot. Pairs that exceed this bound for any pivot are pruned, and the remaining candidates are verified.

The table prunes pairs but provides no shuffle key. Fingerprints are therefore first partitioned into cells of bounded
size such that every close pair shares a cell, and each task builds the tables for its own cells.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvane.llm.hashing import splitmix64_mix
from tickvane.operators.joins import skew_safe_join
from tickvane.session import materialize

_CELL_KEYS = ["mask", "bits"]
_PIVOTS_PER_TEST = 8


def find_similarity_edges(
    fingerprints: DataFrame, max_distance: int, pivot_count: int, cell_rows: int
) -> DataFrame:
    """Return edges that connect distinct ``fingerprint`` values within ``max_distance`` bits, directly or transitively.

    Each task reduces its pairs to a spanning forest, which preserves the connected components while emitting few edges
    per member of a dense group of near-duplicates.
    """
    pivots = splitmix64_mix(np.arange(1, pivot_count + 1, dtype=np.uint64))

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cell_ids, values in _iter_complete_cells(batches):
            roots = np.arange(len(values))
            for left, right in find_close_pairs(
                values.view(np.uint64), cell_ids, pivots, max_distance
            ):
                _union_pairs(roots, left, right)
            min_values = values.copy()
            np.minimum.at(min_values, roots, values)
            has_edge = min_values[roots] != values
            yield pa.record_batch(
                {"fingerprint": values[has_edge], "other": min_values[roots][has_edge]}
            )

    cells = _partition_into_cells(
        fingerprints, max_distance, max(cell_rows, 2**max_distance)
    ).select(*_CELL_KEYS, "fingerprint")
    return (
        cells.repartition(*_CELL_KEYS)
        .sortWithinPartitions(*_CELL_KEYS)
        .mapInArrow(find_partition_edges, "fingerprint bigint, other bigint")
    )


def find_close_pairs(
    values: np.ndarray, cell_ids: np.ndarray, pivots: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for values that share a cell and differ by at most ``max_distance`` bits.

    Rows are sorted by their distance to the first pivot, so pairs pruned by that pivot are never generated.
    """
    distances = np.bitwise_count(values[:, None] ^ pivots).astype(np.int8)
    keys = cell_ids * 256 + distances[:, 0]
    order = np.argsort(keys)
    keys, rows = keys[order], np.arange(len(order))
    window_sizes = np.searchsorted(keys, keys + max_distance, "right") - rows
    pivot_blocks = [
        distances[order, start : start + _PIVOTS_PER_TEST]
        for start in range(1, len(pivots), _PIVOTS_PER_TEST)
    ]
    for offset in count(1):
        rows = candidates = rows[window_sizes[rows] > offset]
        if not rows.size:
            return
        for block in pivot_blocks:
            deltas = np.abs(block[candidates] - block[candidates + offset])
            candidates = candidates[deltas.max(axis=1) <= max_distance]
        left = order[candidates]
        right = order[candidates + offset]
        is_close = np.bitwise_count(values[left] ^ values[right]) <= max_distance
        yield left[is_close], right[is_close]


def _partition_into_cells(
    fingerprints: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Partition fingerprints into cells of at most ``cell_rows`` rows that share the same ``bits`` under a ``mask``.

    All rows start in one cell. An oversized cell splits its unmasked bits into ``max_distance + 1`` bands and regroups
    its rows once per band. A close pair matches on at least one band, so it still shares a cell.
    """
    spark = fingerprints.sparkSession
    num_bands = max_distance + 1
    pending, completed = (
        fingerprints.select("fingerprint", F.lit(0).cast("bigint").alias("mask")),
        [],
    )
    while True:
        pending = pending.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized = materialize(
            pending.groupBy(*_CELL_KEYS)
            .count()
            .where(F.col("count") > cell_rows)
            .select(*_CELL_KEYS)
        )
        cells_per_mask = dict(oversized.groupBy("mask").count().collect())
        if not cells_per_mask:
            return reduce(DataFrame.unionByName, completed, pending)
        to_split, within_limit = (
            skew_safe_join(
                pending,
                oversized,
                _CELL_KEYS,
                fact_count=sum(cells_per_mask.values()),
                spread_by="fingerprint",
                how=how,
            )
            for how in ("left_semi", "left_anti")
        )
        completed.append(within_limit)
        refined_masks = pa.table(
            {
                "mask": list(cells_per_mask),
                "finer": [_refine_mask(mask, num_bands) for mask in cells_per_mask],
            }
        )
        pending = materialize(to_split).join(
            F.broadcast(spark.createDataFrame(refined_masks)), "mask"
        )
        pending = pending.select("fingerprint", F.explode("finer").alias("mask"))


def _refine_mask(mask: int, num_bands: int) -> list[int]:
    bits = np.int64(1) << np.arange(64)
    unmasked_bits = bits[bits & mask == 0]
    return [
        int(np.bitwise_or.reduce(unmasked_bits[band::num_bands], initial=mask))
        for band in range(num_bands)
    ]


def _iter_complete_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield cell ids and fingerprints from batches sorted by cell, rebatched so that no cell spans two batches."""
    buffered = np.empty((0, 3), np.int64)
    for batch in batches:
        rows = np.r_[buffered, np.column_stack(batch.columns)]
        cell_ids = np.r_[0, (rows[1:, :2] != rows[:-1, :2]).any(axis=1).cumsum()]
        is_complete = cell_ids < cell_ids[-1]
        yield cell_ids[is_complete], rows[is_complete, 2]
        buffered = rows[~is_complete]
    yield np.zeros(len(buffered), np.int64), buffered[:, 2].copy()


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of each pair in place. ``roots`` is fully path-compressed on entry and on exit."""
    while (roots[left] != roots[right]).any():
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
