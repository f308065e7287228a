"""Deterministic shuffling of a table into shards with equal row counts.

Rows are numbered in ``doc_id`` order, and a keyed permutation of the row numbers determines each row's shard and slot.
Given only the row count and the seed, a reader can therefore map row numbers to positions and back.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvane.functions.values import with_optimizer_barrier
from tickvane.llm.frames import content_hash, pack_rows, unpack_rows
from tickvane.llm.hashing import splitmix64_mix
from tickvane.session import materialize

DEFAULT_SEED = 42
SLOTS_PER_FILE = 50_000

_FEISTEL_ROUNDS = 8
_MAX_RANGES = 65_536
_LEAST, _GREATEST = -(2**63), 2**63 - 1
_SORT_KEYS = ["id", "tie"]


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation of ``range(size)`` that needs no lookup table (Black and Rogaway, 2002).

    A Feistel network permutes the range up to the next power of four. Out-of-range outputs are fed back through the
    network until they are in range (cycle walking), which takes at most four passes on average.
    """

    size: int
    seed: int = DEFAULT_SEED

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map indices to their permuted positions."""
        return self._walk(indices, self._keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map permuted positions back to their original indices."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seed = splitmix64_mix(np.array([self.seed % 2**64], np.uint64))
        return splitmix64_mix(seed + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64))

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} can be permuted.")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        half_mask = np.uint64(2**half_bits - 1)
        pending = np.arange(len(values))
        while pending.size:
            left = values[pending] >> half_bits
            right = values[pending] & half_mask
            for key in round_keys:
                left, right = right, left ^ (splitmix64_mix(right ^ key) & half_mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add contiguous, zero-based ``row_number``, ``shard`` and ``slot`` columns. Shard sizes differ by at most one row.

    The position ``slot * num_shards + shard`` equals ``FeistelPermutation(row_count, seed).forward(row_number)``. Every
    row gets a unique position regardless of its text. Null ids are numbered first and duplicate ids are ordered by
    content hash, so the result is independent of input order and partitioning. ``docs`` must be deterministic because
    its ids are scanned twice before the single shuffle.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    numbered, row_count = _assign_global_row_numbers(docs)
    permutation = FeistelPermutation(row_count, seed)

    @F.arrow_udf("bigint")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    return unpack_rows(
        numbered.withColumn("position", permute("number")),
        row_number=F.col("number"),
        shard=(F.col("position") % num_shards).cast("int"),
        slot=F.expr(f"position div {num_shards}"),
    )


def sort_by_shard(sharded: DataFrame) -> DataFrame:
    """Sort by shard and slot, keeping partitions roughly equal in size even when there are few shards."""
    return sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )


def write_shards(
    sharded: DataFrame, path: str, slots_per_file: int = SLOTS_PER_FILE
) -> None:
    """Write a new Parquet directory partitioned by shard, with up to ``slots_per_file`` consecutive slots per file."""
    sort_by_shard(sharded).write.option(
        "maxRecordsPerFile", slots_per_file
    ).partitionBy("shard").parquet(path)


def _assign_global_row_numbers(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the packed rows with a global row ``number``, and the total row count.

    Each (``range``, ``lane``) partition is ranked by one task and offset by the number of preceding rows.
    """
    rows = _assign_ranges(
        pack_rows(docs, id=F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LEAST)))
    )
    partition_sizes = (
        rows.groupBy("range", "lane")
        .count()
        .toArrow()
        .sort_by([("range", "ascending"), ("lane", "ascending")])
    )
    counts = partition_sizes["count"].to_numpy()
    offsets = partition_sizes.drop_columns("count").append_column(
        "first", pa.array(np.cumsum(counts) - counts)
    )
    offsets = offsets.append_column(
        "task", pa.array(np.arange(len(counts), dtype=np.int32))
    )
    with_offsets = rows.join(
        F.broadcast(docs.sparkSession.createDataFrame(offsets)), ["range", "lane"]
    )
    rank = F.row_number().over(
        Window.partitionBy("task").orderBy("id", content_hash(F.col("row")))
    )
    numbered = with_offsets.repartitionById(max(len(counts), 1), "task").withColumn(
        "number", F.col("first") + rank - 1
    )
    return numbered, int(counts.sum())


def _assign_ranges(rows: DataFrame) -> DataFrame:
    """Add ``range`` and ``lane`` columns that split the sort order into partitions small enough for one task.

    Range boundaries are quantiles of the ids. A skewed id that fills a range is split further by its tie-breaking
    content hash, and identical rows that fill a range are salted with ``lane``. There are at most a few splits per
    shuffle partition.
    """
    num_ranges = min(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_RANGES
    )
    sketch = F.percentile_approx(
        "id", F.lit(np.linspace(0, 1, num_ranges + 1)), 20 * num_ranges
    )
    [(row_count, quantiles)] = rows.agg(F.count("*"), sketch).collect()
    splits_per_id = {
        doc_id: 2 * occurrences - 1
        for doc_id, occurrences in Counter(quantiles or [0]).items()
    }
    bounds = {
        (doc_id, _LEAST + 2**64 * split // count)
        for doc_id, count in splits_per_id.items()
        for split in range(count)
    }

    if skewed_ids := [doc_id for doc_id, count in splits_per_id.items() if count > 1]:
        bounds |= {(min(doc_id + 1, _GREATEST), _LEAST) for doc_id in skewed_ids}
        is_skewed = F.col("id").isin(skewed_ids)
        rows_per_range = row_count // num_ranges + 1
        rows = rows.select(
            "*",
            with_optimizer_barrier(
                tie=F.when(is_skewed, content_hash(F.col("row"))).otherwise(_LEAST)
            ),
        )
        num_salts = F.ceil(F.count("*") / rows_per_range).alias("lanes")
        skewed_keys = (
            rows.where(is_skewed)
            .groupBy(*_SORT_KEYS)
            .agg(num_salts)
            .where("lanes > 1")
            .toArrow()
        )
        bounds |= {
            (key["id"], min(key["tie"] + offset, _GREATEST))
            for key in skewed_keys.to_pylist()
            for offset in (0, 1)
        }
        rows = _salt_skewed_keys(rows, skewed_keys)
    else:
        rows = rows.withColumns({"tie": F.lit(_LEAST), "lane": F.lit(0)})
    return rows.select(
        "*",
        with_optimizer_barrier(
            range=_bisect_right(F.struct(*_SORT_KEYS), sorted(bounds))
        ),
    )


def _salt_skewed_keys(rows: DataFrame, skewed_keys: pa.Table) -> DataFrame:
    """Add a ``lane`` salt that spreads each skewed key over ``lanes`` buckets. All other rows get ``lane`` 0.

    Identical rows are interchangeable, so any salt assignment gives the same result. The salted rows are checkpointed
    so that the count, the ranking and any task retries see the same assignment.
    """
    if not skewed_keys.num_rows:
        return rows.withColumn("lane", F.lit(0))
    skewed_df = F.broadcast(rows.sparkSession.createDataFrame(skewed_keys))
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), "lanes").cast("int")
    salted = materialize(
        rows.join(skewed_df, _SORT_KEYS).withColumn("lane", salt).drop("lanes")
    )
    return (
        rows.join(skewed_df, _SORT_KEYS, "left_anti")
        .withColumn("lane", F.lit(0))
        .unionByName(salted)
    )


def _bisect_right(sort_key: Column, bounds: list[tuple[int, int]]) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``sort_key`` using binary search."""
    bounds_array = F.arrays_zip(
        *(
            F.lit(values).alias(name)
            for name, values in zip(_SORT_KEYS, np.array(bounds, np.int64).T)
        )
    )
    steps = F.lit([2**power for power in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.try_element_at(bounds_array, acc + step) <= sort_key, acc + step
        ).otherwise(acc),
    )
