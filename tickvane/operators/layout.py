"""Detects skewed keys that are too large for one task and range-partitions them into blocks of consecutive rows."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.functions.values import with_optimizer_barrier

BLOCK_COLUMN = "_block"

# Overrides the row count above which a key is split into blocks.
LARGE_KEY_SETTING = "spark.tickvane.longKeyRows"
# Below the minimum, splitting costs more than it saves. Above the maximum, a key is split even on a small cluster.
MIN_LARGE_KEY_ROWS = 50_000
MAX_LARGE_KEY_ROWS = 250_000
# Block size grows to stay within this count, which bounds the sample, the boundaries and every per-block broadcast.
MAX_BLOCKS = 65_536

_BLOCKS_PER_LARGE_KEY = 4
_SAMPLES_PER_BLOCK = 32

# Rows per task: the minimum that justifies a task, the target before adding a wave of tasks, and the maximum to sort.
_MIN_TASK_ROWS = 5_000
_TARGET_TASK_ROWS = 125_000
_MAX_TASK_ROWS = 4_000_000
_MAX_WAVES = 4
_MAX_TASKS = 200_000


def long_key_rows(spark: SparkSession, total_rows: int) -> int:
    """Return the row count above which a key causes a straggler: half the rows per core, clamped to fixed limits."""
    half_core_rows = total_rows // (2 * spark.sparkContext.defaultParallelism)
    threshold = int(
        spark.conf.get(LARGE_KEY_SETTING, None)
        or min(max(half_core_rows, MIN_LARGE_KEY_ROWS), MAX_LARGE_KEY_ROWS)
    )
    return max(threshold, _BLOCKS_PER_LARGE_KEY * (total_rows // MAX_BLOCKS + 1))


def choose_partition_count(spark: SparkSession, total_rows: int) -> int:
    """Return the partition count for ordered work, whose cost depends on row count, not the small byte size AQE sees."""
    cores = spark.sparkContext.defaultParallelism
    waves = min(math.ceil(total_rows / (cores * _TARGET_TASK_ROWS)), _MAX_WAVES)
    target_partitions = max(cores * waves, total_rows // _MAX_TASK_ROWS)
    return max(2, min(target_partitions, total_rows // _MIN_TASK_ROWS, _MAX_TASKS))


@dataclass(frozen=True)
class Cuts:
    """Block boundaries for each large key: the sorted order-column values at which a new block starts.

    Boundaries are fixed once sampled, so block assignment is deterministic per row and safe under task
    retries. They affect only load balancing, never results. ``has_pileup`` is true when a single
    order-column value has enough rows to fill at least one block.
    """

    table: DataFrame
    block_count: int
    most_per_key: int
    has_pileup: bool

    @classmethod
    def draw(
        cls, df: DataFrame, keys: Sequence[str], order_col: str, max_key_rows: int
    ) -> "Cuts | None":
        """Sample block boundaries for keys estimated to be near or above ``max_key_rows`` rows."""
        block_rows = max_key_rows // _BLOCKS_PER_LARGE_KEY
        step = min(_SAMPLES_PER_BLOCK, block_rows)
        boundaries_df = (
            df.select(*keys, order_col)
            .sample(step / block_rows, seed=0)
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list(order_col)).alias("_sample"))
            .where(F.size("_sample") > step * (_BLOCKS_PER_LARGE_KEY - 1))
            .select(
                *keys,
                F.filter("_sample", lambda _, i: i % step == step - 1).alias("_cuts"),
            )
        )
        boundaries = boundaries_df.withColumn(
            "_pileup", F.size(F.array_distinct("_cuts")) < F.size("_cuts")
        ).toArrow()
        if not boundaries.num_rows:
            return None
        block_counts = pc.list_value_length(boundaries["_cuts"]).to_numpy() + 1
        with_offsets = boundaries.drop_columns("_pileup").append_column(
            "_first", pa.array(block_counts.cumsum() - block_counts, pa.int32())
        )
        lookup_df = df.sparkSession.createDataFrame(
            with_offsets, boundaries_df.withColumn("_first", F.lit(0)).schema
        )
        return cls(
            F.broadcast(lookup_df),
            int(block_counts.sum()),
            int(block_counts.max()),
            pc.any(boundaries["_pileup"]).as_py(),
        )

    def divide(
        self, df: DataFrame, keys: Sequence[str], order_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows of unsplit keys, and the rows of split keys with ``BLOCK_COLUMN`` assigned by binary search.

        Block numbers are unique across keys and increase with ``order_col`` within a key.
        """
        large_df = df.join(self.table, list(keys)).withColumn("_passed", F.lit(0))
        for power in reversed(range(self.most_per_key.bit_length())):
            candidate = f"_passed + {2**power}"
            large_df = large_df.withColumn(
                "_passed",
                F.expr(
                    f"if(get(_cuts, {candidate} - 1) <= `{order_col}`, {candidate}, _passed)"
                ),
            )
        # Each step references the previous one three times, so inlining by the optimizer would grow the plan exponentially.
        block_id = with_optimizer_barrier(
            **{BLOCK_COLUMN: F.col("_first") + F.col("_passed")}
        )
        return df.join(self.table, list(keys), "left_anti"), large_df.select(
            *df.columns, block_id
        )


@dataclass(frozen=True)
class Layout:
    """Upper bounds on a table's row count, key count and largest key size, plus block boundaries if needed."""

    total_rows: int
    key_count: int
    longest_key: int
    cuts: Cuts | None

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str], order_col: str) -> "Layout":
        """Count the rows per key, and sample block boundaries only if a key exceeds the large-key threshold."""
        stats_df = (
            df.groupBy(*keys)
            .count()
            .selectExpr("nvl(sum(count), 0)", "count(*)", "nvl(max(count), 0)")
        )
        [(total_rows, key_count, largest_key_rows)] = stats_df.collect()
        threshold = long_key_rows(df.sparkSession, total_rows)
        return cls(
            total_rows,
            key_count,
            largest_key_rows,
            (
                Cuts.draw(df, keys, order_col, threshold)
                if largest_key_rows > threshold
                else None
            ),
        )
