"""Joins for large tables with skewed keys."""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.session import materialize

# Spark config key that overrides the broadcast threshold, in estimated bytes.
BROADCAST_SETTING = "spark.tickvane.broadcastBytes"
BROADCAST_BYTES = 64 * 1024 * 1024

_DEFAULT_ROW_BYTES = 128
_MAX_HOT_KEYS = 4096
_SALT_BUCKETS = 16_384


def can_broadcast(
    spark: SparkSession, rows: int, row_bytes: int = _DEFAULT_ROW_BYTES
) -> bool:
    """Return whether the estimated size of this many rows is within the broadcast threshold."""
    return rows * row_bytes <= int(
        spark.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES))
    )


def skew_safe_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    fact_count: int,
    spread_by: str,
    how: str = "inner",
    fact_bytes: int = _DEFAULT_ROW_BYTES,
) -> DataFrame:
    """Join ``lookup_df`` to ``rows`` (inner, or any left join) without sending a hot key to a single task.

    ``fact_count`` is a measured upper bound on the row count of ``lookup_df``, and ``fact_bytes`` is its approximate
    row size. A small lookup table is broadcast. Otherwise the hot keys are salted with a hash of the ``spread_by``
    column of ``rows``, and only their lookup rows are replicated to each salt bucket.
    """
    if can_broadcast(rows.sparkSession, fact_count, fact_bytes):
        return rows.join(F.broadcast(lookup_df), list(keys), how)

    hot_keys_df = _allocate_salt_buckets(rows, keys)
    num_buckets = F.coalesce("_lanes", F.lit(1))
    salted_df = rows.join(hot_keys_df, list(keys), "left").withColumn(
        "_lane", F.pmod(F.xxhash64(spread_by), num_buckets)
    )
    replicated_df = (
        materialize(lookup_df)
        .join(hot_keys_df, list(keys), "left")
        .withColumn("_lane", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    )
    return (
        salted_df.drop("_lanes")
        .join(replicated_df.drop("_lanes"), [*keys, "_lane"], how)
        .drop("_lane")
    )


def _allocate_salt_buckets(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Allocate a fixed budget of salt buckets to the most frequent keys, in proportion to their row counts."""
    hot_keys_df = (
        rows.groupBy(*keys).count().orderBy(F.desc("count")).limit(_MAX_HOT_KEYS)
    )
    key_counts = hot_keys_df.toArrow()
    rows_per_bucket = (pc.sum(key_counts["count"]).as_py() or 0) // _SALT_BUCKETS + 1
    num_buckets = F.ceil(F.col("count") / rows_per_bucket).alias("_lanes")
    return F.broadcast(
        rows.sparkSession.createDataFrame(key_counts, hot_keys_df.schema).select(
            *keys, num_buckets
        )
    )


def prefilter_by_keys(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``rows`` to the keys in ``other_df`` with a broadcast semi join, to reduce downstream work.

    If there are too many keys to broadcast, all rows are returned: a shuffle would cost more than it saves.
    """
    keys_df = other_df.select(*keys).distinct()
    if can_broadcast(rows.sparkSession, keys_df.count()):
        return rows.join(F.broadcast(keys_df), list(keys), "left_semi")
    return rows


def filter_new_rows(rows: DataFrame, stored_df: DataFrame, id_column: str) -> DataFrame:
    """Return the ``rows`` whose id is not in ``stored_df``.

    Ids increase over time, so file statistics let Spark skip most of a large table before the anti join.
    """
    if stored_df.isEmpty():
        return rows
    [(min_id,)] = rows.agg(F.min(id_column)).collect()
    candidate_ids_df = stored_df.where(F.col(id_column) >= F.lit(min_id)).select(
        id_column
    )
    return (
        rows
        if candidate_ids_df.isEmpty()
        else rows.join(candidate_ids_df.distinct(), id_column, "left_anti")
    )
