"""Selects the latest rows per key. Both functions reduce each partition map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], *order_cols: str
) -> DataFrame:
    """Deduplicate to one row per key, keeping the row that sorts highest by ``order_cols``."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order_cols))
    return df.groupBy(*keys).agg(latest_row.alias("_winner")).select(*keys, "_winner.*")


def get_last_n_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, n: int
) -> DataFrame:
    """Return the last ``n`` rows per key by ``order_col``, or all rows if the key has fewer."""
    window_spec = Window.partitionBy(*keys).orderBy(F.desc(order_col))
    return (
        df.withColumn("_age", F.row_number().over(window_spec))
        .where(F.col("_age") <= n)
        .drop("_age")
    )
