"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvane.operators.joins import skew_safe_join
from tickvane.session import materialize


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``root``, the smallest node in its component, for each non-root node in ``edges_df``.

    ``edges_df`` has two node columns. Each iteration sets a node's parent to its smallest neighbour, shortcuts that
    pointer by one step, and reconnects the node's other edges to the parents of their endpoints (Liu and Tarjan,
    "Simple concurrent labeling algorithms for connected components", 2019). The edge count never grows, and a chain
    of n nodes needs about log n iterations. Each iteration is checkpointed.
    """
    node_cols = edges_df.columns
    current_df = edges_df.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    ).where("node != root")
    current_df = materialize(current_df.distinct())
    num_edges = num_changed = current_df.count()
    while num_changed:
        parents_df = current_df.groupBy("node").agg(F.min("root"))
        joined_df = skew_safe_join(
            current_df,
            parents_df.toDF("node", "near"),
            ["node"],
            fact_count=num_edges,
            spread_by="root",
        )
        joined_df = skew_safe_join(
            joined_df,
            parents_df.toDF("root", "far"),
            ["root"],
            fact_count=num_edges,
            spread_by="node",
            how="left",
        )
        src = F.when(F.col("root") == F.col("near"), F.col("node")).otherwise(
            F.col("near")
        )
        dst = F.coalesce("far", "root")
        is_changed = F.col("far").isNotNull() | (F.col("root") != F.col("near"))
        current_df = materialize(
            joined_df.where(src != dst)
            .groupBy(
                F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
            )
            .agg(F.max(is_changed).alias("changed"))
        )
        [(num_edges, num_changed)] = current_df.agg(
            F.count("*"), F.count_if("changed")
        ).collect()
    return current_df.select("node", "root")
