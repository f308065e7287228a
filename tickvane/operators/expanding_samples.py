"""Samples with an expanding-window baseline: all values before the current period.

The baselines of a large key overlap almost entirely, so they are never materialised. Each sorted run stays in its own
period, is counted once against pivots shared by all periods, and then serves the queries of all later periods in one pass.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvane.functions import stability
from tickvane.operators.joins import skew_safe_join
from tickvane.operators.samples import (
    PIVOT_BYTES,
    Samples,
    bracket_values_sql,
    pack_runs_per_key,
    pivots,
    sorted_values_sql,
)
from tickvane.operators.timeline import WindowFrame, Timeline


@dataclass(frozen=True)
class ExpandingSamples(Samples):
    """Samples whose last key column is the period. Runs in ``split`` have ``current`` values but no ``baseline``."""

    @classmethod
    def of(cls, timeline: Timeline, column: str, period: str) -> "ExpandingSamples":
        """Group by key and period, with the period's values as ``current`` and all earlier values as ``baseline``."""
        current_values = F.expr(sorted_values_sql(column, "true")).alias("current")
        whole_df, split_df = pack_runs_per_key(
            timeline,
            lambda df, group_cols: df.groupBy(*group_cols, period).agg(current_values),
        )
        prior_values = F.collect_list("current").over(
            WindowFrame.BEFORE.window(timeline.keys, period)
        )
        keys = (*timeline.keys, period)
        split_groups = (
            0 if split_df is None else split_df.select(*keys).distinct().count()
        )
        return cls(
            keys,
            whole_df.withColumn("baseline", F.sort_array(F.flatten(prior_values))),
            split_df,
            split_groups,
        )

    def _pivot_counts(self) -> DataFrame:
        """Count the baseline values below each pivot as a running sum of the counts of earlier periods."""
        *series_keys, period = self.keys
        counts_sql = f"inline(transform(edges, edge -> struct(edge, {stability.count_below('current', 'edge')} AS below)))"
        return (
            self._told(pivots(self.split, series_keys, "current"))
            .selectExpr(*self.keys, counts_sql)
            .groupBy(*self.keys, "edge")
            .agg(F.sum("below").alias("below"))
            .withColumn(
                "below",
                F.sum("below").over(
                    WindowFrame.BEFORE.window([*series_keys, "edge"], period)
                ),
            )
            .groupBy(*self.keys)
            .agg(
                F.max("below").alias("baseline_rows"),
                F.sort_array(F.collect_list("edge")).alias("edges"),
                F.sort_array(F.collect_list("below")).alias("baseline_below"),
            )
            .where("baseline_rows > 0")
        )

    def _inside(self, brackets: DataFrame) -> DataFrame:
        *series_keys, period = self.keys
        exploded_df = brackets.select(*self.keys, "baseline_rows", F.inline("brackets"))
        later_brackets_sql = (
            f"filter(questions, bracket -> bracket.`{period}` > `{period}`)"
        )
        result_sql = f"struct(bracket.`{period}`, bracket.baseline_rows, {bracket_values_sql('current')})"
        return self._asked(exploded_df).selectExpr(
            *series_keys,
            f"inline(transform({later_brackets_sql}, bracket -> {result_sql}))",
        )

    def _run_counts(self, edges: DataFrame) -> DataFrame:
        *series_keys, period = self.keys
        groups_df = (
            self.split.select(*self.keys)
            .distinct()
            .join(edges, list(self.keys), "left")
        )
        bounds_df = groups_df.withColumn(
            "edges", F.expr("nvl(edges, array())")
        ).withColumn("bounds", stability.bin_bounds())
        below_sql = f"transform(it.bounds, bound -> bigint({stability.count_below('current', 'bound')})) AS below"
        result_sql = f"struct(it.`{period}`, it.edges, {below_sql}, it.`{period}` = `{period}` AS is_own)"
        explode_sql = f"inline(transform(filter(questions, it -> it.`{period}` >= `{period}`), it -> {result_sql}))"
        counts_df = self._asked(bounds_df).selectExpr(
            *series_keys, "bigint(size(current)) AS size", explode_sql
        )
        for side, flag_sql in {
            "baseline": "int(NOT is_own)",
            "current": "int(is_own)",
        }.items():
            counts_df = counts_df.selectExpr(
                "*",
                f"size * {flag_sql} AS {side}_rows",
                f"transform(below, found -> found * {flag_sql}) AS {side}_below",
            )
        return counts_df

    def _asked(self, queries_df: DataFrame) -> DataFrame:
        """Collect the rows of ``queries_df`` into one ``questions`` array per key and join it to each run."""
        collected_queries = F.collect_list(F.struct(*queries_df.columns)).alias(
            "questions"
        )
        return self._told(queries_df.groupBy(*self.keys[:-1]).agg(collected_queries))

    def _told(self, lookup_df: DataFrame) -> DataFrame:
        """Join each run to ``lookup_df``, which has one row per key."""
        size_hints = {"fact_count": self.split_groups, "fact_bytes": PIVOT_BYTES}
        return skew_safe_join(
            self.split, lookup_df, self.keys[:-1], spread_by="_run", **size_hints
        )
