"""Exact quantiles and histograms for samples of any size.

Values are packed into sorted arrays of bounded length, called runs. If a sample fits in one run, its quantiles
are looked up by index. Larger samples are never collected into one task: ranks are computed per run by binary
search, and only the counts and the few values near each quantile are shuffled.
"""

import math
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvane.functions import stability
from tickvane.functions.values import is_finite_sql
from tickvane.operators.joins import skew_safe_join
from tickvane.operators.layout import (
    BLOCK_COLUMN,
    MAX_LARGE_KEY_ROWS,
    choose_partition_count,
)
from tickvane.operators.timeline import Running, Timeline
from tickvane.operators.whole_keys import map_key_groups
from tickvane.session import materialize, overridden

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUN_ROWS = MAX_LARGE_KEY_ROWS

# Number of pivots that narrow the quantile search in a large sample, and the stride at which runs are sampled for them.
_PIVOTS = 256
_PIVOT_STRIDE = 32
PIVOT_BYTES = 8 * _PIVOTS + 128
# Number of consecutive rows of a series assigned to the same pooled run.
_POOLED_STRETCH = 1024

# ObjectHashAggregate, Spark's default for collect_list, keeps this many groups in memory and cannot spill them. It is
# used only when those groups cannot exceed _ROWS_IN_MEMORY rows in total.
_HASHED_GROUPS = 128
_ROWS_IN_MEMORY = 1_000_000
_SORT_BASED_AGGREGATION = {"spark.sql.execution.useObjectHashAggregateExec": "false"}


def sorted_values_sql(column: str, condition: str) -> str:
    """Return SQL that collects the finite values of rows matching ``condition`` into a sorted run."""
    return f"sort_array(collect_list(`{column}`) FILTER (WHERE {condition} AND {is_finite_sql(column)}))"


def pivots(runs_df: DataFrame, keys: Sequence[str], sample_col: str) -> DataFrame:
    """Compute per-group ``edges`` from -inf to +inf that split ``sample_col`` into roughly equal-frequency buckets."""
    downsampled_sql = f"transform(sequence(0, size({sample_col}) - 1, {_PIVOT_STRIDE}), place -> {sample_col}[place])"
    percentages = ", ".join(f"{step / _PIVOTS}D" for step in range(1, _PIVOTS))
    inner_edges_sql = f"percentile_approx(value, array({percentages}), {4 * _PIVOTS})"
    return (
        runs_df.where(f"size({sample_col}) > 0")
        .selectExpr(*keys, f"explode({downsampled_sql}) AS value")
        .groupBy(*keys)
        .agg(
            F.expr(
                f"array_distinct(array(double('-inf')) || {inner_edges_sql} || array(double('inf'))) AS edges"
            )
        )
    )


def bracket_values_sql(sample_col: str) -> str:
    """Return SQL that selects a ``bracket``'s cut and rank, and the run's values within its bounds as ``inside``."""
    start, end = (
        stability.count_below(sample_col, f"bracket.{bound}")
        for bound in ("low", "high")
    )
    # Avoid slice(), which would unpack the whole run for each bracket.
    values_sql = f"transform(if({start} < {end}, sequence({start}, {end} - 1), NULL), place -> {sample_col}[place])"
    return f"bracket.cut, bracket.rank, {values_sql} AS inside"


def pack_runs_per_key(
    timeline: Timeline, pack_func: Callable[[DataFrame, list[str]], DataFrame]
) -> tuple[DataFrame, DataFrame | None]:
    """Build runs with ``pack_func(rows, group_cols)`` for single-run keys and for split keys (None if none can exist)."""
    runs_df = timeline.per_block(
        lambda rows, group_cols: pack_func(
            _assign_runs(rows, group_cols), [*group_cols, "_run", "_whole"]
        )
    )
    layout = timeline.layout
    if timeline.long is None and layout.longest_key <= RUN_ROWS:
        rows_in_memory = min(layout.total_rows, _HASHED_GROUPS * layout.longest_key)
        return (
            runs_df
            if rows_in_memory <= _ROWS_IN_MEMORY
            else _force_sort_aggregate(runs_df)
        ), None
    runs_df = _force_sort_aggregate(runs_df)
    return runs_df.where("_whole"), runs_df.where("NOT _whole")


def _force_sort_aggregate(runs_df: DataFrame) -> DataFrame:
    """Materialize runs with sort-based aggregation, which can spill, so a task holds one run in memory at a time."""
    with overridden(runs_df.sparkSession, _SORT_BASED_AGGREGATION):
        return materialize(runs_df)


def _pack_runs(
    rows: DataFrame, group_cols: Sequence[str], columns: Sequence[str], current: str
) -> DataFrame:
    """Build one run per group and column, with the column name as ``feature``."""
    run_exprs = [
        f"struct('{column}' AS feature, {sorted_values_sql(column, f'NOT ({current})')} AS baseline, "
        f"{sorted_values_sql(column, f'({current})')} AS current)"
        for column in columns
    ]
    return (
        rows.groupBy(*group_cols)
        .agg(F.expr(f"array({', '.join(run_exprs)}) AS _runs"))
        .select(*group_cols, F.inline("_runs"))
    )


def _pack_single_run_keys(
    timeline: Timeline, columns: Sequence[str], current: str
) -> DataFrame:
    """Build the same runs as ``_pack_runs`` for single-run keys by sorting NumPy arrays, a few keys at a time."""
    df = timeline.short.where(F.col("series_rows") <= RUN_ROWS)
    keys = timeline.keys
    schema = df.selectExpr(
        *keys, "'' AS feature", "array(0D) AS baseline", "array(0D) AS current"
    ).schema
    input_cols = [
        *keys,
        F.expr(current).alias("_current"),
        *(F.col(name).cast("double").alias(name) for name in columns),
    ]
    return map_key_groups(
        df,
        keys,
        timeline.order,
        input_cols,
        partial(_build_sorted_runs, keys, list(columns)),
        schema,
    )


def _build_sorted_runs(
    keys: Sequence[str], columns: list[str], rows: pa.Table, starts: np.ndarray
) -> dict:
    start_indices = np.flatnonzero(starts)
    values = np.array([rows[name].to_numpy() for name in columns])
    runs = {key: rows[key].take(np.tile(start_indices, len(columns))) for key in keys}
    for sample_col, is_current in (("baseline", False), ("current", True)):
        row_indices = np.flatnonzero(
            rows["_current"].fill_null(not is_current).to_numpy() == is_current
        )
        sample_values = values.take(row_indices, axis=1)
        key_offsets = np.append(
            np.searchsorted(row_indices, start_indices), len(row_indices)
        )
        for start, end in pairwise(key_offsets):
            sample_values[:, start:end].sort()
        is_finite = np.isfinite(sample_values)
        offsets = np.append(
            np.arange(len(columns))[:, None] * len(row_indices) + key_offsets[:-1],
            sample_values.size,
        )
        runs[sample_col] = pa.ListArray.from_arrays(
            offsets - np.searchsorted(np.flatnonzero(~is_finite), offsets),
            sample_values[is_finite],
        )
    return runs | {"feature": np.repeat(columns, len(start_indices))}


def _assign_runs(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Assign each row a run ID within its key, and flag single-run keys as ``_whole``."""
    is_split = BLOCK_COLUMN in group_cols
    run_id_sql = f"xxhash64({BLOCK_COLUMN if is_split else 0}, (row_no - 1) div {RUN_ROWS}) AS _run"
    return rows.selectExpr(
        "*", run_id_sql, f"{not is_split} AND series_rows <= {RUN_ROWS} AS _whole"
    )


@dataclass(frozen=True)
class Samples:
    """A baseline and a current sample of finite values for each group in ``keys``.

    Each row is a run with the sorted arrays ``baseline`` and ``current``. A group has either one row in
    ``whole`` or any number of rows in ``split``, which holds at most ``split_groups`` groups. The constructors
    require a ``numbered`` timeline.
    """

    keys: tuple[str, ...]
    whole: DataFrame | None
    split: DataFrame | None
    split_groups: int

    @classmethod
    def per_key(
        cls, timeline: Timeline, columns: Sequence[str], current: str
    ) -> "Samples":
        """Build one group per key and column. Rows matching the SQL condition ``current`` form the current sample."""
        pack_func = partial(_pack_runs, columns=columns, current=current)
        layout = timeline.layout
        if timeline.is_columnar:
            # Materialize only the runs of large samples, so the multiple passes they need skip all other runs.
            whole_df = _pack_single_run_keys(timeline, columns, current)
            split_df = None
            if timeline.long is not None or layout.longest_key > RUN_ROWS:
                large_timeline = replace(
                    timeline,
                    short=timeline.short.where(F.col("series_rows") > RUN_ROWS),
                )
                _, split_df = pack_runs_per_key(large_timeline, pack_func)
        else:
            whole_df, split_df = pack_runs_per_key(timeline, pack_func)
        max_split_keys = layout.total_rows // RUN_ROWS + (
            layout.cuts.block_count if layout.cuts else 0
        )
        return cls(
            (*timeline.keys, "feature"),
            whole_df,
            split_df,
            min(max_split_keys, layout.key_count) * len(columns),
        )

    @classmethod
    def pooled(
        cls, timeline: Timeline, columns: Sequence[str], current: str
    ) -> "Samples":
        """Build one group per column, pooled across all keys."""
        df = timeline.rows
        total_rows = timeline.layout.total_rows
        partition_count = choose_partition_count(df.sparkSession, total_rows)
        run_count = partition_count * max(
            1, math.ceil(total_rows / partition_count / RUN_ROWS)
        )
        run_id = F.pmod(
            F.xxhash64(*timeline.keys, F.expr(f"row_no div {_POOLED_STRETCH}")),
            F.lit(run_count),
        )
        df = df.withColumn("_run", run_id.cast("int"))
        if total_rows <= _ROWS_IN_MEMORY:
            runs_df = materialize(_pack_runs(df, ["_run"], columns, current))
        else:
            runs_df = _force_sort_aggregate(
                _pack_runs(
                    df.repartitionById(partition_count, "_run"),
                    ["_run"],
                    columns,
                    current,
                )
            )
        return cls(("feature",), None, runs_df, len(columns))

    def edges(self, bins: int = stability.BINS) -> DataFrame:
        """Return per-group ``baseline_rows``, ``quantiles`` from min to max, and the distinct quantiles as ``edges``."""
        columns = [*self.keys, "baseline_rows", "quantiles", "edges"]
        return self._united(
            lambda: self._whole_edges(bins).select(columns),
            lambda: self._split_edges(bins).select(columns),
        )

    def histograms(self, bins: int = stability.BINS) -> DataFrame:
        """Return each group's bin ``edges`` and the bin counts of both samples."""
        return self._united(
            lambda: self._binned(
                self._below(self._whole_edges(bins), stability.bin_bounds())
            ),
            lambda: self._binned(
                self._summed(
                    self._run_counts(
                        self._split_edges(bins).select(*self.keys, "edges")
                    )
                )
            ),
        )

    def _united(
        self,
        compute_whole: Callable[[], DataFrame],
        compute_split: Callable[[], DataFrame],
    ) -> DataFrame:
        """Union the results for ``whole`` and ``split``, skipping either if it is None."""
        branches = ((self.whole, compute_whole), (self.split, compute_split))
        return reduce(
            DataFrame.unionByName,
            [compute() for runs_df, compute in branches if runs_df is not None],
        )

    def _whole_edges(self, bins: int) -> DataFrame:
        rank = f"int({stability.quantile_rank('size(baseline)', 'cut', bins)})"
        quantile = stability.interpolate(
            f"get(baseline, {rank})",
            f"get(baseline, {rank} + 1)",
            "size(baseline)",
            "cut",
            bins,
        )
        return self.whole.selectExpr(
            "*",
            "bigint(size(baseline)) AS baseline_rows",
            f"transform(sequence(0, {bins}), cut -> {quantile}) AS quantiles",
        ).withColumn("edges", stability.distinct_edges("quantiles"))

    def _split_edges(self, bins: int) -> DataFrame:
        """Compute exact quantiles by ranking only the values in each quantile's bracket, whose rank offset is known."""
        bracket_keys = [*self.keys, "cut"]
        candidates_df = (
            self._inside(self._brackets(bins))
            .withColumn("value", F.explode("inside"))
            .groupBy(*bracket_keys, "rank", "baseline_rows", "value")
            .count()
        )
        ranked = Timeline.of(
            materialize(candidates_df), bracket_keys, "value"
        ).accumulate(reached=Running.sum("count"))
        lower, upper = (
            f"min(if(reached > rank + {offset}, value, NULL))" for offset in (0, 1)
        )
        quantile = stability.interpolate(lower, upper, "baseline_rows", "cut", bins)
        return (
            ranked.rows.groupBy(*bracket_keys, "baseline_rows")
            .agg(F.expr(quantile).alias("quantile"))
            .groupBy(*self.keys, "baseline_rows")
            .agg(F.sort_array(F.collect_list("quantile")).alias("quantiles"))
            .withColumn("edges", stability.distinct_edges("quantiles"))
        )

    def _brackets(self, bins: int) -> DataFrame:
        """Find the pair of pivots that brackets each quantile, and the quantile's rank within that bracket.

        The pivots are approximate, but the counts below them are exact, so only the bracket widths can vary.
        """
        rank = stability.quantile_rank("baseline_rows", "cut", bins)
        low_index = f"{stability.count_below('baseline_below', f'{rank} + 1')} - 1"
        high_index = stability.count_below(
            "baseline_below", f"least({rank} + 2, baseline_rows)"
        )
        bracket_sql = f"struct(cut, {rank} - baseline_below[{low_index}] AS rank, edges[{low_index}] AS low, edges[{high_index}] AS high)"
        brackets_sql = (
            f"transform(sequence(0, {bins}), cut -> {bracket_sql}) AS brackets"
        )
        return self._pivot_counts().selectExpr(
            *self.keys, "baseline_rows", brackets_sql
        )

    def _pivot_counts(self) -> DataFrame:
        """Return each group's pivots as ``edges``, with ``baseline_rows`` and the count below each as ``baseline_below``."""
        return self._summed(
            self._below(
                self._attach(pivots(self.split, self.keys, "baseline")), F.col("edges")
            )
        )

    def _inside(self, brackets_df: DataFrame) -> DataFrame:
        """Return one row per run and bracket, with the baseline values in that bracket as ``inside``."""
        inline_sql = f"inline(transform(brackets, bracket -> struct({bracket_values_sql('baseline')})))"
        return self._attach(brackets_df).selectExpr(
            *self.keys, "baseline_rows", inline_sql
        )

    def _run_counts(self, edges_df: DataFrame) -> DataFrame:
        """Apply ``_below`` to each run, using the bin bounds derived from its group's ``edges``."""
        joined_df = self._attach(edges_df, "left").withColumn(
            "edges", F.expr("coalesce(edges, array())")
        )
        return self._below(joined_df, stability.bin_bounds())

    def _attach(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        size_hints = {"fact_count": self.split_groups, "fact_bytes": PIVOT_BYTES}
        return skew_safe_join(
            self.split, lookup_df, self.keys, spread_by="_run", how=how, **size_hints
        )

    def _below(self, runs_df: DataFrame, bounds: Column) -> DataFrame:
        """Reduce each run to its sample sizes and the number of values below each bound."""
        return runs_df.withColumn("bounds", bounds).select(
            *self.keys,
            "edges",
            *(
                F.size(sample_col).cast("long").alias(f"{sample_col}_rows")
                for sample_col in ("baseline", "current")
            ),
            *(
                stability.counts_below(sample_col, "bounds").alias(
                    f"{sample_col}_below"
                )
                for sample_col in ("baseline", "current")
            ),
        )

    def _summed(self, counts_df: DataFrame) -> DataFrame:
        """Sum the output of ``_below`` element-wise across the runs of each group."""
        array_cols = ("edges", "baseline_below", "current_below")
        size_cols = ("baseline_rows", "current_rows")
        return (
            counts_df.select(
                *self.keys,
                *size_cols,
                F.posexplode_outer(F.arrays_zip(*array_cols)).alias("place", "element"),
            )
            .select(*self.keys, *size_cols, "place", "element.*")
            .groupBy(*self.keys, "place", "edges")
            .agg(*(F.sum(name).alias(name) for name in (*size_cols, *array_cols[1:])))
            .groupBy(*self.keys)
            .agg(
                *(F.max(name).alias(name) for name in size_cols),
                *(
                    F.sort_array(F.collect_list(name)).alias(name)
                    for name in array_cols
                ),
            )
        )

    def _binned(self, counts_df: DataFrame) -> DataFrame:
        bin_count_cols = [
            stability.bin_counts(f"{sample_col}_below").alias(f"{sample_col}_counts")
            for sample_col in ("baseline", "current")
        ]
        return counts_df.select(
            *self.keys, "baseline_rows", "current_rows", "edges", *bin_count_cols
        )
