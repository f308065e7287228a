"""Ordered per-key computations that stay parallel under key skew.

A window partitioned by series sends each series to one task. A ``Timeline`` does the same for keys
that fit in a task. Longer keys are split into blocks: the window is evaluated within each block, and a
small summary table with one row per block propagates state across block boundaries. The results match
those of the plain window.
"""

import math
import operator
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickvane.functions.values import with_optimizer_barrier
from tickvane.operators.layout import BLOCK_COLUMN, Layout, choose_partition_count
from tickvane.operators.recurrence import discounted_sums
from tickvane.operators.selection import get_last_n_per_key, get_latest_per_key
from tickvane.session import materialize, materialize_as_parquet

_UNMEASURED = Layout(
    total_rows=sys.maxsize, key_count=sys.maxsize, longest_key=sys.maxsize, cuts=None
)


class WindowFrame(Enum):
    """The window frame of a running aggregate, relative to the current row within its key."""

    UP_TO_HERE = "the earlier rows and this one"
    BEFORE = "the earlier rows"
    AFTER = "the later rows"
    ALL = "every row"

    def window(self, keys: Sequence[str], order: str) -> WindowSpec:
        """Build the window spec. The frame start is always unbounded, so Spark evaluates it in linear time."""
        frame_end = {
            WindowFrame.UP_TO_HERE: Window.currentRow,
            WindowFrame.ALL: Window.unboundedFollowing,
        }.get(self, -1)
        direction = F.desc if self is WindowFrame.AFTER else F.asc
        return (
            Window.partitionBy(*keys)
            .orderBy(direction(order))
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )


@dataclass(frozen=True)
class Running:
    """An aggregate of ``value`` over a window frame. Nulls are ignored; ``merge`` combines two partial results."""

    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    value: Column | str
    reach: WindowFrame

    @classmethod
    def count(cls, reach: WindowFrame = WindowFrame.UP_TO_HERE) -> "Running":
        """Create a running row count."""
        return cls.sum(F.lit(1), reach)

    @classmethod
    def sum(
        cls, value: Column | str, reach: WindowFrame = WindowFrame.UP_TO_HERE
    ) -> "Running":
        """Create a running sum."""
        return cls(F.sum, operator.add, value, reach)

    @classmethod
    def product(
        cls, value: Column | str, reach: WindowFrame = WindowFrame.UP_TO_HERE
    ) -> "Running":
        """Create a running product."""
        return cls(F.product, operator.mul, value, reach)

    @classmethod
    def max(
        cls, value: Column | str, reach: WindowFrame = WindowFrame.UP_TO_HERE
    ) -> "Running":
        """Create a running maximum."""
        return cls(F.max, F.greatest, value, reach)

    @classmethod
    def min(
        cls, value: Column | str, reach: WindowFrame = WindowFrame.UP_TO_HERE
    ) -> "Running":
        """Create a running minimum."""
        return cls(F.min, F.least, value, reach)


@dataclass(frozen=True)
class Timeline:
    """Rows that are unique and ordered by ``order`` within ``keys``; neither may be null.

    ``short`` holds the keys that are not split. ``long`` holds the split keys with their block number, and is
    None when there are none. Each is shuffled once, and subsequent windows reuse that shuffle.
    ``is_columnar`` indicates that the rows were materialized as Parquet, so further selective scans are cheap.
    """

    keys: tuple[str, ...]
    order: str
    layout: Layout
    short: DataFrame
    long: DataFrame | None = None
    is_columnar: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: str,
        *,
        version: str | None = None,
        sized_by: DataFrame | None = None,
    ) -> "Timeline":
        """Measure the key sizes of ``rows`` and repartition them, splitting long keys into blocks.

        With ``version``, rows that share a key and order value are deduplicated, keeping the highest version.
        When ``rows`` is expensive to compute, pass a cheaper DataFrame to measure as ``sized_by``. It must
        contain at least the same keys and order values.
        """
        layout = Layout.measure(rows if sized_by is None else sized_by, keys, order)
        num_partitions = choose_partition_count(rows.sparkSession, layout.total_rows)
        short_df, long_df = rows, None
        if layout.cuts:
            short_df, long_df = layout.cuts.divide(
                rows if sized_by is None else materialize(rows), keys, order
            )
            if version and layout.cuts.has_pileup:
                # Rows with the same order value cannot be split across blocks, so deduplicate before the shuffle.
                long_df = get_latest_per_key(
                    long_df, [*keys, BLOCK_COLUMN, order], version
                )
            long_df = long_df.repartitionById(
                min(num_partitions, layout.cuts.block_count), BLOCK_COLUMN
            )
        timeline = cls(
            tuple(keys),
            order,
            layout,
            short_df.repartition(num_partitions, *keys),
            long_df,
        )
        return timeline._highest(version) if version else timeline

    @classmethod
    def single(cls, rows: DataFrame, order: str) -> "Timeline":
        """Treat all rows as one series. The key is hidden from the optimizer, which cannot join on a constant."""
        return cls.of(
            rows.select("*", with_optimizer_barrier(_all=F.lit(True))), ["_all"], order
        )

    @classmethod
    def uncut(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: str,
        *,
        version: str | None = None,
    ) -> "Timeline":
        """Build a timeline without measuring, for keys known to fit in a task, such as the lines of one file."""
        timeline = cls(tuple(keys), order, _UNMEASURED, rows)
        return timeline._highest(version) if version else timeline

    @property
    def rows(self) -> DataFrame:
        """All rows as one DataFrame."""
        return (
            self.short
            if self.long is None
            else self.short.unionByName(self.long.drop(BLOCK_COLUMN))
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrames."""
        return self.short.sparkSession

    @property
    def columns(self) -> list[str]:
        """The column names of ``rows``."""
        return self.short.columns

    def where(self, condition: Column | str) -> "Timeline":
        """Filter rows by ``condition``; subsequent operations see only the matching rows."""
        return self._each(lambda rows, _: rows.where(condition))

    def with_columns(self, **columns: Column | str) -> "Timeline":
        """Add or replace columns using row-level expressions, given as Columns or SQL strings."""
        exprs = {
            name: F.expr(value) if isinstance(value, str) else value
            for name, value in columns.items()
        }
        return self._each(lambda rows, _: rows.withColumns(exprs))

    def keep(self, *names: str) -> "Timeline":
        """Select the given columns, along with the key and order columns."""
        return self._each(
            lambda rows, partition_cols: rows.select(
                *dict.fromkeys([*self.keys, *partition_cols, self.order, *names])
            )
        )

    def materialized(self, *, columnar: bool = False) -> "Timeline":
        """Materialize the rows for reuse across several actions, as Parquet files if ``columnar`` is set."""
        timeline = self._each(
            lambda rows, _: (
                materialize_as_parquet(rows) if columnar else materialize(rows)
            )
        )
        return replace(timeline, is_columnar=columnar)

    def per_block(
        self, reduce_fn: Callable[[DataFrame, list[str]], DataFrame]
    ) -> DataFrame:
        """Union ``reduce_fn(rows, group_cols)`` over ``short`` and ``long``. Each group fits in one task."""
        return self._each(
            lambda rows, partition_cols: reduce_fn(
                rows, [*dict.fromkeys([*self.keys, *partition_cols])]
            )
        ).rows

    def last(self, count: int) -> DataFrame:
        """Return the last ``count`` rows of each key."""
        return self.per_block(
            lambda rows, _: get_last_n_per_key(rows, self.keys, self.order, count)
        )

    def shift(self, **columns: tuple[str, int]) -> "Timeline":
        """Add shifted columns given as ``name=(source, offset)``: a lead if the offset is positive, a lag if negative."""

        def add_shifted_columns(
            rows: DataFrame, partition_cols: list[str]
        ) -> DataFrame:
            over_clause = f"OVER (PARTITION BY {', '.join(f'`{key}`' for key in partition_cols)} ORDER BY `{self.order}`)"
            lead_exprs = [
                f"lead(`{source}`, {offset}) {over_clause} AS `{name}`"
                for name, (source, offset) in columns.items()
            ]
            return rows.selectExpr("*", *lead_exprs)

        if self.long is None:
            return self._each(add_shifted_columns)

        # Neighbouring blocks need only a block's boundary rows: its first and last rows, up to the largest offsets.
        source_cols = dict.fromkeys(source for source, _ in columns.values())
        offsets = [offset for _, offset in columns.values()]
        max_lag = max(1, -min(offsets))
        max_lead = max(1, *offsets)
        positioned = self._placed()
        boundary_rows = F.sort_array(
            F.collect_list(F.struct("_rows_before", *source_cols))
        )
        boundaries_df = (
            positioned.long.where(
                (F.col("_rows_before") < max_lead) | (F.col("_rows_after") < max_lag)
            )
            .groupBy(*self._block_keys)
            .agg(boundary_rows.alias("_rim"))
        )

        def collect_boundary_rows(start: int, end: int) -> Column:
            # Blocks are never empty, so an offset of n rows spans at most n blocks.
            block_window = (
                Window.partitionBy(*self.keys)
                .orderBy(BLOCK_COLUMN)
                .rowsBetween(start, end)
            )
            return F.flatten(F.collect_list("_rim").over(block_window))

        carry_df = boundaries_df.select(
            *self._block_keys,
            F.slice(F.reverse(collect_boundary_rows(-max_lag, -1)), 1, max_lag).alias(
                "_before"
            ),
            F.slice(collect_boundary_rows(1, max_lead), 1, max_lead).alias("_after"),
        )
        final_cols = {}
        for name, (source, offset) in columns.items():
            side = "before" if offset < 0 else "after"
            final_cols[name] = F.expr(
                f"coalesce(`{name}`, get(_{side}, {abs(offset) - 1} - _rows_{side}).`{source}`)"
            )
        return positioned._each(add_shifted_columns)._completed(carry_df, final_cols)

    def accumulate(self, **columns: Running) -> "Timeline":
        """Add running aggregates as new columns."""

        def add_running_aggregates(
            rows: DataFrame, partition_cols: list[str]
        ) -> DataFrame:
            return rows.withColumns(
                {
                    name: spec.aggregate(spec.value).over(
                        spec.reach.window(partition_cols, self.order)
                    )
                    for name, spec in columns.items()
                }
            )

        if self.long is None:
            return self._each(add_running_aggregates)

        # Applying the same aggregate to the other blocks' totals gives the carry to merge into each block.
        carry_cols, final_cols = [], {}
        for name, spec in columns.items():
            block_frame = (
                WindowFrame.BEFORE
                if spec.reach is WindowFrame.UP_TO_HERE
                else spec.reach
            )
            carry_cols.append(
                spec.aggregate(name)
                .over(block_frame.window(self.keys, BLOCK_COLUMN))
                .alias(f"_{name}")
            )
            carry, local = F.col(f"_{name}"), F.col(name)
            final_cols[name] = (
                carry
                if block_frame is WindowFrame.ALL
                else F.coalesce(spec.merge(carry, local), carry, local)
            )
        block_totals = [
            spec.aggregate(spec.value).alias(name) for name, spec in columns.items()
        ]
        carry_df = (
            self.long.groupBy(*self._block_keys)
            .agg(*block_totals)
            .select(*self._block_keys, *carry_cols)
        )
        return self._each(add_running_aggregates)._completed(carry_df, final_cols)

    def numbered(self, among: str = "true") -> "Timeline":
        """Add the 1-based ``row_no``, the key's row count ``series_rows``, and ``from_end``, which is 1 on the last row.

        Only rows that match the SQL condition ``among`` are counted.
        """
        match_flag = F.expr(f"if({among}, 1, 0)")
        with_counts = self.accumulate(
            row_no=Running.sum(match_flag),
            series_rows=Running.sum(match_flag, WindowFrame.ALL),
        )
        return with_counts.with_columns(from_end="series_rows - row_no + 1")

    def discount(self, **decays: float) -> "Timeline":
        """Replace each named non-null column with its discounted sum, ``decay * previous result + current value``.

        Spark loses partitioning information once rows pass through Python, so apply this after the other steps.
        """

        def compute_discounted_sums(
            rows: DataFrame, partition_cols: list[str]
        ) -> DataFrame:
            position = F.row_number().over(
                Window.partitionBy(*partition_cols).orderBy(self.order)
            )
            return (
                rows.withColumn("_position", position)
                .withColumn("_sums", discounted_sums(F.col("_position"), decays))
                .select(
                    *[name for name in rows.columns if name not in decays], "_sums.*"
                )
            )

        if self.long is None:
            return self._each(compute_discounted_sums)

        # The recurrence is linear, so each block needs only the sum at its start, decayed by each row's distance.
        # Beyond this many rows, a term's weight underflows to exactly zero.
        horizon = math.ceil(
            (math.log(math.ulp(0.0)) - 1) / math.log(max(0.5, *decays.values()))
        )
        positioned = self._placed()
        block_sums = [
            F.sum(F.col(name) * F.pow(decay, "_rows_after")).alias(name)
            for name, decay in decays.items()
        ]
        horizon_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_end")
            .rangeBetween(-horizon, Window.currentRow)
        )
        blocks_df = (
            positioned.long.where(F.col("_rows_after") <= horizon)
            .groupBy(*self._block_keys)
            .agg((F.max("_rows_before") + 1).alias("_size"), *block_sums)
            .withColumn(
                "_end",
                F.sum("_size").over(
                    WindowFrame.UP_TO_HERE.window(self.keys, BLOCK_COLUMN)
                ),
            )
            .withColumn(
                "_nearby",
                F.collect_list(F.struct("_end", *decays)).over(horizon_window),
            )
        )
        carry_cols, final_cols = [], {}
        for name, decay in decays.items():
            end_sum_sql = f"aggregate(_nearby, 0D, (total, it) -> total + it.`{name}` * pow({decay!r}D, _end - it._end))"
            start_sum = F.lag(F.expr(end_sum_sql), 1, 0.0).over(
                Window.partitionBy(*self.keys).orderBy("_end")
            )
            carry_cols.append(start_sum.alias(f"_{name}"))
            final_cols[name] = F.expr(
                f"`{name}` + `_{name}` * pow({decay!r}D, _rows_before + 1)"
            )
        return positioned._each(compute_discounted_sums)._completed(
            blocks_df.select(*self._block_keys, *carry_cols), final_cols
        )

    @property
    def _block_keys(self) -> list[str]:
        return [*self.keys, BLOCK_COLUMN]

    def _each(
        self, transform: Callable[[DataFrame, list[str]], DataFrame]
    ) -> "Timeline":
        """Apply ``transform`` to ``short`` and ``long``, passing the partition columns of each."""
        long_df = None if self.long is None else transform(self.long, [BLOCK_COLUMN])
        return replace(self, short=transform(self.short, list(self.keys)), long=long_df)

    def _highest(self, version: str) -> "Timeline":
        """Keep the highest version per key and order value. Subsequent windows reuse this shuffle and sort."""

        def deduplicate(rows: DataFrame, partition_cols: list[str]) -> DataFrame:
            next_order = F.lead(self.order).over(
                Window.partitionBy(*partition_cols).orderBy(self.order, version)
            )
            return (
                rows.withColumn("_stale", next_order.eqNullSafe(F.col(self.order)))
                .where("NOT _stale")
                .drop("_stale")
            )

        return self._each(deduplicate)

    def _placed(self) -> "Timeline":
        """Add to ``long`` the number of rows before and after each row within its block."""
        position = F.row_number().over(
            Window.partitionBy(BLOCK_COLUMN).orderBy(self.order)
        )
        block_size = (
            F.count("*")
            .over(WindowFrame.ALL.window([BLOCK_COLUMN], self.order))
            .cast("int")
        )
        return replace(
            self,
            long=self.long.withColumns(
                {"_rows_before": position - 1, "_rows_after": block_size - position}
            ),
        )

    def _completed(
        self, carry_df: DataFrame, columns: Mapping[str, Column]
    ) -> "Timeline":
        """Finalize block-local results by broadcasting ``carry_df``. It has one row per block, so its size is bounded."""
        joined_df = self.long.join(F.broadcast(carry_df), self._block_keys, "left")
        return replace(
            self,
            long=joined_df.withColumns(dict(columns)).select(
                *self.columns, BLOCK_COLUMN
            ),
        )
