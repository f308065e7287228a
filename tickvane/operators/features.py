"""The model's feature table, its time-based train/holdout split, and the views derived from it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvane.functions.classification import next_close_up_label
from tickvane.functions.indicators import (
    FEATURES,
    LONG_SMA_WINDOW,
    decay,
    feature_formulas,
    has_all_features,
    rsi_zone,
)
from tickvane.functions.values import to_ntz_literal
from tickvane.operators.feature_arrays import numbered_features
from tickvane.operators.indicators import (
    gaps,
    recent_close_columns,
    trend_columns,
    with_recent_closes,
    with_trends,
)
from tickvane.operators.price_arrays import map_price_batches
from tickvane.operators.timeline import WindowFrame, Running, Timeline

HOLDOUT_ROWS = 30
IS_TRAINING = "split = 'train'"
IS_HOLDOUT = "split = 'holdout'"

# A series must have more complete rows than these thresholds to be evaluated or checked for drift.
MIN_EVALUATION_ROWS = 80
MIN_DRIFT_ROWS = 100

REGIMES = ("all", "overbought", "oversold")
CHART_INDICATORS = ("sma_5", "sma_21", "rsi_14")

# Input columns of the feature formulas.
CLOSE_COLUMNS = recent_close_columns(LONG_SMA_WINDOW)
TREND_COLUMNS = list(trend_columns().values())

_ROW_NUMBER_COLUMNS = ("row_no", "from_end", "series_rows")
_MODEL_COLUMNS = (*FEATURES, "label", "split", *_ROW_NUMBER_COLUMNS)


def _with_lags_and_leads(history: Timeline) -> Timeline:
    return with_recent_closes(
        history, len(CLOSE_COLUMNS), next_close=("close", 1), next_ts=("ts", 1)
    )


def with_features(history: Timeline) -> Timeline:
    """Add the features, the ``label``, the next row's timestamp ``next_ts`` and the ``complete`` flag to every row."""
    return with_trends(_with_lags_and_leads(history)).with_columns(
        **feature_formulas(CLOSE_COLUMNS, gaps()),
        label=next_close_up_label(),
        complete=has_all_features(CLOSE_COLUMNS),
    )


def compute_all_features(
    history: Timeline, *passthrough_cols: str, count_incomplete: bool = False
) -> Timeline:
    """Compute features, trends, ``label`` and ``complete`` for every row, retaining ``passthrough_cols``.

    Complete rows (or all rows, with ``count_incomplete``) are numbered as in ``Timeline.numbered``. When a job needs
    every feature, this is cheaper than ``with_features``, which lets Spark prune unused ones.
    """
    # This window plan is never executed: it only validates the input columns and determines the output schema.
    window_plan = with_features(replace(history, order="ts", long=None).numbered())
    schema = window_plan.keep(
        *passthrough_cols,
        *FEATURES,
        *TREND_COLUMNS,
        "label",
        "complete",
        *_ROW_NUMBER_COLUMNS,
    ).short.schema
    return map_price_batches(
        history,
        passthrough_cols,
        partial(numbered_features, count_incomplete),
        schema,
        sound_from=len(CLOSE_COLUMNS),
    )


def get_complete_feature_rows(history: Timeline) -> Timeline:
    """Return the rows that have every feature."""
    return with_features(history).where("complete")


def split_feature_rows(
    history: Timeline,
    *,
    holdout_rows: int = HOLDOUT_ROWS,
    cutoff: date | None = None,
    resolved_only: bool = False,
) -> Timeline:
    """Return the complete feature rows, numbered as in ``Timeline.numbered``, with a ``split`` of 'train' or 'holdout'.

    The holdout set is each series' last rows or, with ``cutoff``, all rows on or after that day. A shared cutoff
    prevents leakage, where a pooled model trains on days that another series is tested on. A series' last row has
    no next close and is labelled 0; ``resolved_only`` drops it instead.
    """
    predicate = has_all_features(CLOSE_COLUMNS) + (
        " AND next_ts IS NOT NULL" if resolved_only else ""
    )
    rows = with_features(_with_lags_and_leads(history).numbered(among=predicate)).where(
        predicate
    )
    return rows.with_columns(split=_split(holdout_rows, cutoff))


def _split(holdout_rows: int = HOLDOUT_ROWS, cutoff: date | None = None) -> Column:
    is_holdout = (
        F.col("from_end") <= holdout_rows
        if cutoff is None
        else F.col("ts") >= to_ntz_literal(cutoff)
    )
    return F.when(is_holdout, "holdout").otherwise("train")


def build_training_table(history: Timeline, *, cutoff: date | None = None) -> Timeline:
    """Materialise the rows of ``split_feature_rows`` for the repeated passes of training and evaluation."""
    split_rows = (
        compute_all_features(history)
        .where("complete")
        .with_columns(split=_split(cutoff=cutoff))
    )
    return split_rows.keep(*_MODEL_COLUMNS).materialized(columnar=True)


def get_latest_features(history: Timeline) -> DataFrame:
    """Return each series' latest complete row, with the ``last_ts`` and ``last_close`` of its history.

    The trend of a single row is a weighted sum of the price changes up to it, so no recurrence or Python UDF is needed.
    """
    numbered_df = (
        with_recent_closes(history, len(CLOSE_COLUMNS))
        .accumulate(row_no=Running.count())
        .accumulate(
            wanted=Running.max(
                F.expr(f"if({has_all_features(CLOSE_COLUMNS)}, row_no, NULL)"),
                WindowFrame.ALL,
            )
        )
        .rows.where("wanted IS NOT NULL")
    )
    agg_exprs = ["max(ts) AS last_ts", "max_by(close, ts) AS last_close"]
    agg_exprs += [
        f"max({name}) FILTER (WHERE row_no = wanted) AS {name}"
        for name in ("ts", *CLOSE_COLUMNS)
    ]
    agg_exprs += [
        f"sum((close - close_1) * pow({decay(span)!r}D, wanted - row_no)) FILTER (WHERE row_no <= wanted) AS {name}"
        for span, name in trend_columns().items()
    ]
    feature_exprs = [
        f"{formula} AS {name}"
        for name, formula in feature_formulas(CLOSE_COLUMNS, gaps()).items()
    ]
    latest_df = numbered_df.groupBy(*history.keys).agg(*map(F.expr, agg_exprs))
    return latest_df.selectExpr(
        *history.keys, "ts", "last_ts", "last_close", *feature_exprs
    )


def build_series_overview(history: Timeline) -> DataFrame:
    """Summarise each series: row counts, time range, last close, next date, and eligibility for evaluation and drift checks."""
    return _aggregate_overview(
        with_recent_closes(history, len(CLOSE_COLUMNS)).with_columns(
            complete=has_all_features(CLOSE_COLUMNS)
        )
    )


def _aggregate_overview(flagged_history: Timeline, *extra_aggs: Column) -> DataFrame:
    return (
        flagged_history.rows.groupBy(*flagged_history.keys)
        .agg(
            F.count("*").alias("history_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max_by("close", "ts").alias("last_close"),
            F.date_add(F.max("ts").cast("date"), 1).alias("next_date"),
            F.count_if("complete").alias("complete_rows"),
            *extra_aggs,
        )
        .withColumn("can_evaluate", F.col("complete_rows") > MIN_EVALUATION_ROWS)
        .withColumn("can_drift", F.col("complete_rows") > MIN_DRIFT_ROWS)
    )


@dataclass(frozen=True)
class FeatureSet:
    """Every row of a ``history`` with its features, computed in one pass shared by training, prediction and monitoring."""

    history: Timeline
    is_materialized: bool = False

    @classmethod
    def of(cls, history: Timeline) -> "FeatureSet":
        """Compute the features of a price history."""
        return cls._split(compute_all_features(history))

    @classmethod
    def of_computed(cls, feature_rows: Timeline) -> "FeatureSet":
        """Build a feature set from rows that already have the columns added by ``with_features``."""
        return cls._split(feature_rows.numbered(among="complete"))

    @classmethod
    def _split(cls, numbered_rows: Timeline) -> "FeatureSet":
        rows = numbered_rows.with_columns(split=_split())
        return cls(rows.keep(*_MODEL_COLUMNS, "complete"))

    def materialized(self) -> "FeatureSet":
        """Return a materialised feature set that jobs can reuse without recomputing it."""
        if self.is_materialized:
            return self
        return FeatureSet(
            self.history.materialized(columnar=True), is_materialized=True
        )

    @property
    def table(self) -> Timeline:
        """The same rows as ``build_training_table``."""
        return self.history.where("complete")

    def overview(self) -> DataFrame:
        """Return the same rows as ``build_series_overview``."""
        return _aggregate_overview(self.history)

    def latest(self) -> DataFrame:
        """Return the same rows as ``get_latest_features``."""
        latest_aggs = [
            F.expr(f"max({name}) FILTER (WHERE complete AND from_end = 1) AS {name}")
            for name in ("ts", *FEATURES)
        ]
        latest_df = _aggregate_overview(self.history, *latest_aggs).where(
            "complete_rows > 0"
        )
        return latest_df.select(
            *self.history.keys, "ts", "last_ts", "last_close", *FEATURES
        )


def too_short(overview: DataFrame, threshold: int) -> DataFrame:
    """Return the series with at most ``threshold`` complete rows, and how many more each needs to exceed it."""
    short_series_df = overview.where(F.col("complete_rows") <= threshold)
    return short_series_df.selectExpr(
        "series_id",
        "history_rows",
        "complete_rows",
        f"{threshold + 1} - complete_rows AS rows_lacking",
    )


def build_indicator_view(
    features: DataFrame,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    regimes: Sequence[str] = ("all",),
    indicators: Sequence[str] = CHART_INDICATORS,
    display_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build chart data: the close and the selected indicators, repeated for each RSI regime a row belongs to.

    Both date bounds are inclusive and optional. ``features`` is precomputed on full histories, so filtering
    does not change any indicator value.
    """
    unknown = sorted({*regimes} - {*REGIMES}) + sorted({*indicators} - {*FEATURES})
    if unknown:
        raise ValueError(f"Unknown regimes or indicators: {', '.join(unknown)}")
    if first_day:
        features = features.where(F.col("ts").cast("date") >= first_day)
    if last_day:
        features = features.where(F.col("ts").cast("date") <= last_day)
    output_cols = dict.fromkeys(["series_id", "ts", "close", *indicators])
    regime = F.explode(F.array(F.lit("all"), rsi_zone("rsi_14"))).alias("regime")
    view_df = features.select(regime, *output_cols).where(
        F.col("regime").isin(*regimes)
    )
    return view_df.withColumnsRenamed(dict(display_names or {}))
