"""Compute the latest features a series would have if one quote were inserted or corrected.

Each request is evaluated independently, as if on its own copy of the series, but no copy is made. A single
pass over the history selects the few relevant rows, and the edit's effect on them is computed in closed
form. The cost is O(history + requests) rather than O(history * requests), even if most requests target
the longest series.

An edit can change which rows are complete only from its own row to the fifth row after it. The last
complete row of the edited series is therefore either one of those, or one of the series' last stored rows
with five valid returns, referred to here as anchors.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvane.functions.indicators import (
    EMA_SPANS,
    VOLATILITY_WINDOW,
    decay,
    feature_formulas,
    has_all_features,
)
from tickvane.functions.values import with_optimizer_barrier
from tickvane.operators.as_of import as_of_join
from tickvane.operators.features import CLOSE_COLUMNS, TREND_COLUMNS
from tickvane.operators.history import SERIES_KEY, is_usable_quote, is_valid_request
from tickvane.operators.indicators import gaps
from tickvane.operators.joins import skew_safe_join, prefilter_by_keys
from tickvane.operators.price_arrays import PriceBatch, to_list_array, map_price_batches
from tickvane.operators.timeline import WindowFrame, Timeline
from tickvane.session import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of stored rows an edit can replace or invalidate. Keeping one extra anchor guarantees that one stays valid.
_AFFECTED_ROWS = VOLATILITY_WINDOW + 1
_SERIES_END_BYTES = 2048

_DECAYS_SQL = f"array({', '.join(f'{decay(span)!r}D' for span in EMA_SPANS)})"


def compute_what_if_features(quotes: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per distinct valid request, with the features of the last complete row of its edited history.

    A request replaces the close at its timestamp, or is inserted in time order. Its ``close`` is returned as
    ``request_close``. ``last_ts`` is the last stored timestamp and is null for an unknown series. ``scored_ts``
    and the features are null if the edited history has no complete row.
    """
    requests = requests.where(is_valid_request())
    timeline = _get_relevant_rows(quotes, requests)
    relevant_df = materialize(timeline.rows)
    state_cols = ["row_no", "closes", "trends"]
    series_ends_df = relevant_df.groupBy(*SERIES_KEY).agg(
        F.min("quote").alias("first"),
        F.max("ts").alias("last_ts"),
        F.collect_list(F.when(F.col("is_anchor"), F.struct("ts", *state_cols))).alias(
            "anchors"
        ),
    )
    prior_df = relevant_df.where("precedes_request")
    with_prior_df = as_of_join(
        requests,
        prior_df,
        SERIES_KEY,
        probe_id="request_id",
        values=[*state_cols, "later"],
        reach=WindowFrame.BEFORE,
        into="prior",
    )
    series_count = timeline.layout.key_count
    enriched_df = skew_safe_join(
        with_prior_df,
        series_ends_df,
        SERIES_KEY,
        fact_count=series_count,
        fact_bytes=_SERIES_END_BYTES,
        spread_by="request_id",
        how="left",
    )

    request_cols = [name for name in requests.columns if name != "close"]
    close_exprs = [f"get(scored.closes, {lag})" for lag in range(len(CLOSE_COLUMNS))]
    trend_cols = {
        name: F.expr(f"scored.trends[{index}]")
        for index, name in enumerate(TREND_COLUMNS)
    }
    feature_exprs = [
        f"{formula} AS {name}"
        for name, formula in feature_formulas(close_exprs, gaps()).items()
    ]
    return (
        _with_scored_row(enriched_df)
        .withColumns(trend_cols)
        .selectExpr(
            *request_cols,
            "close AS request_close",
            "last_ts",
            "scored.ts AS scored_ts",
            *feature_exprs,
        )
    )


def _get_relevant_rows(quotes: DataFrame, requests: DataFrame) -> Timeline:
    """Return the row before each request, the anchors, and the first and last rows of each requested series."""
    usable_quotes = prefilter_by_keys(
        quotes.where(is_usable_quote()), requests, SERIES_KEY
    )
    # Every pass over a split series sorts by both structs, so no pass can prune a column and all reuse one shuffle.
    quote_rows = usable_quotes.selectExpr(
        *SERIES_KEY,
        "struct(ts, true AS stored) AS place",
        "struct(quote_id, close) AS delivery",
    )
    request_rows = requests.selectExpr(
        *SERIES_KEY, "struct(ts, false AS stored) AS place"
    )
    merged = Timeline.of(
        quote_rows.unionByName(request_rows, allowMissingColumns=True),
        SERIES_KEY,
        "place",
        version="delivery",
    )
    history = (
        merged.with_columns(
            is_request="NOT place.stored", ts="place.ts", close="delivery.close"
        )
        .shift(precedes_request=("is_request", 1))
        .where("NOT is_request")
    )
    template_df = history.short.selectExpr(
        *(
            *SERIES_KEY,
            "ts",
            "struct(ts, close) AS quote",
            "0L AS row_no",
            "array(close) AS closes",
        ),
        *(
            "array(0D) AS trends",
            "array(struct(ts, close)) AS later",
            "precedes_request",
            "true AS is_anchor",
        ),
    )
    # Include a series' 20th row, since an insertion before it makes it the 21st.
    return map_price_batches(
        history,
        ["precedes_request"],
        _select_relevant_rows,
        template_df.schema,
        sound_from=len(CLOSE_COLUMNS) - 1,
    )


def _select_relevant_rows(rows: pa.Table, prices: PriceBatch) -> dict:
    """Select the relevant rows from a batch of stored rows, looking up neighbouring values only for those selected."""
    is_anchor = prices.sound & (
        prices.sound_rows - prices.sound_so_far <= _AFFECTED_ROWS
    )
    is_first_or_last = (prices.row_no == 1) | (prices.row_no == prices.length)
    selected = np.flatnonzero(
        rows["precedes_request"].fill_null(False).to_numpy()
        | is_anchor
        | is_first_or_last
    )

    def take_at_offsets(values: pa.Array, offsets: np.ndarray) -> pa.Array:
        row_numbers = prices.row_no[selected, None] + offsets
        indices = prices.places[selected, None] + offsets
        out_of_bounds = (row_numbers < 1) | (
            row_numbers > prices.length[selected, None]
        )
        return to_list_array(
            values.take(pa.array(indices.ravel(), mask=out_of_bounds.ravel())),
            len(offsets),
        )

    return {
        **dict(zip(rows.column_names, rows.take(selected).columns, strict=True)),
        "quote": prices.quotes.take(prices.places[selected]),
        "row_no": prices.row_no[selected],
        "closes": take_at_offsets(
            prices.quotes.field("close"), -np.arange(len(CLOSE_COLUMNS))
        ),
        "trends": to_list_array(
            np.column_stack(
                [prices.trends[name][selected] for name in TREND_COLUMNS]
            ).ravel(),
            len(TREND_COLUMNS),
        ),
        "later": take_at_offsets(prices.quotes, np.arange(1, _AFFECTED_ROWS + 1)),
        "is_anchor": is_anchor[selected],
    }


def _with_scored_row(requests: DataFrame) -> DataFrame:
    """Add ``scored``: the ``ts``, recent ``closes`` and ``trends`` of the edited history's last complete row.

    ``prior`` is the stored row before the request, ``following`` is the next stored quote after ``prior``, and
    ``replaced`` is 1 if the request overwrites that quote.
    """
    with_following_df = requests.selectExpr(
        "*",
        "if(prior IS NULL, first, prior.later[0]) AS following",
        "int(following.ts <=> ts) AS replaced",
    )
    is_complete_sql = has_all_features(
        [f"get(candidate.closes, {lag})" for lag in range(len(CLOSE_COLUMNS))]
    )
    last_complete = F.expr(
        f"array_max(filter(touched_rows || edited_anchors, candidate -> {is_complete_sql}))"
    )
    return _with_edited_anchors(_with_affected_rows(with_following_df)).select(
        "*", with_optimizer_barrier(scored=last_complete)
    )


def _with_affected_rows(requests: DataFrame) -> DataFrame:
    """Add ``touched_rows``: the request's row and the next five, with trends recomputed from the prior row."""
    ahead_sql = f"array(struct(ts, close)) || array_compact(slice(prior.later, 1 + replaced, {VOLATILITY_WINDOW}))"
    closes_sql = "reverse(slice(ahead.close, 1, step + 1)) || prior.closes"
    price_change_sql = (
        "(ahead[i].close - coalesce(get(ahead, i - 1).close, prior.closes[0]))"
    )
    recurrence_sql = f"aggregate(sequence(0, step), trend, (so_far, i) -> decay * so_far + {price_change_sql})"
    trends_sql = (
        f"zip_with(prior.trends, {_DECAYS_SQL}, (trend, decay) -> {recurrence_sql})"
    )
    rows_sql = f"transform(ahead, (quote, step) -> struct(quote.ts AS ts, {closes_sql} AS closes, {trends_sql} AS trends))"
    return requests.withColumn("ahead", F.expr(ahead_sql)).withColumn(
        "touched_rows", F.expr(f"coalesce({rows_sql}, array())")
    )


def _with_edited_anchors(requests: DataFrame) -> DataFrame:
    """Add ``edited_anchors``. Anchors before the request are unchanged, and an anchor it overwrites is dropped.

    Later anchors have the request's close spliced into their recent closes. The edit also adds a single impulse
    (``jolts``) to each exponential moving average, which decays with every row between the edit and the anchor.
    """
    impulses_sql = f"""transform({_DECAYS_SQL}, (decay, i) -> CASE
        WHEN prior IS NULL THEN close - following.close
        WHEN replaced = 1 THEN (1 - decay) * (close - following.close)
        ELSE (1 - decay) * (close - prior.closes[0] + decay * prior.trends[i]) END)"""
    distance_sql = "(anchor.row_no - coalesce(prior.row_no, 0) - replaced)"
    trends_sql = f"transform({_DECAYS_SQL}, (decay, i) -> anchor.trends[i] - jolts[i] * pow(decay, {distance_sql} - 1))"

    index_sql = f"int(least({distance_sql}, {len(CLOSE_COLUMNS)}))"
    newer_sql = f"slice(anchor.closes, 1, {index_sql})"
    older_sql = (
        f"slice(anchor.closes, {index_sql} + replaced + 1, {len(CLOSE_COLUMNS)})"
    )
    edited_sql = f"struct(anchor.ts AS ts, {newer_sql} || array(close) || {older_sql} AS closes, {trends_sql} AS trends)"
    unchanged_sql = (
        "struct(anchor.ts AS ts, anchor.closes AS closes, anchor.trends AS trends)"
    )
    anchors_sql = f"transform(filter(anchors, anchor -> anchor.ts != ts), anchor -> if(anchor.ts < ts, {unchanged_sql}, {edited_sql}))"
    return requests.withColumn("jolts", F.expr(impulses_sql)).withColumn(
        "edited_anchors", F.expr(anchors_sql)
    )
