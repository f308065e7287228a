"""DuckDB reference SQL for the feature queries. The what-if query makes a full copy of the series for each request."""

from tickvane.functions.indicators import FEATURES
from tickvane.plans.indicators_sql import (
    HISTORY,
    INDICATORS,
    USABLE,
    macd_sql,
    window_indicators_sql,
)

FEATURE_LIST = ", ".join(FEATURES)
COMPLETE = "sma_21 IS NOT NULL AND volatility_5 IS NOT NULL"
VALID_REQUESTS = f"SELECT DISTINCT * FROM manual_quotes WHERE {USABLE} AND close >= 0"


def complete_rows(history: str, key: str = "series_id") -> str:
    """Build SQL for the ``history`` query's rows that have all features, with a reverse row number and train/holdout split."""
    return f"""
SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY ts DESC) AS from_end,
    count(*) OVER (PARTITION BY {key}) AS series_rows, if(from_end <= 30, 'holdout', 'train') AS split
FROM ({macd_sql(window_indicators_sql(history, key), key)}) WHERE {COMPLETE}"""


FEATURE_ROWS = complete_rows(HISTORY)

FEATURE_TABLE = f"SELECT series_id, ts, {FEATURE_LIST}, label FROM ({FEATURE_ROWS})"

TEMPORAL_SPLIT = f"SELECT series_id, ts, from_end, split, label FROM ({FEATURE_ROWS})"

SERIES_OVERVIEW = f"""
SELECT series_id, count(*) AS history_rows, min(ts) AS first_ts, max(ts) AS last_ts, arg_max(close, ts) AS last_close,
    max(ts)::DATE + 1 AS next_date, count(*) FILTER ({COMPLETE}) AS complete_rows,
    complete_rows > 80 AS can_evaluate, complete_rows > 100 AS can_drift
FROM ({INDICATORS}) GROUP BY series_id"""

LATEST_FEATURES = f"""
SELECT series_id, ts, last_ts, {FEATURE_LIST}
FROM ({FEATURE_ROWS}) JOIN ({SERIES_OVERVIEW}) USING (series_id) WHERE from_end = 1"""

INDICATOR_VIEW = f"""
SELECT * FROM (
    SELECT unnest(['all', 'overbought', 'oversold']) AS regime, series_id, ts, close, sma_5, sma_21, rsi_14
    FROM ({INDICATORS}) WHERE {COMPLETE} AND ts::DATE BETWEEN DATE '2024-01-02' AND DATE '2024-11-29')
WHERE CASE regime WHEN 'overbought' THEN rsi_14 > 70 WHEN 'oversold' THEN rsi_14 < 30 ELSE true END"""

_SCALED = """({0} - avg({0}) FILTER (split = 'train') OVER ())
    / coalesce(nullif(stddev_pop({0}) FILTER (split = 'train') OVER (), 0), 1) AS z_{0}"""

STANDARD_SCALE = f"""
SELECT series_id, ts, split, {", ".join(map(_SCALED.format, FEATURES))}, label FROM ({FEATURE_ROWS})"""

FEATURE_ALIGNMENT = f"""
WITH entries AS (
    SELECT run_id, unnest(feature_cols) AS feature, generate_subscripts(feature_cols, 1)::INT AS list_no
    FROM model_runs)
SELECT run_id, series_id, list_no, feature, coalesce(feature IN {FEATURES}, false) AS present,
    if(present, count_if(present) OVER (PARTITION BY run_id, series_id ORDER BY list_no), NULL)::INT AS input_no,
    CASE feature {" ".join(f"WHEN '{name}' THEN {name}" for name in FEATURES)} END AS feature_value
FROM entries, ({LATEST_FEATURES})"""

_EDITED_COPIES = f"""
SELECT request_id, series_id, ts, close FROM ({VALID_REQUESTS})
UNION ALL
SELECT request_id, stored.series_id, stored.ts, stored.close
FROM ({VALID_REQUESTS}) AS request
JOIN ({HISTORY}) AS stored ON stored.series_id = request.series_id AND stored.ts != request.ts"""

WHAT_IF_FEATURES = f"""
SELECT request_id, series_id, ts AS scored_ts, {FEATURE_LIST}
FROM ({complete_rows(_EDITED_COPIES, "request_id")}) WHERE from_end = 1"""

_EARLY_HISTORY = f"""
SELECT * FROM quotes WHERE {USABLE} AND received_at < TIMESTAMP '2024-12-01'
QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY quote_id DESC) = 1"""

FEATURE_REFRESH = f"""
SELECT updated.*, early.ts IS NULL AS is_new
FROM ({FEATURE_TABLE}) AS updated
LEFT JOIN (FROM ({window_indicators_sql(_EARLY_HISTORY)}) WHERE {COMPLETE}) AS early USING (series_id, ts)"""
