"""DuckDB SQL for the expected output of each streaming job after a full table replay."""

from tickvane.plans.drift_sql import stability_ctes
from tickvane.plans.features_sql import FEATURE_LIST, complete_rows
from tickvane.plans.files_sql import UPLOADED_QUOTES
from tickvane.plans.indicators_sql import HISTORY, USABLE, window_indicators_sql
from tickvane.plans.metrics_sql import COUNTS, USABLE_SCORE

_EARLIER_ARRIVALS = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

_SCREENED = f"""
SELECT *, max(ts) OVER (PARTITION BY series_id ORDER BY quote_id {_EARLIER_ARRIVALS}) AS previous_ts,
    if(ts <= previous_ts, 'late', 'accepted') AS status
FROM (SELECT DISTINCT * FROM quotes WHERE {USABLE})"""

_ACCEPTED = f"FROM ({_SCREENED}) WHERE status = 'accepted'"

STREAM_LATE_QUOTES = f"""
SELECT quote_id, series_id, ts, status, previous_ts FROM ({_SCREENED})
UNION
SELECT quote_id, series_id, ts, 'invalid', NULL FROM quotes WHERE NOT ({USABLE})"""

STREAM_FEATURES = (
    f"SELECT series_id, ts, quote_id, {FEATURE_LIST} FROM ({complete_rows(_ACCEPTED)})"
)

STREAM_QUOTE_UPSERT = (
    f"SELECT series_id, ts, close, quote_id, received_at FROM ({HISTORY})"
)

_WATCHED_RETURNS = f"""
SELECT series_id, ts, return_1 AS value, ts >= TIMESTAMP '2024-07-01' AS recent
FROM ({window_indicators_sql(_ACCEPTED)}) WHERE return_1 IS NOT NULL
QUALIFY NOT recent OR row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) <= 30"""

STREAM_DRIFT = f"""{stability_ctes(_WATCHED_RETURNS, "series_id")}
SELECT series_id, last_ts, baseline_rows, current_rows, psi, level
FROM report
JOIN (SELECT series_id, max(ts) AS last_ts FROM observed WHERE recent GROUP BY series_id) USING (series_id)"""

STREAM_UPLOAD_INGEST = UPLOADED_QUOTES

STREAM_CONFUSION_COUNTS = f"""
WITH kept AS (
    FROM (SELECT DISTINCT * FROM model_scores WHERE {USABLE_SCORE})
    QUALIFY coalesce(ts > max(ts) OVER (PARTITION BY run_id, series_id ORDER BY score_id {_EARLIER_ARRIVALS}), true)),
resolved AS (
    SELECT *, (proba_up >= 0.5)::INT AS pred,
        (lead(close) OVER (PARTITION BY run_id, series_id ORDER BY ts) > close)::INT AS label
    FROM kept)
SELECT run_id, series_id, {COUNTS}, avg((pred = label)::INT) AS accuracy, max(ts) AS pending_ts
FROM resolved GROUP BY run_id, series_id"""

STREAM_LOG_CLASS_COUNTS = """
SELECT logged_at::DATE AS day, pred, if(pred = 1, 'up', 'down') AS direction, count(DISTINCT log_id) AS records
FROM prediction_log WHERE logged_at IS NOT NULL AND pred IN (0, 1) GROUP BY day, pred"""
