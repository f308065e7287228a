"""DuckDB SQL for the parts of the model queries that do not depend on a fitted model."""

from tickvane.plans.drift_sql import FEATURE_DRIFT
from tickvane.plans.features_sql import INDICATOR_VIEW, LATEST_FEATURES, SERIES_OVERVIEW
from tickvane.plans.files_sql import HISTORY_INGEST, QUOTE_UPSERT

# The inner CTE shadows the quotes table so that the nested queries read the merged history.
MERGED_HISTORY_SUMMARY = f"""
WITH merged AS MATERIALIZED (
    SELECT 0 AS quote_id, series_id, ts, coalesce(corrected.close, filed.close) AS close, request_id, ts AS received_at
    FROM ({QUOTE_UPSERT}) AS corrected
    FULL JOIN (SELECT series_id, ts::TIMESTAMP AS ts, close FROM ({HISTORY_INGEST})) AS filed USING (series_id, ts))
FROM (
    WITH quotes AS (FROM merged)
    SELECT series_id, history_rows, manual_rows, greatest(complete_rows - 30, 0) AS train_rows, last_ts, last_close,
        ts AS scored_ts, rsi_14, macd_signal, max_psi, coalesce(charted, 0) AS chart_rows
    FROM ({SERIES_OVERVIEW})
    JOIN (SELECT series_id, count(request_id) AS manual_rows FROM merged GROUP BY ALL) USING (series_id)
    LEFT JOIN ({LATEST_FEATURES}) USING (series_id, last_ts)
    LEFT JOIN (SELECT series_id, max(psi) AS max_psi FROM ({FEATURE_DRIFT}) GROUP BY ALL) USING (series_id)
    LEFT JOIN (SELECT series_id, count(*) AS charted FROM ({INDICATOR_VIEW}) WHERE regime = 'overbought' GROUP BY ALL)
    USING (series_id))"""
