"""DuckDB SQL queries for the prediction log."""

from tickvane.plans.drift_sql import stability_ctes
from tickvane.plans.files_sql import file_lines_sql
from tickvane.plans.indicators_sql import HISTORY, USABLE
from tickvane.plans.metrics_sql import IS_PROBABILITY, SCORES

_RECORDS = "SELECT DISTINCT * FROM prediction_log"

_RECORD_COLUMNS = """
logged_at, ts, if(isnan(close), NULL, close) AS close, pred, if(isnan(proba_up), NULL, proba_up) AS proba_up,
if(isnan(proba_down), NULL, proba_down) AS proba_down, if(isnan(threshold), NULL, threshold) AS threshold"""

LOG_TAIL = f"""
SELECT log_id, series_id, row_number() OVER (PARTITION BY series_id ORDER BY log_id)::INT AS tail_no, {_RECORD_COLUMNS}
FROM (FROM ({_RECORDS}) QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY log_id DESC) <= 100)"""

LOG_CLASS_COUNTS = """
SELECT series_id, pred, if(pred = 1, 'up', 'down') AS direction, count(DISTINCT log_id) AS records,
    row_number() OVER (PARTITION BY series_id ORDER BY records DESC, pred)::INT AS class_rank
FROM prediction_log WHERE series_id IS NOT NULL AND pred IN (0, 1) GROUP BY series_id, pred"""

_SERVED_PROBABILITIES = f"""
SELECT series_id, proba_up AS value, row_number() OVER (PARTITION BY series_id ORDER BY log_id DESC) <= 30 AS recent
FROM ({_RECORDS}) WHERE series_id IS NOT NULL AND {IS_PROBABILITY}"""

LOG_SCORE_DRIFT = f"{stability_ctes(_SERVED_PROBABILITIES, 'series_id')} SELECT * EXCLUDE (outside_rows) FROM report"

_RESOLVED = f"""
SELECT record.*, later.ts AS next_ts, later.close AS next_close, (later.close > record.close)::INT AS outcome,
    if(pred IN (0, 1), pred = outcome, NULL) AS correct
FROM (FROM ({_RECORDS}) WHERE {USABLE}) AS record
ASOF LEFT JOIN ({HISTORY}) AS later ON record.series_id = later.series_id AND record.ts < later.ts"""

LOG_OUTCOMES = f"SELECT log_id, series_id, ts, close, pred, next_ts, next_close, outcome, correct FROM ({_RESOLVED})"

LIVE_ACCURACY_BY_MONTH = f"""
SELECT date_trunc('month', logged_at)::DATE AS month, count(*) AS records, count(outcome) AS resolved,
    avg(correct::INT) AS accuracy, avg((proba_up - outcome) ** 2) AS brier, avg(outcome) AS up_share
FROM ({_RESOLVED}) WHERE logged_at IS NOT NULL AND pred IN (0, 1) AND {IS_PROBABILITY} GROUP BY month"""


def _parse_cell_sql(column_name: str, pattern: str, kind: str) -> str:
    cell_expr = f"string_split(line, ',')[list_position(string_split(header, ','), '{column_name}')]"
    return (
        f"if({cell_expr} SIMILAR TO '{pattern}', try_cast({cell_expr} AS {kind}), NULL)"
    )


def _parse_finite_cell_sql(column_name: str) -> str:
    number_expr = _parse_cell_sql(column_name, "[ 0-9.eE+-]+", "DOUBLE")
    return f"if(isfinite({number_expr}), {number_expr}, NULL)"


_DATE = r"\d{4}-\d\d-\d\d"
_TIMESTAMP = rf"{_DATE}T\d\d:\d\d:\d\d(\.\d+)?"

LOG_EXPORT = f"""
SELECT log_file_id, line_no, series_id, {_parse_cell_sql("timestamp", _TIMESTAMP, "TIMESTAMP")} AS logged_at,
    {_parse_cell_sql("data_input", _DATE, "DATE")} AS ts, {_parse_finite_cell_sql("ultimo_input")} AS close,
    {_parse_cell_sql("pred_class", "[ 0-9+-]+", "INT")} AS pred, {_parse_finite_cell_sql("proba_up")} AS proba_up,
    {_parse_finite_cell_sql("proba_down")} AS proba_down, {_parse_finite_cell_sql("threshold")} AS threshold
FROM ({file_lines_sql("log_files", "log_file_id")}) WHERE is_record"""

LOG_UNION = f"""
SELECT log_id, NULL AS log_file_id, NULL AS line_no, series_id, {_RECORD_COLUMNS} FROM ({_RECORDS})
UNION ALL
SELECT NULL, * FROM ({LOG_EXPORT})"""

LOG_APPEND = f"""
SELECT 'log' AS origin, log_id AS origin_id, series_id, {_RECORD_COLUMNS} FROM ({_RECORDS})
UNION ALL
SELECT 'score', score_id, series_id, TIMESTAMP '2025-01-10', ts, close, pred, proba_up, 1 - proba_up, 0.5
FROM ({SCORES})"""

LOG_TRUNCATE = """
SELECT unnest(['filled', 'refilled']) AS stage, * FROM (
    SELECT count(DISTINCT log_id) AS records, min(log_id) AS first_log_id, max(log_id) AS last_log_id
    FROM prediction_log)
UNION ALL
SELECT unnest(['absent', 'cleared']), 0, NULL, NULL"""

LOG_ARCHIVE = f"""
SELECT log_id, series_id, logged_at, ts, ts::DATE AS input_date, if(isfinite(close), close, NULL) AS close, pred,
    if(isfinite(proba_up), proba_up, NULL) AS proba_up, if(isfinite(proba_down), proba_down, NULL) AS proba_down,
    if(isfinite(threshold), threshold, NULL) AS threshold, 0::BIGINT AS left_records
FROM ({_RECORDS})"""
