"""DuckDB SQL queries for model scores and metrics documents, using the standard metric formulas."""

from tickvane.plans.features_sql import FEATURE_LIST, FEATURE_TABLE
from tickvane.plans.indicators_sql import RSI, USABLE

# Check for NaN explicitly: DuckDB can optimize away a range filter based on Parquet statistics, which exclude NaN.
IS_PROBABILITY = "proba_up BETWEEN 0 AND 1 AND NOT isnan(proba_up)"
USABLE_SCORE = f"{USABLE} AND {IS_PROBABILITY}"

SCORES = f"""
SELECT *, (proba_up >= 0.5)::INT AS pred, if(lead(close) OVER series > close, 1, 0) AS label,
    lead(close) OVER series / nullif(close, 0) - 1 AS forward_return
FROM (
    FROM model_scores WHERE {USABLE_SCORE}
    QUALIFY row_number() OVER (PARTITION BY run_id, series_id, ts ORDER BY score_id DESC) = 1)
WINDOW series AS (PARTITION BY run_id, series_id ORDER BY ts)"""

COUNTS = """
count(*) FILTER (label = 0 AND pred = 0) AS tn, count(*) FILTER (label = 0 AND pred = 1) AS fp,
count(*) FILTER (label = 1 AND pred = 0) AS fn, count(*) FILTER (label = 1 AND pred = 1) AS tp"""

_HEADLINE = """
(tp + tn) / (tn + fp + fn + tp) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

_LAST_30 = (
    "QUALIFY row_number() OVER (PARTITION BY run_id, series_id ORDER BY ts DESC) <= 30"
)

_AT_EACH_THRESHOLD = f"""
SELECT * REPLACE ((proba_up >= threshold_pct / 100)::INT AS pred)
FROM (SELECT *, unnest(range(10, 95, 5))::INT AS threshold_pct FROM ({SCORES}))"""


def _confusion_sql(scores_sql: str) -> str:
    return f"SELECT run_id, series_id, {COUNTS}, {_HEADLINE} FROM ({scores_sql}) GROUP BY run_id, series_id"


def _agreement_sql(scores_sql: str) -> str:
    return f"""
SELECT run_id, series_id, n, tn / nullif(tn + fp, 0) AS specificity, (specificity + recall) / 2 AS balanced_accuracy,
    coalesce((tp * tn - fp * fn) / nullif(sqrt(1e0 * (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0) AS mcc,
    (accuracy - chance) / nullif(1 - chance, 0) AS kappa
FROM (
    SELECT *, tn + fp + fn + tp AS n, ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / (n * n) AS chance
    FROM ({_confusion_sql(scores_sql)}))"""


def _probability_loss_sql(group_cols: str, scores_sql: str) -> str:
    return f"""
SELECT {group_cols}, count(*) AS n, avg(-ln(if(label = 1, clipped, 1 - clipped))) AS log_loss,
    avg((proba_up - label) ** 2) AS brier
FROM (SELECT *, least(greatest(proba_up, 1e-15), 1 - 1e-15) AS clipped FROM ({scores_sql})) GROUP BY {group_cols}"""


def _compounded_returns_sql(scores_sql: str) -> str:
    return f"""
SELECT run_id, series_id, count(forward_return) AS periods, count(forward_return) FILTER (pred = 1) AS periods_in,
    if(periods >= 2, product(1 + forward_return * pred) - 1, NULL) AS signal_return,
    if(periods >= 2, product(1 + forward_return) - 1, NULL) AS buy_hold_return
FROM ({scores_sql}) GROUP BY run_id, series_id"""


CONFUSION_METRICS = _confusion_sql(SCORES)
AGREEMENT_METRICS = _agreement_sql(SCORES)
PROBABILITY_LOSS = _probability_loss_sql("run_id", SCORES)
SIGNAL_RETURN = _compounded_returns_sql(SCORES)

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT run_id, class::VARCHAR AS entry,
        coalesce(avg((label = class)::INT) FILTER (pred = class), 0) AS precision,
        coalesce(avg((pred = class)::INT) FILTER (label = class), 0) AS recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
        count(*) FILTER (label = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM ({SCORES})) GROUP BY run_id, class)
FROM classes
UNION ALL
SELECT run_id, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
    sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY run_id"""

THRESHOLD_SWEEP = f"""
SELECT run_id, threshold_pct, {COUNTS}, {_HEADLINE} FROM ({_AT_EACH_THRESHOLD}) GROUP BY run_id, threshold_pct"""

BEST_THRESHOLD = f"""
SELECT *, max(accuracy) FILTER (threshold_pct = 50) OVER (PARTITION BY run_id, series_id) AS default_accuracy
FROM (
    SELECT run_id, series_id, count(*) AS n, threshold_pct, avg((pred = label)::INT) AS accuracy
    FROM ({_AT_EACH_THRESHOLD}) GROUP BY run_id, series_id, threshold_pct)
QUALIFY row_number() OVER (
    PARTITION BY run_id, series_id ORDER BY accuracy DESC, abs(threshold_pct - 50), threshold_pct) = 1"""


def _cutoffs_sql(group_cols: str, scores_sql: str = SCORES) -> str:
    return f"""
SELECT {group_cols}, proba_up AS cutoff, sum(label) AS ups, sum(1 - label) AS downs,
    sum(ups) OVER higher / nullif(sum(ups) OVER (PARTITION BY {group_cols}), 0) AS tpr,
    sum(downs) OVER higher / nullif(sum(downs) OVER (PARTITION BY {group_cols}), 0) AS fpr,
    sum(ups) OVER higher / sum(ups + downs) OVER higher AS precision, row_number() OVER higher AS place
FROM ({scores_sql}) GROUP BY {group_cols}, proba_up WINDOW higher AS (PARTITION BY {group_cols} ORDER BY proba_up DESC)"""


def _ranking_metrics_sql(group_cols: str, scores_sql: str = SCORES) -> str:
    return f"""
SELECT {group_cols}, sum(ups + downs)::BIGINT AS n, sum(roc_slice) AS roc_auc, sum(pr_slice) AS pr_auc,
    max(abs(tpr - fpr)) AS ks
FROM (
    SELECT *, (fpr - lag(fpr, 1, 0) OVER curve) * (tpr + lag(tpr, 1, 0) OVER curve) / 2 AS roc_slice,
        (tpr - lag(tpr, 1, 0) OVER curve) * (precision + lag(precision, 1, 1) OVER curve) / 2 AS pr_slice
    FROM ({_cutoffs_sql(group_cols, scores_sql)}) WINDOW curve AS (PARTITION BY {group_cols} ORDER BY place))
GROUP BY {group_cols}"""


def _roc_points_sql(group_cols: str) -> str:
    return f"""
WITH points AS ({_cutoffs_sql(group_cols)}),
kept AS (
    FROM points WINDOW curve AS (PARTITION BY {group_cols} ORDER BY place)
    QUALIFY place = 1 OR ups IS DISTINCT FROM lead(ups) OVER curve OR downs IS DISTINCT FROM lead(downs) OVER curve)
SELECT {group_cols}, row_number() OVER (PARTITION BY {group_cols} ORDER BY place) AS point, cutoff, fpr, tpr FROM kept
UNION ALL
SELECT {group_cols}, 0, NULL, 0 * fpr, 0 * tpr FROM points WHERE place = 1"""


ROC_CURVE = _roc_points_sql("run_id")
SERIES_ROC_CURVE = _roc_points_sql("run_id, series_id")

PR_CURVE = f"""
WITH points AS ({_cutoffs_sql("run_id")})
SELECT run_id, place AS point, cutoff, precision, tpr AS recall FROM points
UNION ALL
SELECT run_id, 0, NULL, 1, 0 * tpr FROM points WHERE place = 1"""

RANKING_METRICS = _ranking_metrics_sql("run_id, series_id")
POOLED_RANKING_METRICS = _ranking_metrics_sql("run_id")

SIGNAL_RETURN_BY_THRESHOLD = f"""
SELECT run_id, series_id, threshold_pct, count(forward_return) FILTER (pred = 1) AS periods_in,
    product(1 + forward_return * pred) - 1 AS signal_return
FROM ({_AT_EACH_THRESHOLD}) GROUP BY run_id, series_id, threshold_pct HAVING count(forward_return) >= 2"""

CUMULATIVE_GROWTH = f"""
SELECT run_id, series_id, ts, pred, forward_return,
    if(forward_return IS NULL, NULL, product(1 + forward_return * pred) OVER series) AS signal_growth,
    if(forward_return IS NULL, NULL, product(1 + forward_return) OVER series) AS buy_hold_growth
FROM ({SCORES}) WINDOW series AS (PARTITION BY run_id, series_id ORDER BY ts)"""

_RECENT_SCORES = f"FROM ({SCORES}) {_LAST_30}"

RECENT_METRIC_PANEL = f"""
SELECT run_id, series_id, tp + fn AS ups, tn, fp, fn, tp, accuracy, precision, recall, f1, balanced_accuracy, mcc,
    kappa, log_loss, brier, roc_auc, pr_auc, ks, signal_return, buy_hold_return
FROM ({_confusion_sql(_RECENT_SCORES)})
JOIN ({_agreement_sql(_RECENT_SCORES)}) USING (run_id, series_id)
JOIN ({_probability_loss_sql("run_id, series_id", _RECENT_SCORES)}) USING (run_id, series_id)
JOIN ({_ranking_metrics_sql("run_id, series_id", _RECENT_SCORES)}) USING (run_id, series_id)
JOIN ({_compounded_returns_sql(_RECENT_SCORES)}) USING (run_id, series_id)"""

METRICS_BY_RSI_ZONE = f"""
SELECT run_id, coalesce(zone, 'unknown') AS zone, {COUNTS}, avg((pred = label)::INT) AS accuracy
FROM ({SCORES}) LEFT JOIN ({RSI}) USING (series_id, ts) GROUP BY run_id, zone"""

RUN_COMPARISON = f"""
WITH scores AS ({SCORES}),
runs AS (SELECT run_id, lag(run_id) OVER (ORDER BY trained_at, run_id) AS previous_run_id FROM model_runs),
shared AS (
    SELECT newer.*, older.run_id AS previous_run_id, older.pred AS old_pred, older.proba_up AS old_proba
    FROM scores AS newer JOIN scores AS older USING (series_id, ts))
SELECT run_id, previous_run_id, count(label) AS pairs, count(*) FILTER (pred != old_pred) AS flips,
    avg((pred = label)::INT) AS accuracy, avg((old_pred = label)::INT) AS previous_accuracy,
    avg((proba_up - label) ** 2) AS brier, avg((old_proba - label) ** 2) AS previous_brier
FROM runs LEFT JOIN shared USING (run_id, previous_run_id)
WHERE previous_run_id IS NOT NULL GROUP BY run_id, previous_run_id"""

PREDICTIONS_EXPORT = f"""
SELECT run_id, series_id, ts, {FEATURE_LIST}, label, pred, if(pred = 1, 'up', 'down') AS direction, proba_up
FROM (SELECT run_id, series_id, ts, pred, proba_up FROM ({SCORES})) JOIN ({FEATURE_TABLE}) USING (series_id, ts)
{_LAST_30}"""

METRICS_JSON_WRITE = f"""
SELECT run_id, series_id, tn + fp + fn + tp AS holdout_rows, accuracy, precision, recall, f1, tn, fp, fn, tp,
    (f1 + down_f1) / 2 AS macro_f1, (f1 * (tp + fn) + down_f1 * (tn + fp)) / holdout_rows AS weighted_f1
FROM (
    SELECT run_id, series_id, {COUNTS}, {_HEADLINE}, coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0) AS down_f1
    FROM ({_RECENT_SCORES}) GROUP BY run_id, series_id)"""


def _json_number_sql(path: str, kind: str = "DOUBLE") -> str:
    is_number = f"json_type(document, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return (
        f"if({is_number}, try_cast(json_extract(document, '$.{path}') AS {kind}), NULL)"
    )


STORED_METRICS_REPORT = rf"""
SELECT run_id, series_id, metrics_id,
    CASE WHEN json_type(document) = 'OBJECT' THEN 'ok' WHEN regexp_matches(content, '\S') THEN 'broken'
        ELSE 'absent' END AS status,
    {_json_number_sql("periodo_teste_dias", "BIGINT")} AS holdout_rows,
    {_json_number_sql("accuracy")} AS accuracy, {_json_number_sql("precision")} AS precision,
    {_json_number_sql("recall")} AS recall, {_json_number_sql("f1")} AS f1,
    {_json_number_sql("confusion_matrix[0][0]", "BIGINT")} AS tn, {_json_number_sql("confusion_matrix[0][1]", "BIGINT")} AS fp,
    {_json_number_sql("confusion_matrix[1][0]", "BIGINT")} AS fn, {_json_number_sql("confusion_matrix[1][1]", "BIGINT")} AS tp,
    {_json_number_sql('classification_report."macro avg"."f1-score"')} AS macro_f1,
    {_json_number_sql('classification_report."weighted avg"."f1-score"')} AS weighted_f1
FROM (SELECT *, if(json_valid(content), content, NULL) AS document FROM metrics_files)
QUALIFY row_number() OVER (PARTITION BY run_id, series_id ORDER BY metrics_id DESC) = 1"""

STORED_VS_RECOMPUTED_METRICS = f"""
SELECT run_id, series_id, stored.accuracy AS stored_accuracy, stored.f1 AS stored_f1,
    coalesce(recent.holdout_rows, 0) AS recent_rows, recent.accuracy, recent.f1
FROM ({STORED_METRICS_REPORT}) AS stored FULL JOIN ({METRICS_JSON_WRITE}) AS recent USING (run_id, series_id)"""
