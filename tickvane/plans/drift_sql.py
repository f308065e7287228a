"""DuckDB reference SQL for the exact drift queries. It fully sorts each sample and tests every value against every bin."""

from tickvane.plans.features_sql import FEATURE_LIST, FEATURE_ROWS
from tickvane.plans.indicators_sql import SIMPLE_RETURN


def stability_ctes(values: str, group_cols: str) -> str:
    """Build the ``edges``, ``bins`` and ``report`` CTEs from a query with ``group_cols``, ``value`` and ``recent`` columns."""
    return f"""
WITH observed AS MATERIALIZED ({values}),
sizes AS (
    SELECT {group_cols}, count(*) FILTER (NOT recent) AS baseline_rows, count(*) FILTER (recent) AS current_rows,
        quantile_cont(value, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]) FILTER (NOT recent) AS quantiles
    FROM observed GROUP BY {group_cols}),
kept AS (
    FROM (SELECT *, unnest(quantiles) AS edge, generate_subscripts(quantiles, 1) AS place FROM sizes)
    WINDOW rising AS (PARTITION BY {group_cols} ORDER BY place)
    QUALIFY coalesce(edge - lag(edge) OVER rising > 1e-9 * greatest(1, abs(edge)), true)),
edges AS (
    SELECT {group_cols}, baseline_rows, edge, (row_number() OVER rising - 1)::INT AS edge_no, lead(edge) OVER rising AS hi,
        count(*) OVER (PARTITION BY {group_cols}) AS edge_count
    FROM kept WINDOW rising AS (PARTITION BY {group_cols} ORDER BY place)),
counted AS (
    SELECT {group_cols}, edge_no + 1 AS bin_no, edge AS lo, hi,
        count(*) FILTER (inside AND NOT recent) AS baseline_count, count(*) FILTER (inside AND recent) AS current_count
    FROM (
        SELECT *, value >= edge - 1e-9 * greatest(1, abs(edge))
            AND value < hi + if(edge_no + 2 = edge_count, 1e-9, -1e-9) * greatest(1, abs(hi)) AS inside
        FROM edges JOIN observed USING ({group_cols}) WHERE edge_count >= 3 AND hi IS NOT NULL)
    GROUP BY {group_cols}, edge_no, edge, hi),
bins AS (
    SELECT *, baseline_count / (sum(baseline_count) OVER (PARTITION BY {group_cols}) + 1e-12) AS baseline_share,
        current_count / (sum(current_count) OVER (PARTITION BY {group_cols}) + 1e-12) AS current_share
    FROM counted),
totals AS (
    SELECT {group_cols}, sum(current_count)::BIGINT AS binned,
        sum((baseline_share - current_share) * ln((baseline_share + 1e-12) / (current_share + 1e-12))) AS total
    FROM bins GROUP BY {group_cols}),
report AS (
    SELECT {group_cols}, baseline_rows, current_rows, coalesce(current_rows - binned, 0) AS outside_rows,
        if(baseline_rows < 5 OR current_rows < 5, NULL, coalesce(total, 0)) AS psi,
        CASE WHEN psi < 0.1 THEN 'stable' WHEN psi < 0.2 THEN 'warning' WHEN psi >= 0.2 THEN 'high'
            ELSE 'insufficient' END AS level
    FROM sizes LEFT JOIN totals USING ({group_cols}))"""


MONITORED_VALUES = f"""
SELECT series_id, feature, value, from_end <= 30 AS recent
FROM (FROM ({FEATURE_ROWS}) WHERE series_rows > 100) UNPIVOT (value FOR feature IN ({FEATURE_LIST}))"""

_PER_SERIES = stability_ctes(MONITORED_VALUES, "series_id, feature")

FEATURE_DRIFT = f"""{_PER_SERIES}
SELECT series_id, feature, psi, outside_rows, level,
    row_number() OVER (PARTITION BY series_id ORDER BY round(psi, 6) DESC, feature)::INT AS psi_rank
FROM report"""

QUANTILE_EDGES = (
    f"{_PER_SERIES} SELECT series_id, feature, edge_no, edge, baseline_rows FROM edges"
)

BIN_HISTOGRAM = f"{_PER_SERIES} FROM bins"

POOLED_FEATURE_DRIFT = f"{stability_ctes(MONITORED_VALUES, 'feature')} FROM report"

_MONTHLY_VALUES = f"""
WITH dated AS (SELECT *, date_trunc('month', ts)::DATE AS own FROM ({SIMPLE_RETURN}) WHERE return_1 IS NOT NULL)
SELECT series_id, month, return_1 AS value, own = month AS recent
FROM dated JOIN (SELECT DISTINCT series_id, own AS month FROM dated) USING (series_id) WHERE own <= month"""

MONTHLY_RETURN_DRIFT = f"""{stability_ctes(_MONTHLY_VALUES, "series_id, month")}
SELECT * EXCLUDE (outside_rows) FROM report"""
