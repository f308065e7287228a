"""Check that every deterministic query returns the same rows as its reference SQL."""

import inspect

import pytest

from tests.comparison import assert_same_rows, run_sql
from tickvane.plans import (
    drift,
    drift_sql,
    features,
    features_sql,
    files,
    files_sql,
    indicators,
    indicators_sql,
    logs,
    logs_sql,
    metrics,
    metrics_sql,
    streams,
    streams_sql,
)

SQL_MODULE_BY_PLAN_MODULE = {
    indicators: indicators_sql,
    features: features_sql,
    files: files_sql,
    metrics: metrics_sql,
    drift: drift_sql,
    logs: logs_sql,
    streams: streams_sql,
}

# Approximations and model outputs have no exact expected result; separate tests check their invariants.
SQL_BY_PLAN = {
    plan: getattr(sql_module, name.upper())
    for plan_module, sql_module in SQL_MODULE_BY_PLAN_MODULE.items()
    for name, plan in inspect.getmembers(plan_module, inspect.isfunction)
    if plan.__module__ == plan_module.__name__
    and not name.startswith(("_", "approx_", "stream_predictions"))
}

# Together, these plans cover every code path that is specific to large data.
PLANS_WITH_LARGE_DATA_PATHS = [
    indicators.chronological_order,
    indicators.rsi_zone_episodes,
    features.feature_alignment,
    features.feature_refresh,
    features.what_if_features,
    files.history_compaction,
    files.history_rejects,
    files.quote_append_only,
    metrics.cumulative_growth,
    metrics.metrics_json_write,
    metrics.ranking_metrics,
    metrics.roc_curve,
    metrics.run_comparison,
    drift.bin_histogram,
    drift.monthly_return_drift,
    logs.log_outcomes,
    logs.log_score_drift,
    streams.stream_features,
]


def name_of(plan) -> str:
    return plan.__name__


@pytest.mark.parametrize("plan", SQL_BY_PLAN, ids=name_of)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, plan):
    expected = run_sql(SQL_BY_PLAN[plan], awkward_dir)
    assert expected.num_rows
    assert_same_rows(plan(spark, awkward_dir), expected)


@pytest.mark.parametrize("plan", SQL_BY_PLAN, ids=name_of)
def test_matches_sql_on_sample_tables(spark, sample_dir, plan):
    assert_same_rows(plan(spark, sample_dir), run_sql(SQL_BY_PLAN[plan], sample_dir))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("plan", PLANS_WITH_LARGE_DATA_PATHS, ids=name_of)
def test_matches_sql_with_split_keys_and_salted_joins(spark, awkward_dir, plan):
    assert_same_rows(plan(spark, awkward_dir), run_sql(SQL_BY_PLAN[plan], awkward_dir))
