"""Check the physical plan properties that the queries rely on to scale."""

import pytest

from tickvane.operators import samples
from tickvane.plans import drift, features, files, indicators, logs, metrics
from tickvane.session import materialize, overridden


@pytest.fixture
def explained(spark, sample_dir, capsys):
    def explain(plan) -> str:
        plan(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "plan",
    [
        indicators.chronological_order,
        indicators.rsi,
        indicators.rsi_zone_episodes,
        features.feature_table,
        features.latest_features,
        files.upload_features,
        metrics.best_threshold,
        metrics.ranking_metrics,
        drift.monthly_return_drift,
        logs.log_outcomes,
    ],
    ids=lambda plan: plan.__name__,
)
def test_plan_has_single_shuffle(explained, plan):
    assert explained(plan).count("Exchange ") == 1


def test_scan_prunes_columns_and_pushes_down_filters(explained):
    plan_text = explained(indicators.momentum)
    assert "received_at" not in plan_text
    assert (
        "PushedFilters: [IsNotNull(series_id), IsNotNull(ts), IsNotNull(close)]"
        in plan_text
    )


def test_python_udf_runs_only_when_macd_is_selected(explained):
    assert explained(features.feature_table).count("ArrowEvalPython") == 1
    assert "Python" not in explained(features.indicator_view) + explained(
        features.temporal_split
    )


def test_log_tail_applies_partial_limit_before_single_shuffle(explained):
    _, before_shuffle = explained(logs.log_tail).split("Exchange ")
    assert "100, Partial" in before_shuffle


def test_chart_end_date_filter_is_pushed_down(spark, explained):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "LessThan(ts,2024-11-30T00:00)" in explained(features.indicator_view)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("plan", [drift.pooled_feature_drift, drift.quantile_edges])
def test_large_samples_use_sort_aggregate_per_run(
    spark, awkward_dir, monkeypatch, capsys, plan
):
    monkeypatch.setattr(samples, "_ROWS_IN_MEMORY", 100)
    monkeypatch.setattr(
        samples, "materialize", lambda df: df.explain() or materialize(df)
    )
    plan(spark, awkward_dir)
    plan_lines = capsys.readouterr().out.split("== Physical Plan ==")[1].splitlines()
    run_aggregates = [
        line for line in plan_lines if "Aggregate" in line and "_run#" in line
    ]
    assert run_aggregates and all("SortAggregate" in line for line in run_aggregates)
    if plan is drift.pooled_feature_drift:
        assert "_run#" in next(
            line
            for line in plan_lines[plan_lines.index(run_aggregates[-1]) :]
            if "Exchange" in line
        )


def test_approximate_drift_avoids_collect_list(explained):
    assert "collect_list" not in explained(drift.approx_pooled_drift)


@pytest.mark.parametrize(
    "plan",
    [features.feature_alignment, features.what_if_features, metrics.run_comparison],
)
def test_plan_uses_only_equi_joins(explained, plan):
    plan_text = explained(plan)
    assert "Cartesian" not in plan_text
    assert "NestedLoop" not in plan_text
