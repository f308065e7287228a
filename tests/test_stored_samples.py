"""Check that drift on stored features materializes only samples that need multiple passes. All data is synthetic."""

import math

from tests.helpers import create_df, random_walk
from tickvane.operators import samples
from tickvane.operators.samples import Samples
from tickvane.operators.timeline import Timeline
from tickvane.session import materialize


def test_materializes_only_large_samples_without_changing_histograms(
    spark, monkeypatch
):
    invalid_values = [math.nan, -math.inf, None, math.inf]
    series = {
        "large": random_walk(150),
        "small": invalid_values + random_walk(40, 1) + invalid_values,
        "void": invalid_values,
        "single": [1.0],
    }
    rows = [
        (name, ts, value, ts % 7 / 2)
        for name, values in series.items()
        for ts, value in enumerate(values)
    ]
    timeline = Timeline.of(
        create_df(spark, rows, "name string, ts int, a double, b double"),
        ["name"],
        "ts",
    ).numbered()
    is_current_sql = "if(ts = 9, NULL, from_end <= 12)"
    expected = sorted(
        Samples.per_key(timeline, ["a", "b"], is_current_sql).histograms().collect()
    )

    materialized_dfs = []
    monkeypatch.setattr(samples, "RUN_ROWS", 60)
    monkeypatch.setattr(
        samples,
        "materialize",
        lambda runs_df: materialized_dfs.append(materialize(runs_df))
        or materialized_dfs[-1],
    )
    stored_samples = Samples.per_key(
        timeline.materialized(columnar=True), ["a", "b"], is_current_sql
    )
    assert {run.name for runs_df in materialized_dfs for run in runs_df.collect()} == {
        "large"
    }
    assert sorted(stored_samples.histograms().collect()) == expected
