"""Test the population stability index on known cases, and exact and approximate quantiles against NumPy."""

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from tests.comparison import run_sql
from tests.helpers import column
from tickvane.operators.samples import Samples
from tickvane.operators.timeline import Timeline
from tickvane.plans.drift_sql import MONITORED_VALUES

DECILES = np.linspace(0, 1, 11)


def test_quantiles_are_exact_when_sample_spans_many_partitions(spark):
    rng, num_rows = np.random.default_rng(0), 200_003
    feature_values = {
        "trending": np.arange(num_rows) + rng.normal(0, 5, num_rows),
        "mostly_zero": rng.normal(0, 1, num_rows) * (rng.random(num_rows) < 0.3),
        "heavy_tailed": rng.standard_cauchy(num_rows),
    }
    df = spark.createDataFrame(
        pa.table(
            {
                "key": np.zeros(num_rows, int),
                "at": np.arange(num_rows),
                **feature_values,
            }
        )
    )
    timeline = Timeline.of(df, ["key"], "at").numbered()
    assert timeline.long is not None
    bin_edges = {
        row.feature: row.edges
        for row in Samples.per_key(timeline, list(feature_values), "false")
        .edges()
        .collect()
    }
    assert bin_edges == {
        name: approx(np.unique(np.quantile(values, DECILES)), rel=1e-12)
        for name, values in feature_values.items()
    }


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def monitored(request) -> tuple[str, dict]:
    """Return a data directory and its pooled feature values, keyed by (feature, recent)."""
    data_dir = request.getfixturevalue(request.param)
    grouped = (
        run_sql(MONITORED_VALUES, data_dir)
        .to_pandas()
        .groupby(["feature", "recent"])["value"]
    )
    return data_dir, {key: values.to_numpy() for key, values in grouped}
