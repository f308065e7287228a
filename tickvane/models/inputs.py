"""Prepare model inputs by validating, aligning and scaling feature columns."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvane.errors import MissingFeaturesError
from tickvane.functions.indicators import FEATURES
from tickvane.functions.values import is_finite_sql
from tickvane.operators.joins import skew_safe_join

logger = logging.getLogger(__name__)


def _find_missing_features(df: DataFrame, features: Sequence[str]) -> list[str]:
    available_cols = set(df.columns)
    return [name for name in features if name not in available_cols]


def require_features(df: DataFrame, features: Sequence[str]) -> None:
    """Raise ``MissingFeaturesError`` listing any features that are missing from ``df``."""
    if missing := _find_missing_features(df, features):
        raise MissingFeaturesError(
            f"The model needs features that the rows lack: {', '.join(missing)}"
        )


def select_available_features(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Select the key columns and the available features in model input order, warning about missing features."""
    if missing := _find_missing_features(df, features):
        logger.warning("The rows lack these features of the model: %s", missing)
    return df.select(*keys, *(name for name in features if name not in missing))


def align_with_runs(latest_df: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Align each series' feature values with each stored run's input order, warning about runs with unknown features.

    Each series is unpivoted to one row per ``slot``, the feature's 1-based position in ``FEATURES``, and joined to the
    runs' exploded feature lists on that key. Unknown features map to slot 0, whose value is null.
    """
    known_features = F.lit(list(FEATURES))
    missing_df = model_runs.select(
        "run_id", F.array_except("feature_cols", known_features).alias("missing")
    )
    for run_id, missing in missing_df.where("size(missing) > 0").toLocalIterator():
        logger.warning(
            "Run %s needs features that are not computed: %s", run_id, missing
        )

    slots = F.transform(
        "feature_cols",
        lambda name: F.coalesce(F.array_position(known_features, name), F.lit(0)),
    )
    run_features_df = model_runs.select(
        "run_id", slots.alias("slots"), F.posexplode("feature_cols")
    ).selectExpr(
        "run_id",
        "pos + 1 AS list_no",
        "col AS feature",
        "int(slots[pos]) AS slot",
        "if(slots[pos] > 0, size(array_remove(slice(slots, 1, pos + 1), 0L)), NULL) AS input_no",
    )
    values_df = latest_df.select(
        "series_id",
        F.posexplode(F.array(F.lit(None), *FEATURES)).alias("slot", "feature_value"),
    )
    return skew_safe_join(
        values_df,
        run_features_df,
        ["slot"],
        fact_count=run_features_df.count(),
        spread_by="series_id",
    ).selectExpr(
        "run_id",
        "series_id",
        "list_no",
        "feature",
        "slot > 0 AS present",
        "input_no",
        "feature_value",
    )


@dataclass(frozen=True)
class Scaling:
    """Training mean and scale of each feature, in input order. Both are None if there were no training values."""

    features: list[str]
    means: list[float | None]
    scales: list[float | None]
    training_rows: int

    @classmethod
    def fit(
        cls, training_df: DataFrame, features: Sequence[str] = FEATURES
    ) -> "Scaling":
        """Compute each feature's mean and scale. The scale is the population standard deviation, or 1 if constant."""
        require_features(training_df, features)
        finite_df = training_df.selectExpr(
            *(f"if({is_finite_sql(name)}, {name}, NULL) AS {name}" for name in features)
        )
        means_sql = ", ".join(
            f"if(min({name}) = max({name}), min({name}), avg({name}))"
            for name in features
        )
        scales_sql = ", ".join(
            f"if(min({name}) = max({name}), 1D, stddev_pop({name}))"
            for name in features
        )
        [statistics] = finite_df.selectExpr(
            f"array({means_sql})", f"array({scales_sql})", "count(*)"
        ).collect()
        return cls(list(features), *statistics)

    def columns(self) -> dict[str, Column]:
        """Return a standardised column expression for each feature, keyed by ``z_<feature>``."""
        return {
            f"z_{name}": F.try_divide(F.col(name) - F.lit(mean), F.lit(scale))
            for name, mean, scale in zip(
                self.features, self.means, self.scales, strict=True
            )
        }
