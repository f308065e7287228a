"""Hyperparameters for the price direction models."""

from dataclasses import dataclass


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient-boosted trees with log loss, using at most ``bins`` bins per feature.

    ``min_leaf_rows`` is the minimum number of rows per leaf in the pooled model.
    """

    trees: int = 600
    depth: int = 4
    learning_rate: float = 0.03
    row_sample: float = 0.9
    feature_sample: float = 0.9
    seed: int = 42
    bins: int = 32
    min_leaf_rows: int = 20


FULL_MODEL = BoostingSettings()
# For trial runs of a job on a directory of tables when no trained model is available.
QUICK_MODEL = BoostingSettings(trees=10)
