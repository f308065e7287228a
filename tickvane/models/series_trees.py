"""Gradient-boosted trees for a single series, or for all series pooled.

Spark ML runs several cluster-wide jobs per tree, which is too expensive for thousands of series. This module
implements second-order boosting on binned features instead (Friedman, Hastie and Tibshirani, "Additive logistic
regression", 2000). ``TreeEnsemble`` trains only on histograms, which are additive over any partitioning of the
rows, so a series gets the same model whether it is processed by one task or by thousands.

Trees are complete and stored in level order. A split is encoded as ``feature * bins + bin`` and sends rows in
higher bins to the right, so a split at the last bin sends all of a node's rows to the left.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from tickvane.models.settings import BoostingSettings

MODEL_FIELDS = {
    "mean": "array<double>",
    "scale": "array<double>",
    "cuts": "array<double>",
    "base_rate": "double",
    "depth": "bigint",
    "splits": "array<int>",
    "leaves": "array<float>",
}

# The L2 penalty on leaf values, and the minimum hessian sum required in each child of a split.
_LEAF_PENALTY = 1.0
_MIN_CURVATURE = 1.0
# Gradients are quantised to this many steps per unit, so their sums are exact regardless of summation order.
_GRADIENT_STEPS = 2.0**20

# (row, tree) pairs per traversal batch, small enough to fit in the CPU cache.
_WALKS_AT_ONCE = 65_536


class TreeSubsample(NamedTuple):
    """One tree's subsample: the rows whose hash times ``factor`` is at most ``limit``, and the given ``features``."""

    factor: np.uint64
    limit: np.uint64
    features: np.ndarray

    def includes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows in this subsample."""
        return hashes.view(np.uint64) * self.factor <= self.limit


def draw_subsamples(
    settings: BoostingSettings, feature_count: int
) -> list[TreeSubsample]:
    """Draw a row and feature subsample for each tree, deterministically from the seed."""
    rng = np.random.default_rng(settings.seed)
    limit = np.uint64(int(settings.row_sample * 2**64) - 1)
    n_sampled = max(1, int(settings.feature_sample * feature_count))
    return [
        TreeSubsample(
            rng.integers(2**64, dtype=np.uint64) | 1,
            limit,
            rng.permutation(feature_count)[:n_sampled],
        )
        for _ in range(settings.trees)
    ]


def standardise_features(
    inputs: np.ndarray, mean: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Standardise the features, replacing non-finite values (e.g. overflow from extreme prices) with 0, the mean."""
    with np.errstate(all="ignore"):
        return np.nan_to_num((inputs - mean) / scale, posinf=0, neginf=0)


def bin_features(scaled: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Return bin indices of shape (features, rows). A value's index is the number of its feature's cuts below it."""
    dtype = np.min_scalar_type(cuts.shape[1])
    columns = np.ascontiguousarray(scaled.T)
    return np.array(
        [
            (column > edges[:, None]).sum(0, dtype=dtype)
            for edges, column in zip(cuts, columns, strict=True)
        ]
    )


def margin_to_probability(
    base_rate: float | np.ndarray, margin: np.ndarray
) -> np.ndarray:
    """Convert a margin to a probability by multiplying the base odds by exp(margin). A rate of 0 or 1 is unchanged."""
    with np.errstate(over="ignore"):
        return base_rate / (base_rate + (1 - base_rate) * np.exp(-margin))


def compute_derivatives(predicted: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Pack each row's gradient (real part) and hessian (imaginary part) together, so one addition sums both."""
    derivatives = np.empty(len(labels), complex)
    derivatives.real = np.rint((predicted - labels) * _GRADIENT_STEPS) * (
        1 / _GRADIENT_STEPS
    )
    derivatives.imag = np.rint(predicted * (1 - predicted) * _GRADIENT_STEPS) * (
        1 / _GRADIENT_STEPS
    )
    return derivatives


def _structure_score(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return gradient**2 / (hessian + _LEAF_PENALTY)


def _find_best_splits(
    cum_hist: np.ndarray, bins: int, below_min_rows: np.ndarray | None = None
) -> np.ndarray:
    """Return each node's best split index, given the cumulative derivative sums by feature and bin in ``cum_hist``.

    Without a ``below_min_rows`` mask, a split is rejected if either child's hessian sum is too small.
    """
    splittable = np.flatnonzero(
        cum_hist.imag[:, -1] >= (2 * _MIN_CURVATURE if below_min_rows is None else 0)
    )
    gradient = cum_hist.real[splittable]
    hessian = cum_hist.imag[splittable]
    right_hessian = hessian[:, -1:] - hessian
    score = _structure_score(gradient, hessian)
    score += _structure_score(gradient[:, -1:] - gradient, right_hessian)
    invalid = (
        np.minimum(hessian, right_hessian) < _MIN_CURVATURE
        if below_min_rows is None
        else below_min_rows[splittable]
    )
    invalid[:, bins - 1] = False
    np.copyto(score, -1, where=invalid)
    best_splits = np.full(len(cum_hist), bins - 1)
    best_splits[splittable] = score.argmax(1)
    return best_splits


def _sum_child_derivatives(cum_hist: np.ndarray, best_splits: np.ndarray) -> np.ndarray:
    """Return the derivative sums of each node's left and right child."""
    left_sums = cum_hist[np.arange(len(best_splits)), best_splits]
    return np.column_stack([left_sums, cum_hist[:, -1] - left_sums])


def _newton_steps(child_sums: np.ndarray, settings: BoostingSettings) -> np.ndarray:
    return (
        (-settings.learning_rate * child_sums.real / (child_sums.imag + _LEAF_PENALTY))
        .astype(np.float32)
        .ravel()
    )


class TreeEnsemble:
    """An ensemble being trained. ``min_leaf_rows`` replaces the minimum hessian sum per leaf with a minimum row count."""

    def __init__(
        self,
        base_rate: float,
        settings: BoostingSettings,
        min_leaf_rows: int | None = None,
    ) -> None:
        self.base_rate = base_rate
        self._settings = settings
        self._min_leaf_rows = min_leaf_rows
        self.splits = np.zeros((settings.trees, 2**settings.depth - 1), np.int32)
        self.gains = np.zeros(self.splits.shape)
        self.leaves = np.zeros((settings.trees, 2**settings.depth), np.float32)

    def grow(self, tree_index: int, draw: TreeSubsample, histogram: np.ndarray) -> None:
        """Choose one level's splits from a histogram of gradient, hessian and row count by node, feature and bin.

        The last level also sets the leaf values.
        """
        bins = self._settings.bins
        n_nodes = histogram.shape[1]
        below_min_rows = None
        gradient, hessian, row_counts = histogram.cumsum(3).reshape(3, n_nodes, -1)
        if self._min_leaf_rows is not None:
            below_min_rows = (
                np.minimum(row_counts, row_counts[:, -1:] - row_counts)
                < self._min_leaf_rows
            )
        cum_hist = gradient + 1j * hessian
        best_splits = _find_best_splits(cum_hist, bins, below_min_rows)
        child_sums = _sum_child_derivatives(cum_hist, best_splits)
        level = slice(n_nodes - 1, 2 * n_nodes - 1)
        self.splits[tree_index, level] = (
            draw.features[best_splits // bins] * bins + best_splits % bins
        )
        self.gains[tree_index, level] = _structure_score(
            child_sums.real, child_sums.imag
        ).sum(1) - _structure_score(gradient[:, -1], hessian[:, -1])
        if 2 * n_nodes == self.leaves.shape[1]:
            self.leaves[tree_index] = _newton_steps(child_sums, self._settings)

    def fields(self, mean: np.ndarray, scale: np.ndarray, cuts: np.ndarray) -> dict:
        """Return the model as a dict keyed by ``MODEL_FIELDS``."""
        tree_fields = (
            self.base_rate,
            self._settings.depth,
            self.splits.ravel(),
            self.leaves.ravel(),
        )
        return dict(
            zip(MODEL_FIELDS, (mean, scale, cuts.ravel(), *tree_fields), strict=True)
        )


def route_to_nodes(
    codes: np.ndarray, splits: np.ndarray, bins: int, levels: int
) -> np.ndarray:
    """Return the node reached at depth ``levels``, by tree and row. ``splits`` has one array row per tree."""
    feature, last_left_bin = np.divmod(splits[:, : 2**levels - 1].T, bins)
    goes_right = (
        codes.take(feature, axis=0)
        > last_left_bin.astype(codes.dtype, order="C")[:, :, None]
    )
    nodes = np.zeros((len(splits), codes.shape[1]), np.min_scalar_type(2**levels))
    path = []
    for level in range(levels):
        decisions = goes_right[2**level - 1 : 2 ** (level + 1) - 1]
        # Each earlier branch selects half of the level's nodes. Bitwise selection is much cheaper than index lookups.
        for went_right in path:
            lower = decisions[: len(decisions) // 2]
            upper = decisions[len(decisions) // 2 :]
            decisions = lower ^ ((lower ^ upper) & went_right)
        path.append(decisions[0])
        nodes += nodes + decisions[0].view(np.uint8)
    return nodes


def iter_leaf_values(
    codes: np.ndarray, splits: np.ndarray, leaves: np.ndarray, bins: int
) -> Iterator[np.ndarray]:
    """Yield each tree's contribution to the margin of every row."""
    depth = splits.shape[1].bit_length()
    batch_size = 1 + _WALKS_AT_ONCE // (1 + codes.shape[1])
    for start in range(0, len(splits), batch_size):
        leaf_ids = route_to_nodes(
            codes, splits[start : start + batch_size], bins, depth
        ).astype(np.intp)
        yield from (
            values[nodes]
            for values, nodes in zip(
                leaves[start : start + batch_size], leaf_ids, strict=True
            )
        )


def iter_staged_margins(model: Mapping, inputs: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the margin of every row after each tree. The same array is updated in place on each iteration."""
    cuts = model["cuts"].reshape(inputs.shape[1], -1)
    leaves = model["leaves"].reshape(-1, 2 ** int(model["depth"]))
    codes = bin_features(
        standardise_features(inputs, model["mean"], model["scale"]), cuts
    )
    margin = np.zeros(len(inputs))
    splits = model["splits"].reshape(-1, leaves.shape[1] - 1)
    for values in iter_leaf_values(
        codes, splits, leaves.astype(float), cuts.shape[1] + 1
    ):
        margin += values
        yield margin


def predict(model: Mapping, inputs: np.ndarray) -> np.ndarray:
    """Return the probability of label 1 for each row."""
    *_, margin = np.zeros(len(inputs)), *iter_staged_margins(model, inputs)
    return margin_to_probability(model["base_rate"], margin)


def fit(
    inputs: np.ndarray,
    labels: np.ndarray,
    hashes: np.ndarray,
    settings: BoostingSettings,
) -> dict:
    """Train a model within a single task and return its ``MODEL_FIELDS``. ``hashes`` are 64-bit row identifiers."""
    return fit_many([(inputs, labels, hashes)], settings)[0]


def fit_many(
    series: Sequence[tuple[np.ndarray, np.ndarray, np.ndarray]],
    settings: BoostingSettings,
) -> list[dict]:
    """Run ``fit`` for a batch of series, sharing array operations whose fixed overhead would dominate a short series."""
    inputs, labels, hashes = zip(*series, strict=True)
    scalings, codes = zip(
        *(_preprocess_series(series_inputs, settings.bins) for series_inputs in inputs),
        strict=True,
    )
    models = [TreeEnsemble(series_labels.mean(), settings) for series_labels in labels]
    bins = settings.bins
    splits = np.array([model.splits for model in models])
    leaves = np.array([model.leaves for model in models])
    series_index = np.repeat(np.arange(len(models)), list(map(len, labels)))
    codes, labels, hashes = (
        np.hstack(codes).T.copy(),
        np.concatenate(labels),
        np.concatenate(hashes),
    )
    base_rates = np.array([model.base_rate for model in models])[series_index]
    margin = np.zeros(len(labels))
    row_offsets = np.arange(len(labels)) * codes.shape[1]
    hist_buffer = np.empty(leaves[:, 0].size // 2 * codes.shape[1] * bins, complex)

    for tree_index, draw in enumerate(draw_subsamples(settings, codes.shape[1])):
        derivatives = compute_derivatives(
            margin_to_probability(base_rates, margin), labels
        )
        sampled = draw.includes(hashes)
        nodes = series_index
        cum_hist = _cumulative_histograms(
            codes, derivatives, nodes, sampled, draw, len(models), bins
        )
        for level in range(settings.depth):
            best_splits = _find_best_splits(cum_hist, bins)
            child_sums = _sum_child_derivatives(cum_hist, best_splits)
            feature = draw.features[best_splits // bins]
            last_left_bin = best_splits % bins
            level_splits = (feature * bins + last_left_bin).reshape(len(models), -1)
            splits[:, tree_index, 2**level - 1 : 2 ** (level + 1) - 1] = level_splits
            goes_right = (
                codes.ravel()[row_offsets + feature[nodes]]
                > last_left_bin.astype(codes.dtype)[nodes]
            )
            if level + 1 < settings.depth:
                # Histogram subtraction: build the child with the smaller hessian sum and derive its sibling from the parent.
                smaller_child = child_sums.imag.argmin(1)
                parents = np.arange(len(cum_hist))
                row_mask = sampled & (goes_right == smaller_child.astype(bool)[nodes])
                child_hist = _cumulative_histograms(
                    codes, derivatives, nodes, row_mask, draw, len(cum_hist), bins
                )
                sibling_hist = cum_hist - child_hist
                cum_hist = hist_buffer[: 2 * cum_hist.size].reshape(
                    2 * len(cum_hist), -1
                )
                (
                    cum_hist[2 * parents + smaller_child],
                    cum_hist[2 * parents + 1 - smaller_child],
                ) = (child_hist, sibling_hist)
            nodes = 2 * nodes + goes_right
        leaf_values = _newton_steps(child_sums, settings)
        leaves[:, tree_index] = leaf_values.reshape(len(models), -1)
        margin += leaf_values[nodes]

    for model, model_splits, model_leaves in zip(models, splits, leaves, strict=True):
        model.splits, model.leaves = model_splits, model_leaves
    return [
        model.fields(*scaling) for model, scaling in zip(models, scalings, strict=True)
    ]


def _preprocess_series(
    inputs: np.ndarray, bins: int
) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Return a series' mean, scale and quantile cuts, along with the bin indices of its rows.

    Mean and scale are rounded to single precision so that they are also independent of row order.
    """
    with np.errstate(all="ignore"):
        stddev = np.where(inputs.min(0) == inputs.max(0), 1.0, inputs.std(0))
        mean, scale = np.float32([inputs.mean(0), stddev]).astype(float)
    scaled = standardise_features(inputs, mean, scale)
    rank, remainder = np.divmod((len(inputs) - 1) * np.arange(1, bins), bins)
    lower, upper = np.sort(scaled, axis=0).take([rank, rank + 1], axis=0, mode="clip")
    cuts = lower.T + (upper - lower).T * (remainder / bins)
    return (mean, scale, cuts), bin_features(scaled, cuts)


def _cumulative_histograms(
    codes: np.ndarray,
    weights: np.ndarray,
    nodes: np.ndarray,
    wanted: np.ndarray,
    draw: TreeSubsample,
    count: int,
    bins: int,
) -> np.ndarray:
    """Build cumulative weight histograms by sampled feature for ``count`` nodes, using the rows in the ``wanted`` mask."""
    row_indices = np.flatnonzero(wanted)
    width = len(draw.features) * bins
    codes = codes.take(row_indices, axis=0)
    weights = weights[row_indices]
    node_offsets = nodes[row_indices] * width
    sums = np.zeros(count * width, complex)
    for position, feature in enumerate(draw.features):
        np.add.at(sums[position * bins :], node_offsets + codes[:, feature], weights)
    return sums.reshape(-1, bins).cumsum(1).reshape(count, width)
