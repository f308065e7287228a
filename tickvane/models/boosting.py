"""Grows ``series_trees`` on rows that are spread over the cluster, for one model or for several in the same jobs.

Rows are binned once and cached as blocks of under 30 bytes a row. Each pass over them is one job that sums the
histograms of all blocks per model; only those sums and the chosen splits pass through the submitting process.
"""

import gc
import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import combinations, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row

from tickvane.models import series_trees
from tickvane.models import settings as settings_module
from tickvane.models.series_trees import (
    TreeSubsample,
    TreeEnsemble,
    bin_features,
    compute_derivatives,
    iter_leaf_values,
    route_to_nodes,
    margin_to_probability,
)
from tickvane.models.settings import BoostingSettings
from tickvane.session import workspace

# Tasks get these modules with their functions, so executors need no copy of the package.
for module in (settings_module, series_trees, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(module)

_PIECE_SCHEMA = "number int, codes binary, labels binary, hashes binary"
# Rows are dealt to the tasks in small pieces, which each task joins into blocks that suit the processor's cache.
_PIECE_ROWS = 4096
_BLOCK_ROWS = 65_536
# Added to each row's curvature, this counts the rows in the same sum. A block's curvature is lower, and stays exact.
_ROW_MARK = _BLOCK_ROWS / 2

# Rows per task: the least worth a task in each of thousands of passes, and the most to cache as one partition.
_MIN_TASK_ROWS = 150_000
_MAX_TASK_ROWS = 4_000_000
# Up to this many histograms are added where they are collected; more are summed by a shuffle first.
_COLLECTED_HISTOGRAMS = 256
# The most combinations of nodes from several trees that share one histogram.
_JOINT_NODES = 512
# The most bytes of histograms over pairs of features that the tasks of one pass may return together.
_PAIRED_BYTES = 64 * 1024 * 1024
# Every so many cached states of the blocks, one is written to the workspace, which keeps their lineage short.
_STATES_PER_CHECKPOINT = 8

# A model's number, and the bin numbers, labels, hashes and margins of some of its rows.
_Block = tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray | float]


class _TreeLevel(NamedTuple):
    """A level of a tree whose splits are to be chosen."""

    tree: int
    level: int
    draw: TreeSubsample


def to_feature_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """The columns side by side, with NaN for null."""
    return np.array([values.to_numpy(zero_copy_only=False) for values in columns]).T


def num_tasks_per_pass(row_count: int, cores: int) -> int:
    """The number of tasks in a pass over so many rows."""
    waves = math.ceil(row_count / (cores * _MAX_TASK_ROWS))
    return max(1, min(row_count // _MIN_TASK_ROWS, cores * waves))


def grow_trees(
    rows: DataFrame,
    row_count: int,
    features: Sequence[str],
    cuts: np.ndarray,
    settings: BoostingSettings,
    min_leaf_rows: int | None = None,
    *,
    scaling: tuple = (0.0, 1.0),
    staggered: bool = False,
    trees_per_state: int = 10,
) -> list[TreeEnsemble]:
    """A model for each ``number`` in ``rows``, grown on all its rows, whose ``features`` are cut at ``cuts[number]``.

    The features are first standardised by the means and scales in ``scaling``. The rows also have a ``label``, and a
    ``hash`` by which each tree samples them.

    A pass chooses one level of one tree. If ``staggered``, it also chooses a higher level in each of the next trees,
    so that every pass finishes a tree. A tree's last splits and its leaves then still follow from all trees before it,
    while the splits n levels higher do not know the last n of them. Otherwise, a pass chooses two levels of its tree
    where that needs little memory, which halves the passes and changes no split.

    The cached margins are renewed after ``trees_per_state`` trees; in between, each pass adds the trees they lack.
    """
    workspace(rows.sparkSession)
    tasks = num_tasks_per_pass(
        row_count, rows.sparkSession.sparkContext.defaultParallelism
    )
    pieces = rows.mapInArrow(
        partial(_pieces, list(features), scaling, cuts), _PIECE_SCHEMA
    )
    dealt = pieces.repartition(tasks).sortWithinPartitions("number").rdd
    states = [
        dealt.mapPartitions(partial(_assemble_blocks, settings.bins)).persist(
            StorageLevel.MEMORY_AND_DISK
        )
    ]
    applied = 0
    try:
        tallies = states[0].map(
            lambda block: (block[0], np.array([block[2].sum(), len(block[2])]))
        )
        counts = sorted(_summed(tallies, len(cuts)).items())
        models = [
            TreeEnsemble(rises / size, settings, min_leaf_rows)
            for _, (rises, size) in counts
        ]
        paired = (
            not staggered
            and min_leaf_rows is None
            and _can_pair_levels(settings, len(features), tasks * len(models))
        )
        for steps in _plan_passes(settings, len(features), staggered, paired):
            finished = steps[0].tree
            if finished - applied == trees_per_state:
                advance = partial(
                    _update_margins,
                    _get_pending_trees(models, applied, finished, finished),
                    settings.bins,
                )
                states.append(
                    states[-1].map(advance).persist(StorageLevel.MEMORY_AND_DISK)
                )
                if applied % (trees_per_state * _STATES_PER_CHECKPOINT) == 0:
                    states[-1].checkpoint()
                applied = finished
            recent = _get_pending_trees(models, applied, finished, steps[-1].tree + 1)
            tally, grow = (
                (_compute_paired_histograms, _choose_paired_splits)
                if paired
                else (_compute_histograms, _choose_splits)
            )
            per_block = states[-1].map(partial(tally, recent, steps, settings.bins))
            for number, histograms in _summed(per_block, len(models)).items():
                grow(models[number], steps, histograms)
            if len(states) > 1:
                states.pop(0).unpersist()
    finally:
        for state in states:
            state.unpersist()
    return models


def _can_pair_levels(
    settings: BoostingSettings, feature_count: int, copies: int
) -> bool:
    """Whether so many copies of the ``_paired_histograms`` are small enough for one pass."""
    pairs = max(
        (
            math.comb(len(draw.features), 2)
            for draw in series_trees.draw_subsamples(settings, feature_count)
        ),
        default=0,
    )
    cells = pairs * 4 ** ((settings.depth - 1) // 2) * settings.bins**2
    return 0 < copies * cells * np.dtype(complex).itemsize <= _PAIRED_BYTES


def _plan_passes(
    settings: BoostingSettings, feature_count: int, staggered: bool, paired: bool
) -> list[list[_TreeLevel]]:
    """The steps of each pass, which belong to consecutive trees or, if ``paired``, to consecutive levels."""
    passes: dict[int, list[_TreeLevel]] = {}
    for tree, draw in enumerate(series_trees.draw_subsamples(settings, feature_count)):
        for level in range(settings.depth):
            turn = tree * (1 if staggered else settings.depth) + (
                level // 2 if paired else level
            )
            passes.setdefault(turn, []).append(_TreeLevel(tree, level, draw))
    return list(passes.values())


def _get_pending_trees(
    models: Sequence[TreeEnsemble], applied: int, finished: int, begun: int
) -> list[tuple]:
    """Per model: its base rate, the splits of the trees that the cached margins lack, and the leaves of those done."""
    return [
        (model.base_rate, model.splits[applied:begun], model.leaves[applied:finished])
        for model in models
    ]


def _pieces(
    features: list[str],
    scaling: tuple,
    cuts: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rows of ``_PIECE_SCHEMA``, each with some binned rows of one model."""
    for batch in batches:
        pieces = []
        for number in batch["number"].unique().to_pylist():
            own = batch.filter(batch["number"].to_numpy() == number)
            inputs = to_feature_matrix(own.select(features).columns)
            codes = bin_features(
                series_trees.standardise_features(inputs, *scaling), cuts[number]
            )
            arrays = {
                "codes": codes,
                "labels": np.asarray(own["label"], np.int8),
                "hashes": own["hash"].to_numpy(),
            }
            for first in range(0, len(own), _PIECE_ROWS):
                stored = {
                    name: values[..., first : first + _PIECE_ROWS].tobytes()
                    for name, values in arrays.items()
                }
                pieces.append({"number": pa.scalar(number, pa.int32()), **stored})
        if pieces:
            yield pa.RecordBatch.from_pylist(pieces)


def _assemble_blocks(bins: int, pieces: Iterable[Row]) -> Iterator[_Block]:
    """Pieces that are sorted by model, joined into blocks."""

    def joined(held: list[Row]) -> _Block:
        codes = [
            np.frombuffer(row.codes, np.min_scalar_type(bins - 1)).reshape(
                -1, len(row.labels)
            )
            for row in held
        ]
        labels, hashes = (
            b"".join(row[name] for row in held) for name in ("labels", "hashes")
        )
        return (
            held[0].number,
            np.hstack(codes),
            np.frombuffer(labels, np.int8),
            np.frombuffer(hashes, np.int64),
            0.0,
        )

    for _, own in groupby(pieces, lambda row: row.number):
        held, size = [], 0
        for piece in own:
            if size + len(piece.labels) > _BLOCK_ROWS:
                yield joined(held)
                held, size = [], 0
            held.append(piece)
            size += len(piece.labels)
        yield joined(held)


def _update_margins(recent: list[tuple], bins: int, block: _Block) -> _Block:
    """The block with the finished ones of the ``recent`` trees added to its margins."""
    number, codes, labels, hashes, margin = block
    _, splits, leaves = recent[number]
    margin = np.full(len(labels), margin)
    for values in iter_leaf_values(
        codes, splits[: len(leaves)], leaves.astype(float), bins
    ):
        margin += values
    return number, codes, labels, hashes, margin


def _compute_histograms(
    recent: list[tuple], steps: list[_TreeLevel], bins: int, block: _Block
) -> tuple[int, np.ndarray]:
    """A block's model, and its gradient, curvature and rows by node of all steps, drawn feature and bin.

    Rows are summed once for several steps, by their combination of nodes, in which 0 stands for a row not drawn.
    """
    number, codes, labels, hashes, margin = _update_margins(recent, bins, block)
    base_rate, splits, leaves = recent[number]
    weights = compute_derivatives(margin_to_probability(base_rate, margin), labels)
    weights.imag += _ROW_MARK
    waiting = list(zip(steps, splits[len(leaves) :], strict=True))
    sums = []
    while waiting:
        together, joint, size = [], np.zeros(len(labels), np.int32), 1
        while waiting and (
            not together or size * (2 ** waiting[0][0].level + 1) <= _JOINT_NODES
        ):
            step, own = waiting.pop(0)
            joint *= 2**step.level + 1
            joint += (
                route_to_nodes(codes, own[None], bins, step.level)[0] + 1
            ) * step.draw.includes(hashes)
            size *= 2**step.level + 1
            together.append(step)
        table = np.zeros((len(codes), size * bins), complex)
        starts = (joint * bins).astype(np.intp)
        for feature in {feature for step in together for feature in step.draw.features}:
            np.add.at(table[feature], starts + codes[feature], weights)
        for step in together:
            table = table.reshape(len(codes), 2**step.level + 1, -1, bins)
            sums.append(table[:, 1:].sum(2)[step.draw.features].swapaxes(0, 1))
            table = table.sum(1)
    marked = np.concatenate(sums)
    rows = np.floor(marked.imag / _ROW_MARK)
    return number, np.array([marked.real, marked.imag - rows * _ROW_MARK, rows])


def _choose_splits(
    model: TreeEnsemble, steps: list[_TreeLevel], histograms: np.ndarray
) -> None:
    """Choose the splits of all steps from their summed ``_histograms``."""
    ends = np.cumsum([2**step.level for step in steps])
    for step, histogram in zip(
        steps, np.split(histograms, ends[:-1], axis=1), strict=True
    ):
        model.grow(step.tree, step.draw, histogram)


def _compute_paired_histograms(
    recent: list[tuple], steps: list[_TreeLevel], bins: int, block: _Block
) -> tuple[int, np.ndarray]:
    """A block's model, and its ``derivatives`` by pair of drawn features, node of the first step, and both bins."""
    number, codes, labels, hashes, margin = _update_margins(recent, bins, block)
    (base_rate, splits, _), (_, level, draw) = recent[number], steps[0]
    weights = compute_derivatives(margin_to_probability(base_rate, margin), labels)
    weights[~draw.includes(hashes)] = 0
    nodes = route_to_nodes(codes, splits[-1:], bins, level)[0].astype(np.intp)
    drawn = codes[draw.features]
    table = np.zeros((math.comb(len(drawn), 2), 2**level, bins, bins), complex)
    histograms = iter(table)
    cells = np.empty_like(nodes)
    for place, first in enumerate(drawn[:-1]):
        starts = (nodes * bins + first) * bins
        for second in drawn[place + 1 :]:
            np.add.at(
                next(histograms).ravel(), np.add(starts, second, out=cells), weights
            )
    return number, table


def _choose_paired_splits(
    model: TreeEnsemble, steps: list[_TreeLevel], table: np.ndarray
) -> None:
    """Choose two levels: whichever feature splits a node, its pairs with the others hold both children's histograms."""
    (tree, level, draw), bins = steps[0], table.shape[-1]
    pairs = dict(zip(combinations(draw.features, 2), table, strict=True))
    pairs |= {
        (second, first): sums.swapaxes(1, 2) for (first, second), sums in pairs.items()
    }

    def grow(sums: np.ndarray) -> None:
        model.grow(tree, draw, np.array([sums.real, sums.imag, np.zeros(sums.shape)]))

    parents = np.stack(
        [
            pairs[pair].sum(2)
            for pair in zip(draw.features, np.roll(draw.features, 1), strict=True)
        ],
        1,
    )
    grow(parents)
    if len(steps) > 1:
        left = np.empty_like(parents)
        for node in range(len(parents)):
            chosen, last_left_bin = divmod(
                model.splits[tree, 2**level - 1 + node], bins
            )
            for place, feature in enumerate(draw.features):
                sums = (
                    np.diag(parents[node, place])
                    if feature == chosen
                    else pairs[chosen, feature][node]
                )
                left[node, place] = sums[: last_left_bin + 1].sum(0)
        grow(np.stack([left, parents - left], 1).reshape(-1, *parents.shape[1:]))


def _freeze_gc() -> None:
    """Exempt a worker's loaded libraries from garbage collection, which would else search them after every task."""
    if gc.get_freeze_count() < len(gc.get_objects()):
        gc.collect()
        gc.freeze()


def _sum_partition(
    arrays: Iterable[tuple[int, np.ndarray]],
) -> Iterable[tuple[int, np.ndarray]]:
    _freeze_gc()
    return _sum_by_key(arrays).items()


def _sum_by_key(arrays: Iterable[tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    sums: dict[int, np.ndarray] = {}
    for number, array in arrays:
        sums[number] = sums.get(number, 0) + array
    return sums


def _summed(arrays: RDD, model_count: int) -> dict[int, np.ndarray]:
    """The sum of the arrays that are paired with each model's number."""
    sums = arrays.mapPartitions(_sum_partition)
    tasks = arrays.getNumPartitions()
    if tasks * model_count > _COLLECTED_HISTOGRAMS:
        sums = sums.reduceByKey(np.add, min(tasks, model_count))
    return _sum_by_key(sums.collect())
