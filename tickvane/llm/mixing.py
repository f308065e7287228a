"""Temperature-based source mixing: a source with token share s gets a weight proportional to s ** exponent.

Exponent 1 keeps the natural distribution and exponent 0 weights all sources equally. Each source is sampled in epochs,
with its blocks reshuffled every epoch, until it reaches its token quota. The sampling plan is computed from token
counts alone and has one row per source, so documents are only filtered and replicated within their partitions.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvane.llm.frames import pack_rows, uniform_hash, unpack_rows
from tickvane.operators.joins import skew_safe_join
from tickvane.session import materialize

_BISECTION_ITERATIONS = 50


@dataclass(frozen=True)
class MixSettings:
    """Configuration for source mixing.

    The exponent is lowered from 1 until the entropy of the weights reaches ``target_entropy`` (a fraction of the
    entropy of uniform weights), subject to no source exceeding ``max_epochs`` epochs. ``budget`` is the output size as
    a multiple of the corpus token count.
    """

    target_entropy: float = 0.95
    max_epochs: float = 4.0
    budget: float = 1.0
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "The budget must be positive, and cannot need more epochs than are allowed."
            )


def solve_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, settings: MixSettings
) -> float:
    """Find the mixing exponent for a corpus in which ``source_counts[i]`` sources have ``sizes[i]`` tokens each."""
    if source_counts.sum() < 2:
        return 1.0
    shares = sizes / (sizes.astype(float) @ source_counts)

    def compute_weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ source_counts)

    def is_below_target_entropy(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent)))
            @ source_counts
        )
        return entropy < settings.target_entropy * np.log(source_counts.sum())

    def is_within_max_epochs(exponent: float) -> bool:
        return (
            settings.budget * compute_weights(exponent) / shares
        ).max() <= settings.max_epochs

    return max(
        _bisect_min_exponent(is_below_target_entropy),
        _bisect_min_exponent(is_within_max_epochs),
    )


def _bisect_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Binary search for the smallest exponent in [0, 1] that satisfies ``predicate``. Return 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_ITERATIONS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def word_count(text: Column | str = "text") -> Column:
    """Count whitespace-separated words. This is the default document size when no token counts are given."""
    return F.regexp_count(text, F.lit(r"\S+"))


def mix_sources(
    docs: DataFrame, settings: MixSettings = MixSettings(), tokens: Column | None = None
) -> DataFrame:
    """Return each row of ``docs`` once per time it is sampled, adding ``epoch`` (0-based), ``position`` and ``weight``.

    Sorting by ``position`` evenly interleaves the blocks of all sources. Each source meets its quota to within half a
    document, and the sample counts of its documents differ by at most one.

    A null ``source`` is treated as a separate source. Null and empty texts have zero tokens and are sampled with their
    block, and a source with no tokens produces no rows. Duplicate rows (same id and text) are all counted, and are
    included or excluded together.
    """
    token_count = F.greatest(
        (word_count() if tokens is None else tokens).cast("bigint"), F.lit(0)
    )
    keys = {
        "key": F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")),
        "draw": F.xxhash64(F.lit(settings.seed), "doc_id", "text"),
    }
    doc_sizes = materialize(pack_rows(docs, **keys, tokens=token_count).drop("row"))
    quotas, num_sources = _compute_quotas(doc_sizes, settings)
    plan = quotas.join(
        _find_partial_epoch_cutoffs(doc_sizes, quotas, num_sources, settings.seed),
        "key",
        "left",
    )

    block_key = _block_shuffle_key(F.col("full_epochs"), settings.seed)
    doc_hash = F.col("draw")
    in_partial_epoch = (block_key < F.col("stop_turn")) | (
        block_key == F.col("stop_turn")
    ) & (doc_hash <= F.col("stop_draw"))
    num_copies = F.col("full_epochs") + F.when(in_partial_epoch, 1).otherwise(0)
    docs_with_plan = skew_safe_join(
        pack_rows(docs, **keys), plan, ["key"], fact_count=num_sources, spread_by="draw"
    )
    replicated = docs_with_plan.withColumn(
        "epoch", F.explode(F.when(num_copies > 0, F.sequence(F.lit(0), num_copies - 1)))
    )
    epoch = F.col("epoch")
    position = F.try_divide(
        epoch + _block_shuffle_key(epoch, settings.seed),
        F.col("full_epochs") + F.nvl("stop_turn", F.lit(0.0)),
    )
    return unpack_rows(
        replicated, epoch=epoch, position=position, weight=F.col("weight")
    )


def resample_documents(
    docs: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Resample ``docs`` with ``mix_sources``, returning exactly the input columns."""
    return unpack_rows(
        mix_sources(
            pack_rows(
                docs, **{name: F.col(name) for name in ("doc_id", "text", "source")}
            ),
            settings,
        )
    )


def _compute_quotas(
    doc_sizes: DataFrame, settings: MixSettings
) -> tuple[DataFrame, int]:
    """Return the per-source quotas and the number of sources.

    Each row has the source's ``weight``, its number of ``blocks``, and its quota as ``full_epochs`` plus a remainder of
    ``rest`` tokens.

    Only distinct source sizes are collected to the driver, at most sqrt(2n) for n tokens. The block count is the square
    root of the source's document count, which keeps both levels of ``_find_partial_epoch_cutoffs`` small.
    """
    num_blocks = F.ceil(F.sqrt(F.count("*"))).alias("blocks")
    totals = materialize(
        doc_sizes.groupBy("key")
        .agg(F.sum("tokens").alias("total"), num_blocks)
        .where("total > 0")
    )
    sizes, source_counts = (
        column.to_numpy()
        for column in totals.groupBy("total").count().toArrow().sort_by("total")
    )
    exponent = solve_exponent(sizes, source_counts, settings)
    weight = F.pow("total", exponent) / float(sizes**exponent @ source_counts)
    quota = F.round(weight * (settings.budget * float(sizes @ source_counts))).cast(
        "bigint"
    )
    full_epochs = F.floor(quota / F.col("total")).cast("int")
    quota_columns = {
        "weight": weight,
        "full_epochs": full_epochs,
        "rest": quota - full_epochs * F.col("total"),
    }
    return totals.withColumns(quota_columns).drop("total"), int(source_counts.sum())


def _block_shuffle_key(epoch: Column, seed: int) -> Column:
    """Return a per-epoch sort key from 0 to 1 for a document's block. Sorting by it permutes the source's blocks."""
    return uniform_hash(F.lit(seed), "key", epoch, F.pmod("draw", "blocks"))


def _find_partial_epoch_cutoffs(
    doc_sizes: DataFrame, quotas: DataFrame, num_sources: int, seed: int
) -> DataFrame:
    """Find the last block (``stop_turn``) and last document (``stop_draw``) of each source's partial epoch."""

    def with_remaining_quota(df: DataFrame, order_col: str) -> DataFrame:
        running_total = F.sum("tokens").over(
            Window.partitionBy("key").orderBy(order_col)
        )
        return df.withColumn("rest", F.col("rest") - running_total + F.col("tokens"))

    token_sum = F.sum("tokens").alias("tokens")
    candidates = skew_safe_join(
        doc_sizes,
        quotas.where("rest > 0"),
        ["key"],
        fact_count=num_sources,
        spread_by="draw",
    )
    candidates = candidates.withColumn(
        "stop_turn", _block_shuffle_key(F.col("full_epochs"), seed)
    )
    blocks = with_remaining_quota(
        candidates.groupBy("key", "stop_turn", "rest").agg(token_sum), "stop_turn"
    )
    cutoff_blocks = blocks.where("0 < rest AND rest <= tokens").drop("tokens")

    cutoff_block_docs = skew_safe_join(
        candidates.drop("rest"),
        cutoff_blocks,
        ["key", "stop_turn"],
        fact_count=num_sources,
        spread_by="draw",
    )
    documents = with_remaining_quota(
        cutoff_block_docs.groupBy("key", "stop_turn", "rest", "draw").agg(token_sum),
        "draw",
    )
    at_least_half_fits = F.col("tokens") <= 2 * F.col("rest")
    return documents.groupBy("key", "stop_turn").agg(
        F.max(F.when(at_least_half_fits, F.col("draw"))).alias("stop_draw")
    )
