"""Per-group classification metrics for scored rows. Each is a single aggregation with map-side partial sums."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvane.functions import classification
from tickvane.functions.classification import DEFAULT_THRESHOLD, THRESHOLD_PERCENTS


def confusion(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix counts ``tn``, ``fp``, ``fn`` and ``tp``."""
    return scored_df.groupBy(*group_cols).agg(*classification.confusion_counts())


def confusion_metrics(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion counts along with accuracy, precision, recall and F1."""
    return confusion(scored_df, group_cols).withColumns(
        classification.summary_metrics()
    )


def agreement_metrics(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count ``n`` and the metrics that are robust to class imbalance."""
    metrics = {"n": F.expr("tn + fp + fn + tp")} | classification.agreement_metrics()
    return (
        confusion(scored_df, group_cols)
        .withColumns(metrics)
        .select(*group_cols, *metrics)
    )


def classification_report(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return four rows per group: the metrics for each class, and their macro and weighted averages."""
    entries = [
        F.struct(
            F.lit(entry).alias("entry"),
            *(value.alias(name) for name, value in metrics.items()),
        )
        for entry, metrics in classification.classification_report_metrics().items()
    ]
    return confusion(scored_df, group_cols).select(
        *group_cols, F.inline(F.array(*entries))
    )


def probability_loss(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the row count ``n``, log loss and Brier score."""
    return scored_df.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        classification.log_loss().alias("log_loss"),
        classification.brier().alias("brier"),
    )


def threshold_sweep(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    threshold_pcts: Sequence[int] = THRESHOLD_PERCENTS,
) -> DataFrame:
    """Compute ``confusion_metrics`` at each threshold. Rows are scanned once and exploded only after aggregation."""
    count_exprs = []
    for pct in threshold_pcts:
        fp, tp = (
            f"count_if(label = {label} AND proba_up >= {pct / 100}D)"
            for label in (0, 1)
        )
        count_exprs.append(
            f"struct({pct} AS threshold_pct, count_if(label = 0) - {fp} AS tn, {fp} AS fp, "
            f"count_if(label = 1) - {tp} AS fn, {tp} AS tp)"
        )
    counts_df = scored_df.groupBy(*group_cols).agg(
        F.expr(f"array({', '.join(count_exprs)}) AS points")
    )
    return counts_df.select(*group_cols, F.inline("points")).withColumns(
        classification.summary_metrics()
    )


def select_best_threshold(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the most accurate candidate threshold, breaking ties by distance to the default, then by lower value."""
    default_pct = int(100 * DEFAULT_THRESHOLD)
    ranking_key = F.expr(
        f"struct(tp + tn, -abs(threshold_pct - {default_pct}), -threshold_pct)"
    )
    return (
        threshold_sweep(scored_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.expr("max(tn + fp + fn + tp) AS n"),
            F.max_by("threshold_pct", ranking_key).alias("threshold_pct"),
            F.max("accuracy").alias("accuracy"),
            F.max(
                F.when(F.col("threshold_pct") == default_pct, F.col("accuracy"))
            ).alias("default_accuracy"),
        )
    )


def compare_with_stored_metrics(
    recent_df: DataFrame, stored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Full outer join the stored accuracy and F1 with those recomputed from the scored rows in ``recent_df``."""
    recomputed_df = confusion_metrics(recent_df, group_cols).withColumn(
        "recent_rows", F.expr("tn + fp + fn + tp")
    )
    return (
        stored_df.selectExpr(
            *group_cols, "accuracy AS stored_accuracy", "f1 AS stored_f1"
        )
        .join(
            recomputed_df.select(*group_cols, "recent_rows", "accuracy", "f1"),
            list(group_cols),
            "full",
        )
        .fillna(0, ["recent_rows"])
    )
