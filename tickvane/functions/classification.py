"""Predictions, labels and metrics for a binary classifier whose positive class (1) is a price increase.

Aggregate expressions read the columns ``label``, ``pred`` and ``proba_up``. Metrics are derived from the counts
``tn``, ``fp``, ``fn`` and ``tp``, so they can all share a single aggregation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 0.5
# User-selectable decision thresholds, as percentages.
THRESHOLD_PERCENTS = tuple(range(10, 91, 5))
# Log loss clips probabilities to at least this distance from 0 and 1.
PROBABILITY_CLIP = 1e-15
# Confusion matrix cells, as (label, pred).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

_TOTAL_COUNT_SQL = "(tn + fp + fn + tp)"


def classify(threshold: Column | float = DEFAULT_THRESHOLD) -> Column:
    """Return 1 if ``proba_up`` is at or above the threshold and 0 if it is below."""
    return (F.col("proba_up") >= threshold).cast("int")


def next_close_up_label(
    close_col: str = "close", next_close_col: str = "next_close"
) -> Column:
    """Return 1 if the next close is higher and 0 if it is equal, lower or null."""
    return F.when(F.col(next_close_col) > F.col(close_col), 1).otherwise(0)


def direction_name(class_col: str = "pred") -> Column:
    """Map class 1 to 'up' and class 0 to 'down'."""
    return F.when(F.col(class_col) == 1, "up").when(F.col(class_col) == 0, "down")


def confusion_counts() -> list[Column]:
    """Return aggregate expressions for ``tn``, ``fp``, ``fn`` and ``tp``."""
    return [
        F.expr(f"count_if(label = {label} AND pred = {pred}) AS {cell}")
        for cell, (label, pred) in CONFUSION_CELLS.items()
    ]


def log_loss() -> Column:
    """Return an aggregate for log loss: the mean negative log of the true class's clipped probability."""
    clipped = F.least(
        F.greatest("proba_up", F.lit(PROBABILITY_CLIP)), F.lit(1 - PROBABILITY_CLIP)
    )
    return F.avg(-F.log(F.when(F.col("label") == 1, clipped).otherwise(1 - clipped)))


def brier(probability_col: str = "proba_up", label: str = "label") -> Column:
    """Return an aggregate for the Brier score: the mean squared error of the predicted probability."""
    return F.avg(F.pow(F.col(probability_col) - F.col(label), 2))


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _class_metrics(tp_col: str, fp_col: str, fn_col: str) -> dict[str, str]:
    return {
        "precision": _safe_divide_sql(tp_col, f"{tp_col} + {fp_col}"),
        "recall": _safe_divide_sql(tp_col, f"{tp_col} + {fn_col}"),
        "f1": _safe_divide_sql(f"2 * {tp_col}", f"2 * {tp_col} + {fp_col} + {fn_col}"),
    }


def accuracy() -> Column:
    """Return the fraction of correct predictions, or null if the total count is zero."""
    return F.expr(f"try_divide(tp + tn, {_TOTAL_COUNT_SQL})")


def summary_metrics() -> dict[str, Column]:
    """Return accuracy and positive-class precision, recall and F1. The last three are 0 on division by zero."""
    return {"accuracy": accuracy()} | {
        name: F.expr(sql) for name, sql in _class_metrics("tp", "fp", "fn").items()
    }


def agreement_metrics() -> dict[str, Column]:
    """Return specificity, balanced accuracy, Matthews correlation coefficient and Cohen's kappa.

    Products are computed as doubles because multiplying large counts would overflow a long.
    """
    specificity = "try_divide(tn, tn + fp)"
    determinant = "(double(tp) * tn - double(fp) * fn)"
    fp_marginal_product = "(double(tp + fp) * (tn + fp))"
    fn_marginal_product = "(double(tp + fn) * (tn + fn))"
    return {
        "specificity": F.expr(specificity),
        "balanced_accuracy": F.expr(
            f"({specificity} + {_safe_divide_sql('tp', 'tp + fn')}) / 2"
        ),
        "mcc": F.expr(
            _safe_divide_sql(
                determinant, f"sqrt({fp_marginal_product} * {fn_marginal_product})"
            )
        ),
        "kappa": F.expr(
            f"try_divide(2 * {determinant}, {fp_marginal_product} + {fn_marginal_product})"
        ),
    }


def classification_report_metrics() -> dict[str, dict[str, Column]]:
    """Return per-class precision, recall, F1 and support, with macro and support-weighted averages."""
    down = _class_metrics("tn", "fn", "fp")
    up = _class_metrics("tp", "fp", "fn")
    macro = {name: f"({down[name]} + {up[name]}) / 2" for name in up}
    weighted = {
        name: _safe_divide_sql(
            f"{down[name]} * (tn + fp) + {up[name]} * (tp + fn)", _TOTAL_COUNT_SQL
        )
        for name in up
    }
    entries = {
        "0": down | {"support": "tn + fp"},
        "1": up | {"support": "tp + fn"},
        "macro avg": macro | {"support": _TOTAL_COUNT_SQL},
        "weighted avg": weighted | {"support": _TOTAL_COUNT_SQL},
    }
    return {
        entry: {name: F.expr(sql) for name, sql in metrics.items()}
        for entry, metrics in entries.items()
    }
