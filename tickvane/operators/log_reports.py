"""Reports on the prediction log. Rows with the same ``log_id`` are duplicates and are counted once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvane.functions.classification import brier, direction_name
from tickvane.functions.values import is_probability, truncate_to_month, nan_to_null
from tickvane.operators.as_of import as_of_join
from tickvane.operators.drift import recent_drift
from tickvane.operators.history import SERIES_KEY, is_usable_quote
from tickvane.operators.timeline import WindowFrame, Timeline

TAIL_RECORDS = 100
HAS_VALID_PREDICTION = "pred IN (0, 1)"
RECORD_COLUMNS = (
    "logged_at",
    "ts",
    "close",
    "pred",
    "proba_up",
    "proba_down",
    "threshold",
)


def deduplicate_records(log_df: DataFrame) -> DataFrame:
    """Replace NaN with null and drop duplicate records."""
    numeric_cols = ("close", "proba_up", "proba_down", "threshold")
    return log_df.withColumns(
        {name: nan_to_null(name) for name in numeric_cols}
    ).distinct()


def union_log_records(log_df: DataFrame, file_records_df: DataFrame) -> DataFrame:
    """Union the deduplicated log table with log file records by column name, preserving each source's ID columns."""
    typed_df = file_records_df.withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    records_df = deduplicate_records(log_df).unionByName(
        typed_df, allowMissingColumns=True
    )
    return records_df.select(
        "log_id", "log_file_id", "line_no", *SERIES_KEY, *RECORD_COLUMNS
    )


def tail(log_df: DataFrame, n: int = TAIL_RECORDS) -> DataFrame:
    """Return the last ``n`` records per series, numbered in append order. Records with a null series form one group."""
    tail_no = (
        F.row_number()
        .over(Window.partitionBy(*SERIES_KEY).orderBy("log_id"))
        .alias("tail_no")
    )
    # Duplicates share a dense rank, so each task can apply the per-series limit before the shuffle.
    recency_rank = F.dense_rank().over(
        Window.partitionBy(*SERIES_KEY).orderBy(F.desc("log_id"))
    )
    latest_df = deduplicate_records(
        log_df.withColumn("_age", recency_rank).where(F.col("_age") <= n)
    )
    return latest_df.select("log_id", *SERIES_KEY, tail_no, *RECORD_COLUMNS)


def count_records(log_df: DataFrame) -> DataFrame:
    """Count distinct ``records`` per series and stored ``pred``, including invalid ``pred`` values."""
    records_df = (
        log_df.where("series_id IS NOT NULL")
        .select("log_id", *SERIES_KEY, "pred")
        .distinct()
    )
    return records_df.groupBy(*SERIES_KEY, "pred").agg(F.count("*").alias("records"))


def class_counts(log_df: DataFrame) -> DataFrame:
    """Count records per series and class. ``class_rank`` is 1 for the majority class, or for class 0 on a tie."""
    rank = F.row_number().over(
        Window.partitionBy(*SERIES_KEY).orderBy(F.desc("records"), "pred")
    )
    return count_records(log_df.where(HAS_VALID_PREDICTION)).select(
        *SERIES_KEY,
        "pred",
        direction_name().alias("direction"),
        "records",
        rank.alias("class_rank"),
    )


def compute_score_drift(log_df: DataFrame) -> DataFrame:
    """Compute the drift of the latest logged probabilities against earlier ones, per series."""
    valid_df = log_df.where(F.isnotnull("series_id") & is_probability("proba_up"))
    return recent_drift(
        Timeline.of(valid_df, SERIES_KEY, "log_id", version="log_id"), "proba_up"
    )


def with_outcomes(log_df: DataFrame, quotes_df: DataFrame) -> DataFrame:
    """Join each usable record to the next close in its series, adding whether it rose and whether ``pred`` was correct."""
    records_df = log_df.where(is_usable_quote())
    closes_df = quotes_df.where(is_usable_quote())
    joined_df = as_of_join(
        records_df,
        closes_df,
        SERIES_KEY,
        probe_id="log_id",
        values=["close"],
        reach=WindowFrame.AFTER,
        into="next",
        version="quote_id",
    )
    return joined_df.selectExpr(
        *log_df.columns,
        "next.ts AS next_ts",
        "next.close AS next_close",
        "int(next.close > close) AS outcome",
    ).withColumn("correct", F.expr(f"if({HAS_VALID_PREDICTION}, pred = outcome, NULL)"))


def accuracy_by_month(log_df: DataFrame, quotes_df: DataFrame) -> DataFrame:
    """Aggregate by ``logged_at`` month: total and resolved records, accuracy, Brier score and share of up outcomes."""
    valid_df = log_df.where(
        F.expr(f"logged_at IS NOT NULL AND {HAS_VALID_PREDICTION}")
        & is_probability("proba_up")
    )
    return (
        with_outcomes(valid_df, quotes_df)
        .groupBy(truncate_to_month("logged_at").alias("month"))
        .agg(
            F.count("*").alias("records"),
            F.count("outcome").alias("resolved"),
            F.avg(F.col("correct").cast("int")).alias("accuracy"),
            brier(label="outcome").alias("brier"),
            F.avg("outcome").alias("up_share"),
        )
    )
