"""Build and parse the JSON documents that record a model's hold-out metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvane.functions import classification
from tickvane.functions.values import with_optimizer_barrier
from tickvane.operators.metrics import confusion
from tickvane.operators.selection import get_latest_per_key
from tickvane.sources.tables import to_ddl

# Document schema. periodo_teste_dias is the number of hold-out rows.
_REPORT_ENTRY_SCHEMA = (
    "struct<precision: double, recall: double, `f1-score`: double, support: double>"
)
DOCUMENT_FIELDS = {
    "periodo_teste_dias": "bigint",
    "accuracy": "double",
    "precision": "double",
    "recall": "double",
    "f1": "double",
    "confusion_matrix": "array<array<bigint>>",
    "classification_report": (
        f"struct<`0`: {_REPORT_ENTRY_SCHEMA}, `1`: {_REPORT_ENTRY_SCHEMA}, accuracy: double, `macro avg`: {_REPORT_ENTRY_SCHEMA}, `weighted avg`: {_REPORT_ENTRY_SCHEMA}>"
    ),
}
DOCUMENT_SCHEMA = to_ddl(DOCUMENT_FIELDS)

# Maps each headline metric to its data type and its path in the document.
HEADLINE_METRICS = {
    "holdout_rows": ("bigint", ["periodo_teste_dias"]),
    "accuracy": ("double", ["accuracy"]),
    "precision": ("double", ["precision"]),
    "recall": ("double", ["recall"]),
    "f1": ("double", ["f1"]),
    "tn": ("bigint", ["confusion_matrix", 0, 0]),
    "fp": ("bigint", ["confusion_matrix", 0, 1]),
    "fn": ("bigint", ["confusion_matrix", 1, 0]),
    "tp": ("bigint", ["confusion_matrix", 1, 1]),
    "macro_f1": ("double", ["classification_report", "macro avg", "f1-score"]),
    "weighted_f1": ("double", ["classification_report", "weighted avg", "f1-score"]),
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _format_subscripts(segments: Sequence[str | int]) -> str:
    return "".join(f"[{segment!r}]" for segment in segments)


def build_documents(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per group of scored rows: the grouping columns followed by the ``DOCUMENT_SCHEMA`` columns."""
    entries = [
        F.struct(
            *(
                value.cast("double").alias("f1-score" if name == "f1" else name)
                for name, value in metrics.items()
            )
        ).alias(entry)
        for entry, metrics in classification.classification_report_metrics().items()
    ]
    report = F.struct(
        *entries[:2], classification.accuracy().alias("accuracy"), *entries[2:]
    )
    return confusion(scored_df, group_cols).select(
        *group_cols,
        F.expr("tn + fp + fn + tp AS periodo_teste_dias"),
        *(
            value.alias(name)
            for name, value in classification.summary_metrics().items()
        ),
        F.expr("array(array(tn, fp), array(fn, tp)) AS confusion_matrix"),
        report.alias("classification_report"),
    )


def select_headline_metrics(
    documents_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the ``HEADLINE_METRICS`` from ``DOCUMENT_SCHEMA`` rows as flat columns."""
    exprs = [
        f"{path[0]}{_format_subscripts(path[1:])} AS {name}"
        for name, (_, path) in HEADLINE_METRICS.items()
    ]
    return documents_df.selectExpr(*group_cols, *exprs)


def _extract_metric(dtype: str, path: Sequence[str | int]) -> Column:
    """Extract the JSON number at ``path`` in the parsed document. Strings and fractional counts yield null."""
    value = F.try_variant_get(
        F.col(f"document.{path[0]}"), f"${_format_subscripts(path[1:])}", "variant"
    )
    number = value.try_cast(dtype)
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number & (number == value.try_cast("double")), number)


def parse_documents(files_df: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with a ``status`` ('ok', 'absent' or 'broken') and the ``HEADLINE_METRICS``.

    Declared fields are parsed as variants, so a type mismatch only nulls the affected metric. The JSON parser
    stops after the first value, so a checksum is appended after the content to detect trailing data.
    """
    checksum = F.xxhash64("content")
    envelope = F.concat(
        F.lit('{"document":'), "content", F.lit(',"seal":'), checksum, F.lit("}")
    )
    schema = f"document struct<{to_ddl(dict.fromkeys(DOCUMENT_FIELDS, 'variant'))}>, seal bigint"
    parsed_df = files_df.select(
        "*",
        with_optimizer_barrier(
            parsed=F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)
        ),
    )
    status = (
        F.when(F.isnotnull("document"), "ok")
        .when(F.col("content").rlike(r"(?U)\S"), "broken")
        .otherwise("absent")
    )
    return parsed_df.withColumn(
        "document", F.when(F.col("parsed.seal") == checksum, F.col("parsed.document"))
    ).select(
        *(name for name in files_df.columns if name != "content"),
        status.alias("status"),
        *(
            _extract_metric(dtype, path).alias(name)
            for name, (dtype, path) in HEADLINE_METRICS.items()
        ),
    )


def get_latest_metrics(metrics_files_df: DataFrame) -> DataFrame:
    """Return the metrics from the latest document per run and series, even if that document is empty or malformed."""
    return get_latest_per_key(
        parse_documents(metrics_files_df), ["run_id", "series_id"], "metrics_id"
    )
