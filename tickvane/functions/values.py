"""Predicates, literals and column helpers for scalar values."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_sql(column: str) -> str:
    """Return a SQL predicate that is true for finite numbers and false (never null) for null, NaN and infinity."""
    return f"(`{column}` IS NOT NULL AND abs(`{column}`) < double('inf'))"


def is_probability(column: str) -> Column:
    """Check that a value is in [0, 1]. Spark sorts NaN above every number, so NaN fails the check."""
    return F.isnotnull(column) & F.col(column).between(0.0, 1.0)


def nan_to_null(column: str) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(column), F.col(column))


def to_ntz_literal(value: date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal, regardless of the session time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def truncate_to_month(column: str) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first day of its calendar month."""
    return F.trunc(F.col(column).cast("date"), "month")


def with_optimizer_barrier(**columns: Column) -> Column:
    """Wrap columns in one select expression that the optimizer cannot inline into downstream filters and join keys."""
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )
