"""Test data builders and utilities."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickvane.models.settings import BoostingSettings
from tickvane.operators.features import FeatureSet
from tickvane.operators.history import build_price_history
from tickvane.operators.timeline import Timeline
from tickvane.sources.files import Location
from tickvane.sources.tables import SCHEMAS

SMALL_BOOSTING_SETTINGS = BoostingSettings(trees=3)


def day(offset: float) -> datetime:
    """Return the timestamp ``offset`` days after 2024-01-01."""
    return datetime(2024, 1, 1) + timedelta(days=offset)


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from row tuples and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def make_quotes(spark: SparkSession, **closes: Sequence[float]) -> DataFrame:
    """Create a quotes DataFrame with one close per day for each named series."""
    quotes = [
        (series, day(n), float(close))
        for series, values in closes.items()
        for n, close in enumerate(values)
    ]
    return create_df(
        spark,
        [(quote_id, *quote, quote[1]) for quote_id, quote in enumerate(quotes)],
        SCHEMAS["quotes"],
    )


def make_price_history(spark: SparkSession, **closes: Sequence[float]) -> Timeline:
    """Build a price history from the output of ``make_quotes``."""
    return build_price_history(make_quotes(spark, **closes))


def make_feature_set(spark: SparkSession, **closes: Sequence[float]) -> FeatureSet:
    """Build a feature set from the output of ``make_price_history``."""
    return FeatureSet.of(make_price_history(spark, **closes))


def count_rows_by_file(directory: Path) -> dict[Path, int]:
    """Return the row count of every Parquet file under ``directory``."""
    return {
        file: pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet")
    }


def count_rows_written_since(snapshot: dict[Path, int], directory: Path) -> int:
    """Count the rows in Parquet files added to ``directory`` since ``snapshot`` was taken."""
    return sum(
        num_rows
        for file, num_rows in count_rows_by_file(directory).items()
        if file not in snapshot
    )


def random_walk(length: int, seed: int = 0) -> list[float]:
    """Generate synthetic closing prices as a geometric random walk starting near 100."""
    return (
        100 * np.exp(np.random.default_rng(seed).normal(0, 0.02, length).cumsum())
    ).tolist()


def column(df: DataFrame, name: str, order_by: str = "ts") -> list:
    """Collect the values of one column, sorted by the ``order_by`` column."""
    return [row[name] for row in df.orderBy(order_by).collect()]


@contextmanager
def stopped_before_publishing(path_fragment: str) -> Iterator[None]:
    """Inject a failure just before a release is published to a path containing ``path_fragment``.

    The enclosed block is expected to raise the injected error.
    """
    original_move_to = Location.move_to

    def failing_move_to(source: Location, target: Location) -> bool:
        if path_fragment in target.path:
            raise InterruptedError("simulated stop")
        return original_move_to(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(Location, "move_to", failing_move_to)
        yield
