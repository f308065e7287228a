"""Builders for small test corpora. All text is synthetic."""

import random
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key draw id range piece task first number found cut root rows leads place rest blocks tokens total count "
    "group family terms size leaf cell vector _lane _lanes ________ a.b"
).split()


def random_words(count: int, seed: int, vocabulary: int = 2000) -> list[str]:
    """Sample ``count`` words from a fixed vocabulary of the given size."""
    word_ids = random.Random(seed).choices(
        range(26 * 26, 26 * 26 + vocabulary), k=count
    )
    return [
        "".join(string.ascii_lowercase[word_id // 26**i % 26] for i in range(3))
        for word_id in word_ids
    ]


def prose(count: int, seed: int) -> str:
    """Return the output of ``random_words`` joined by spaces."""
    return " ".join(random_words(count, seed))


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = [
        (doc_id, text, None, *(source or [None]), len(text or ""))
        for doc_id, text, *source in rows
    ]
    return create_df(spark, full_rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a literal column for each conflicting name, plus a map column, which Spark can neither compare nor hash."""
    literal_columns = {
        name: F.lit(name) for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
    }
    return df.withColumns(
        literal_columns | {"notes": F.create_map(F.lit("k"), F.lit("v"))}
    )


def records(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts, asserting that any conflicting columns still hold their original values."""
    rows = df.toArrow().to_pylist()
    assert all(
        row[name] == name
        for row in rows
        if "notes" in row
        for name in CONFLICTING_COLUMN_NAMES
    )
    return rows
