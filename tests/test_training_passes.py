"""Check that training avoids repeated or unnecessary expensive steps. All quotes are synthetic."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
from tickvane.session import materialize_as_parquet


def test_materialized_parquet_dictionary_encodes_strings_but_not_doubles(spark):
    materialized_df = materialize_as_parquet(
        spark.range(500, numPartitions=1).selectExpr(
            "'A' AS series_id", "id % 9 / 7 AS rsi"
        )
    )
    row_group = pq.read_metadata(
        urlparse(materialized_df.inputFiles()[0]).path
    ).row_group(0)
    assert [row_group.column(i).has_dictionary_page for i in range(2)] == [True, False]
