"""Check that Timeline operations match a sorted pass per key, however keys are split into blocks."""

import itertools

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.helpers import day, create_df
from tickvane.operators.as_of import as_of_join
from tickvane.operators.joins import BROADCAST_SETTING, skew_safe_join
from tickvane.operators.layout import (
    BLOCK_COLUMN,
    LARGE_KEY_SETTING,
    MAX_BLOCKS,
    long_key_rows,
)
from tickvane.operators.timeline import WindowFrame, Running, Timeline
from tickvane.session import overridden


@pytest.fixture(scope="module")
def points() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    keys = np.repeat(["busy", "medium", "pair", "single"], [400, 60, 2, 1])
    values = rng.uniform(0.9, 1.1, len(keys))
    sparse = pd.array(np.where(rng.random(len(keys)) < 0.9, np.nan, values), "Float64")
    return pd.DataFrame(
        {"key": keys, "at": np.arange(len(keys)) * 7, "value": values, "sparse": sparse}
    )


@pytest.fixture(params=[4, 60, 10_000], ids=["one-row blocks", "small blocks", "uncut"])
def timeline(request, spark, points) -> Timeline:
    with overridden(spark, {LARGE_KEY_SETTING: str(request.param)}):
        result = Timeline.of(spark.createDataFrame(pa.table(points)), ["key"], "at")
    assert (result.long is None) == (request.param > len(points))
    return result


def assert_matches_pandas(actual_df, expected: pd.DataFrame) -> None:
    assert_same_rows(
        actual_df.select(*expected.columns),
        pa.table(expected.reset_index(drop=True)),
        tolerance=1e-12,
    )


def test_shift(timeline, points):
    shifted = timeline.shift(
        far_back=("value", -25), back=("sparse", -1), ahead=("sparse", 3)
    )
    by_key = points.groupby("key")
    expected = points.assign(
        far_back=by_key["value"].shift(25),
        back=by_key["sparse"].shift(1),
        ahead=by_key["sparse"].shift(-3),
    )
    assert_matches_pandas(shifted.rows, expected)


def test_accumulate(timeline, points):
    accumulated = timeline.accumulate(
        count=Running.count(),
        grown=Running.product("value"),
        high=Running.max("value", WindowFrame.BEFORE),
        low=Running.min("value", WindowFrame.AFTER),
        total=Running.sum("sparse", WindowFrame.ALL),
    )
    values = points.groupby("key")["value"]
    expected = points.assign(
        count=values.cumcount() + 1,
        grown=values.cumprod(),
        high=values.transform(lambda group: group.cummax().shift()),
        low=values.transform(lambda group: group[::-1].cummin().shift()[::-1]),
        total=points.groupby("key")["sparse"].transform("sum", min_count=1),
    )
    assert_matches_pandas(accumulated.rows, expected)


@pytest.mark.parametrize("decay", [0.0, 0.05, 0.999])
def test_discount_carries_state_across_blocks_and_arrow_batches(
    spark, timeline, points, decay
):
    def compute_discounted_sums(values: pd.Series) -> list[float]:
        return list(itertools.accumulate(values, lambda acc, x: decay * acc + x))

    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}):
        expected = points.assign(
            value=points.groupby("key")["value"].transform(compute_discounted_sums)
        )
        assert_matches_pandas(timeline.discount(value=decay).rows, expected)


def test_shift_skips_blocks_emptied_by_filter(timeline, points):
    non_null_pdf = points.dropna()
    shifted = timeline.where("sparse IS NOT NULL").shift(back=("value", -2))
    assert_matches_pandas(
        shifted.rows,
        non_null_pdf.assign(back=non_null_pdf.groupby("key")["value"].shift(2)),
    )


def test_last(timeline, points):
    assert_matches_pandas(timeline.last(30), points.groupby("key").tail(30))


def test_skewed_key_is_split_across_partitions_by_default(spark):
    df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "id AS at"
    )
    hot_key_df = (
        Timeline.of(df, ["key"], "at")
        .accumulate(count=Running.count())
        .rows.where("key = -1")
    )
    agg_exprs = [
        F.count("*").alias("rows"),
        F.expr("every(count = at / 3 + 1) AS right"),
    ]
    partition_stats_df = hot_key_df.groupBy(F.spark_partition_id()).agg(*agg_exprs)
    assert all(
        stats.right and stats.rows < 50_000 for stats in partition_stats_df.collect()
    )


def test_timestamp_with_many_versions_is_deduplicated_before_sorting(spark):
    df = spark.range(300_000).selectExpr(
        "id % 2 AS key", "if(id % 3 = 0, 6, id) AS at", "id AS version"
    )
    timeline = Timeline.of(df, ["key"], "at", version="version")
    assert timeline.layout.cuts.has_pileup
    assert sorted(row.version for row in timeline.rows.where("at = 6").collect()) == [
        299_994,
        299_997,
    ]
    assert timeline.rows.count() == 200_002


def test_block_boundaries_preserve_order_across_dst_gap(spark):
    ts_sql = "TIMESTAMP_NTZ '2024-03-10 01:00:00' + make_dt_interval(0, 0, int(id))"
    df = spark.range(240).selectExpr("id div 240 AS key", "id", f"{ts_sql} AS ts")
    with overridden(spark, {LARGE_KEY_SETTING: "40"}):
        assert (
            Timeline.of(df, ["key"], "ts")
            .numbered()
            .rows.where("row_no = id + 1")
            .count()
            == 240
        )


def test_thousands_of_blocks_can_be_planned_and_joined(spark):
    df = spark.range(20_000).selectExpr("id div 20000 AS key", "id AS at")
    with overridden(spark, {LARGE_KEY_SETTING: "4"}):
        large_key_df = Timeline.of(df, ["key"], "at").long
    assert (
        large_key_df.join(
            spark.range(30_000).selectExpr(f"int(id) AS {BLOCK_COLUMN}"), BLOCK_COLUMN
        ).count()
        == 20_000
    )


def test_block_count_is_bounded_for_large_inputs(spark):
    total_rows = 4 * 10**12
    assert total_rows / (long_key_rows(spark, total_rows) / 4) <= MAX_BLOCKS


@pytest.mark.parametrize(
    ("reach", "closes"),
    [
        (WindowFrame.BEFORE, [None, None, 2, 2, 3]),
        (WindowFrame.AFTER, [2, 3, 3, None, None]),
    ],
)
def test_as_of_join_excludes_exact_matches_and_uses_latest_version(
    spark, reach, closes
):
    versions = [(0, day(1), 1, 1), (0, day(1), 2, 2), (0, day(3), 3, 3)]
    facts_df = create_df(spark, versions, "key int, ts timestamp_ntz, close int, v int")
    probes_df = create_df(
        spark,
        [(0, day(offset), offset) for offset in (0, 1, 2, 3, 4, 4)],
        "key int, ts timestamp_ntz, id int",
    )
    joined_df = as_of_join(
        probes_df,
        facts_df,
        ["key"],
        probe_id="id",
        values=["close"],
        reach=reach,
        into="found",
        version="v",
    )
    assert [
        row.close for row in joined_df.orderBy("id").select("found.close").collect()
    ] == closes


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 0 THEN id % 50 END AS key"
    )
    facts_df = spark.range(60).selectExpr("id AS fact", "id div 2 AS key")
    with overridden(spark, {BROADCAST_SETTING: "0"}):
        salted_df = skew_safe_join(
            skewed_df, facts_df, ["key"], fact_count=60, spread_by="id", how=how
        )
    assert_same_rows(salted_df, skewed_df.join(facts_df, "key", how))
