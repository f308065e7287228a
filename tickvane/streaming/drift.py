"""Monitors each series' recent returns for drift against a baseline with a fixed cutoff date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.functions import stability
from tickvane.functions.indicators import simple_return
from tickvane.functions.values import to_ntz_literal
from tickvane.operators.drift import RECENT_ROWS, with_psi
from tickvane.operators.history import SERIES_KEY, is_usable_quote
from tickvane.operators.joins import skew_safe_join
from tickvane.operators.samples import Samples
from tickvane.operators.timeline import WindowFrame, Running, Timeline
from tickvane.session import materialize
from tickvane.sources.stored_tables import DEFAULT_BUCKETS, BucketedTable, Table
from tickvane.streaming.ordered import QUOTE_STATE_SCHEMA, OrderedStreamJob

_BASELINE_SCHEMA = "series_id string, ts timestamp_ntz, return_1 double"
_PROFILE_SCHEMA = "series_id string, baseline_rows bigint, edges array<double>, baseline_counts array<bigint>"
_REPORT_SCHEMA = "series_id string, last_ts timestamp_ntz, baseline_rows bigint, current_rows bigint, psi double, level string"


class DriftStream(OrderedStreamJob):
    """Maintains a per-series drift report comparing recent returns on or after ``frozen_at`` with all returns before it.

    Accepted timestamps are strictly increasing, so a baseline is final once its series reaches the cutoff. Its bin
    edges and counts are computed once at that point; later batches read only that profile and the returns in state.
    """

    carried_schema = f"{QUOTE_STATE_SCHEMA}, return_1 double"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        frozen_at: date,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        super().__init__(spark, location, buckets)
        self.frozen_at = frozen_at
        self.baselines = Table(spark, f"{location}/baselines", _BASELINE_SCHEMA)
        self.profiles = BucketedTable(
            spark, f"{location}/profiles", _PROFILE_SCHEMA, SERIES_KEY, buckets
        )
        self.report = BucketedTable(
            spark, f"{location}/report", _REPORT_SCHEMA, SERIES_KEY, buckets
        )

    def advance(self, batch_df: DataFrame, buckets: list[str], token: str) -> DataFrame:
        cutoff_ts = to_ntz_literal(self.frozen_at)
        returns = (
            self.screened(batch_df.where(is_usable_quote()), buckets)
            .where("accepted")
            .shift(earlier=("close", -1))
            .with_columns(
                return_1=f"if(is_new, {simple_return('close', 'earlier')}, return_1)"
            )
            .with_columns(
                current=((F.col("ts") >= cutoff_ts) & F.isnotnull("return_1")).cast(
                    "int"
                )
            )
            .accumulate(
                current_so_far=Running.sum("current"),
                current_total=Running.sum("current", WindowFrame.ALL),
                last_ts=Running.max("ts", WindowFrame.ALL),
            )
            .with_columns(
                is_recent=f"current = 1 AND current_total - current_so_far < {RECENT_ROWS}"
            )
        )
        helper_columns = ("previous_ts", "last_ts", "is_new", "is_recent")
        returns_df = materialize(
            returns.rows.select(*self.carried.schema.names, *helper_columns)
        )

        new_df = returns_df.where("is_new")
        self.baselines.append(
            new_df.where((F.col("ts") < cutoff_ts) & F.isnotnull("return_1")), token
        )
        crossed_cutoff_df = new_df.where(
            (F.col("previous_ts") < cutoff_ts) & (F.col("ts") >= cutoff_ts)
        )
        self._freeze(crossed_cutoff_df.select(*SERIES_KEY), token)
        self.report.replace_buckets(
            buckets, self._compare(returns_df.where("is_recent"), buckets)
        )
        return returns_df.where("is_recent OR ts = last_ts")

    def result(self) -> DataFrame:
        return self.report.read()

    def _freeze(self, series_df: DataFrame, token: str) -> None:
        """Compute and store baseline profiles for the series that crossed the cutoff in this batch."""
        if not self.profiles.has(token) and (series_count := series_df.count()):
            baseline_df = skew_safe_join(
                self.baselines.read(),
                series_df,
                SERIES_KEY,
                fact_count=series_count,
                spread_by="ts",
                how="left_semi",
            )
            samples = Samples.per_key(
                Timeline.of(baseline_df, SERIES_KEY, "ts").numbered(),
                ["return_1"],
                current="false",
            )
            buckets = self.profiles.buckets_of(series_df)
            profiles_df = self.profiles.read_buckets(buckets).unionByName(
                samples.histograms(), allowMissingColumns=True
            )
            self.profiles.replace_buckets(buckets, profiles_df, token)

    def _compare(self, recent_df: DataFrame, buckets: list[str]) -> DataFrame:
        current_df = recent_df.groupBy(*SERIES_KEY).agg(
            F.max("ts").alias("last_ts"),
            F.count("*").alias("current_rows"),
            F.sort_array(F.collect_list("return_1")).alias("current"),
        )
        histograms_df = (
            current_df.join(
                self.profiles.read_buckets(buckets), list(SERIES_KEY), "left"
            )
            .fillna(0, ["baseline_rows"])
            .withColumn("bounds", stability.bin_bounds())
            .withColumn("current_below", stability.counts_below("current", "bounds"))
            .withColumn("current_counts", stability.bin_counts("current_below"))
        )
        return with_psi(histograms_df)
