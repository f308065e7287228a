"""As-of join: match rows to the nearest earlier or later row of another table, in one shuffle and without a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvane.operators.timeline import WindowFrame, Running, Timeline


def as_of_join(
    probe_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    probe_id: str,
    values: Sequence[str],
    reach: WindowFrame,
    into: str,
    version: str = "ts",
) -> DataFrame:
    """Join each probe row to the lookup row with the same key and the nearest ``ts`` strictly ``BEFORE`` or ``AFTER`` it.

    The struct column ``into`` holds the matched ``ts`` and ``values``, or null if there is no match. Among lookup
    rows with the same timestamp, the highest ``version`` is used. Probe rows are deduplicated by ``probe_id``.
    Both tables are unioned into one timeline, where the id breaks ties between probe rows with the same timestamp.
    """
    if reach not in (WindowFrame.BEFORE, WindowFrame.AFTER):
        raise ValueError("A match lies either before or after its probe.")
    is_forward = reach is WindowFrame.AFTER
    payload = F.struct("ts", *values).alias("_fact")
    lookup_rows = lookup_df.select(
        *keys,
        F.expr("struct(ts, 0 AS turn) AS _place"),
        F.col(version).alias("_version"),
        payload,
    )
    probe_rows = probe_df.selectExpr(
        "*", f"struct(ts, {1 if is_forward else -1} AS turn, {probe_id}) AS _place"
    )
    combined_df = probe_rows.unionByName(lookup_rows, allowMissingColumns=True)
    nearest = (Running.min if is_forward else Running.max)("_fact", reach)
    matched = Timeline.of(combined_df, keys, "_place", version="_version").accumulate(
        **{into: nearest}
    )
    return matched.where("_fact IS NULL").rows.select(*probe_df.columns, into)
