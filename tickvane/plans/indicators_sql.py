"""DuckDB SQL indicator queries, using standard window functions and recursive CTEs."""

USABLE = "series_id IS NOT NULL AND ts IS NOT NULL AND coalesce(isfinite(close), false)"

HISTORY = f"""
SELECT * FROM quotes WHERE {USABLE}
QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY quote_id DESC) = 1"""


def window_indicators_sql(history: str, key: str = "series_id") -> str:
    """Build SQL that adds all fixed-window indicators to the ``history`` query."""

    def trailing_window(size: int) -> str:
        return f"(PARTITION BY {key} ORDER BY ts ROWS {size - 1} PRECEDING)"

    return f"""
WITH moves AS (
    SELECT *, row_number() OVER series AS row_no,
        close - lag(close) OVER series AS move,
        close / nullif(lag(close) OVER series, 0) - 1 AS return_1,
        close - lag(close, 5) OVER series AS momentum_5,
        lead(close) OVER series / nullif(close, 0) - 1 AS forward_return,
        lead(ts) OVER series AS next_ts,
        if(lead(close) OVER series > close, 1, 0) AS label,
        if(move < 0, 0, move) AS gain,
        if(move > 0, 0, -move) AS loss
    FROM ({history}) WINDOW series AS (PARTITION BY {key} ORDER BY ts))
SELECT *,
    if(row_no >= 5, avg(close) OVER {trailing_window(5)}, NULL) AS sma_5,
    if(row_no >= 21, avg(close) OVER {trailing_window(21)}, NULL) AS sma_21,
    if(count(return_1) OVER {trailing_window(5)} = 5, stddev_samp(return_1) OVER {trailing_window(5)}, NULL) AS volatility_5,
    if(row_no >= 15, 100 - 100 / (1 + avg(gain) OVER {trailing_window(14)} / (avg(loss) OVER {trailing_window(14)} + 1e-12)), NULL) AS rsi_14,
    if(row_no >= 20, avg(close) OVER {trailing_window(20)} + 2 * stddev_samp(close) OVER {trailing_window(20)}, NULL) AS bb_upper,
    if(row_no >= 20, avg(close) OVER {trailing_window(20)} - 2 * stddev_samp(close) OVER {trailing_window(20)}, NULL) AS bb_lower,
    CASE WHEN rsi_14 > 70 THEN 'overbought' WHEN rsi_14 >= 30 THEN 'neutral'
        WHEN rsi_14 < 30 THEN 'oversold' END AS zone
FROM moves"""


def macd_sql(numbered_sql: str, key: str = "series_id") -> str:
    """Build SQL that adds the exponential moving averages and MACD to a query with a ``row_no`` column."""
    return f"""
WITH RECURSIVE numbered AS MATERIALIZED ({numbered_sql}),
smoothed({key}, row_no, ema_12, ema_26, macd_signal) AS (
    SELECT {key}, row_no, close, close, 0e0 FROM numbered WHERE row_no = 1
    UNION ALL
    SELECT later.{key}, later.row_no,
        ema_12 + (close - ema_12) * 2 / 13 AS fast,
        ema_26 + (close - ema_26) * 2 / 27 AS slow,
        macd_signal + (fast - slow - macd_signal) * 2 / 10
    FROM smoothed JOIN numbered AS later ON later.{key} = smoothed.{key} AND later.row_no = smoothed.row_no + 1)
SELECT *, ema_12 - ema_26 AS macd FROM numbered JOIN smoothed USING ({key}, row_no)"""


INDICATORS = window_indicators_sql(HISTORY)

CHRONOLOGICAL_ORDER = f"""
SELECT series_id, ts, arg_max(close, quote_id) AS close, max(quote_id) AS quote_id,
    count(DISTINCT quote_id) AS versions, row_number() OVER (PARTITION BY series_id ORDER BY ts) AS row_no
FROM quotes WHERE {USABLE} GROUP BY series_id, ts"""

SIMPLE_RETURN = f"SELECT series_id, ts, close, return_1 FROM ({INDICATORS})"
MOVING_AVERAGE = f"SELECT series_id, ts, close, sma_5, sma_21 FROM ({INDICATORS})"
ROLLING_VOLATILITY = f"SELECT series_id, ts, close, volatility_5 FROM ({INDICATORS})"
MOMENTUM = f"SELECT series_id, ts, close, momentum_5 FROM ({INDICATORS})"
RSI = f"SELECT series_id, ts, close, gain, loss, rsi_14, zone FROM ({INDICATORS})"
MACD = f"SELECT series_id, ts, close, ema_12, ema_26, macd, macd_signal FROM ({macd_sql(INDICATORS)})"
BOLLINGER_BANDS = f"SELECT series_id, ts, close, bb_upper, bb_lower FROM ({INDICATORS})"
DIRECTION_LABEL = (
    f"SELECT series_id, ts, close, forward_return, label FROM ({INDICATORS})"
)

RSI_ZONE_EPISODES = f"""
SELECT series_id, min(ts) AS start_ts, max(ts) AS end_ts, zone, count(*) AS n_rows,
    arg_min(close, ts) AS start_close, arg_max(close, ts) AS end_close,
    if(zone = 'overbought', max(rsi_14), min(rsi_14)) AS extreme_rsi, bool_or(next_ts IS NULL) AS ongoing
FROM (SELECT *, row_no - row_number() OVER (PARTITION BY series_id, zone ORDER BY ts) AS stretch FROM ({INDICATORS}))
WHERE zone IN ('overbought', 'oversold') GROUP BY series_id, zone, stretch"""
