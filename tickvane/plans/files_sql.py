"""DuckDB SQL queries for price files, uploads and manually entered quotes."""

from tickvane.plans.features_sql import FEATURE_LIST, VALID_REQUESTS, complete_rows
from tickvane.plans.indicators_sql import HISTORY, USABLE


def file_lines_sql(table: str, key: str) -> str:
    """Build SQL that splits each distinct file into non-empty lines, with line numbers and the file's ``header``."""
    return rf"""
SELECT *, first(line) OVER file AS header, row_number() OVER file > 1 AS is_record
FROM (
    SELECT {key}, series_id, unnest(lines) AS line, generate_subscripts(lines, 1)::BIGINT AS line_no
    FROM (
        SELECT DISTINCT *, string_split_regex(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS lines
        FROM {table}))
WHERE line != '' WINDOW file AS (PARTITION BY {key} ORDER BY line_no)"""


def _split_cells_sql(line_col: str) -> str:
    return f"""regexp_extract_all({line_col} || ',', '((?:[^,"]|"[^"]*")*),', 1)"""


def _parse_records_sql(lines_sql: str, thousands: bool = False) -> str:
    """Build SQL that parses the records of ``lines_sql`` using its ``date_at`` and ``price_at`` column positions."""
    return rf"""
WITH picked AS (
    SELECT *, trim(regexp_replace({_split_cells_sql("line")}[date_at], '^"(.*)"$', '\1'), ' ') AS date_text,
        regexp_replace({_split_cells_sql("line")}[price_at], '[^0-9.,-]', '', 'g') AS price_text
    FROM ({lines_sql}) WHERE is_record),
typed AS (
    SELECT *,
        CASE WHEN date_text LIKE '%0000%' THEN NULL
            WHEN date_text SIMILAR TO '\d{{4}}-\d\d-\d\d' THEN try_strptime(date_text, '%Y-%m-%d')
            WHEN date_text SIMILAR TO '\d\d?\D\d\d?\D\d{{4}}'
            THEN try_strptime(date_text, ['%d.%m.%Y', '%d/%m/%Y', '%d-%m-%Y']) END::DATE AS ts,
        {thousands} AND price_text SIMILAR TO '-?[1-9]\d?\d?(\.\d\d\d)+(,\d+)?' AS grouped,
        replace(if(grouped, replace(price_text, '.', ''), price_text), ',', '.') AS decimal_text,
        if(decimal_text SIMILAR TO '-?(\d+\.?\d*|\.\d+)', try_cast(decimal_text AS DOUBLE), NULL) AS close
    FROM picked)
SELECT *, CASE WHEN len(string_split(line, '"')) % 2 = 0 THEN 'open_quote'
    WHEN ts IS NULL THEN 'bad_date' WHEN close IS NULL THEN 'bad_close' END AS reason
FROM typed"""


_HEADER_CELLS = (
    """regexp_extract_all(header || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1)"""
)
_NAMES = f"""list_transform({_HEADER_CELLS}, lambda name: replace(name, '"', ''))"""

_USABLE_FILE_LINES = f"""
SELECT *, list_position({_NAMES}, 'Data') AS date_at, list_position({_NAMES}, 'Último') AS price_at
FROM ({file_lines_sql("history_files", "file_id")}) WHERE date_at > 0 AND price_at > 0"""

_PRECEDENCE = "row_number() OVER (PARTITION BY series_id, ts, reason ORDER BY file_id DESC, line_no DESC)"

HISTORY_INGEST = f"""
SELECT series_id, ts, close, file_id FROM ({_parse_records_sql(_USABLE_FILE_LINES)})
WHERE reason IS NULL QUALIFY {_PRECEDENCE} = 1"""

HISTORY_INGEST_THOUSANDS = f"""
SELECT series_id, ts, close, grouped FROM ({_parse_records_sql(_USABLE_FILE_LINES, thousands=True)})
WHERE reason IS NULL QUALIFY {_PRECEDENCE} = 1"""

HISTORY_REJECTS = f"""
SELECT file_id, line_no, series_id, coalesce(reason, 'superseded') AS reason, line
FROM (SELECT *, {_PRECEDENCE} AS precedence FROM ({_parse_records_sql(_USABLE_FILE_LINES)}))
WHERE reason IS NOT NULL OR precedence > 1
UNION ALL
SELECT file_id, 0, series_id,
    CASE WHEN file_id IN (SELECT file_id FROM ({file_lines_sql("history_files", "file_id")})) THEN 'missing_column'
        ELSE 'empty_file' END, NULL
FROM history_files WHERE file_id NOT IN (SELECT file_id FROM ({_USABLE_FILE_LINES}))"""

_UPLOAD_LINES = f"""
SELECT *, dates[1] AS date_at, prices[1] AS price_at,
    CASE WHEN len(dates) = 0 THEN 'no_date_column' WHEN len(prices) = 0 THEN 'no_price_column'
        WHEN len(dates) > 1 OR len(prices) > 1 THEN 'ambiguous' END AS problem
FROM (
    SELECT *, list_filter(range(1, len(names) + 1), lambda i: names[i] = 'data') AS dates,
        list_filter(range(1, len(names) + 1), lambda i: names[i] IN ('último', 'ultimo', 'close', 'fechamento'))
            AS prices
    FROM (
        SELECT *, list_transform({_NAMES}, lambda name: lower(trim(name, ' '))) AS names
        FROM ({file_lines_sql("upload_files", "upload_id")})))"""

_UPLOAD_RECORDS = _parse_records_sql(f"FROM ({_UPLOAD_LINES}) WHERE problem IS NULL")

_UPLOAD_PROBLEMS = f"""
SELECT DISTINCT upload_id, upload_files.series_id, if(header IS NULL, 'empty', problem) AS problem
FROM upload_files LEFT JOIN ({_UPLOAD_LINES}) USING (upload_id)"""

UPLOAD_VALIDATION = f"""
WITH tally AS (
    SELECT upload_id, count(*) AS records, count(reason) AS bad, count(DISTINCT ts) FILTER (reason IS NULL) AS good,
        min(ts) FILTER (reason IS NULL) AS first_ts, max(ts) FILTER (reason IS NULL) AS last_ts
    FROM ({_UPLOAD_RECORDS}) GROUP BY upload_id)
SELECT upload_id, coalesce(problem, if(good >= 21, 'ok', 'too_short')) AS status,
    if(problem IS NULL, coalesce(records, 0), NULL) AS record_lines,
    if(problem IS NULL, coalesce(bad, 0), NULL) AS bad_lines,
    if(problem IS NULL, coalesce(good, 0), NULL) AS good_dates, first_ts, last_ts
FROM ({_UPLOAD_PROBLEMS}) LEFT JOIN tally USING (upload_id)"""

UPLOAD_REJECTS = f"""
SELECT upload_id, line_no, series_id, reason, line FROM ({_UPLOAD_RECORDS}) WHERE reason IS NOT NULL
UNION ALL
SELECT upload_id, 0, series_id, problem, NULL FROM ({_UPLOAD_PROBLEMS}) WHERE problem IS NOT NULL"""

UPLOADED_QUOTES = f"""
SELECT upload_id, ts, series_id, arg_max(close, line_no) AS close
FROM ({_UPLOAD_RECORDS}) WHERE reason IS NULL GROUP BY upload_id, ts, series_id"""

UPLOAD_FEATURES = f"""
SELECT upload_id, ts, series_id, {FEATURE_LIST} FROM ({complete_rows(UPLOADED_QUOTES, "upload_id")})"""

_WINNING_REQUESTS = f"""
FROM ({VALID_REQUESTS}) QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY request_id DESC) = 1"""

QUOTE_UPSERT = f"""
SELECT series_id, ts, coalesce(request.close, stored.close) AS close,
    CASE WHEN request.close IS NULL THEN 'kept' WHEN stored.close IS NULL THEN 'inserted' ELSE 'updated' END AS action,
    request_id
FROM ({HISTORY}) AS stored FULL JOIN ({_WINNING_REQUESTS}) AS request USING (series_id, ts)"""

QUOTE_APPEND_ONLY = f"""
SELECT DISTINCT request_id, series_id, ts, last_ts,
    CASE WHEN NOT ({USABLE} AND close >= 0) THEN 'invalid' WHEN ts <= last_ts THEN 'not_later'
        WHEN request_id IN (SELECT request_id FROM ({_WINNING_REQUESTS})) THEN 'accepted'
        ELSE 'superseded' END AS status
FROM manual_quotes
LEFT JOIN (SELECT series_id, max(ts) AS last_ts FROM ({HISTORY}) GROUP BY series_id) USING (series_id)"""

HISTORY_COMPACTION = (
    f"SELECT series_id, ts, close, 1::BIGINT AS stored_copies FROM ({QUOTE_UPSERT})"
)
