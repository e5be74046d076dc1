"""Common table expressions (CTEs) in DuckDB's dialect, shared by the queries' SQL statements."""

from tickloom.market import STANDARD_DIALECT, TENORS


def utc_subquery(table: str, *timestamp_columns: str) -> str:
    """Build a subquery over `table` that converts the given columns to naive UTC timestamps."""
    replacements = ", ".join(
        f"make_timestamp(epoch_us({name})) AS {name}" for name in timestamp_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def per_tenor(template: str) -> str:
    """Build one curve column per tenor from a template with `{code}` and `{column}` fields."""
    return ", ".join(
        f"{template.format(code=repr(tenor.code), column=tenor.column)} AS {tenor.column}"
        for tenor in TENORS
    )


TICKS = utc_subquery("quote_ticks", "recv_ts", "ts")
LINES = utc_subquery("feed_lines", "recv_ts")
STANDBY_LINES = utc_subquery("standby_lines", "recv_ts")
BOTH_CAPTURES = f"""(
    FROM {LINES} UNION FROM {STANDBY_LINES} WHERE seq NOT IN (SELECT seq FROM feed_lines))"""
REQUESTS = f"(SELECT DISTINCT * FROM {utc_subquery('rate_requests', 'asked_at')})"

IS_SUPPORTED_TENOR = "tenor IN ('SPOT', '1M', '2M', '3M', '1Y')"
MID = "((bid::DECIMAL(20, 8) + ask) * 0.5)::DECIMAL(19, 9)"
OHLC = "arg_min(mid, seq) AS open, max(mid) AS high, min(mid) AS low, arg_max(mid, seq) AS close"
SERIES_BY_SEQ = "PARTITION BY instrument, tenor ORDER BY seq"
SERIES_BY_MINUTE = "PARTITION BY instrument, tenor ORDER BY minute"
IS_PAIR = (
    "regexp_full_match(instrument, '[A-Z]{6}') AND instrument[1:3] <> instrument[4:6]"
)

# All CTEs downstream of `valid`, a table of quotes with mid prices.
STAGES = f"""
judged AS (
    SELECT *, date_trunc('minute', ts) AS minute, ts < max(ts) OVER ({SERIES_BY_SEQ}) AS stale
    FROM valid),
accepted AS (FROM judged WHERE NOT stale),
bars AS (
    SELECT instrument, tenor, minute, {OHLC}, count(*) AS ticks, max(seq) AS seq,
           arg_max(recv_ts, seq) AS recv_ts, arg_max(ts, seq) AS ts
    FROM accepted GROUP BY ALL),
current_bars AS (FROM bars QUALIFY seq = max(seq) OVER (PARTITION BY instrument, tenor)),
bar_updates AS (
    SELECT seq, recv_ts, ts, instrument, tenor, minute, first(mid) OVER bar AS open,
           max(mid) OVER bar AS high, min(mid) OVER bar AS low, mid AS close
    FROM accepted WINDOW bar AS (PARTITION BY instrument, tenor, minute ORDER BY seq)),
last_of_instant AS (
    FROM bar_updates QUALIFY seq = max(seq) OVER (PARTITION BY instrument, tenor, recv_ts)),
curve_updates AS (
    SELECT seq, recv_ts, ts, instrument,
           {per_tenor("coalesce(last(if(tenor = {code}, mid, NULL) IGNORE NULLS) OVER so_far, 0)")}
    FROM accepted WINDOW so_far AS (PARTITION BY instrument ORDER BY seq)),
current_curves AS (FROM curve_updates QUALIFY seq = max(seq) OVER (PARTITION BY instrument))"""

VALID_TICKS = f"""(
    SELECT *, {MID} AS mid FROM {TICKS} WHERE {IS_SUPPORTED_TENOR} AND COLUMNS(*) IS NOT NULL)"""
TICK_STAGES = f"valid AS {VALID_TICKS}, {STAGES}"


def snapshots(arrivals: str) -> str:
    """Build `bar_snapshots`, `curve_snapshots` and their join, `snapshots`, spanning `arrivals`."""
    return f"""
boundaries AS (
    SELECT unnest(generate_series(
        date_trunc('minute', min(recv_ts)), max(recv_ts) + INTERVAL 1 MINUTE, INTERVAL 1 MINUTE
    )) AS snapshot_ts FROM {arrivals}),
bar_snapshots AS (
    SELECT snapshot_ts, shown.*
    FROM (FROM boundaries, (SELECT DISTINCT instrument, tenor FROM accepted)) AS cell
    ASOF JOIN last_of_instant AS shown
        ON cell.instrument = shown.instrument AND cell.tenor = shown.tenor
        AND snapshot_ts > recv_ts),
curve_snapshots AS MATERIALIZED (
    FROM (SELECT snapshot_ts, max(seq) AS seq FROM bar_snapshots GROUP BY snapshot_ts, instrument)
    JOIN curve_updates USING (seq)),
snapshots AS (
    SELECT snapshot_ts, instrument, tenor, minute, open, high, low, close,
           date_trunc('minute', curve.ts) AS curve_minute, spot, m1, m2, m3, y1
    FROM bar_snapshots JOIN curve_snapshots AS curve USING (snapshot_ts, instrument))"""


def decode_sql(lines: str) -> str:
    """Build CTEs that flag `blank` and `malformed` lines and parse the rest into `tags`."""
    return f"""
lines AS (
    SELECT *, string_split(rtrim(line, ' '), ' ') AS tokens,
           coalesce(regexp_full_match(line, ' +'), false) AS blank,
           NOT blank AND coalesce(
               len([token FOR token IN tokens IF NOT regexp_matches(token, '=[^=]')]) > 0, true
           ) AS malformed
    FROM {lines}),
tags AS (
    SELECT seq, feed, recv_ts, date_trunc('second', recv_ts) AS second_ts, pos::INT - 1 AS pos,
           split_part(token, '=', 1) AS tag, split_part(token, '=', 2) AS value
    FROM (SELECT *, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos
          FROM lines WHERE NOT blank AND NOT malformed))"""


def _packets_sql(group_keys: str) -> str:
    field_exprs = ", ".join(
        f"arg_max(value, (seq, pos)) FILTER (tag = '{tag}') AS {name}"
        for name, tag in STANDARD_DIALECT.quote_tags.items()
    )
    return f"""(
    SELECT max(seq) AS seq, feed, max(recv_ts) AS recv_ts, second_ts, {field_exprs},
           count(DISTINCT seq) AS line_count, count(DISTINCT tag)::INT AS tag_count
    FROM tags GROUP BY {group_keys})"""


SECOND_PACKETS = _packets_sql("feed, second_ts")
LINE_PACKETS = _packets_sql("feed, second_ts, tags.seq")


def _parse_price_sql(column: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"if(regexp_full_match({column}, '{pattern}'), try_cast({column} AS DECIMAL(18, 8)), NULL)"


def validate_sql(packets: str) -> str:
    """Build the CTEs `packets` (typed values and a `verdict`) and `valid` (valid rows with mids)."""
    return rf"""
packets AS (
    SELECT *,
           if(regexp_full_match(time_text, '\d{{8}}-\d\d:\d\d:\d\d\.\d{{1,3}}'),
              try_strptime(rpad(time_text, 21, '0'), '%Y%m%d-%H:%M:%S.%g'), NULL) AS ts,
           {_parse_price_sql("bid_text")} AS bid, {_parse_price_sql("ask_text")} AS ask,
           CASE WHEN tag_count = 0 THEN 'empty'
                WHEN ({IS_SUPPORTED_TENOR}) IS NOT TRUE THEN 'bad_tenor'
                WHEN ts IS NULL THEN 'bad_time'
                WHEN instrument IS NULL OR bid_text IS NULL OR ask_text IS NULL THEN 'incomplete'
                WHEN bid IS NULL OR ask IS NULL THEN 'bad_price'
                ELSE 'valid' END AS verdict
    FROM {packets}),
valid AS (SELECT *, {MID} AS mid FROM packets WHERE verdict = 'valid')"""


def line_stages(lines: str = LINES, packets: str = SECOND_PACKETS) -> str:
    """Build the CTEs for every stage from raw lines to bars and curves."""
    return f"{decode_sql(lines)}, {validate_sql(packets)}, {STAGES}"


def report_line(ts_column: str, columns: str) -> str:
    """Build a tab-separated report line: `ts_column` truncated to the minute, then `columns`."""
    return f"concat_ws(chr(9), strftime({ts_column}, '%a %b %d %H:%M:00 UTC %Y'), {columns}) AS line"


BAR_LINE = report_line("minute", "instrument, tenor, open, high, low, close")
CURVE_LINE = report_line("ts", "instrument, spot, m1, m2, m3, y1")

LOG_LINES = rf"""(
    SELECT row_number() OVER (ORDER BY closed_at, feed, file_id, line_no) AS seq, feed,
           closed_at AS recv_ts, file_id, line_no, line
    FROM (SELECT * EXCLUDE (parts), unnest(parts) AS line, len(parts) AS last_no,
                 generate_subscripts(parts, 1) AS line_no
          FROM (SELECT DISTINCT file_id, feed, closed_at,
                       regexp_split_to_array(log_text, '\r\n|\n|\r') AS parts
                FROM {utc_subquery("feed_logs", "closed_at")}))
    WHERE line_no < last_no OR line <> '')"""
