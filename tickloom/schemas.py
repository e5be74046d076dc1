"""Schemas for the input tables and for the output tables shared by several jobs."""

from tickloom.market import MID_TYPE, OHLC_COLUMNS, POINT_COLUMNS, PRICE_TYPE

_ARRIVAL_FIELDS = "seq bigint, feed string, recv_ts timestamp"
_SERIES_FIELDS = "instrument string, tenor string"
_LAST_TICK_FIELDS = "seq bigint, recv_ts timestamp, ts timestamp"
_OHLC_FIELDS = ", ".join(f"{name} {MID_TYPE}" for name in OHLC_COLUMNS)
_POINT_FIELDS = ", ".join(f"{name} {MID_TYPE}" for name in POINT_COLUMNS)

LINES = f"{_ARRIVAL_FIELDS}, line string"
RELAYED_LINES = f"{LINES}, relay string, delivered_at timestamp"
PACKETS = f"{_ARRIVAL_FIELDS}, fields map<string,string>"
TICKS = f"{_ARRIVAL_FIELDS}, ts timestamp, {_SERIES_FIELDS}, bid {PRICE_TYPE}, ask {PRICE_TYPE}"
LOG_MANIFEST = "file_id bigint, feed string, closed_at timestamp"
LOGS = f"{LOG_MANIFEST}, log_text string"
REQUESTS = f"request_id bigint, asked_at timestamp, {_SERIES_FIELDS}, days_out int"
VERDICTS = "seq bigint, reviewed_at timestamp, off_market int"
SAVED_BARS = f"{_SERIES_FIELDS}, ts timestamp, " + ", ".join(
    f"{name}_mid {MID_TYPE}" for name in OHLC_COLUMNS
)
SAVED_CURVES = f"instrument string, ts timestamp, {_POINT_FIELDS}"

QUOTES = f"{TICKS}, mid {MID_TYPE}"
REJECTS = f"{_ARRIVAL_FIELDS}, reason string, detail string"
BARS = f"{_SERIES_FIELDS}, minute timestamp, {_OHLC_FIELDS}, ticks bigint, {_LAST_TICK_FIELDS}"
BAR_UPDATES = f"{_LAST_TICK_FIELDS}, {_SERIES_FIELDS}, minute timestamp, {_OHLC_FIELDS}"
CURVES = f"{_LAST_TICK_FIELDS}, instrument string, {_POINT_FIELDS}"
SNAPSHOTS = (
    f"snapshot_ts timestamp, {_SERIES_FIELDS}, minute timestamp, {_OHLC_FIELDS}, "
    f"curve_minute timestamp, {_POINT_FIELDS}"
)
