"""A small synthetic market dataset covering every kind of edge case the tables allow.

Timestamps have microsecond precision, often tie and fall on minute boundaries; `seq` starts
negative; one skewed series holds a third of the rows; names and prices take extreme values; and
feed lines are deliberately corrupted.
"""

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_START = datetime(2024, 12, 31, 23, 41, 7, tzinfo=timezone.utc)
_FEEDS = ["hub"] * 4 + ["a", "b", "c", "", "a/b=c %", "fé\U0001f600"]
_BASE_PRICES = {
    "AAAVAL": 2.0,
    "VALBBB": 30.0,
    "AAABBB": 60.0,
    "BBBVAL": 0.0333,
    "CCCDDD": 1.0,
}
_EDGE_CASE_INSTRUMENTS = [
    "",
    "aaaval",
    "AAAVAL ",
    '"A,\\"',
    "A\tB",
    "ＡＡＡ",
    "\U0001f600",
    "VALVAL",
    None,
]
_TENORS = ["SPOT"] * 4 + ["1M", "2M", "3M", "1Y"]
_MAX_PRICE = Decimal("9999999999.99999999")
_EDGE_CASE_PRICES = [
    Decimal(0),
    Decimal(-1),
    Decimal("0.00000001"),
    _MAX_PRICE,
    -_MAX_PRICE,
    None,
]
_EDGE_CASE_TOKENS = "x|x=|=||a==b|=b|A55==x|A911=6M|52=soon|A188_0=1,5|152=1".split("|")

_TIME = pa.timestamp("us", "UTC")
_PRICE = pa.decimal128(18, 8)
_MID = pa.decimal128(19, 9)
_ARRIVAL_FIELDS = {"seq": pa.int64(), "feed": pa.string(), "recv_ts": _TIME}
_SERIES_FIELDS = {"instrument": pa.string(), "tenor": pa.string()}
_TABLE_SCHEMAS = {
    "quote_ticks": {
        **_ARRIVAL_FIELDS,
        "ts": _TIME,
        **_SERIES_FIELDS,
        "bid": _PRICE,
        "ask": _PRICE,
    },
    "feed_lines": {**_ARRIVAL_FIELDS, "line": pa.string()},
    "standby_lines": {**_ARRIVAL_FIELDS, "line": pa.string()},
    "relay_lines": {
        **_ARRIVAL_FIELDS,
        "line": pa.string(),
        "relay": pa.string(),
        "delivered_at": _TIME,
    },
    "feed_packets": {**_ARRIVAL_FIELDS, "fields": pa.map_(pa.string(), pa.string())},
    "feed_logs": {
        "file_id": pa.int64(),
        "feed": pa.string(),
        "closed_at": _TIME,
        "log_text": pa.string(),
    },
    "rate_requests": {
        "request_id": pa.int64(),
        "asked_at": _TIME,
        **_SERIES_FIELDS,
        "days_out": pa.int32(),
    },
    "tick_reviews": {"seq": pa.int64(), "reviewed_at": _TIME, "off_market": pa.int32()},
    "saved_bars": {
        **_SERIES_FIELDS,
        "ts": _TIME,
        **dict.fromkeys(["open_mid", "high_mid", "low_mid", "close_mid"], _MID),
    },
    "saved_curves": {
        "instrument": pa.string(),
        "ts": _TIME,
        **dict.fromkeys(["spot", "m1", "m2", "m3", "y1"], _MID),
    },
}


def write_market_tables(data_dir: Path, **tables: list[tuple]) -> None:
    """Write every market table to `data_dir` as Parquet; omitted tables are written empty."""
    for name, columns in _TABLE_SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, pa.schema(columns.items()))
        pq.write_table(table, data_dir / f"{name}.parquet")


def write_edge_case_market(
    data_dir: Path, seed: int = 7, num_ticks: int = 3_000
) -> None:
    """Generate the edge-case market tables and write their rows in random order."""
    rng = random.Random(seed)
    ticks = _ticks(rng, num_ticks)
    lines = [(*tick[:3], _generate_line(rng, tick)) for tick in ticks]
    standby = [
        row for row in lines[num_ticks // 10 : -num_ticks // 10] if rng.random() < 0.5
    ]
    standby = [(*row[:3], None) if rng.random() < 0.02 else row for row in standby]
    saved_at = [_START + timedelta(seconds=offset) for offset in (-3_600, -2, 200)]
    mids = [Decimal(price) for price in (2, 70, -1, 3, 0)]
    tables = {
        "quote_ticks": ticks,
        "feed_lines": [row for row in lines if rng.random() < 0.9],
        "standby_lines": standby + standby[::7],
        "feed_packets": [(*tick[:3], _generate_packet(rng, tick)) for tick in ticks],
        "feed_logs": _generate_logs(rng, lines),
        "rate_requests": _generate_requests(rng, ticks),
        "tick_reviews": [
            (row[0], row[2], rng.choice([0, 1, None])) for row in ticks[::9] * 2
        ],
        "saved_bars": [
            (instrument, tenor, rng.choice(saved_at), *mids[:4])
            for instrument in ("AAAVAL", "VALBBB", "GONE")
            for tenor in ("SPOT", "1M", "1Y")
        ],
        "saved_curves": [
            (name, saved_at[2], *mids) for name in ("AAAVAL", "CCCDDD", "GONE")
        ],
        "relay_lines": _generate_relayed_lines(rng, lines),
    }
    write_market_tables(
        data_dir, **{name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    )


def _ticks(rng: random.Random, num_ticks: int) -> list[tuple]:
    ticks = []
    now = _START
    seq = -num_ticks
    prices = dict(_BASE_PRICES)
    while len(ticks) < num_ticks:
        feed = rng.choice(_FEEDS)
        instrument = rng.choice(list(prices))
        tenor = rng.choice(_TENORS)
        if rng.random() < 1 / 3:
            instrument, tenor = "AAAVAL", "SPOT"
        prices[instrument] *= 1 + rng.gauss(0, 2e-4)
        bid = round(Decimal(prices[instrument] * (1 + _TENORS.index(tenor) / 1_000)), 4)
        ask = bid + Decimal(rng.choice([-1, 0, 1, 1, 2, 2, 3])) / 10_000
        ts = now - timedelta(seconds=rng.choice([0, 0, 0.001, 0.2, 1, 1, 70]))
        ts = ts.replace(microsecond=0) if rng.random() < 0.3 else ts
        ts += timedelta(seconds=150 * (rng.random() < 0.003))
        quote = [ts, instrument, tenor, bid, ask]
        edge_cases_by_field = (
            [None],
            _EDGE_CASE_INSTRUMENTS,
            ["6M", "spot", None],
            _EDGE_CASE_PRICES,
            _EDGE_CASE_PRICES,
        )
        for i, edge_cases in enumerate(edge_cases_by_field):
            quote[i] = rng.choice(edge_cases) if rng.random() < 0.015 else quote[i]

        num_copies, gap_seconds = rng.choices(
            [(1, 0), (2, 0), (6, 2), (2, 60)], [900, 80, 10, 2]
        )[0]
        for _ in range(num_copies):
            seq += rng.randint(1, 3)
            ticks.append((seq, feed, now, *quote))
            now += timedelta(seconds=gap_seconds)
        now += timedelta(microseconds=rng.choice([0, 1, rng.randrange(3_000_000)]))
        if rng.random() < 0.004:
            now = now.replace(second=0, microsecond=0) + timedelta(
                minutes=rng.choice([1, 1, 6])
            )
    return ticks


def _tick_to_tags(tick: tuple) -> dict[str, str | None]:
    ts, instrument, tenor, bid, ask = tick[3:]
    prices = (None if price is None else str(price) for price in (bid, ask))
    formatted_ts = ts and ts.strftime("%Y%m%d-%H:%M:%S.%f")[:-3]
    values = (formatted_ts, instrument, tenor, *prices)
    return dict(zip(("52", "A55", "A911", "A188_0", "A190_0"), values))


def _generate_line(rng: random.Random, tick: tuple) -> str | None:
    tokens = [
        f"{tag}={value}"
        for tag, value in _tick_to_tags(tick).items()
        if value is not None
    ]
    if rng.random() < 0.1:
        tokens.insert(rng.randrange(6), rng.choice(_EDGE_CASE_TOKENS))
    if rng.random() < 0.1:
        tokens = rng.sample(tokens, 2)
    line = " ".join(tokens) + rng.choice(["", "", "  "])
    malformed_lines = [None, "", "  ", line.replace(" ", "\t")]
    return rng.choice(malformed_lines) if rng.random() < 0.04 else line


def _generate_relayed_lines(rng: random.Random, lines: list[tuple]) -> list[tuple]:
    relayed = []
    resume_times = {"north": _START, "south": _START + timedelta(minutes=4)}
    for row in lines:
        relay = "north" if row[1] == "hub" else "south"
        delay = timedelta(seconds=rng.choice([60, 121, 500]) * (rng.random() < 0.003))
        resume_times[relay] = max(resume_times[relay], row[2] + delay)
        relayed.append((*row, relay, resume_times[relay]))
    return relayed


def _generate_packet(rng: random.Random, tick: tuple) -> list | None:
    return (
        rng.choice([None, []])
        if rng.random() < 0.02
        else list(_tick_to_tags(tick).items())
    )


def _generate_logs(rng: random.Random, lines: list[tuple]) -> list[tuple]:
    logs = []
    for start in range(0, len(lines), 100):
        chunk = lines[start : start + 100]
        text = "".join(
            (row[3] or "") + rng.choice(["\n", "\r\n", "\r"]) for row in chunk
        )
        text = rng.choice(["", "", "\N{BYTE ORDER MARK}"]) + rng.choice(
            [text, text.rstrip()]
        )
        closed_at = chunk[-1][2].replace(
            minute=chunk[-1][2].minute // 5 * 5, second=0, microsecond=0
        )
        logs.append((1_000 - start, rng.choice(_FEEDS), closed_at, text))
    texts = [None, "", "\n", "\r\n\n", "x\r"]
    edge_case_logs = [
        (file_id, "a", _START, text) for file_id, text in enumerate(texts, 2_000)
    ]
    return logs + edge_case_logs + logs[::4]


def _generate_requests(rng: random.Random, ticks: list[tuple]) -> list[tuple]:
    requests = []
    for request_id, tick in enumerate(ticks[::5]):
        offset = timedelta(
            microseconds=rng.choice([0, 1, -30_000_000, -30_000_001, 5_000_000])
        )
        asked_at = None if rng.random() < 0.03 else tick[2] + offset
        days_out = rng.choice([None, None, -1, 0, 7, 30, 45, 90, 200, 360, 361])
        tenor = rng.choice([tick[5]] * 3 + [None])
        requests.append((request_id, asked_at, tick[4], tenor, days_out))
    return requests + requests[::6]
