"""Helpers for building test inputs and collecting results. Times are UTC, on 16 December 2014."""

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.operators.quotes import valid_quotes
from tickloom.operators.staleness import drop_stale
from tickloom.sources.inbox import ensure_and_read_inbox

BASE_TIME = datetime(2014, 12, 16, 10, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `BASE_TIME`."""
    return BASE_TIME + timedelta(seconds=seconds)


def dec(value: object) -> Decimal:
    """Convert a number to a Decimal rounded to nine places."""
    return round(Decimal(str(value)), 9)


def make_tick(
    seq: int,
    recv_seconds: float,
    bid: object,
    ask: object = None,
    *,
    ts: float | None = None,
    instrument: str = "EURUSD",
    tenor: str = "SPOT",
    feed: str = "A",
) -> tuple:
    """Build a tick row. `ts` defaults to the receive time and `ask` defaults to `bid`."""
    prices = (round(dec(price), 8) for price in (bid, bid if ask is None else ask))
    return (
        seq,
        feed,
        at(recv_seconds),
        at(recv_seconds if ts is None else ts),
        instrument,
        tenor,
        *prices,
    )


def as_line(row: tuple) -> tuple:
    """Convert a tick row to the equivalent raw feed line row."""
    ts, instrument, tenor, bid, ask = row[3:]
    formatted_ts = ts.strftime("%Y%m%d-%H:%M:%S.%f")[:-3]
    return (
        *row[:3],
        f"52={formatted_ts} A55={instrument} A911={tenor} A188_0={bid:f} A190_0={ask:f}",
    )


def _to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = schemas.TICKS
) -> DataFrame:
    """Create a DataFrame from `rows`, filling missing trailing columns with nulls."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def create_accepted_quotes(spark: SparkSession, ticks: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of the valid, non-stale quotes in `ticks`."""
    return drop_stale(valid_quotes(create_df(spark, ticks)))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows of `df` as dictionaries."""
    return df.toArrow().to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns).orderBy(*columns))
    ]


class Inbox:
    """A streaming source directory that a test writes to one file at a time."""

    def __init__(self, spark: SparkSession, inbox_dir: Path, schema: str) -> None:
        self.path = str(inbox_dir)
        self.stream = ensure_and_read_inbox(spark, self.path, schema)
        self._schema = schema
        self._files = 0

    def deliver(self, rows: Iterable[Sequence]) -> DataFrame:
        """Write `rows` to a new Parquet file and return the inbox's streaming DataFrame."""
        self._files += 1
        pq.write_table(
            _to_arrow_table(rows, self._schema), f"{self.path}/{self._files:04}.parquet"
        )
        return self.stream

    def run(
        self,
        start_query: Callable[[DataFrame], StreamingQuery],
        rows: Iterable[Sequence],
    ) -> None:
        """Write `rows` to the inbox, start the streaming query and wait for it to finish."""
        start_query(self.deliver(rows)).awaitTermination()
