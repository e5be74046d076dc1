"""Open, high, low and close (OHLC) bars of the mid price.

A bar aggregates consecutive accepted ticks of one series and carries the `seq`, `recv_ts` and `ts`
of the last tick. A single tick is the smallest bar, and adjacent bars merge into a longer one.
Minute bars, roll-ups, warm starts and incremental loads all use the same merge.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lead, lit, max_by, min_by, struct

from tickloom.functions.clock import MINUTE, floor_to
from tickloom.market import OHLC_COLUMNS, SERIES_KEYS
from tickloom.operators.scan import highest, with_running_aggregates
from tickloom.operators.staleness import drop_stale
from tickloom.scratch import broadcast_if_small

BAR_COLUMNS = (*SERIES_KEYS, "minute", *OHLC_COLUMNS, "ticks", "seq", "recv_ts", "ts")
MIN_SEQ = -(2**63)


def tick_bars(accepted_ticks: DataFrame, width: int = MINUTE) -> DataFrame:
    """Convert each accepted tick to a single-tick bar, bucketed by quote time into `minute`."""
    return accepted_ticks.withColumns(
        {
            "minute": floor_to("ts", width),
            **{price: col("mid") for price in OHLC_COLUMNS},
            "ticks": lit(1).cast("bigint"),
        }
    )


def restore_saved_bars(saved_bars: DataFrame) -> DataFrame:
    """Restore bars saved by an earlier run as zero-tick bars that sort before every new tick."""
    return saved_bars.select(
        *SERIES_KEYS,
        floor_to("ts", MINUTE).alias("minute"),
        *(col(f"{price}_mid").alias(price) for price in OHLC_COLUMNS),
        lit(0).cast("bigint").alias("ticks"),
        lit(MIN_SEQ).alias("seq"),
        lit(None).cast("timestamp").alias("recv_ts"),
        "ts",
    )


@cache
def merged_bar() -> tuple[Column, ...]:
    """Return the aggregates that merge adjacent bars of one series into a single bar."""
    return (
        min_by("open", "seq").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "seq").alias("close"),
        F.sum("ticks").alias("ticks"),
        *(F.max(name).alias(name) for name in ("seq", "recv_ts", "ts")),
    )


def minute_bars(
    accepted_ticks: DataFrame,
    previous_bars: DataFrame | None = None,
    *,
    width: int = MINUTE,
    tallies: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate ticks into one bar per series and minute of quote time, skipping empty minutes.

    `previous_bars` are merged with any new ticks in their minute, and otherwise kept unchanged.
    `tallies` are extra aggregates over the ticks and previous bars that make up each bar.
    """
    partial_bars = tick_bars(accepted_ticks, width)
    if previous_bars is not None:
        partial_bars = partial_bars.unionByName(previous_bars, allowMissingColumns=True)
    return partial_bars.groupBy(*SERIES_KEYS, "minute").agg(*merged_bar(), *tallies)


def mark_current(bars: DataFrame) -> DataFrame:
    """Add `is_current`, true for each series' latest bar: the only one that can still change."""
    next_minute = lead("minute").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("minute")
    )
    return bars.withColumn("is_current", next_minute.isNull())


def latest_bars(bars: DataFrame, summed: Sequence[str] = ()) -> DataFrame:
    """Return each series' latest row by `seq`, with `summed` columns totalled over the series."""
    bar_columns = [name for name in bars.columns if name not in (*SERIES_KEYS, *summed)]
    totals = (F.sum(name).alias(name) for name in summed)
    latest = bars.groupBy(*SERIES_KEYS).agg(
        max_by(struct(*bar_columns), "seq").alias("bar"), *totals
    )
    return latest.select(
        *(f"bar.{name}" if name in bar_columns else name for name in bars.columns)
    )


def current_bars(quotes: DataFrame) -> DataFrame:
    """Compute each series' current bar directly from valid quotes.

    A quote in the series' latest minute can only be made stale by another quote in that minute, so
    earlier minutes are filtered out before sorting.
    """
    quotes = quotes.withColumn("minute", floor_to("ts", MINUTE))
    latest_minutes = broadcast_if_small(
        quotes.groupBy(*SERIES_KEYS).agg(F.max("minute").alias("minute"))
    )
    return minute_bars(
        drop_stale(quotes.join(latest_minutes, [*SERIES_KEYS, "minute"], "left_semi"))
    )


def running_bars(accepted_ticks: DataFrame) -> DataFrame:
    """Return the state of the bar after each accepted tick.

    A series' accepted minutes never decrease, so ranking by minute first resets each running
    aggregate at the start of a new bar.
    """
    # Include `recv_ts` so both passes of the scan read the same columns and share one shuffle.
    opening_tick = struct(
        "minute", bitwise_not("seq").alias("earliness"), "open", "recv_ts"
    )
    aggregates = {
        "first": highest(opening_tick),
        "top": highest(struct("minute", "high")),
        "bottom": highest(struct("minute", (-col("low")).alias("depth"))),
    }
    return with_running_aggregates(
        tick_bars(accepted_ticks), SERIES_KEYS, aggregates
    ).select(
        "seq",
        "recv_ts",
        "ts",
        *SERIES_KEYS,
        "minute",
        "first.open",
        "top.high",
        (-col("bottom.depth")).alias("low"),
        "close",
    )
