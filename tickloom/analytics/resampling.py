"""Resampling of mid prices: bar rollups, gap filling and time-weighted averages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tickloom.functions.clock import (
    MINUTE,
    floor_to,
    micros_between,
    timestamp_sequence,
    add_micros,
)
from tickloom.market import OHLC_COLUMNS, SERIES_KEYS
from tickloom.operators.bars import merged_bar
from tickloom.operators.staleness import last_accepted, with_previous_accepted


def roll_up(bars: DataFrame, widths: Sequence[int] = (5, 15, 60, 1440)) -> DataFrame:
    """Roll minute bars up to each of `widths` (in minutes), counting the source `bars` in each."""
    period_start = floor_to("minute", col("width_minutes").cast("bigint") * MINUTE)
    return (
        bars.withColumn("width_minutes", explode(lit(list(widths))))
        .groupBy("width_minutes", *SERIES_KEYS, period_start.alias("period_start"))
        .agg(*merged_bar(), count("*").cast("int").alias("bars"))
        .drop("seq", "recv_ts", "ts")
    )


def fill_gaps(bars: DataFrame, max_idle_minutes: int = 30) -> DataFrame:
    """Forward-fill up to `max_idle_minutes` of each gap between bars with flat bars at the last close."""
    next_minute = lead("minute").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("minute")
    )
    gap_minutes = (micros_between("minute", next_minute) / MINUTE).cast("int") - 1
    fill_count = least(coalesce(gap_minutes, lit(0)), lit(max_idle_minutes))
    idle_minutes = col("idle_minutes")
    return (
        bars.withColumn("filled", fill_count)
        .withColumn("idle_minutes", explode(sequence(lit(0), "filled")))
        .select(
            *SERIES_KEYS,
            add_micros("minute", idle_minutes.cast("bigint") * MINUTE).alias("minute"),
            *(
                when(idle_minutes == 0, bars[name]).otherwise(bars["close"]).alias(name)
                for name in OHLC_COLUMNS
            ),
            when(idle_minutes == 0, col("ticks")).otherwise(0).alias("ticks"),
            idle_minutes,
        )
    )


def compute_time_weighted_mids(
    quotes: DataFrame, period: int = 15 * MINUTE, max_age: int = 5 * MINUTE
) -> DataFrame:
    """Compute the time-weighted average (TWAP) of accepted mids per series and period.

    A mid is valid until the next accepted tick, for at most `max_age`. Each accepted tick closes
    the validity interval of the previous one, which the staleness scan already finds.
    """
    closed_intervals = (
        with_previous_accepted(quotes, "mid")
        .filter(col("ts") > col("previous.ts"))
        .select(
            *SERIES_KEYS, "previous.ts", "previous.mid", col("ts").alias("replaced_at")
        )
    )
    intervals = closed_intervals.unionByName(
        last_accepted(quotes), allowMissingColumns=True
    )
    overlap_micros = micros_between(
        greatest("ts", "period_start"),
        least("until", add_micros("period_start", period)),
    )
    overlapping_periods = timestamp_sequence(
        floor_to("ts", period), add_micros("until", -1), period
    )
    weighted_sum = F.sum(col("mid") * overlap_micros.cast("decimal(12,0)")).cast(
        "double"
    )
    return (
        intervals.withColumn("until", least("replaced_at", add_micros("ts", max_age)))
        .withColumn("period_start", explode(overlapping_periods))
        .groupBy(*SERIES_KEYS, "period_start")
        .agg(
            F.sum(overlap_micros).alias("covered_us"),
            (weighted_sum / F.sum(overlap_micros)).alias("twap"),
        )
    )
