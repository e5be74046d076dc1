"""Risk and trend indicators for price series.

Windows in this module run over minute bars. Each series has at most one bar per minute regardless
of tick volume, so there are no hot keys at this granularity.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    avg,
    bitwise_not,
    col,
    collect_list,
    count,
    element_at,
    greatest,
    inline,
    lag,
    lit,
    log,
    max_by,
    min_by,
    row_number,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tickloom.functions.clock import HOUR, MINUTE, floor_to, micros_between, utc_date
from tickloom.functions.prices import is_tradable, relative_change
from tickloom.market import MID_TYPE, SERIES_KEYS
from tickloom.operators.bars import minute_bars
from tickloom.operators.scan import (
    SLICE,
    preceding_slices_window,
    with_slice,
    within_slice_window,
)
from tickloom.scratch import materialize

# Short enough that dividing a block's closes by their decay factors cannot overflow for span >= 2.
_TREND_BLOCK_MICROS = 6 * HOUR


def series_minute_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by minute."""
    return Window.partitionBy(*SERIES_KEYS).orderBy("minute")


def with_previous_close(bars: DataFrame) -> DataFrame:
    """Add the prior minute's close as `previous_close`, keeping bars where both are positive."""
    is_consecutive = (
        micros_between(lag("minute").over(series_minute_window()), "minute") == MINUTE
    )
    bars_with_previous = bars.withColumn(
        "previous_close",
        when(is_consecutive, lag("close").over(series_minute_window())),
    )
    return bars_with_previous.filter((col("close") > 0) & (col("previous_close") > 0))


def compute_realized_volatility(bars: DataFrame) -> DataFrame:
    """Compute the square root of the sum of squared one-minute log returns per series and hour."""
    log_return = log(col("close").cast("double") / col("previous_close").cast("double"))
    bars_by_hour = with_previous_close(bars).groupBy(
        *SERIES_KEYS, floor_to("minute", HOUR).alias("hour_ts")
    )
    return bars_by_hour.agg(
        count("*").cast("int").alias("return_count"),
        sqrt(F.sum(log_return * log_return)).alias("volatility"),
    )


def compute_bollinger_bands(
    bars: DataFrame, window_size: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute a moving average of closes, with bands `num_stddevs` standard deviations around it."""
    rolling_window = series_minute_window().rowsBetween(1 - window_size, 0)
    average = col("average")
    band_offset = col("deviation") * num_stddevs
    rolling_stats = bars.withColumns(
        {
            "place": row_number().over(series_minute_window()),
            "average": avg("close").over(rolling_window).cast("double"),
            "deviation": stddev_pop(col("close").cast("double")).over(rolling_window),
        }
    )
    return rolling_stats.filter(col("place") >= window_size).select(
        *SERIES_KEYS,
        "minute",
        "close",
        average,
        (average - band_offset).alias("band_low"),
        (average + band_offset).alias("band_high"),
    )


def compute_ema_trend(
    bars: DataFrame, fast_span: int = 12, slow_span: int = 26
) -> DataFrame:
    """Compute fast and slow EMAs of positive closes, with smoothing factor 2 / (span + 1).

    The recurrence is linear, so within a time block the EMA is a decayed running sum plus the
    block's decayed initial value. The initial values are computed in one fold over the blocks.
    """
    if min(fast_span, slow_span) < 2:
        raise ValueError("a span must be at least 2")
    alphas = {"fast": 2 / (fast_span + 1), "slow": 2 / (slow_span + 1)}
    block_keys = [*SERIES_KEYS, "block"]
    block_window = Window.partitionBy(*block_keys).orderBy("minute")
    price = col("close").cast("double")
    step = col("step")

    def decay(name: str, steps: Column) -> Column:
        return F.pow(lit(1 - alphas[name]), steps)

    def compute_partial_ema(name: str) -> Column:
        return (
            alphas[name]
            * decay(name, step)
            * F.sum(price / decay(name, step)).over(block_window)
        )

    def compute_initial_emas(name: str) -> Column:
        def append_next_ema(acc: Column, block: Column) -> Column:
            decayed_ema = element_at(acc, -1) * decay(name, block["step"])
            return array_append(acc, decayed_ema + block[name])

        seed = array(col("blocks")[0]["first_price"])
        return F.slice(aggregate("blocks", seed, append_next_ema), 1, size("blocks"))

    partial_emas = materialize(
        bars.filter(col("close") > 0)
        .select(
            *SERIES_KEYS,
            "minute",
            "close",
            floor_to("minute", _TREND_BLOCK_MICROS).alias("block"),
        )
        .withColumn("step", row_number().over(block_window))
        .withColumns({name: compute_partial_ema(name) for name in alphas})
    )
    block_summaries = partial_emas.groupBy(*block_keys).agg(
        min_by(price, step).alias("first_price"),
        *(max_by(name, step).alias(name) for name in ("step", *alphas)),
    )
    summary = struct("block", "first_price", "step", *alphas)
    initial_ema_cols = (
        compute_initial_emas(name).alias(f"{name}_entry") for name in alphas
    )
    initial_emas = (
        block_summaries.groupBy(*SERIES_KEYS)
        .agg(sort_array(collect_list(summary)).alias("blocks"))
        .select(
            *SERIES_KEYS,
            inline(arrays_zip(col("blocks.block").alias("block"), *initial_ema_cols)),
        )
    )
    ema_cols = (
        (col(name) + col(f"{name}_entry") * decay(name, step)).alias(name)
        for name in alphas
    )
    return partial_emas.join(initial_emas, block_keys).select(
        *SERIES_KEYS, "minute", "close", *ema_cols
    )


def find_top_movers(accepted: DataFrame, top_n: int = 10) -> DataFrame:
    """Find the `top_n` instruments by absolute open-to-close return per hour and tenor."""
    hourly_bars = minute_bars(accepted, width=HOUR).withColumnRenamed(
        "minute", "hour_ts"
    )
    open_price = col("open")
    close_price = col("close")
    # Rank on decimals so that equal returns tie regardless of price level.
    abs_return = try_divide(F.abs(close_price - open_price), open_price)
    rank_window = Window.partitionBy("hour_ts", "tenor").orderBy(
        abs_return.desc(), "instrument"
    )
    return (
        hourly_bars.filter((col("ticks") >= 2) & (open_price > 0) & (close_price > 0))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("hour_ts", "tenor", "place", "instrument", open_price, close_price)
        .withColumn("change", relative_change(open_price, close_price))
    )


def compute_max_drawdown(accepted: DataFrame) -> DataFrame:
    """Compute the maximum peak-to-trough drawdown in tradable mid prices per series and day.

    The maximum drawdown either occurs within one slice, or runs from the highest mid of the earlier
    slices to the lowest mid of a later one. Ties are broken by earliest trough, then earliest peak.
    """
    day_keys = [*SERIES_KEYS, "quote_date"]
    ticks = (
        with_slice(accepted)
        .filter(is_tradable())
        .withColumn("quote_date", utc_date("ts"))
    )
    peak = struct("mid", bitwise_not("seq").alias("earliness"))
    trough = struct("mid", "seq")
    slice_summaries = (
        ticks.withColumn("peak", F.max(peak).over(within_slice_window(day_keys)))
        .groupBy(*day_keys, SLICE)
        .agg(
            F.max(_drawdown_struct(col("peak"), trough)).alias("inside"),
            F.max("peak").alias("peak"),
            F.min(trough).alias("trough"),
        )
    )
    cross_slice_drawdown = _drawdown_struct(col("earlier_peak"), col("trough"))
    return (
        slice_summaries.withColumn(
            "earlier_peak", F.max("peak").over(preceding_slices_window(day_keys))
        )
        .groupBy(*day_keys)
        .agg(F.max(greatest("inside", cross_slice_drawdown)).alias("worst"))
        .select(
            *day_keys,
            "worst.drawdown",
            bitwise_not("worst.peak_earliness").alias("peak_seq"),
            "worst.peak_mid",
            bitwise_not("worst.trough_earliness").alias("trough_seq"),
            "worst.trough_mid",
        )
    )


def _drawdown_struct(peak: Column, trough: Column) -> Column:
    """Build a struct ordered so that `max` selects the largest drawdown, then the earliest."""
    return struct(
        (peak["mid"] - trough["mid"]).cast(MID_TYPE).alias("drawdown"),
        bitwise_not(trough["seq"]).alias("trough_earliness"),
        peak["earliness"].alias("peak_earliness"),
        peak["mid"].alias("peak_mid"),
        trough["mid"].alias("trough_mid"),
    )
