"""Backtests of moving-average crossover strategies, executed at quoted bid and ask prices."""

import itertools
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    signum,
    struct,
    when,
)

from tickloom.analytics.indicators import series_minute_window
from tickloom.functions.prices import is_tradable
from tickloom.market import SERIES_KEYS
from tickloom.operators.bars import minute_bars

_MONEY_TYPE = "decimal(28,9)"
_STRATEGY_KEYS = ("fast", "slow")


def backtest_crossovers(
    accepted: DataFrame,
    fast_periods: Sequence[int] = (2, 5, 10),
    slow_periods: Sequence[int] = (15, 30, 60),
) -> DataFrame:
    """Compute trade count, final position, profit and spread cost per series and fast/slow pair.

    Each strategy is evaluated at the first tradable tick of each minute, using only earlier closes.
    It is long one unit while the fast average is above the slow one, short one unit while below,
    and flat while they are equal. The final position is marked to market at the last mid. Ticks are
    aggregated into minute bars first, and all strategies share a single shuffle of those bars.
    """
    opening_quote_aggs = [min_by(side, "seq").alias(side) for side in ("bid", "ask")]
    bars = minute_bars(accepted.filter(is_tradable()), tallies=opening_quote_aggs)
    rolling_sums = {
        f"last_{n}": F.sum("close").over(series_minute_window().rowsBetween(-n, -1))
        for n in (*fast_periods, *slow_periods)
    }
    bars = bars.withColumns(
        {"closes": row_number().over(series_minute_window()) - 1, **rolling_sums}
    )

    def build_signal(fast: int, slow: int) -> Column:
        # Cross-multiply to compare the two means without rounding error.
        position = signum(col(f"last_{fast}") * slow - col(f"last_{slow}") * fast)
        strategy_cols = (
            lit(period).alias(name)
            for name, period in zip(_STRATEGY_KEYS, (fast, slow))
        )
        return struct(*strategy_cols, position.cast("int").alias("position"))

    signals = array(
        *itertools.starmap(build_signal, itertools.product(fast_periods, slow_periods))
    )
    previous_position = lag("position", 1, 0).over(
        Window.partitionBy(*SERIES_KEYS, *_STRATEGY_KEYS).orderBy("minute")
    )
    positions = (
        bars.select(
            *SERIES_KEYS, "minute", "closes", "close", "bid", "ask", inline(signals)
        )
        .filter(col("closes") >= greatest(*_STRATEGY_KEYS))
        .withColumn(
            "bought", (col("position") - previous_position).cast("decimal(1,0)")
        )
    )
    trade_qty = col("bought")
    bid = col("bid")
    ask = col("ask")
    net_cost = F.sum(trade_qty * when(trade_qty > 0, ask).otherwise(bid))
    market_value = max_by(col("position") * col("close"), "minute")
    return positions.groupBy(*SERIES_KEYS, *_STRATEGY_KEYS).agg(
        count_if(trade_qty != 0).alias("trades"),
        max_by("position", "minute").alias("final_position"),
        (market_value - net_cost).cast(_MONEY_TYPE).alias("profit"),
        (F.sum(F.abs(trade_qty) * (ask - bid)) * Decimal("0.5"))
        .cast(_MONEY_TYPE)
        .alias("spread_cost"),
    )
