"""Forecasting the magnitude of the next price move from volatility clustering."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    log,
    sqrt,
    unix_micros,
    unix_seconds,
    when,
)

from tickloom.analytics.indicators import series_minute_window
from tickloom.functions.clock import MINUTE, micros_between
from tickloom.functions.prices import relative_change
from tickloom.market import SERIES_KEYS
from tickloom.scratch import materialize

# Moves are clamped to this range before taking logs, so frozen and bad prices cannot dominate.
_TINY_MOVE, _HUGE_MOVE = 2e-5, 5e-3


def _log_magnitude(move: Column) -> Column:
    clamped = least(greatest(F.abs(move), lit(_TINY_MOVE)), lit(_HUGE_MOVE))
    return when(move.isNotNull(), log(clamped))


def move_per_minute() -> Column:
    """Return the relative change in close since the series' previous bar, scaled to one minute."""
    change = relative_change(lag("close").over(series_minute_window()), col("close"))
    return change / sqrt(
        micros_between(lag("minute").over(series_minute_window()), "minute") / MINUTE
    )


def _with_last_move(bars: DataFrame) -> DataFrame:
    """Add `last_move`, the log magnitude of `move_per_minute`."""
    moves = bars.withColumn("last_move", move_per_minute())
    return moves.withColumn("last_move", _log_magnitude(col("last_move")))


def _instrument_window(start: int, end: int) -> WindowSpec:
    """Return a range window over an instrument's tenors, from minute offset `start` to `end`."""
    window = Window.partitionBy("instrument").orderBy(unix_micros("minute"))
    return window.rangeBetween(start * MINUTE, end * MINUTE)


def forecast_moves(bars: DataFrame, train_fraction: float = 0.75) -> DataFrame:
    """Return the `actual` and `forecast` relative move to the next minute for each positive close.

    Uses a heterogeneous autoregression (Corsi, 2009): the log of the next move is linear in the mean
    log moves over short, medium and long lookback windows. The model is fitted on the earliest
    `train_fraction` of the closes; the rest are marked `held_out`.
    """
    has_next_minute = (
        micros_between("minute", lead("minute").over(series_minute_window())) == MINUTE
    )
    actual = F.abs(
        relative_change(col("close"), lead("close").over(series_minute_window()))
    )
    lookbacks = (
        series_minute_window().rowsBetween(-2, 0),
        series_minute_window().rowsBetween(Window.unboundedPreceding, 0),
        _instrument_window(-5, 0),
        _instrument_window(-20, 0),
    )
    features = array(
        *(coalesce(avg("last_move").over(window), lit(0.0)) for window in lookbacks),
        *(
            (count("last_move").over(window) == 0).cast("double")
            for window in lookbacks[1:]
        ),
        log("ticks"),
    )
    closes = materialize(
        _with_last_move(bars.filter(col("close") > 0).repartition("instrument")).select(
            *SERIES_KEYS,
            "minute",
            when(has_next_minute, actual).alias("actual"),
            features.alias("features"),
        )
    )

    cutoff_sql = f"percentile_disc({train_fraction}) WITHIN GROUP (ORDER BY unix_seconds(minute))"
    train_cutoff = closes.agg(expr(cutoff_sql)).first()[0] or 0
    closes = closes.withColumns(
        {
            "held_out": unix_seconds("minute") > train_cutoff,
            "features": array_to_vector(col("features")),
            "label": _log_magnitude(col("actual")),
        }
    )
    train_df = closes.filter(~col("held_out") & isnotnull("label"))
    if train_df.isEmpty():
        forecast = lit(_TINY_MOVE)
    else:
        closes = (
            LinearRegression(solver="normal", regParam=1e-4)
            .fit(train_df)
            .transform(closes)
        )
        forecast = exp("prediction")
    return closes.select(
        *SERIES_KEYS, "minute", "held_out", "actual", forecast.alias("forecast")
    )
