"""Snapshots for the minute reports: each key's latest value at every arrival-time minute boundary.

The snapshot at a boundary covers the ticks received strictly before it. Idle keys are
forward-filled to every later boundary, up to and including `until`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lead, least, max_by, when

from tickloom.functions.clock import (
    MINUTE,
    next_minute_boundary,
    timestamp_sequence,
    add_micros,
)
from tickloom.functions.prices import zero_if_null
from tickloom.market import OHLC_COLUMNS, POINT_COLUMNS, SERIES_KEYS, TENORS
from tickloom.operators.bars import BAR_COLUMNS, merged_bar, tick_bars
from tickloom.operators.curves import last_tick, latest_points, point_mids


def closing_boundary(arrivals: DataFrame) -> Column:
    """Return the first minute boundary after the last row of `arrivals`, as a scalar subquery."""
    return arrivals.agg(next_minute_boundary(F.max("recv_ts"))).scalar()


def all_boundaries(arrivals: DataFrame) -> DataFrame:
    """Return every `snapshot_ts` from the boundary after the first arrival to the closing boundary."""
    first = next_minute_boundary(F.min("recv_ts"))
    last = next_minute_boundary(F.max("recv_ts"))
    return arrivals.select(
        explode(timestamp_sequence(first, last, MINUTE)).alias("snapshot_ts")
    )


def _replaced_at(keys: Sequence[str], order_col: str) -> Column:
    return lead("shown_from").over(Window.partitionBy(*keys).orderBy(order_col))


def _explode_to_boundaries(states: DataFrame, until: Column) -> DataFrame:
    """Explode each state to one row per boundary in [`shown_from`, `replaced_at`), capped at `until`."""
    bounded = states.withColumn(
        "shown_to", least(add_micros("replaced_at", -MINUTE), until)
    )
    return bounded.withColumn(
        "snapshot_ts", explode(timestamp_sequence("shown_from", "shown_to", MINUTE))
    )


def bar_states(
    accepted: DataFrame, initial_state: DataFrame | None = None
) -> DataFrame:
    """Return each bar's state at the end of every arrival minute in which it changed.

    A state is valid from the boundary `shown_from` until `replaced_at`, which is null for a series'
    current bar. The two are equal if the state appears in no snapshot. `initial_state` holds the
    bars that were current before these ticks, each with its own `shown_from`.
    """
    partial_bars = tick_bars(accepted).select(
        *BAR_COLUMNS, next_minute_boundary("recv_ts").alias("shown_from")
    )
    if initial_state is not None:
        partial_bars = partial_bars.unionByName(
            initial_state.select(*partial_bars.columns)
        )
    partial_bars = partial_bars.groupBy(*SERIES_KEYS, "minute", "shown_from").agg(
        *merged_bar()
    )

    bar_window = Window.partitionBy(*SERIES_KEYS, "minute").orderBy("seq")
    return partial_bars.withColumn(
        "replaced_at", _replaced_at(SERIES_KEYS, "seq")
    ).withColumns(
        {
            "open": F.first("open").over(bar_window),
            "high": F.max("high").over(bar_window),
            "low": F.min("low").over(bar_window),
            "ticks": F.sum("ticks").over(bar_window),
        }
    )


def bar_snapshots(states: DataFrame, until: Column) -> DataFrame:
    """Return each series' current bar at every boundary, given the output of `bar_states`."""
    return _explode_to_boundaries(states, until).select(
        "snapshot_ts", *SERIES_KEYS, "minute", *OHLC_COLUMNS, "seq"
    )


def point_snapshots(quotes: DataFrame, until: Column) -> DataFrame:
    """Return each instrument's five curve points at every boundary, null where not yet quoted."""
    by_minute = quotes.groupBy(
        "instrument", next_minute_boundary("recv_ts").alias("shown_from")
    )
    running_window = Window.partitionBy("instrument").orderBy("shown_from")
    states = by_minute.agg(*latest_points()).withColumns(
        {
            **{name: F.max(name).over(running_window) for name in POINT_COLUMNS},
            "replaced_at": _replaced_at(["instrument"], "shown_from"),
        }
    )
    return _explode_to_boundaries(states, until).select(
        "snapshot_ts", "instrument", *POINT_COLUMNS
    )


def curve_snapshots(quotes: DataFrame, until: Column) -> DataFrame:
    """Return each instrument's curve at every boundary, given valid quotes."""
    seq, _, ts = last_tick()
    points = point_snapshots(quotes, until)
    return points.select("snapshot_ts", "instrument", ts, *point_mids(), seq)


def with_curves(snapshots: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Enrich each `bar_snapshots` row with its instrument's curve at the same `snapshot_ts`."""
    curve_window = Window.partitionBy("snapshot_ts", "instrument")
    points = [
        zero_if_null(
            F.max(when(col("tenor") == tenor.code, col("close"))).over(curve_window)
        )
        for tenor in TENORS
    ]
    return snapshots.select(
        "snapshot_ts",
        *SERIES_KEYS,
        "minute",
        *OHLC_COLUMNS,
        max_by("minute", "seq").over(curve_window).alias("curve_minute"),
        *(point.alias(name) for point, name in zip(points, POINT_COLUMNS)),
        *passthrough_cols,
    )
