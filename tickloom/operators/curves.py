"""Tenor curves: an instrument's last accepted mid per tenor, or 0 if the tenor was never quoted.

Points never expire. A curve takes `seq`, `recv_ts` and `ts` from the last accepted tick. Staleness
is only checked per tenor, so the curve's `ts` can decrease. These functions take valid quotes and
need no upstream staleness filter, as a stale quote never has the highest `acceptance_rank`.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnull, max_by, struct, when

from tickloom.functions.prices import zero_if_null
from tickloom.market import POINT_COLUMNS, TENORS
from tickloom.operators.scan import highest, with_running_aggregates
from tickloom.operators.staleness import acceptance_rank, last_accepted


def quoted_points() -> dict[str, Column]:
    """Map each curve column to the quote's *point* struct, or null if the tenor does not match."""
    point = acceptance_rank("recv_ts", "mid")
    return {tenor.column: when(col("tenor") == tenor.code, point) for tenor in TENORS}


def latest_points() -> list[Column]:
    """Return the aggregates that select the last accepted point per tenor in a group of quotes."""
    return [F.max(point).alias(name) for name, point in quoted_points().items()]


def point_mids() -> list[Column]:
    """Return the mid prices of a row's five points, with 0 for missing points."""
    return [zero_if_null(col(name)["mid"]).alias(name) for name in POINT_COLUMNS]


def last_tick() -> list[Column]:
    """Return `seq`, `recv_ts` and `ts` of the most recently received of a row's five points."""
    fields = ("seq", "recv_ts", "ts")
    latest = greatest(
        *(struct(*(f"{name}.{field}" for field in fields)) for name in POINT_COLUMNS)
    )
    return [latest[field].alias(field) for field in fields]


def latest_curves(quotes: DataFrame) -> DataFrame:
    """Return the current curve for each instrument."""
    points = last_accepted(quotes).groupBy("instrument").agg(*latest_points())
    return points.select("instrument", *point_mids(), *last_tick())


@cache
def _curve_aggregates() -> tuple[Column, ...]:
    tenor_seqs = (when(col("tenor") == tenor.code, col("seq")) for tenor in TENORS)
    closes = (max_by("close", seq) for seq in tenor_seqs)
    points = (
        zero_if_null(close).alias(name) for close, name in zip(closes, POINT_COLUMNS)
    )
    return *points, *(
        max_by(name, "seq").alias(name) for name in ("seq", "recv_ts", "ts")
    )


def curves_from_bars(bars: DataFrame) -> DataFrame:
    """Build curves from bars, using the close of each series' latest bar as its point."""
    return bars.groupBy("instrument").agg(*_curve_aggregates())


def running_curves(quotes: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Return the curve after each accepted tick, passing through the tick's `carried` columns."""
    aggregates = {name: highest(point) for name, point in quoted_points().items()}
    is_accepted = col("seq") == greatest(*(f"{name}.seq" for name in POINT_COLUMNS))
    curves = with_running_aggregates(quotes, ["instrument"], aggregates).filter(
        is_accepted
    )
    return curves.select("seq", "recv_ts", "ts", "instrument", *point_mids(), *carried)


def upsert_curves(stored_curves: DataFrame, accepted_ticks: DataFrame) -> DataFrame:
    """Upsert accepted ticks into stored curves by point, recording the `action` per instrument."""
    points = accepted_ticks.groupBy("instrument").agg(
        *latest_points(), max_by("ts", "seq").alias("ts")
    )
    action = (
        when(isnull("old.ts"), "inserted")
        .when(isnull("new.ts"), "kept")
        .otherwise("updated")
    )
    joined = stored_curves.alias("old").join(points.alias("new"), "instrument", "full")
    return joined.select(
        "instrument",
        coalesce("new.ts", "old.ts").alias("ts"),
        *(
            zero_if_null(coalesce(f"new.{name}.mid", f"old.{name}")).alias(name)
            for name in POINT_COLUMNS
        ),
        action.alias("action"),
    )
