"""Data quality checks for bars and curves: late ticks, unpublished bars, outdated points, spikes."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from tickloom.functions.clock import MINUTE, floor_to, micros_between
from tickloom.functions.prices import from_mid_units, to_mid_units
from tickloom.market import OHLC_COLUMNS, POINT_COLUMNS, SERIES_KEYS, TENOR_CODES
from tickloom.operators.scan import SLICE, with_slice, with_trailing_values
from tickloom.operators.snapshots import bar_states
from tickloom.operators.staleness import mark_stale, with_previous_accepted


def compute_stale_bar_impact(quotes: DataFrame) -> DataFrame:
    """Build bars from all quotes in quote-time order and flag those stale filtering alters or drops."""
    mid = col("mid")
    sort_key = struct("ts", "seq")
    accepted_mid, accepted_seq = (
        when(~col("stale"), col(name)) for name in ("mid", "seq")
    )
    unfiltered_ohlc = (
        min_by(mid, sort_key),
        F.max(mid),
        F.min(mid),
        max_by(mid, sort_key),
    )
    accepted_ohlc = (
        min_by(mid, accepted_seq),
        F.max(accepted_mid),
        F.min(accepted_mid),
        max_by(mid, accepted_seq),
    )
    impact = (
        when(bool_and("stale"), "lost")
        .when(array(*unfiltered_ohlc) != array(*accepted_ohlc), "changed")
        .otherwise("same")
    )
    quotes_by_minute = mark_stale(quotes).groupBy(
        *SERIES_KEYS, floor_to("ts", MINUTE).alias("minute")
    )
    return quotes_by_minute.agg(
        *(price.alias(name) for price, name in zip(unfiltered_ohlc, OHLC_COLUMNS)),
        count("*").alias("ticks"),
        count_if("stale").alias("stale"),
        impact.alias("impact"),
    )


def find_blackouts(quotes: DataFrame, min_clock_skew: int = MINUTE) -> DataFrame:
    """Find accepted ticks future-dated by over `min_clock_skew` that made later ticks stale.

    The series' bar and curve point stop updating until the clock reaches that tick's timestamp.
    """
    blocking_tick_cols = [
        col("previous")[name].alias(name) for name in ("seq", "feed", "recv_ts", "ts")
    ]
    return (
        with_previous_accepted(quotes, "feed", "recv_ts")
        .filter(col("ts") < col("previous.ts"))
        .filter(micros_between("previous.recv_ts", "previous.ts") > min_clock_skew)
        .groupBy(*blocking_tick_cols, *SERIES_KEYS)
        .agg(
            count("*").alias("blocked_ticks"),
            F.max(quotes["recv_ts"]).alias("blocked_until"),
        )
    )


def find_unpublished_bars(accepted: DataFrame) -> DataFrame:
    """Find bars whose final state appears in no snapshot, and report what was published instead."""
    snapshot_count = (micros_between("shown_from", "replaced_at") / MINUTE).cast(
        "bigint"
    )
    published_seq = when(snapshot_count > 0, col("seq"))
    published_ticks = coalesce(max_by("ticks", published_seq), lit(0))
    return (
        bar_states(accepted)
        .groupBy(*SERIES_KEYS, "minute")
        .agg(
            max_by("close", "seq").alias("close"),
            F.sum(snapshot_count).alias("times_shown"),
            max_by("close", published_seq).alias("shown_close"),
            (F.max("ticks") - published_ticks).alias("missed_ticks"),
            max_by(snapshot_count, "seq").alias("final_showings"),
        )
        .filter(col("final_showings") == 0)
        .drop("final_showings")
    )


def compute_point_ages(
    point_snapshots: DataFrame, max_age: int = 5 * MINUTE
) -> DataFrame:
    """Count the quoted and outdated points in each curve snapshot and identify the oldest."""
    points = (
        struct(f"{name}.recv_ts", f"{name}.seq", lit(code).alias("tenor"))
        for name, code in zip(POINT_COLUMNS, TENOR_CODES)
    )
    quoted_points = F.filter(array(*points), lambda point: point["seq"].isNotNull())
    outdated_points = F.filter(
        "quoted",
        lambda point: micros_between(point["recv_ts"], "snapshot_ts") > max_age,
    )
    return point_snapshots.withColumn("quoted", quoted_points).select(
        "snapshot_ts",
        "instrument",
        size("quoted").alias("quoted"),
        size(outdated_points).alias("outdated"),
        array_min("quoted")["tenor"].alias("oldest_tenor"),
        array_min("quoted")["recv_ts"].alias("oldest_recv_ts"),
    )


def find_price_spikes(
    accepted: DataFrame, lookback: int = 11, tolerance: Decimal = Decimal("0.005")
) -> DataFrame:
    """Find ticks whose relative deviation from the rolling median exceeds `tolerance`.

    The median is taken over the previous `lookback` mids of the same series.
    """
    ticks = with_slice(accepted).select("seq", "feed", "ts", *SERIES_KEYS, "mid", SLICE)
    ticks_with_history = with_trailing_values(
        ticks, SERIES_KEYS, to_mid_units(col("mid")), lookback, "recent"
    )
    median_mid = col("usual_mid")
    return (
        ticks_with_history.filter(size("recent") == lookback)
        .withColumn(
            "usual_mid", from_mid_units(get(sort_array("recent"), (lookback - 1) // 2))
        )
        .filter(F.abs(col("mid") - median_mid) > F.abs(median_mid) * tolerance)
        .select("seq", "feed", "ts", *SERIES_KEYS, "mid", "usual_mid")
    )
