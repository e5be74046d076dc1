"""Batch queries for the service's published outputs: bars, curves, snapshots and reports."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import bars, curves, snapshots
from tickloom.plans import inputs, sql
from tickloom.scratch import materialize, new_scratch_path
from tickloom.sinks.reports import BAR_LAYOUT, CURVE_LAYOUT, ReportLayout, Report

_SNAPSHOTS = f"WITH {sql.TICK_STAGES}, {sql.snapshots(sql.TICKS)}"


def ohlc_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open, high, low and close of the mid per instrument, tenor and minute.

    Ticks are bucketed by quote time, while open and close follow arrival order. `seq`, `recv_ts`
    and `ts` come from the closing tick. A minute without accepted ticks has no bar.
    """
    return inputs.bars(spark, data_dir)


OHLC_MINUTE_SQL = f"WITH {sql.TICK_STAGES} FROM bars"


def ohlc_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current bar for each instrument and tenor.

    This is the bar that the next report would show, no matter how long the series has been idle.
    """
    return bars.current_bars(inputs.quotes(spark, data_dir)).drop("ticks")


OHLC_LATEST_SQL = f"WITH {sql.TICK_STAGES} SELECT * EXCLUDE (ticks) FROM current_bars"


def ohlc_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running bar after each accepted tick."""
    return bars.running_bars(inputs.accepted(spark, data_dir))


OHLC_RUNNING_SQL = f"WITH {sql.TICK_STAGES} FROM bar_updates"


def curve_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current tenor curve for each instrument.

    Tenors never quoted default to 0. `seq`, `recv_ts` and `ts` come from the last accepted tick.
    """
    return curves.latest_curves(inputs.quotes(spark, data_dir))


CURVE_LATEST_SQL = f"""
WITH {sql.TICK_STAGES}
SELECT instrument, spot, m1, m2, m3, y1, seq, recv_ts, ts FROM current_curves"""


def curve_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tenor curve after each accepted tick."""
    return curves.running_curves(inputs.quotes(spark, data_dir))


CURVE_RUNNING_SQL = f"WITH {sql.TICK_STAGES} FROM curve_updates"


def ohlc_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' current bar at every minute boundary, including idle series.

    This is the point-in-time view that consumers saw, whereas `ohlc_minute` is the final history.
    """
    until = snapshots.closing_boundary(inputs.ticks(spark, data_dir))
    return snapshots.bar_snapshots(
        snapshots.bar_states(inputs.accepted(spark, data_dir)), until
    )


OHLC_SNAPSHOTS_SQL = f"""{_SNAPSHOTS}
SELECT snapshot_ts, instrument, tenor, minute, open, high, low, close, seq FROM bar_snapshots"""


def curve_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's curve at every minute boundary, including idle instruments."""
    until = snapshots.closing_boundary(inputs.ticks(spark, data_dir))
    return snapshots.curve_snapshots(inputs.quotes(spark, data_dir), until)


CURVE_SNAPSHOTS_SQL = f"""{_SNAPSHOTS}
SELECT snapshot_ts, instrument, ts, spot, m1, m2, m3, y1, seq FROM curve_snapshots"""


def _round_trip_report(
    spark: SparkSession,
    data_dir: str,
    layout: ReportLayout,
    build_snapshots: Callable[[Column], DataFrame],
) -> DataFrame:
    boundaries = materialize(snapshots.all_boundaries(inputs.ticks(spark, data_dir)))
    report = Report(spark, new_scratch_path(spark, "report"), layout)
    report.write_boundaries(
        build_snapshots(boundaries.agg(F.max("snapshot_ts")).scalar()), boundaries
    )
    return report.read()


def ohlc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bar report for every minute boundary and read its lines back."""
    states = snapshots.bar_states(inputs.accepted(spark, data_dir))
    return _round_trip_report(
        spark, data_dir, BAR_LAYOUT, partial(snapshots.bar_snapshots, states)
    )


OHLC_REPORT_SQL = f"{_SNAPSHOTS} SELECT snapshot_ts, {sql.BAR_LINE} FROM bar_snapshots"


def curve_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curve report for every minute boundary and read its lines back."""

    def build_snapshots(until: Column) -> DataFrame:
        snapshots_df = snapshots.curve_snapshots(inputs.quotes(spark, data_dir), until)
        return snapshots_df.withColumnRenamed("ts", "minute")

    return _round_trip_report(spark, data_dir, CURVE_LAYOUT, build_snapshots)


CURVE_REPORT_SQL = (
    f"{_SNAPSHOTS} SELECT snapshot_ts, {sql.CURVE_LINE} FROM curve_snapshots"
)
