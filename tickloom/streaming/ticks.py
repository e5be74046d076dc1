"""Build bars, curves and snapshots from a stream of typed ticks delivered in `seq` order.

Lateness is evaluated per series and idle series are never evicted, so no watermark is used. Bars
and the staleness check need no history beyond the ticks in each series' latest minute.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lead,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tickloom import schemas
from tickloom.functions.clock import MINUTE, floor_to
from tickloom.market import SERIES_KEYS
from tickloom.operators.bars import minute_bars, running_bars
from tickloom.operators.curves import running_curves
from tickloom.operators.quotes import is_valid_tick, valid_quotes
from tickloom.operators.snapshots import bar_snapshots, bar_states, with_curves
from tickloom.operators.staleness import drop_stale
from tickloom.streaming.job import TICKS_SOURCE, OrderedJob
from tickloom.streaming.memory import RetentionPolicy, Progress

_CLOSED_BARS_SCHEMA = f"{schemas.BARS}, closed_by bigint, closed_at timestamp"


class _BarJob(OrderedJob):
    memory = RetentionPolicy(SERIES_KEYS, ties=True)

    def rank(self) -> Column:
        return when(is_valid_tick(), unix_micros(floor_to("ts", MINUTE)))


class BarUpdateJob(_BarJob):
    """Appends the running bar to `updates` after every accepted tick."""

    def __init__(
        self, spark: SparkSession, output_dir: str, every: str | None = None
    ) -> None:
        super().__init__(spark, output_dir, every)
        self.updates = self.sink = self.output("updates", schemas.BAR_UPDATES)

    def emit(self, rows: DataFrame, progress: Progress) -> DataFrame:
        updates = running_bars(drop_stale(valid_quotes(rows)))
        return updates.filter(col("seq") > progress.before[TICKS_SOURCE].seq)


class CurveUpdateJob(OrderedJob):
    """Appends the instrument's curve to `updates` after every accepted tick."""

    memory = RetentionPolicy(SERIES_KEYS)

    def __init__(
        self, spark: SparkSession, output_dir: str, every: str | None = None
    ) -> None:
        super().__init__(spark, output_dir, every)
        self.updates = self.sink = self.output("updates", schemas.CURVES)

    def rank(self) -> Column:
        return when(is_valid_tick(), unix_micros("ts"))

    def emit(self, rows: DataFrame, progress: Progress) -> DataFrame:
        return running_curves(valid_quotes(rows)).filter(
            col("seq") > progress.before[TICKS_SOURCE].seq
        )


class ClosedBarJob(_BarJob):
    """Appends each bar to `closed` once, when its series accepts a tick from a later minute."""

    def __init__(
        self, spark: SparkSession, output_dir: str, every: str | None = None
    ) -> None:
        super().__init__(spark, output_dir, every)
        self.closed = self.sink = self.output("closed_bars", _CLOSED_BARS_SCHEMA)

    def emit(self, rows: DataFrame, progress: Progress) -> DataFrame:
        first_tick_aggs = [
            F.min("seq").alias("first_seq"),
            F.min("recv_ts").alias("opened_at"),
        ]
        bars = minute_bars(drop_stale(valid_quotes(rows)), tallies=first_tick_aggs)
        series_window = Window.partitionBy(*SERIES_KEYS).orderBy("minute")
        closing_tick_cols = {
            "closed_by": lead("first_seq").over(series_window),
            "closed_at": lead("opened_at").over(series_window),
        }
        return bars.withColumns(closing_tick_cols).filter(
            col("closed_by") > progress.before[TICKS_SOURCE].seq
        )


def get_crossed_boundaries(start: int, end: int) -> range:
    """Return the minute boundaries in `(start, end]`, with all times in epoch microseconds."""
    return range((start // MINUTE + 1) * MINUTE, end + 1, MINUTE)


def build_due_snapshots(
    accepted: DataFrame, boundaries: range, prev_bars: DataFrame | None = None
) -> DataFrame:
    """Snapshot bars and curves at each boundary; `prev_bars` holds the bars before these ticks."""
    first_ts, last_ts = (
        timestamp_micros(lit(time)) for time in (boundaries[0], boundaries[-1])
    )
    states = bar_states(
        accepted,
        None if prev_bars is None else prev_bars.withColumn("shown_from", first_ts),
    )
    snapshots = bar_snapshots(
        states.withColumn("shown_from", greatest("shown_from", first_ts)), last_ts
    )
    return with_curves(snapshots, "seq")


class SnapshotJob(_BarJob):
    """Appends all current bars and curves to `snapshots` at each boundary the stream crosses."""

    def __init__(
        self, spark: SparkSession, output_dir: str, every: str | None = None
    ) -> None:
        super().__init__(spark, output_dir, every)
        self.snapshots = self.sink = self.output("snapshots", schemas.SNAPSHOTS)

    def emit(self, rows: DataFrame, progress: Progress) -> DataFrame | None:
        boundaries = get_crossed_boundaries(
            progress.before[TICKS_SOURCE].time, progress.after[TICKS_SOURCE].time
        )
        return (
            build_due_snapshots(drop_stale(valid_quotes(rows)), boundaries)
            if boundaries
            else None
        )
