"""The quote service, which turns raw feed lines into current bars, curves and minute reports.

The service appends to `rejects`, `snapshots` and `reports` under its output directory. Every batch
also overwrites `current` in a single write: the current bars, the current curves, buffered lines
for seconds that are still open, and each stream's progress. The next batch resumes from that state.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.functions.clock import (
    SECOND,
    floor_to,
    micros_between,
    next_minute_boundary,
)
from tickloom.market import ARRIVAL_COLUMNS, STANDARD_DIALECT, Dialect
from tickloom.operators.bars import latest_bars, minute_bars
from tickloom.operators.curves import curves_from_bars
from tickloom.operators.quotes import validated_packets
from tickloom.operators.rejects import accepted_quotes, audit_rejects, with_outcome
from tickloom.operators.scan import as_of_join, highest
from tickloom.scratch import cached
from tickloom.session import (
    use_adaptive_broadcast_only,
    run_concurrently,
    coalesce_if_small,
)
from tickloom.sinks.reports import write_minute_reports
from tickloom.sinks.tables import TableSet
from tickloom.sources.inbox import create_heartbeat, ensure_and_read_inbox, read_inbox
from tickloom.streaming.job import StreamingJob
from tickloom.streaming.ticks import get_crossed_boundaries, build_due_snapshots

LATE_LINE = "late_line"

_CLOCK = "clock"
# A retry needs the previous version only; the others give readers time to finish.
_RETAINED_VERSIONS = 30
_STATE_SCHEMAS = {
    "bars": f"{schemas.BARS}, accepted bigint",
    "curves": schemas.CURVES,
    "held": schemas.LINES,
    "extents": "stream string, first bigint, last bigint",
}


@dataclass(frozen=True)
class ServiceOptions:
    """Configuration for the quote service.

    Attributes:
        every: The trigger interval. If None, the service processes the available data and stops.
        dialect: The feeds' message format.
        reports: Whether to publish snapshots and reports in addition to the current tables.
        max_lag_seconds: How far a stream may lag the leading stream before the service proceeds
            without it. By default the service waits, which keeps the results exact.
        on_published: Called with the batch id and the boundaries, in epoch microseconds, whose
            reports a batch has written.
        on_closed: Called at the end of a batch with its id and the watermarks before and after it,
            in epoch microseconds. Seconds before a watermark are closed; it is None until any are.
    """

    every: str | None = None
    dialect: Dialect = STANDARD_DIALECT
    reports: bool = True
    max_lag_seconds: int | None = None
    on_published: Callable[[int, range], None] | None = None
    on_closed: Callable[[int, int | None, int | None], None] | None = None


class _TimeRange(NamedTuple):
    """The earliest and latest receive times seen on a stream, in epoch microseconds."""

    first: int
    last: int


class QuoteService(StreamingJob):
    """Merges any number of line streams, each in arrival order, into one shared state.

    A line is buffered until every stream has advanced past its second, so a packet is never split
    by a micro-batch or a restart, and a stream that is read faster cannot get ahead of another. A
    line for a closed second is recorded as a reject with the reason `LATE_LINE` and its `stream`.

    If lines have a `delivered_at` column, the lag limit applies between deliveries as well as
    between micro-batches, so the same lines are late regardless of how the streams are batched.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        options: ServiceOptions = ServiceOptions(),
    ) -> None:
        super().__init__(spark, output_dir, options.every)
        self.options = options
        self._current = TableSet(
            spark, f"{output_dir}/current", _STATE_SCHEMAS, _RETAINED_VERSIONS
        )
        self.current_bars, self.current_curves = (
            self._current["bars"],
            self._current["curves"],
        )
        self.rejects = self.output("rejects", f"{schemas.REJECTS}, stream string")
        self.snapshots = self.output("snapshots", f"{schemas.SNAPSHOTS}, seq bigint")
        self._streams: list[str] = []

    def start(self, *streams: DataFrame, names: Sequence[str] = ()) -> StreamingQuery:
        """Start the query on these line streams. To resume, pass the same ones in the same order."""
        self._streams = list(names) or [
            f"stream {index}" for index in range(len(streams))
        ]
        heartbeats = ensure_and_read_inbox(
            self.spark, f"{self.folder}/{_CLOCK}", streams[0].schema
        )
        named = zip([*self._streams, None], [*streams, heartbeats], strict=True)
        labelled = (
            lines.withColumn("stream", lit(name).cast("string"))
            for name, lines in named
        )
        merged = reduce(DataFrame.unionByName, labelled)
        return self._launch(merged.writeStream.foreachBatch(self._step))

    def close_last_minute(self) -> None:
        """Write a heartbeat that marks all streams complete through the latest minute seen."""
        time_ranges = self._current["extents"].read().filter(isnotnull("stream"))
        if (latest := time_ranges.agg(F.max("last")).first()[0]) is not None:
            heartbeat = create_heartbeat(
                self.spark, next_minute_boundary(timestamp_micros(lit(latest)))
            )
            heartbeat.write.mode("append").parquet(f"{self.folder}/{_CLOCK}")

    def _step(self, batch: DataFrame, batch_id: int) -> None:
        use_adaptive_broadcast_only(batch.sparkSession)
        state = self._current.parts(batch_id - 1 if batch_id else None)
        with self._with_lateness(coalesce_if_small(batch)) as batch:
            # Computing the ranges materializes the batch's cache, if any, before the outputs use it.
            prev_ranges, time_ranges = _compute_time_ranges(state["extents"], batch)
            prev_watermark = self._closed_until(prev_ranges)
            watermark = self._closed_until(time_ranges)

            incoming = batch.filter(isnotnull("seq"))
            is_late = _received_before(prev_watermark) | col("overtaken")
            lines = (
                incoming.filter(~is_late)
                .select(*ARRIVAL_COLUMNS, "line")
                .unionByName(state["held"])
            )
            ready = lines.filter(_received_before(watermark))
            buffered = lines.filter(~_received_before(watermark))

            dialect = self.options.dialect
            prev_bars = state["bars"]
            with (
                cached(validated_packets(ready, dialect)) as packets,
                cached(with_outcome(packets, prev_bars)) as outcomes,
            ):
                accepted = accepted_quotes(outcomes)
                boundaries = self._due(time_ranges, prev_watermark, watermark)
                run_concurrently(
                    self.spark,
                    lambda: self._upsert(
                        accepted, prev_bars, buffered, time_ranges, batch_id
                    ),
                    lambda: self._publish(accepted, prev_bars, boundaries, batch_id),
                    lambda: self._audit(
                        ready, outcomes, incoming.filter(is_late), batch_id
                    ),
                )
        if self.options.on_closed:
            self.options.on_closed(batch_id, prev_watermark, watermark)

    def _closed_until(self, time_ranges: Mapping[str | None, _TimeRange]) -> int | None:
        """Return the watermark: the start of the earliest open second, or None if all are open."""
        latest_times = [
            time_ranges[name].last for name in self._streams if name in time_ranges
        ]
        candidates = [time_ranges[None].last] if None in time_ranges else []
        if len(latest_times) == len(self._streams):
            candidates.append(min(latest_times))
        if latest_times and self.options.max_lag_seconds is not None:
            candidates.append(max(latest_times) - self.options.max_lag_seconds * SECOND)
        return max(candidates) // SECOND * SECOND if candidates else None

    @contextmanager
    def _with_lateness(self, batch: DataFrame) -> Iterator[DataFrame]:
        """Flag lines as `overtaken` if an earlier delivery in this batch closed their second.

        Every output needs the flag, so when it requires a scan, the result is cached until the
        context exits.
        """
        max_lag = self.options.max_lag_seconds
        if max_lag is None or "delivered_at" not in batch.columns:
            yield batch.withColumn("overtaken", lit(False))
            return
        deliveries = batch.withColumns(
            {"received": col("recv_ts"), "recv_ts": col("delivered_at")}
        )
        # Exclude heartbeats so they never cause a line to be flagged.
        second = when(isnotnull("seq"), floor_to("received", SECOND))
        scanned = as_of_join(
            deliveries, deliveries, [], {"foremost": highest(second)}, inclusive=False
        )
        exceeds_lag = (
            micros_between(second, "foremost") > max_lag * SECOND
        ).eqNullSafe(True)
        flagged = scanned.withColumns(
            {"recv_ts": col("received"), "overtaken": exceeds_lag}
        )
        flagged = flagged.select(
            *ARRIVAL_COLUMNS, "line", "stream", "overtaken"
        ).persist()
        try:
            yield flagged
        finally:
            flagged.unpersist()

    def _due(
        self,
        time_ranges: Mapping[str | None, _TimeRange],
        prev_watermark: int | None,
        watermark: int | None,
    ) -> range:
        """Return the minute boundaries a batch crosses, all later than the earliest time seen."""
        if not self.options.reports or watermark is None:
            return range(0)
        earliest = min(time_range.first for time_range in time_ranges.values())
        return get_crossed_boundaries(
            earliest if prev_watermark is None else max(earliest, prev_watermark),
            watermark,
        )

    def _audit(
        self, lines: DataFrame, outcomes: DataFrame, late: DataFrame, batch_id: int
    ) -> None:
        late = late.select(*ARRIVAL_COLUMNS, lit(LATE_LINE), "line", "stream")
        rejected = audit_rejects(lines, outcomes, self.options.dialect).withColumn(
            "stream", lit(None)
        )
        self.rejects.append(rejected.union(late), batch_id)

    def _upsert(
        self,
        accepted: DataFrame,
        prev_bars: DataFrame,
        buffered: DataFrame,
        time_ranges: Mapping[str | None, _TimeRange],
        batch_id: int,
    ) -> None:
        count = F.sum(coalesce("accepted", lit(1))).alias("accepted")
        bars = latest_bars(
            minute_bars(accepted, prev_bars, tallies=[count]), summed=["accepted"]
        )
        rows = array(
            *(
                struct(*map(lit, (name, *bounds)))
                for name, bounds in time_ranges.items()
            )
        )
        exploded = inline(rows.cast(f"array<struct<{_STATE_SCHEMAS['extents']}>>"))
        ranges_df = self.spark.range(1, numPartitions=1).select(exploded)
        with cached(bars) as bars:
            parts = {
                "bars": bars,
                "curves": curves_from_bars(bars),
                "held": buffered,
                "extents": ranges_df,
            }
            self._current.write_parts(parts, batch_id)

    def _publish(
        self,
        accepted: DataFrame,
        prev_bars: DataFrame,
        boundaries: range,
        batch_id: int,
    ) -> None:
        if not boundaries:
            self.snapshots.append(None, batch_id)
            return
        times = self.spark.range(
            boundaries.start, boundaries.stop, boundaries.step, numPartitions=1
        )
        boundaries_df = times.select(timestamp_micros("id").alias("snapshot_ts"))
        with cached(build_due_snapshots(accepted, boundaries, prev_bars)) as snapshots:
            run_concurrently(
                self.spark,
                lambda: write_minute_reports(
                    snapshots, boundaries_df, self.folder, batch_id
                ),
                lambda: self.snapshots.append(snapshots, batch_id),
            )
        if self.options.on_published:
            self.options.on_published(batch_id, boundaries)


def _compute_time_ranges(
    stored_ranges: DataFrame, batch: DataFrame
) -> tuple[dict, dict]:
    """Return each stream's time range before and after `batch`. The service clock's key is None."""
    time = unix_micros("recv_ts")
    batch_ranges = (
        batch.dropna(subset="recv_ts")
        .groupBy("stream")
        .agg(F.min(time), F.max(time), lit(True))
    )
    prev_ranges, time_ranges = {}, {}
    for name, first, last, is_new in (
        stored_ranges.withColumn("is_new", lit(False)).union(batch_ranges).collect()
    ):
        existing = time_ranges.get(name, _TimeRange(first, last))
        time_ranges[name] = _TimeRange(
            min(first, existing.first), max(last, existing.last)
        )
        if not is_new:
            prev_ranges[name] = _TimeRange(first, last)
    return prev_ranges, time_ranges


def _received_before(cutoff: int | None) -> Column:
    # Compare arrays: Spark would inline a scalar literal in generated code and recompile every batch.
    return (
        lit(False) if cutoff is None else array(unix_micros("recv_ts")) < lit([cutoff])
    )


def start_service(
    spark: SparkSession,
    feed_dirs: Sequence[str],
    output_dir: str,
    options: ServiceOptions = ServiceOptions(),
) -> StreamingQuery:
    """Start or resume the service on the given inbox directories."""
    streams = (read_inbox(spark, feed_dir, schemas.LINES) for feed_dir in feed_dirs)
    return QuoteService(spark, output_dir, options).start(*streams)


def finish(
    spark: SparkSession,
    feed_dirs: Sequence[str],
    output_dir: str,
    options: ServiceOptions = ServiceOptions(),
) -> None:
    """End a session: drain the inboxes and publish through the boundary after the last line."""
    options = replace(options, every=None)
    start_service(spark, feed_dirs, output_dir, options).awaitTermination()
    QuoteService(spark, output_dir).close_last_minute()
    start_service(spark, feed_dirs, output_dir, options).awaitTermination()
