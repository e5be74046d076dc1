"""Replay recorded tables through a streaming job, for backtesting and recovery."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from time import monotonic, sleep

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    least,
    lit,
    posexplode,
    size,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import MINUTE, SECOND
from tickloom.scratch import temporary_folder
from tickloom.session import repartition_small_scan
from tickloom.sources.inbox import create_heartbeat, ensure_and_read_inbox

_ROWS_PER_CORE = 1_000_000
_ROWS_PER_FILE = 250_000


@dataclass(frozen=True)
class Recording:
    """Rows to replay, ordered by their `time` column with nulls first.

    Rows are delivered `delay` microseconds after that time, or after the `delivered` column if set.
    If `delivered` is not set, `marked` can be used to end each chunk with a heartbeat, so a job need
    not retain state for its other streams while this one is idle.
    """

    rows: DataFrame
    time: str = "recv_ts"
    delivered: str | None = None
    delay: int = 0
    marked: bool = False

    def due(self) -> Column:
        """Return each row's delivery time in epoch microseconds."""
        return unix_micros(self.delivered or self.time) + self.delay


def replay_recordings(
    start_query: Callable[..., StreamingQuery],
    *recordings: Recording,
    run_out: int | None = 0,
    min_instalments: int = 2,
    in_step: bool = False,
) -> None:
    """Deliver the recordings to inboxes in chunks, and have a job process each chunk in turn.

    `start_query` takes one stream per recording and starts a query that runs until stopped. The
    query is stopped once, halfway, and restarted from its checkpoint. With `in_step` it is stopped
    for every delivery, so it sees each chunk in all inboxes at once. Chunks have roughly equal row
    counts. There are at least `min_instalments`, and more as the number of rows per core grows.

    The last chunk ends with a heartbeat `run_out` microseconds past the first minute boundary after
    the last row. With `run_out=None` that heartbeat is omitted, and time stops at the last row.
    """
    spark = recordings[0].rows.sparkSession
    times = (rec.rows.select(unix_micros(rec.time), rec.due()) for rec in recordings)
    times = reduce(DataFrame.union, times).toDF("time", "due")
    max_time, row_count = (
        value or 0 for value in times.agg(F.max("time"), count("*")).first()
    )
    target_chunk_rows = _ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    num_chunks = max(min_instalments, math.ceil(row_count / target_chunk_rows))
    probabilities = [index / num_chunks for index in range(1, num_chunks)]
    cutoffs = lit(times.approxQuantile("due", probabilities, 0.1 / num_chunks)).cast(
        "array<bigint>"
    )

    def write_chunks(recording: Recording, path: str) -> None:
        chunk_index = size(F.filter(cutoffs, lambda cutoff: cutoff < recording.due()))
        replay_df = repartition_small_scan(recording.rows).withColumn(
            "instalment", chunk_index
        )
        if recording.marked:
            cutoffs_df = spark.range(1, numPartitions=1).select(posexplode(cutoffs))
            heartbeat_ts = timestamp_micros(col("col") - recording.delay).alias(
                recording.time
            )
            heartbeats_df = cutoffs_df.select(
                col("pos").alias("instalment"), heartbeat_ts
            )
            replay_df = replay_df.unionByName(heartbeats_df, allowMissingColumns=True)
        if run_out is not None:
            end_ts = timestamp_micros(lit((max_time // MINUTE + 1) * MINUTE + run_out))
            final_heartbeat_df = create_heartbeat(spark, end_ts, recording.time)
            final_heartbeat_df = final_heartbeat_df.withColumn(
                "instalment", lit(num_chunks - 1)
            )
            replay_df = replay_df.unionByName(
                final_heartbeat_df, allowMissingColumns=True
            )
        writer = replay_df.write.partitionBy("instalment")
        writer.option("maxRecordsPerFile", _ROWS_PER_FILE).parquet(path)

    def deliver_chunk(chunk_index: int) -> None:
        for recording_dir in recording_dirs:
            chunk_dir = recording_dir / "waiting" / f"instalment={chunk_index}"
            if chunk_dir.exists():
                chunk_dir.move_to(recording_dir / "inbox" / str(chunk_index))

    with temporary_folder(spark, "replay") as staging_dir:
        recording_dirs = [staging_dir / str(index) for index in range(len(recordings))]
        streams = []
        for recording, recording_dir in zip(recordings, recording_dirs):
            write_chunks(recording, (recording_dir / "waiting").path)
            streams.append(
                ensure_and_read_inbox(
                    spark, (recording_dir / "inbox").path, recording.rows.schema
                )
            )

        chunks_per_run = 1 if in_step else math.ceil(num_chunks / 2)
        for first_chunk in range(0, num_chunks, chunks_per_run):
            deliver_chunk(first_chunk)
            query = start_query(*streams)
            try:
                for index in range(
                    first_chunk + 1, min(first_chunk + chunks_per_run, num_chunks)
                ):
                    query.processAllAvailable()
                    deliver_chunk(index)
                _drain(query)
            finally:
                query.stop()


@dataclass(frozen=True)
class Pace:
    """A replay schedule from `start` to `end`, advancing `step` per second; all in microseconds."""

    start: int
    end: int
    step: int

    @classmethod
    def of(cls, df: DataFrame, speed: int) -> "Pace":
        """Build a schedule covering the whole minutes that `df` spans, at `speed` times real time."""
        if speed < 1:
            raise ValueError("the speed must be at least 1")
        recv_micros = unix_micros("recv_ts")
        min_time, max_time = df.agg(F.min(recv_micros), F.max(recv_micros)).first()
        if min_time is None:
            return cls(0, 0, speed * SECOND)
        return cls(
            min_time // MINUTE * MINUTE,
            (max_time // MINUTE + 1) * MINUTE,
            speed * SECOND,
        )

    @property
    def deliveries(self) -> int:
        """The number of steps in the schedule."""
        return math.ceil((self.end - self.start) / self.step)

    def delivery(self, time_micros: Column) -> Column:
        """Return the 0-based second of the replay in which a recorded time is delivered."""
        return call_function("div", time_micros - self.start, lit(self.step))


def replay_paced(
    start_query: Callable[..., StreamingQuery], df: DataFrame, pace: Pace
) -> float:
    """Deliver one step of `df` per second without backpressure, then wait for the job to drain.

    Each delivery ends with a heartbeat. Returns the `time.monotonic` at which the first was due.
    """
    spark = df.sparkSession
    if not pace.deliveries:
        return monotonic()
    step_end = least((col("id") + 1) * pace.step + pace.start, lit(pace.end))
    heartbeats_df = spark.range(pace.deliveries).select(
        col("id").alias("delivery"), timestamp_micros(step_end).alias("recv_ts")
    )
    replay_df = df.withColumn("delivery", pace.delivery(unix_micros("recv_ts")))
    replay_df = replay_df.unionByName(heartbeats_df, allowMissingColumns=True).hint(
        "rebalance", "delivery"
    )

    with temporary_folder(spark, "replay") as staging_dir:
        pending_dir = staging_dir / "waiting"
        inbox_dir = staging_dir / "inbox"
        writer = replay_df.write.partitionBy("delivery")
        writer.option("maxRecordsPerFile", _ROWS_PER_FILE).parquet(pending_dir.path)
        query = start_query(ensure_and_read_inbox(spark, inbox_dir.path, df.schema))
        try:
            start_time = monotonic()
            for index in range(pace.deliveries):
                if not query.isActive:
                    break
                sleep(max(0.0, start_time + index - monotonic()))
                (pending_dir / f"delivery={index}").move_to(inbox_dir / str(index))
            _drain(query)
        finally:
            query.stop()
    return start_time


def _drain(query: StreamingQuery) -> None:
    # The first call may return based on an inbox listing taken before the last delivery.
    query.processAllAvailable()
    query.processAllAvailable()
