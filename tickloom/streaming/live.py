"""Run the service on live feeds and print both reports every wall-clock minute.

Sockets are not replayable, so a recorder first assigns sequence numbers to their lines and persists
them to an inbox. The service reads that inbox like any other, with the same guarantees. Lines sent
while the recorder is down are lost.
"""

import sys
import time
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import TextIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.folders import Folder
from tickloom.market import ARRIVAL_COLUMNS
from tickloom.operators.scan import with_running_aggregates, total
from tickloom.scratch import new_scratch_path
from tickloom.sinks.reports import BAR_LAYOUT, CURVE_LAYOUT, Report
from tickloom.sources.inbox import ensure_and_read_inbox
from tickloom.streaming.job import StreamingJob
from tickloom.streaming.service import QuoteService, ServiceOptions


class Recorder(StreamingJob):
    """Assigns `seq` to live lines and writes them, along with any heartbeats, to `inbox_dir`.

    The sources cannot be resumed, so every recorder uses a new checkpoint. Sequence numbers start
    at the current time in nanoseconds, which keeps them increasing across restarts.
    """

    def __init__(
        self, spark: SparkSession, inbox_dir: str, every: str | None = None
    ) -> None:
        super().__init__(spark, new_scratch_path(spark, "recorder"), every)
        self._inbox = Folder(spark, inbox_dir)
        self._last_seq = time.time_ns()
        self._last_time = 0

    def start(self, stream_df: DataFrame) -> StreamingQuery:
        """Start recording a stream of `feed`, `recv_ts` and `line`."""
        return self._launch(stream_df.writeStream.foreachBatch(self.step))

    def step(self, batch_df: DataFrame, batch_id: int) -> None:
        """Assign sequence numbers to one micro-batch and write it to the inbox."""
        # Sources are polled sequentially, so a timestamp can slightly precede the last batch's max.
        recv_ts = greatest("recv_ts", timestamp_micros(lit(self._last_time)))
        df = batch_df.withColumns(
            {"recv_ts": recv_ts, "position": monotonically_increasing_id()}
        )
        row_count, max_time = df.agg(count("*"), unix_micros(F.max("recv_ts"))).first()
        if not row_count:
            return

        ranked_df = with_running_aggregates(
            df, [], {"rank": total(lit(1))}, order=["recv_ts", "position"]
        )
        seq = when(isnotnull("feed"), col("rank") + self._last_seq)
        # Stage the batch and move it in atomically, so the service never sees files out of order.
        staging_dir = Folder(self.spark, f"{self._inbox.path}.incoming") / str(
            self._last_seq
        )
        ranked_df.withColumn("seq", seq).select(*ARRIVAL_COLUMNS, "line").write.parquet(
            staging_dir.path
        )
        self._inbox.create()
        staging_dir.move_to(self._inbox / str(self._last_seq))
        self._last_seq, self._last_time = self._last_seq + row_count, max_time


def print_reports(
    spark: SparkSession, output: str, out: TextIO, batch_id: int, boundaries: range
) -> None:
    """Print the bar report and then the curve report for each boundary that a batch published."""
    reports = [Report(spark, output, layout) for layout in (BAR_LAYOUT, CURVE_LAYOUT)]
    for boundary in boundaries:
        for report in reports:
            print(report.layout.header, file=out)
            lines_df = report.read(batch_id).filter(
                unix_micros("snapshot_ts") == boundary
            )
            for row in lines_df.toLocalIterator():
                print(row.line, file=out)
    out.flush()


def start_live_service(
    feed_dfs: Sequence[DataFrame],
    heartbeats_df: DataFrame,
    output: str,
    options: ServiceOptions = ServiceOptions(every="1 second"),
    out: TextIO = sys.stdout,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the recorder and the service on `read_socket` feeds and `wall_clock` heartbeats."""
    spark = heartbeats_df.sparkSession
    inbox_dir = f"{output}/capture"
    stream_df = reduce(DataFrame.unionByName, feed_dfs).unionByName(
        heartbeats_df, allowMissingColumns=True
    )
    options = replace(options, on_published=partial(print_reports, spark, output, out))
    return (
        Recorder(spark, inbox_dir, options.every).start(stream_df),
        QuoteService(spark, output, options).start(
            ensure_and_read_inbox(spark, inbox_dir, schemas.LINES)
        ),
    )
