"""Measure the service's wall-clock latency in a paced replay, to check that a cluster keeps up."""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from tickloom.functions.clock import MINUTE
from tickloom.market import STANDARD_DIALECT, Dialect
from tickloom.sources.replay import Pace, replay_paced
from tickloom.streaming.service import QuoteService, ServiceOptions

_TIMINGS_SCHEMA = "batch_id bigint, first bigint, last bigint, done_seconds double"


def measure_replay_latency(
    lines: DataFrame, output_dir: str, speed: int, dialect: Dialect = STANDARD_DIALECT
) -> DataFrame:
    """Replay recorded `lines` into `output_dir` at `speed` times real time, in one-second batches.

    Returns one row of `kind` `batch` for each micro-batch and one of kind `report` for each minute:

    * `batch_id`, and `until`: the recorded time that the batch reached, or the report's boundary;
    * `rows`: the number of lines the batch processed, or the number of series in the report;
    * `due_seconds`, `done_seconds` and their difference `lag_seconds`, in wall-clock time since the
      start. A report is due when the replay reaches its boundary, a batch with its oldest lines.
    """
    spark = lines.sparkSession
    pace = Pace.of(lines, speed)
    batches, reports = [], []

    def record_batch(
        batch_id: int, prev_watermark: int | None, watermark: int | None
    ) -> None:
        if watermark != prev_watermark:
            batch_start = pace.start if prev_watermark is None else prev_watermark
            batches.append((batch_id, batch_start, watermark, time.monotonic()))

    def record_reports(batch_id: int, boundaries: range) -> None:
        reports.append((batch_id, boundaries[0], boundaries[-1], time.monotonic()))

    options = ServiceOptions(
        "1 second", dialect, on_published=record_reports, on_closed=record_batch
    )
    service = QuoteService(spark, output_dir, options)
    start_time = replay_paced(service.start, lines, pace)

    def to_timings_df(events: list[tuple]) -> DataFrame:
        return spark.createDataFrame(
            [(*rest, end_time - start_time) for *rest, end_time in events],
            _TIMINGS_SCHEMA,
        )

    timings = _build_batch_timings(to_timings_df(batches), lines, pace).unionByName(
        _build_report_timings(
            to_timings_df(reports), service.snapshots.read_all(), pace
        )
    )
    return timings.select(
        "kind",
        "batch_id",
        timestamp_micros("until").alias("until"),
        coalesce("rows", lit(0)).alias("rows"),
        col("delivery").cast("double").alias("due_seconds"),
        "done_seconds",
        (col("done_seconds") - col("delivery")).alias("lag_seconds"),
    )


def _build_batch_timings(timings: DataFrame, lines: DataFrame, pace: Pace) -> DataFrame:
    line_counts = lines.groupBy(
        pace.delivery(unix_micros("recv_ts")).alias("delivery")
    ).count()
    deliveries = sequence(pace.delivery(col("first")), pace.delivery(col("last") - 1))
    return (
        timings.withColumn("delivery", explode(deliveries))
        .join(line_counts, "delivery", "left")
        .groupBy("batch_id", col("last").alias("until"), "done_seconds")
        .agg(F.sum("count").alias("rows"), F.min("delivery").alias("delivery"))
        .withColumn("kind", lit("batch"))
    )


def _build_report_timings(
    timings: DataFrame, snapshots: DataFrame, pace: Pace
) -> DataFrame:
    boundary = unix_micros("snapshot_ts").alias("until")
    row_counts = snapshots.groupBy(boundary).agg(count("*").alias("rows"))
    until = explode(sequence("first", "last", lit(MINUTE))).alias("until")
    reports = timings.select("batch_id", until, "done_seconds").join(
        row_counts, "until", "left"
    )
    return reports.withColumns(
        {"delivery": pace.delivery(col("until") - 1), "kind": lit("report")}
    )
