"""Alerts for feeds that have stopped sending."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lead, unix_micros, when

from tickloom.functions.clock import MINUTE, floor_to
from tickloom.streaming.job import TICKS_SOURCE, OrderedJob
from tickloom.streaming.memory import RetentionPolicy, Progress

_ALERTS_SCHEMA = "feed string, silent_from timestamp, resumed_at timestamp"


class SilenceAlertJob(OrderedJob):
    """Detects gaps of more than `timeout` microseconds between a feed's rows.

    As soon as a feed times out in stream time, a row with a null `resumed_at` is appended to
    `alerts`. When the feed resumes, a second row resolves the alert. Any row counts as activity.
    """

    memory = RetentionPolicy(["feed"])

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        every: str | None = None,
        timeout: int = MINUTE,
    ) -> None:
        super().__init__(spark, output_dir, every)
        self.patience = timeout
        self.alerts = self.sink = self.output("alerts", _ALERTS_SCHEMA)

    def silences(self) -> DataFrame:
        """Return one row per gap detected so far; `resumed_at` is null for ongoing gaps."""
        alerts = self.alerts.read_all()
        return alerts.groupBy("feed", "silent_from").agg(
            F.max("resumed_at").alias("resumed_at")
        )

    def rank(self) -> Column:
        return col("seq")

    def emit(self, rows: DataFrame, progress: Progress) -> DataFrame:
        # A reportable gap cannot fit in a timeout-sized bucket, so only each bucket's first and
        # last rows matter. A feed's retained rows all count as one bucket.
        bucket = when(col("is_new"), floor_to("recv_ts", self.patience))
        buckets = rows.filter(isnotnull("feed")).groupBy("feed", bucket)
        activity = buckets.agg(
            F.min("recv_ts").alias("first_ts"), F.max("recv_ts").alias("silent_from")
        )
        resumed_at = lead("first_ts").over(
            Window.partitionBy("feed").orderBy("silent_from", "first_ts")
        )

        def is_silent_at(time: Column | int) -> Column:
            return unix_micros("silent_from") + self.patience < time

        is_new_alert = is_silent_at(progress.after[TICKS_SOURCE].time) & ~is_silent_at(
            progress.before[TICKS_SOURCE].time
        )
        gaps = activity.withColumn("resumed_at", resumed_at)
        return gaps.filter(
            coalesce(is_silent_at(unix_micros("resumed_at")), is_new_alert)
        )
