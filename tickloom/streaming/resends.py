"""Deduplicate quotes resent by a feed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, isnotnull, isnull, lag

from tickloom import schemas
from tickloom.functions.clock import MINUTE, floor_to, micros_between
from tickloom.market import QUOTE_COLUMNS
from tickloom.streaming.job import OrderedJob
from tickloom.streaming.memory import RetentionPolicy, Progress

_DEDUP_KEYS = ("feed", *QUOTE_COLUMNS)


class ResendDeduplicationJob(OrderedJob):
    """Appends to `kept` each tick with no duplicate in the preceding `memory` microseconds.

    Dropped duplicates count too. A kept tick is emitted in the batch it arrived in. The state holds
    the latest arrival of every quote seen within `memory` microseconds of the stream time.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        every: str | None = None,
        memory: int = MINUTE,
    ) -> None:
        super().__init__(spark, output_dir, every)
        self.memory = RetentionPolicy(_DEDUP_KEYS, span=memory)
        self.kept = self.sink = self.output("kept", schemas.TICKS)

    def rank(self) -> Column:
        return col("seq")

    def emit(self, rows: DataFrame, progress: Progress) -> DataFrame:
        # In a time bucket as long as the retention span, only the first occurrence can be kept, so
        # a burst of duplicates is pre-aggregated to one row per bucket before the shuffle.
        ticks = rows.filter(isnotnull("seq"))
        span = self.memory.span
        buckets = ticks.groupBy(*_DEDUP_KEYS, floor_to("recv_ts", span)).agg(
            F.min("seq").alias("seq"),
            F.min("recv_ts").alias("recv_ts"),
            F.max("recv_ts").alias("last_ts"),
            bool_and("is_new").alias("is_new"),
        )
        previous_ts = lag("last_ts").over(
            Window.partitionBy(*_DEDUP_KEYS).orderBy("seq")
        )
        with_gaps = buckets.withColumn("pause", micros_between(previous_ts, "recv_ts"))
        return with_gaps.filter(
            col("is_new") & (isnull("pause") | (col("pause") > span))
        )
