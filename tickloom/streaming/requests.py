"""Match a stream of price requests to the next quote to arrive."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import SECOND, micros_between
from tickloom.market import PRICE_TYPE, SERIES_KEYS
from tickloom.operators.quotes import is_valid_tick
from tickloom.operators.scan import as_of_join, lowest, all_not_null
from tickloom.streaming.job import TICKS_SOURCE, OrderedJob
from tickloom.streaming.memory import HighWaterMark, RetentionPolicy, Progress

_REQUESTS_SOURCE = "requests"
_ANSWERS_SCHEMA = (
    "request_id bigint, asked_at timestamp, instrument string, tenor string, "
    f"tick_seq bigint, feed string, recv_ts timestamp, bid {PRICE_TYPE}, ask {PRICE_TYPE}"
)


class NextQuoteJob(OrderedJob):
    """Appends each request to `answers` once, with the first valid tick of its series, if any.

    The tick must arrive between `asked_at` and `timeout` microseconds later, inclusive. It is found
    by a backward scan. A range join would first pair each request with every tick in that window,
    which is quadratic for a high-volume series.

    The streams may be read at different rates: rows from both are retained until the slower stream
    is a full timeout past them.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        every: str | None = None,
        timeout: int = 30 * SECOND,
    ) -> None:
        super().__init__(spark, output_dir, every)
        self.wait = timeout
        self.memory = RetentionPolicy(["source"], ties=True, span=timeout)
        self.answers = self.sink = self.output("answers", _ANSWERS_SCHEMA)

    def start(self, requests: DataFrame, ticks: DataFrame) -> StreamingQuery:
        """Start the query. Requests must be in `asked_at` order and ticks in `seq` order."""
        request_rows = requests.select(
            col("asked_at").alias("recv_ts"), *SERIES_KEYS, "request_id"
        )
        return self._start_on(**{_REQUESTS_SOURCE: request_rows, TICKS_SOURCE: ticks})

    def rank(self) -> Column:
        return when(is_valid_tick() | isnotnull("request_id"), 0)

    def emit(self, rows: DataFrame, progress: Progress) -> DataFrame:
        # Only requests before their stream's high-water mark can be emitted. Filtering here lets
        # the scan and its join read the same requests and reuse one shuffle.
        request_cols = ("request_id", "recv_ts", *SERIES_KEYS)
        is_before_mark = unix_micros("recv_ts") < progress.after[_REQUESTS_SOURCE].time
        requests = (
            rows.filter(all_not_null(*request_cols) & is_before_mark)
            .select(*request_cols)
            .distinct()
        )
        quote = struct(col("seq").alias("tick_seq"), "feed", "recv_ts", "bid", "ask")
        ticks = rows.filter(is_valid_tick())
        matched = as_of_join(
            requests,
            ticks,
            SERIES_KEYS,
            {"next": lowest(quote)},
            inclusive=True,
            backward=True,
        )
        answer = when(
            micros_between("recv_ts", "next.recv_ts") <= self.wait, col("next")
        )

        def is_resolved(marks: Mapping[str, HighWaterMark]) -> Column:
            # Retries share the same `asked_at`, so all of them have arrived once the request stream
            # has advanced past it.
            request_time = unix_micros("recv_ts")
            is_answered = answer["tick_seq"] <= marks[TICKS_SOURCE].seq
            timed_out = request_time + self.wait < marks[TICKS_SOURCE].time
            return (request_time < marks[_REQUESTS_SOURCE].time) & (
                is_answered.eqNullSafe(True) | timed_out
            )

        resolved = matched.filter(
            is_resolved(progress.after) & ~is_resolved(progress.before)
        )
        asked_at = col("recv_ts").alias("asked_at")
        return resolved.withColumn("next", answer).select(
            "request_id", asked_at, *SERIES_KEYS, "next.*"
        )
