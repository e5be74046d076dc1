"""Base classes for streaming jobs: output directory, checkpoint and trigger handling.

`AppendJob` is for jobs that Spark's built-in streaming operators can express. `OrderedJob` is for
jobs that depend on row order within a key. It runs the batch operators, which split hot keys, on
each micro-batch together with the rows retained for it in the state store.
"""

from abc import ABC, abstractmethod
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.session import use_adaptive_broadcast_only, coalesce_if_small
from tickloom.sinks.appends import FileSink
from tickloom.streaming.memory import RetentionPolicy, Progress, with_retained_rows

# Trigger interval that starts each micro-batch as soon as the previous one finishes.
IMMEDIATE_TRIGGER = "0 seconds"
TICKS_SOURCE = "ticks"

_LATE_ROWS_SCHEMA = "source string, seq bigint, recv_ts timestamp, row string"


class StreamingJob:
    """A job that stores its outputs and its checkpoint under `output_dir`.

    With a trigger interval such as `every="1 second"` it runs until stopped. Without one it
    processes all available input and terminates.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, every: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = output_dir
        self.every = every

    def output(self, name: str, schema: str) -> FileSink:
        """Return the sink for an output table that every batch appends to."""
        return FileSink(self.spark, f"{self.folder}/{name}", schema)

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )


class AppendJob(StreamingJob):
    """Appends a stream to `<output_dir>/rows` through Spark's exactly-once file sink."""

    def start(self, stream_df: DataFrame) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if there is one."""
        writer = stream_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/rows"
        )
        return self._launch(writer)

    def read(self, schema: str) -> DataFrame:
        """Read the rows committed so far."""
        return self.output("rows", schema).read_all()


class OrderedJob(StreamingJob, ABC):
    """Calls `emit` on each micro-batch plus its retained rows, and appends the result to one table.

    Rows must be delivered in order. A row is late if an earlier delivery had an equal or higher
    `seq`, or a later timestamp. Late rows are skipped and appended to `late` as JSON instead.
    """

    sink: FileSink
    memory: RetentionPolicy

    def __init__(
        self, spark: SparkSession, output_dir: str, every: str | None = None
    ) -> None:
        super().__init__(spark, output_dir, every)
        self.late = self.output("late", _LATE_ROWS_SCHEMA)

    @abstractmethod
    def rank(self) -> Column:
        """Return a row's rank for the `memory` retention policy, or null if it can be discarded."""

    @abstractmethod
    def emit(self, df: DataFrame, progress: Progress) -> DataFrame | None:
        """Return a batch's output, or None if it cannot have any. Retained rows are not `is_new`."""

    def start(self, stream_df: DataFrame) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if there is one."""
        return self._start_on(**{TICKS_SOURCE: stream_df})

    def _start_on(self, **sources: DataFrame) -> StreamingQuery:
        tagged_dfs = (
            df.withColumn("source", lit(name)) for name, df in sources.items()
        )
        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
        )
        stateful_df = with_retained_rows(
            combined_df, list(sources), self.memory, self.rank()
        )
        return self._launch(stateful_df.writeStream.foreachBatch(self._step))

    def _step(self, batch_df: DataFrame, batch_id: int) -> None:
        use_adaptive_broadcast_only(batch_df.sparkSession)
        # Reading the progress populates the cache, so the state is updated only once.
        batch_df.persist()
        try:
            progress = Progress.of(batch_df)
            df, late_df = coalesce_if_small(batch_df).drop("progress"), None
            if progress and progress.out_of_order:
                is_late = _is_late(progress)
                row_json = to_json(struct(*df.drop("is_new", "source").columns))
                df, late_df = df.filter(~is_late), df.filter(is_late).withColumn(
                    "row", row_json
                )
            self.sink.append(progress and self.emit(df, progress), batch_id)
            self.late.append(late_df, batch_id)
        finally:
            batch_df.unpersist()


def _is_late(progress: Progress) -> Column:
    is_late = lit(False)
    for source, watermark in progress.before.items():
        is_behind = (col("seq") <= watermark.seq) | (
            unix_micros("recv_ts") < watermark.time
        )
        is_late |= (col("source") == source) & is_behind
    return col("is_new") & is_late.eqNullSafe(True)
