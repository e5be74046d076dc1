"""Incremental loading of bars and curves, with an optional warm start.

A store's version is its high-water mark, the highest `seq` ingested. Each load skips ticks at or
below it, so repeated and overlapping loads are idempotent. A previously unseen tick below the
high-water mark can no longer be merged, so its load is rejected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit

from tickloom import schemas
from tickloom.functions.clock import HOUR, floor_to, to_minute_code
from tickloom.market import SERIES_KEYS
from tickloom.operators.bars import (
    MIN_SEQ,
    mark_current,
    minute_bars,
    restore_saved_bars,
)
from tickloom.operators.curves import upsert_curves
from tickloom.operators.quotes import valid_quotes
from tickloom.operators.staleness import drop_stale, last_accepted
from tickloom.scratch import cached
from tickloom.sinks.tables import Table


class LateLoadError(ValueError):
    """Raised when a load contains ticks that should have been applied before the stored ones."""


class _IngestionLedger:
    """Tracks the `seq` of every tick ingested by the committed versions of `store`."""

    def __init__(self, store: Table) -> None:
        self._store = store
        self._seqs = Table(store.spark, f"{store.path}_loaded", "seq bigint")

    def admit(self, ticks: DataFrame) -> tuple[DataFrame, int] | None:
        """Record new ticks and return their valid quotes and version, or None if no tick is new."""
        min_seq, max_seq = ticks.agg(F.min("seq"), F.max("seq")).first()
        versions = list(self._store.locations())
        seq = col("seq")
        if max_seq is None:
            return None
        if versions and min_seq <= versions[-1]:
            in_overlap = seq.between(min_seq, min(max_seq, versions[-1]))
            ingested_seqs = self._seqs.read_all(versions).filter(in_overlap)
            if (
                late_count := ticks.filter(in_overlap)
                .join(ingested_seqs, "seq", "anti")
                .count()
            ):
                raise LateLoadError(
                    f"{late_count} ticks up to seq {versions[-1]} were never loaded"
                )
            if max_seq <= versions[-1]:
                return None
            ticks = ticks.filter(seq > versions[-1])
        self._seqs.write(ticks, max_seq)
        return valid_quotes(ticks), max_seq


class BarStore:
    """Maintains the bar history and the current-bar table.

    Accepted timestamps never decrease, so the only stored bar a load can change is each series'
    current one, whose `ts` is also the staleness watermark. A load therefore reads only the current
    bars. It atomically writes one version with two partitions: `is_current=false` appends the newly
    closed bars to the history, and `is_current=true` replaces the current-bar table.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._loads = Table(
            spark,
            f"{folder}/bars",
            f"{schemas.BARS}, opened_at timestamp, is_current boolean",
        )
        self._ledger = _IngestionLedger(self._loads)

    def current(self) -> DataFrame:
        """Return each series' current bar, with its last accepted timestamp as `ts`."""
        return self._loads.read().filter(col("is_current"))

    def history(self) -> DataFrame:
        """Return all bars, with first and last tick arrival times as `opened_at` and `recv_ts`."""
        return (
            self._loads.read_all()
            .filter(~col("is_current"))
            .unionByName(self.current())
        )

    def start_from(self, saved_bars: DataFrame) -> None:
        """Initialize the store from a previous run's bars, unless it already has a version."""
        if self._loads.latest_version() is None:
            bars = restore_saved_bars(saved_bars).withColumns(
                {"opened_at": col("recv_ts"), "is_current": lit(True)}
            )
            self._loads.write(bars, MIN_SEQ, ["is_current"])

    def load_hours(self, input_path: str) -> None:
        """Load the pending partitions written by `write_hourly_partitions`, oldest first."""
        ticks = self.spark.read.schema(f"{schemas.TICKS}, hour bigint").parquet(
            input_path
        )
        for (hour,) in sorted(ticks.select("hour").distinct().collect()):
            self.load(ticks.filter(col("hour") == hour))

    def load(self, ticks: DataFrame) -> None:
        """Merge ticks into the store. A load out of arrival order raises `LateLoadError`."""
        if not (new_batch := self._ledger.admit(ticks)):
            return
        quotes, version = new_batch
        current_bars = self.current()
        opened_at = F.min(coalesce("opened_at", "recv_ts")).alias("opened_at")
        bars = minute_bars(
            drop_stale(quotes, current_bars), current_bars, tallies=[opened_at]
        )
        self._loads.write(mark_current(bars), version, ["is_current"])


def write_hourly_partitions(ticks: DataFrame, output_path: str) -> None:
    """Write ticks to a new folder partitioned by arrival hour, so each load reads one partition."""
    hour = to_minute_code(floor_to("recv_ts", HOUR))
    ticks.withColumn("hour", hour).write.partitionBy("hour").parquet(output_path)


class CurveStore:
    """Maintains the current-curve table and each series' staleness watermark."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.curves = Table(
            spark, f"{folder}/curves", f"{schemas.SAVED_CURVES}, action string"
        )
        self._marks = Table(
            spark,
            f"{folder}/accepted_times",
            "instrument string, tenor string, ts timestamp",
        )
        self._ledger = _IngestionLedger(self.curves)

    def start_from(self, saved_curves: DataFrame, saved_bars: DataFrame) -> None:
        """Initialize the store from a previous run's state, unless it already has a version."""
        if self.curves.latest_version() is None:
            curves = saved_curves.withColumn("action", lit("kept"))
            self._commit(curves, saved_bars, MIN_SEQ)

    def load(self, ticks: DataFrame) -> None:
        """Upsert curve points from ticks. A load out of arrival order raises `LateLoadError`."""
        if not (new_batch := self._ledger.admit(ticks)):
            return
        quotes, version = new_batch
        previous_version = self.curves.latest_version()
        watermarks = (
            self._marks.empty()
            if previous_version is None
            else self._marks.read(previous_version)
        )
        # Check only each series' last-ranked quote: if any new quote is accepted, that one is.
        accepted_quotes = (
            last_accepted(quotes)
            .join(watermarks.withColumnRenamed("ts", "mark"), list(SERIES_KEYS), "left")
            .filter(isnull("mark") | (col("ts") >= col("mark")))
        )
        with cached(accepted_quotes) as accepted_quotes:
            accepted_times = accepted_quotes.select(*watermarks.columns).unionByName(
                watermarks
            )
            watermarks = accepted_times.groupBy(*SERIES_KEYS).agg(
                F.max("ts").alias("ts")
            )
            self._commit(
                upsert_curves(self.curves.read(), accepted_quotes), watermarks, version
            )

    def _commit(self, curves: DataFrame, marks: DataFrame, version: int) -> None:
        # Write the curves last: their version determines which watermarks the next load reads.
        self._marks.write(marks, version)
        self.curves.write(curves, version)
