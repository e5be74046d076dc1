"""Tick retention: roll up old ticks into minute bars and compact small files.

Ticks are partitioned by arrival hour and bars by quote date. Each update writes new folders for the
affected partitions and is committed once the catalog lists them. An interrupted or repeated run
therefore never loses or duplicates ticks. A store supports only one writer at a time.
"""

import uuid
from collections import Counter
from collections.abc import Collection
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, unix_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.folders import Folder
from tickloom.functions.clock import DAY, HOUR, floor_to
from tickloom.jobs.incremental import LateLoadError
from tickloom.operators.bars import BAR_COLUMNS, minute_bars, tick_bars
from tickloom.sinks.tables import TableSet, create_empty_df

TICK, BAR = "tick", "bar"

_CATALOG_SCHEMAS = {
    "pieces": "write string, tier string, period bigint",
    "loads": "first_seq bigint, last_seq bigint, ticks bigint",
}


class _PartitionEntry(NamedTuple):
    """One write's hourly tick or daily bar partition; `period` is in epoch microseconds."""

    write: str
    tier: str
    period: int


class _LoadEntry(NamedTuple):
    first_seq: int
    last_seq: int
    ticks: int


class TickStore:
    """Stores recent accepted ticks and minute-bar rollups of older ticks under `<folder>/rows`.

    An instance deletes the superseded partitions that it wrote itself, so reading `rows` directly
    returns each row once. Superseded partitions from earlier runs stay on disk: `read` ignores
    them, and `superseded` lists them for the storage owner to clean up.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._rows = Folder(spark, f"{folder}/rows")
        self._catalog = TableSet(spark, f"{folder}/catalog", _CATALOG_SCHEMAS)
        self._tick_schema = StructType.fromDDL(schemas.QUOTES)
        combined_schema = StructType.fromDDL(
            f"{schemas.QUOTES}, {schemas.BARS}, tier string, period bigint"
        )
        self._schema = StructType(
            list({field.name: field for field in combined_schema}.values())
        )
        self._written: dict[str, set[_PartitionEntry]] = {}

    def load(self, accepted_ticks: DataFrame) -> None:
        """Append accepted ticks. Repeated loads are no-ops; new loads must arrive in `seq` order."""
        load_entry = _LoadEntry(
            *accepted_ticks.agg(F.min("seq"), F.max("seq"), F.count("*")).first()
        )
        committed_loads = self._loads()
        if not load_entry.ticks or load_entry in committed_loads:
            return
        if committed_loads and load_entry.first_seq <= (
            max_loaded_seq := max(committed_loads).last_seq
        ):
            raise LateLoadError(
                f"the load begins at seq {load_entry.first_seq}, not after {max_loaded_seq}"
            )
        self._commit(
            self._tick_tier(accepted_ticks),
            self._pieces(),
            committed_loads | {load_entry},
        )

    def expire(self, cutoff_micros: int) -> None:
        """Roll up ticks received before `cutoff_micros` (epoch microseconds) into minute bars.

        Also compacts hourly partitions written by multiple loads. Other partitions are untouched.
        """
        partitions = self._pieces()
        writes_per_hour = Counter(
            partition.period for partition in partitions if partition.tier == TICK
        )
        is_expired = unix_micros("recv_ts") < cutoff_micros
        candidate_ticks = self._ticks(
            _filter_partitions(
                partitions,
                TICK,
                {hour for hour in writes_per_hour if hour < cutoff_micros},
            )
        )
        hours, days = (
            candidate_ticks.where(is_expired)
            .agg(_collect_periods("recv_ts", HOUR), _collect_periods("ts", DAY))
            .first()
        )
        hours = {
            *hours,
            *(hour for hour, count in writes_per_hour.items() if count > 1),
        }
        if not hours:
            return

        tick_partitions = _filter_partitions(partitions, TICK, hours)
        bar_partitions = _filter_partitions(partitions, BAR, set(days))
        ticks = self._ticks(tick_partitions)
        bars = minute_bars(
            ticks.where(is_expired), self._bars(bar_partitions)
        ).withColumns(
            {"tier": lit(BAR), "period": unix_micros(floor_to("minute", DAY))}
        )
        rows = self._tick_tier(ticks.where(~is_expired)).unionByName(
            bars, allowMissingColumns=True
        )
        self._commit(rows, partitions - tick_partitions - bar_partitions, self._loads())

    def read(self) -> DataFrame:
        """Return every row as a bar with its `tier`; each retained tick becomes a one-tick bar."""
        partitions = self._pieces()
        tick_partitions, bar_partitions = (
            {partition for partition in partitions if partition.tier == tier}
            for tier in (TICK, BAR)
        )
        recent_ticks = tick_bars(self._ticks(tick_partitions)).select(
            lit(TICK).alias("tier"), *BAR_COLUMNS
        )
        return recent_ticks.unionByName(
            self._bars(bar_partitions).withColumn("tier", lit(BAR))
        )

    def superseded(self) -> list[str]:
        """List the paths of partitions that were replaced, or orphaned by interrupted runs."""
        write_ids = _list_partition_values(self._rows, "write")
        partitions_on_disk = {
            partition
            for write_id in write_ids
            for partition in self._pieces_of(write_id)
        }
        return sorted(
            self._folder(partition).path
            for partition in partitions_on_disk - self._pieces()
        )

    def _commit(
        self,
        df: DataFrame,
        retained_partitions: set[_PartitionEntry],
        loads: set[_LoadEntry],
    ) -> None:
        write_id = str(uuid.uuid4())
        self._written[write_id] = set()
        try:
            rebalanced = df.to(self._schema).hint("rebalance", "tier", "period")
            rebalanced.write.partitionBy("tier", "period").parquet(
                (self._rows / f"write={write_id}").path
            )
            self._written[write_id] = self._pieces_of(write_id)
            catalog_entries = {
                "pieces": retained_partitions | self._written[write_id],
                "loads": loads,
            }
            self._catalog.write_parts(
                {
                    name: self._listing(name, catalog_entries[name])
                    for name in catalog_entries
                }
            )
        finally:
            self._remove_own_leftovers()

    def _listing(
        self, name: str, entries: set[_PartitionEntry] | set[_LoadEntry]
    ) -> DataFrame:
        schema = to_arrow_schema(StructType.fromDDL(_CATALOG_SCHEMAS[name]))
        arrow_table = pa.Table.from_pylist(
            [entry._asdict() for entry in sorted(entries)], schema
        )
        return self.spark.createDataFrame(arrow_table).coalesce(1)

    def _remove_own_leftovers(self) -> None:
        active_partitions = self._pieces()
        for write_id, partitions in list(self._written.items()):
            if partitions & active_partitions:
                for partition in partitions - active_partitions:
                    self._folder(partition).remove()
                partitions &= active_partitions
            else:
                (self._rows / f"write={write_id}").remove()
                del self._written[write_id]

    def _pieces(self) -> set[_PartitionEntry]:
        return {
            _PartitionEntry(*row) for row in self._catalog["pieces"].read().collect()
        }

    def _loads(self) -> set[_LoadEntry]:
        return {_LoadEntry(*row) for row in self._catalog["loads"].read().collect()}

    def _pieces_of(self, write_id: str) -> set[_PartitionEntry]:
        return {
            _PartitionEntry(write_id, tier, int(period))
            for tier in (TICK, BAR)
            for period in _list_partition_values(
                self._rows / f"write={write_id}" / f"tier={tier}", "period"
            )
        }

    def _folder(self, partition: _PartitionEntry) -> Folder:
        return (
            self._rows
            / f"write={partition.write}/tier={partition.tier}/period={partition.period}"
        )

    def _stored(self, partitions: set[_PartitionEntry]) -> DataFrame:
        if not partitions:
            return create_empty_df(self.spark, self._schema)
        reader = self.spark.read.schema(self._schema).option(
            "basePath", self._rows.path
        )
        return reader.parquet(
            *(self._folder(partition).path for partition in partitions)
        )

    def _ticks(self, partitions: set[_PartitionEntry]) -> DataFrame:
        return self._stored(partitions).to(self._tick_schema)

    def _bars(self, partitions: set[_PartitionEntry]) -> DataFrame:
        return self._stored(partitions).select(*BAR_COLUMNS)

    def _tick_tier(self, ticks: DataFrame) -> DataFrame:
        return ticks.to(self._tick_schema).withColumns(
            {"tier": lit(TICK), "period": unix_micros(floor_to("recv_ts", HOUR))}
        )


def _filter_partitions(
    partitions: set[_PartitionEntry], tier: str, periods: Collection[int]
) -> set[_PartitionEntry]:
    return {
        partition
        for partition in partitions
        if partition.tier == tier and partition.period in periods
    }


def _collect_periods(ts_column: str, interval_micros: int) -> Column:
    return collect_set(unix_micros(floor_to(ts_column, interval_micros)))


def _list_partition_values(folder: Folder, column: str) -> list[str]:
    """List a partition column's values from the immediate subdirectories of `folder`."""
    prefix = f"{column}="
    return [
        name.removeprefix(prefix) for name in folder.names() if name.startswith(prefix)
    ]
