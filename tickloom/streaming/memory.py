"""Retain rows from earlier micro-batches in Spark's state store for use in later ones.

A state function keyed by series would send a hot instrument's whole batch through one task. To
avoid that skew, the state only stores rows, which are distributed across shards regardless of key.
Each shard emits its rows into the next micro-batch, where the batch operators process them like
any other rows. Spark checkpoints, restores and expires the state.
"""

import json
import tempfile
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, unix_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

STATE_SHARDS_KEY = "spark.tickloom.memoryShards"

_PAYLOADS_PER_CHUNK = 32


class HighWaterMark(NamedTuple):
    """A source's highest `seq` and latest receive time, in epoch microseconds."""

    seq: int = -(2**63)
    time: int = -(2**62)


class Progress(NamedTuple):
    """Per-source high-water marks before and after a micro-batch, and whether any row was late."""

    before: Mapping[str, HighWaterMark]
    after: Mapping[str, HighWaterMark]
    out_of_order: bool

    @classmethod
    def of(cls, batch: DataFrame) -> "Progress | None":
        """Parse the progress row of a `with_retained_rows` batch; return None if it is empty."""
        for (progress_json,) in batch.select("progress").dropna().collect():
            before, after, out_of_order = json.loads(progress_json)
            return cls(_marks(before), _marks(after), out_of_order)
        return None


@dataclass(frozen=True)
class RetentionPolicy:
    """Which rows to retain in state: at least the last highest-ranked row for each key.

    Attributes:
        keys: The key columns.
        ties: Whether to retain all rows tied for the highest rank.
        span: Evict a row once every source is this many microseconds past it.
    """

    keys: Sequence[str]
    ties: bool = False
    span: int | None = None


def with_retained_rows(
    stream: DataFrame, sources: Sequence[str], memory: RetentionPolicy, rank: Column
) -> DataFrame:
    """Add retained rows and a `Progress` row to each micro-batch, flagging its own rows `is_new`.

    Rows must have `source`, `seq` and `recv_ts` columns. A row is never retained if its `rank` is
    null or it is behind its source's high-water mark. The shard count is set by `STATE_SHARDS_KEY`,
    defaults to the number of shuffle partitions, and must not change for the life of a checkpoint.
    """
    conf = stream.sparkSession.conf
    num_shards = int(
        conf.get(STATE_SHARDS_KEY, conf.get("spark.sql.shuffle.partitions"))
    )
    ranked = stream.withColumns(
        {"rank": rank.cast("bigint"), "time": unix_micros("recv_ts")}
    )
    payloads = ranked.mapInArrow(
        partial(_distribute_to_shards, memory, num_shards),
        "shard int, rows binary, seen string",
    )
    shard_output = payloads.groupBy("shard").applyInPandasWithState(
        partial(_emit_and_update_state, memory, num_shards, sources),
        "rows binary, progress string",
        "shards int, marks string, rows binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    schema = stream.withColumn("progress", lit("")).schema.toNullable()
    retained = shard_output.mapInArrow(
        partial(_unpack_shard_output, to_arrow_schema(schema)), schema
    )
    new = stream.withColumn("is_new", lit(True))
    retained = retained.withColumn("is_new", lit(False))
    return new.unionByName(retained, allowMissingColumns=True)


def _marks(raw_marks: Mapping[str, Sequence[int]]) -> dict[str, HighWaterMark]:
    return {source: HighWaterMark(*mark) for source, mark in raw_marks.items()}


def _serialize_rows(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def _deserialize_rows(rows: bytes) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(pa.py_buffer(rows), options=options).read_all()


def _drop_superseded_rows(
    rows: pa.Table, memory: RetentionPolicy, in_order: bool
) -> pa.Table:
    """Drop rows superseded by a higher-ranked row with the same key.

    Unless the rows are known to be `in_order`, only a later row can supersede an earlier one: it
    cannot be behind the high-water mark unless the earlier row is too.
    """
    rows = rows.filter(pc.is_valid(rows["rank"])).sort_by([("seq", "descending")])
    indexed = rows.select(memory.keys).append_column(
        "row", pa.array(np.arange(len(rows)))
    )
    groups = indexed.group_by(memory.keys, use_threads=False).aggregate(
        [("row", "list")]
    )
    row_lists = groups["row_list"]
    row_ids = pc.list_flatten(row_lists).to_numpy()
    group_ids = pc.list_parent_indices(row_lists).to_numpy()
    ranked = pd.DataFrame(
        {"key": group_ids, "rank": rows["rank"].to_numpy()[row_ids]}, index=row_ids
    )
    max_rank = ranked.groupby("key")["rank"].transform("max" if in_order else "cummax")
    retained = ranked[ranked["rank"] == max_rank]
    return rows.take(
        (retained if memory.ties else retained.drop_duplicates()).index.to_numpy()
    )


def _distribute_to_shards(
    memory: RetentionPolicy, num_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each Arrow batch to one shard, and send this task's min/max stats to every shard."""
    schema = pa.schema({"shard": pa.int32(), "rows": pa.binary(), "seen": pa.string()})
    aggregations = [
        (name, agg) for name in HighWaterMark._fields for agg in ("min", "max")
    ]
    source_stats = []
    for batch in batches:
        rows = pa.table(batch)
        source_stats += (
            rows.group_by("source", use_threads=False)
            .aggregate(aggregations)
            .to_pylist()
        )
        payload = _serialize_rows(_drop_superseded_rows(rows, memory, in_order=False))
        shard = zlib.crc32(json.dumps(source_stats[-1:]).encode()) % num_shards
        yield pa.record_batch([[shard], [payload], [None]], schema)
    yield pa.record_batch(
        [
            range(num_shards),
            [None] * num_shards,
            [json.dumps(source_stats)] * num_shards,
        ],
        schema,
    )


def _advance_progress(
    before: Mapping[str, HighWaterMark], source_stats: Iterable[dict]
) -> Progress:
    after, out_of_order = dict(before), False
    for stats in source_stats:
        previous, (seq, time) = before[stats["source"]], after[stats["source"]]
        if stats["seq_min"] is not None:
            seq = max(seq, stats["seq_max"])
            out_of_order |= stats["seq_min"] <= previous.seq
        if stats["time_min"] is not None:
            time = max(time, stats["time_max"])
            out_of_order |= stats["time_min"] < previous.time
        after[stats["source"]] = HighWaterMark(seq, time)
    return Progress(before, after, out_of_order)


def _filter_past_high_water_marks(
    rows: pa.Table, marks: Mapping[str, HighWaterMark]
) -> pa.Table:
    for source, mark in marks.items():
        is_behind = pc.or_kleene(
            pc.less_equal(rows["seq"], mark.seq), pc.less(rows["time"], mark.time)
        )
        is_late = pc.and_(pc.equal(rows["source"], source), is_behind).fill_null(False)
        rows = rows.filter(pc.invert(is_late))
    return rows


def _filter_within_retention(
    rows: pa.Table, memory: RetentionPolicy, marks: Mapping[str, HighWaterMark]
) -> pa.Table:
    if memory.span is None:
        return rows
    cutoff = min(mark.time for mark in marks.values()) - memory.span
    return rows.filter(pc.greater_equal(rows["time"], cutoff))


def _emit_and_update_state(
    memory: RetentionPolicy,
    num_shards: int,
    sources: Sequence[str],
    key: tuple[int],
    payloads: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Emit a shard's previously retained rows and merge the new rows into its state."""
    before, stored_rows, source_stats = (
        dict.fromkeys(sources, HighWaterMark()),
        None,
        [],
    )
    if state.exists:
        stored_num_shards, marks, stored_rows = state.get
        if stored_num_shards != num_shards:
            raise ValueError(
                f"set {STATE_SHARDS_KEY} to {stored_num_shards} to resume from this checkpoint"
            )
        before = _marks(json.loads(marks))

    # Which rows can be evicted is only known after the last payload, so spill to disk until then.
    with tempfile.TemporaryFile() as spill_file:
        sizes = []
        for chunk in payloads:
            source_stats += [
                stats for text in chunk["seen"].dropna() for stats in json.loads(text)
            ]
            sizes += [spill_file.write(rows) for rows in chunk["rows"].dropna()]
        spill_file.seek(0)
        progress = _advance_progress(before, source_stats)
        drop_expired = partial(
            _filter_within_retention, memory=memory, marks=progress.after
        )
        incoming = (
            drop_expired(_deserialize_rows(spill_file.read(size))) for size in sizes
        )
        retained = [drop_expired(_deserialize_rows(stored_rows))] if stored_rows else []
        while new := [
            _filter_past_high_water_marks(rows, before)
            for rows in islice(incoming, _PAYLOADS_PER_CHUNK)
        ]:
            retained = [
                _drop_superseded_rows(
                    pa.concat_tables(retained + new), memory, in_order=True
                )
            ]
    state.update(
        (
            num_shards,
            json.dumps(progress.after),
            _serialize_rows(retained[0]) if retained else None,
        )
    )
    progress_json = json.dumps(progress) if key[0] == 0 else None
    yield pd.DataFrame({"rows": [stored_rows], "progress": [progress_json]})


def _unpack_shard_output(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (row for batch in batches for row in batch.to_pylist()):
        if shard["rows"]:
            rows = _deserialize_rows(shard["rows"])
            rows = rows.append_column("progress", pa.nulls(len(rows)))
            yield from rows.select(schema.names).cast(schema).to_batches()
        if shard["progress"]:
            yield pa.RecordBatch.from_pylist([{"progress": shard["progress"]}], schema)
