"""Test that streaming state retains only required rows, regardless of micro-batch size."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from tests.builders import at, create_df, collect_sorted_rows, make_tick
from tickloom import schemas
from tickloom.sources.replay import Recording, replay_recordings
from tickloom.streaming.job import IMMEDIATE_TRIGGER
from tickloom.streaming.memory import (
    RetentionPolicy,
    _distribute_to_shards,
    _deserialize_rows,
    _emit_and_update_state,
)
from tickloom.streaming.requests import NextQuoteJob


def test_shard_does_not_buffer_expired_rows():
    policy = RetentionPolicy(["source"], ties=True, span=30)
    num_rows = 1_000_000
    batch_size = 10_000
    allocated_bytes = []
    state_values = []
    baseline_bytes = pa.total_allocated_bytes()

    def make_batch(source, times):
        sources = [source] * len(times)
        return pa.record_batch(
            {"source": sources, "seq": times, "time": times, "rank": times * 0}
        )

    def generate_batches():
        for start in range(0, num_rows, batch_size):
            yield make_batch("ticks", np.arange(start, start + batch_size))
            allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
        yield make_batch("requests", np.array([num_rows]))

    shard_pdfs = (
        batch.to_pandas()
        for batch in _distribute_to_shards(policy, 1, generate_batches())
    )
    state = SimpleNamespace(exists=False, update=state_values.extend)
    list(
        _emit_and_update_state(
            policy, 1, ["ticks", "requests"], (0,), shard_pdfs, state
        )
    )
    assert sorted(_deserialize_rows(state_values[-1])["time"].to_pylist()) == list(
        range(num_rows - 31, num_rows + 1)
    )
    assert max(allocated_bytes) < 5 * make_batch("ticks", np.arange(batch_size)).nbytes


def test_ticks_are_evicted_while_marked_request_stream_is_idle(spark, tmp_path):
    state_row_counts = []

    class InstrumentedJob(NextQuoteJob):
        def emit(self, rows, progress):
            state_row_counts.append(
                rows.where("NOT is_new AND seq IS NOT NULL").count()
            )
            return super().emit(rows, progress)

    requests_df = create_df(spark, [(1, at(990.5), "EURUSD", "SPOT")], schemas.REQUESTS)
    ticks_df = create_df(spark, [make_tick(seq, seq, 1) for seq in range(1_000)])
    recordings = Recording(requests_df, "asked_at", marked=True), Recording(
        ticks_df, marked=True
    )
    job = InstrumentedJob(spark, str(tmp_path), IMMEDIATE_TRIGGER)
    replay_recordings(job.start, *recordings, run_out=job.wait, in_step=True)
    assert state_row_counts == [0, 31]
    assert collect_sorted_rows(job.answers.read_all(), "request_id", "tick_seq") == [
        (1, 991)
    ]
