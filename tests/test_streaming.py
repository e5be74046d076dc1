"""Test that streaming jobs emit rows at the right time and preserve state across restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from tests import example_session as example
from tests.builders import (
    Inbox,
    create_accepted_quotes,
    as_line,
    at,
    create_df,
    collect_sorted_rows,
    make_tick,
)
from tests.compare import assert_same_rows
from tickloom import schemas
from tickloom.market import Dialect
from tickloom.operators.bars import running_bars
from tickloom.operators.snapshots import bar_snapshots, bar_states, with_curves
from tickloom.sources.inbox import read_inbox
from tickloom.sources.replay import Recording, replay_recordings
from tickloom.streaming import lines, ticks
from tickloom.streaming.job import IMMEDIATE_TRIGGER, AppendJob
from tickloom.streaming.memory import STATE_SHARDS_KEY
from tickloom.streaming.requests import NextQuoteJob
from tickloom.streaming.resends import ResendDeduplicationJob
from tickloom.streaming.silence import SilenceAlertJob

# The second micro-batch contains only stale ticks, and the third updates an open bar.
MICRO_BATCHES = (example.TICKS[:3], example.TICKS[3:5], example.TICKS[5:])


def mark(seconds):
    return (None, None, at(seconds))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def tick_inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "ticks", schemas.TICKS)


@pytest.fixture
def line_inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "lines", schemas.LINES)


def test_bar_updates_match_batch_result(spark, tick_inbox, output):
    for batch in MICRO_BATCHES:
        tick_inbox.run(ticks.BarUpdateJob(spark, output).start, batch)
    expected_df = running_bars(create_accepted_quotes(spark, example.TICKS))
    assert_same_rows(ticks.BarUpdateJob(spark, output).updates.read_all(), expected_df)


def test_curve_updates_match_batch_result(spark, tick_inbox, output):
    for batch in MICRO_BATCHES:
        tick_inbox.run(ticks.CurveUpdateJob(spark, output).start, batch)
    updates_df = ticks.CurveUpdateJob(spark, output).updates.read_all()
    assert collect_sorted_rows(updates_df, *example.CURVE_COLUMNS) == example.CURVES


def test_bar_is_emitted_when_later_tick_closes_it(spark, tick_inbox, output):
    job = ticks.ClosedBarJob(spark, output)
    tick_inbox.run(job.start, example.TICKS[:8])
    assert job.closed.read_all().isEmpty()
    tick_inbox.run(job.start, example.TICKS[8:])
    closed_bars = collect_sorted_rows(
        job.closed.read_all(), *example.BAR_COLUMNS, "closed_by", "closed_at"
    )
    closing_ticks = [(9, at(62)), (11, at(190)), (12, at(200))]
    assert closed_bars == [
        (*bar, *tick) for bar, tick in zip(example.BARS[1:4], closing_ticks)
    ]


def test_snapshots_match_batch_result_with_empty_micro_batch(spark, tick_inbox, output):
    job = ticks.SnapshotJob(spark, output)
    for batch in (example.TICKS[:8], [], example.TICKS[8:10]):
        tick_inbox.run(job.start, batch)
    assert set(collect_sorted_rows(job.snapshots.read_all(), "snapshot_ts")) == {
        (at(60),)
    }
    tick_inbox.run(job.start, [*example.TICKS[10:], mark(240)])
    states_df = bar_states(create_accepted_quotes(spark, example.TICKS))
    assert_same_rows(
        job.snapshots.read_all(), with_curves(bar_snapshots(states_df, lit(at(240))))
    )


def test_replay_batches_by_row_count_and_restarts_once(spark, output):
    job = ticks.BarUpdateJob(spark, output, IMMEDIATE_TRIGGER)
    queries = []
    skewed_ticks = [make_tick(seq, seq / 100, seq % 7) for seq in range(399)] + [
        make_tick(399, 1e6, 1)
    ]

    def start_query(stream):
        queries.append(job.start(stream))
        return queries[-1]

    replay_recordings(
        start_query,
        Recording(create_df(spark, skewed_ticks)),
        run_out=None,
        min_instalments=4,
    )
    batch_sizes = [
        progress.numInputRows for query in queries for progress in query.recentProgress
    ]
    assert len(queries) == 2 and max(batch_sizes) < 0.35 * sum(batch_sizes)
    assert_same_rows(
        job.updates.read_all(),
        running_bars(create_accepted_quotes(spark, skewed_ticks)),
    )


def test_out_of_order_ticks_are_recorded_as_late_without_updating_bars(
    spark, tick_inbox, output
):
    job = ticks.BarUpdateJob(spark, output)
    tick_inbox.run(job.start, [make_tick(1, 1, 1), make_tick(3, 3, 3)])
    tick_inbox.run(
        job.start, [make_tick(2, 2, 9, ts=500), make_tick(3, 3, 3), make_tick(4, 4, 7)]
    )
    tick_inbox.run(job.start, [make_tick(5, 5, 5)])
    assert collect_sorted_rows(job.late.read_all(), "seq") == [(2,), (3,)]
    assert collect_sorted_rows(job.updates.read_all(), "seq", "open", "high") == [
        (1, 1, 1),
        (3, 1, 3),
        (4, 1, 7),
        (5, 1, 7),
    ]


def test_restart_from_checkpoint_fails_if_shard_count_changes(
    spark, tick_inbox, output
):
    tick_inbox.run(ticks.CurveUpdateJob(spark, output).start, [make_tick(1, 1, 1)])
    new_session = spark.newSession()
    new_session.conf.set(STATE_SHARDS_KEY, 3)
    tick_inbox.deliver([make_tick(2, 2, 2)])
    stream = read_inbox(new_session, tick_inbox.path, schemas.TICKS)
    with pytest.raises(StreamingQueryException, match="memoryShards to 8"):
        ticks.CurveUpdateJob(new_session, output).start(stream).awaitTermination()


def test_line_streams_support_lenient_timestamp_parsing(spark):
    nonstandard_ts_df = create_df(
        spark,
        [(1, "A", at(0), as_line(make_tick(1, 0, 1))[3].replace(" ", "Z ", 1))],
        schemas.LINES,
    )
    lenient = Dialect(lenient_time=True)
    assert collect_sorted_rows(
        lines.parse_valid_quotes({"main": nonstandard_ts_df}, lenient), "ts"
    ) == [(at(0),)]
    assert set(
        collect_sorted_rows(
            lines.compute_reject_rates(nonstandard_ts_df, dialect=lenient),
            "reject_rate",
        )
    ) == {(0,)}


def test_packet_is_appended_after_one_second_window_closes(spark, line_inbox, output):
    job = AppendJob(spark, output)

    def start_query(stream):
        return job.start(lines.assemble_closed_packets(stream))

    line_inbox.run(
        start_query, [(1, "A", at(0.5), "a=1"), (2, "A", at(1.2), "a=2 b=2")]
    )
    assert collect_sorted_rows(job.read(lines.CLOSED_PACKETS_SCHEMA), "seq") == [(1,)]
    line_inbox.run(start_query, [(3, "A", at(1.2), "a=3"), mark(2)])
    packets_df = job.read(lines.CLOSED_PACKETS_SCHEMA).select(
        "seq", "line_count", "fields.a", "fields.b"
    )
    assert collect_sorted_rows(packets_df, *packets_df.columns) == [
        (1, 1, "1", None),
        (3, 2, "3", "2"),
    ]


def test_silence_alert_opens_during_outage_and_closes_when_feed_resumes(
    spark, line_inbox, output
):
    job = SilenceAlertJob(spark, output)
    columns = ("feed", "silent_from", "resumed_at")
    line_inbox.run(job.start, [(1, "A", at(0)), (2, "B", at(1)), (3, "B", at(61))])
    assert collect_sorted_rows(job.silences(), *columns) == [("A", at(0), None)]
    line_inbox.run(job.start, [mark(121.000001)])
    line_inbox.run(job.start, [])
    line_inbox.run(job.start, [(4, "A", at(130))])
    assert collect_sorted_rows(job.alerts.read_all(), *columns) == [
        ("A", at(0), None),
        ("A", at(0), at(130)),
        ("B", at(61), None),
    ]
    assert collect_sorted_rows(job.silences(), *columns) == [
        ("A", at(0), at(130)),
        ("B", at(61), None),
    ]


def test_chained_resends_are_deduplicated_across_restarts(spark, tick_inbox, output):
    def make_duplicate(seq, recv_seconds, feed="A"):
        return (*make_tick(seq, recv_seconds, 1, ts=0, feed=feed)[:-1], None)

    job = ResendDeduplicationJob(spark, output)
    tick_inbox.run(job.start, [make_duplicate(1, 0), make_duplicate(2, 50)])
    assert collect_sorted_rows(job.kept.read_all(), "seq") == [(1,)]
    tick_inbox.run(
        job.start,
        [
            make_duplicate(3, 110),
            make_duplicate(4, 110, feed="B"),
            make_duplicate(5, 170.000001),
        ],
    )
    assert collect_sorted_rows(job.kept.read_all(), "seq") == [(1,), (4,), (5,)]


def test_requests_are_answered_exactly_once_regardless_of_stream_order(
    spark, tmp_path, tick_inbox, output
):
    request_inbox = Inbox(spark, tmp_path / "requests", schemas.REQUESTS)
    job = NextQuoteJob(spark, output)

    def run_and_collect_answers(requests, tick_rows):
        request_rows = [
            (request_id, at(seconds), "EURUSD", "SPOT")
            for request_id, seconds in requests
        ]
        job.start(
            request_inbox.deliver(request_rows), tick_inbox.deliver(tick_rows)
        ).awaitTermination()
        return collect_sorted_rows(job.answers.read_all(), "request_id", "tick_seq")

    assert (
        run_and_collect_answers(
            [(1, 10)], [make_tick(1, 9, 1), make_tick(2, 10, 1), make_tick(3, 80, 1)]
        )
        == []
    )
    requests = [(1, 10), (2, 49.999999), (3, 50), (4, 90), (5, 200), (None, 999)]
    assert run_and_collect_answers(requests, []) == [(1, 2), (2, None), (3, 3)]
    assert run_and_collect_answers([], [make_tick(4, 95, 1)])[3:] == [(4, 4)]
    assert run_and_collect_answers([], [mark(231)])[3:] == [(4, 4), (5, None)]
