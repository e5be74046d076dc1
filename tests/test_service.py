"""Test quote service restarts, multiple streams and live mode. Malformed lines are synthetic."""

import io
import itertools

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
from tickloom.operators.snapshots import bar_snapshots, bar_states, with_curves
from tickloom.session import ONE_TASK_BYTES
from tickloom.sinks.reports import BAR_LAYOUT, CURVE_LAYOUT, Report
from tickloom.sources.sockets import read_socket, wall_clock
from tickloom.streaming.live import Recorder, start_live_service
from tickloom.streaming.service import (
    QuoteService,
    ServiceOptions,
    finish,
    start_service,
)

LINES = [as_line(row) for row in example.TICKS]
LIVE_LINES_SCHEMA = "feed string, recv_ts timestamp, line string"
DELIVERED_LINES_SCHEMA = f"{schemas.LINES}, delivered_at timestamp"


def mark(seconds):
    return (None, None, at(seconds))


def assert_output_matches_example(spark, output_dir):
    service = QuoteService(spark, str(output_dir))
    states_df = bar_states(create_accepted_quotes(spark, example.TICKS))
    expected_df = with_curves(bar_snapshots(states_df, lit(at(240))))
    assert_same_rows(service.snapshots.read_all(), expected_df)
    assert (
        collect_sorted_rows(service.current_bars.read(), *example.BAR_COLUMNS)
        == example.CURRENT_BARS
    )
    assert collect_sorted_rows(service.current_bars.read(), "accepted") == [
        (1,),
        (2,),
        (7,),
    ]
    assert (
        collect_sorted_rows(service.current_curves.read(), *example.CURVE_COLUMNS)
        == example.CURRENT_CURVES
    )
    assert collect_sorted_rows(service.rejects.read_all(), "seq", "reason") == [
        (4, "stale"),
        (5, "stale"),
    ]
    for report in ("bars", "curves"):
        boundaries = [
            path.parent.name for path in output_dir.glob(f"reports/{report}/**/*.txt")
        ]
        assert sorted(boundaries) == [
            f"boundary=20141216100{minute}" for minute in range(1, 5)
        ]


def test_output_waits_for_slowest_stream(spark, tmp_path):
    inbox_a, inbox_b = (Inbox(spark, tmp_path / name, schemas.LINES) for name in "ab")
    output_dir = str(tmp_path / "out")
    inbox_b.deliver(row for row in LINES if row[1] == "B")
    start_service(spark, [inbox_a.path, inbox_b.path], output_dir).awaitTermination()
    assert QuoteService(spark, output_dir).current_bars.read().isEmpty()

    inbox_a.deliver(row for row in LINES if row[1] == "A")
    start_service(spark, [inbox_a.path, inbox_b.path], output_dir).awaitTermination()
    snapshots_df = QuoteService(spark, output_dir).snapshots.read_all()
    assert set(collect_sorted_rows(snapshots_df, "snapshot_ts")) == {(at(60),)}

    finish(spark, [inbox_a.path, inbox_b.path], output_dir)
    assert_output_matches_example(spark, tmp_path / "out")


def test_output_is_exactly_once_after_crash_between_writes(
    spark, tmp_path, monkeypatch
):
    inbox = Inbox(spark, tmp_path / "in", schemas.LINES)
    output_dir = str(tmp_path / "out")
    inbox.run(QuoteService(spark, output_dir).start, LINES[:9])
    original_write = Report.write_boundaries

    def fail_on_curves(report, *args):
        if report.layout is CURVE_LAYOUT:
            raise OSError("a failure made up for the test")
        original_write(report, *args)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Report, "write_boundaries", fail_on_curves)
        inbox.run(QuoteService(spark, output_dir).start, [*LINES[9:], mark(240)])
    QuoteService(spark, output_dir).start(inbox.stream).awaitTermination()
    assert_output_matches_example(spark, tmp_path / "out")


def test_partial_packet_is_reassembled_after_restart(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "in", schemas.LINES)
    service = QuoteService(spark, str(tmp_path / "out"), ServiceOptions(reports=False))
    inbox.run(service.start, [(1, "A", at(0), None), as_line(make_tick(2, 1.1, 1, 2))])
    inbox.run(
        service.start,
        [(3, "A", at(1.9), "A190_0=5"), (4, "A", at(2), "A911=1M"), mark(3)],
    )

    assert collect_sorted_rows(
        service.current_bars.read(), "accepted", "seq", "open"
    ) == [(1, 3, 3)]
    rejects = collect_sorted_rows(service.rejects.read_all(), "seq", "reason")
    assert rejects == [(1, "malformed_line"), (4, "bad_time")]


def test_max_lag_advances_past_stalled_stream_and_records_late_lines(spark, tmp_path):
    inbox_a, inbox_b = (Inbox(spark, tmp_path / name, schemas.LINES) for name in "ab")
    service = QuoteService(
        spark, str(tmp_path / "out"), ServiceOptions(max_lag_seconds=30)
    )
    service.start(
        inbox_a.deliver([as_line(make_tick(1, 1, 1)), mark(95)]), inbox_b.stream
    ).awaitTermination()
    service.start(
        inbox_a.stream, inbox_b.deliver([as_line(make_tick(2, 50, 2, feed="B"))])
    ).awaitTermination()

    assert collect_sorted_rows(
        service.snapshots.read_all(), "snapshot_ts", "close"
    ) == [(at(60), 1)]
    assert collect_sorted_rows(service.rejects.read_all(), "seq", "reason") == [
        (2, "late_line")
    ]


def test_unordered_multi_file_delivery_is_fully_ingested(spark, tmp_path):
    create_df(spark, LINES, schemas.LINES).repartition(4).write.parquet(
        f"{tmp_path}/in/delivery"
    )
    finish(spark, [f"{tmp_path}/in"], f"{tmp_path}/out")
    assert_output_matches_example(spark, tmp_path / "out")


@pytest.mark.parametrize("cuts", [[], [132]])
def test_lateness_depends_on_delivery_time_not_batch_boundaries(spark, tmp_path, cuts):
    schema = f"{schemas.LINES}, delivered_at timestamp"
    north_rows = [(*as_line(make_tick(3, 130.9, 3, ts=20)), at(131))]
    south_rows = [
        (*as_line(make_tick(1, 9.9, 1, feed="B")), at(140)),
        (*as_line(make_tick(2, 10, 2, feed="B")), at(140)),
    ]
    rows_by_inbox = {
        Inbox(spark, tmp_path / name, schema): rows
        for name, rows in (("n", north_rows), ("s", south_rows))
    }
    service = QuoteService(
        spark, str(tmp_path / "out"), ServiceOptions(max_lag_seconds=120)
    )
    for start, end in itertools.pairwise([0, *cuts, 180]):
        final_heartbeats = [mark(180)] * (end == 180)
        batches = (
            [row for row in rows if at(start) <= row[4] < at(end)]
            for rows in rows_by_inbox.values()
        )
        streams = (
            inbox.deliver(batch + final_heartbeats)
            for inbox, batch in zip(rows_by_inbox, batches)
        )
        service.start(*streams, names=["north", "south"]).awaitTermination()

    assert collect_sorted_rows(
        service.rejects.read_all(), "seq", "reason", "stream"
    ) == [(1, "late_line", "south")]
    snapshots = collect_sorted_rows(
        service.snapshots.read_all(), "snapshot_ts", "open", "close"
    )
    assert snapshots == [(at(60), 2, 2), (at(120), 2, 2), (at(180), 2, 3)]


def test_lateness_check_reads_batch_only_twice_and_releases_cache(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(ONE_TASK_BYTES, -1)
    get_persistent_rdds = session.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_persistent_rdds())
    lines = [*((*line, line[2]) for line in LINES), mark(240)]
    stream = Inbox(session, tmp_path / "in", DELIVERED_LINES_SCHEMA).deliver(lines)
    options = ServiceOptions(max_lag_seconds=120)
    query = QuoteService(session, str(tmp_path / "out"), options).start(stream)
    query.awaitTermination()

    assert_output_matches_example(session, tmp_path / "out")
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * len(
        lines
    )
    assert set(get_persistent_rdds()) <= cached_before


def test_lateness_check_handles_heartbeats_nulls_and_duplicates(spark, tmp_path):
    lines = [
        (*mark(500), None, at(1)),
        (*as_line(make_tick(1, 2, 1)), at(2)),
        (*as_line(make_tick(2, 3, 2)), None),
        (*as_line(make_tick(6, 130, 3, ts=20)), at(131)),
        *[(*as_line(make_tick(3, 4, 9)), at(140))] * 2,
        (4, None, at(5), None, at(140)),
        (5, "A", None, "", at(140)),
    ]
    service = QuoteService(
        spark, str(tmp_path / "out"), ServiceOptions(max_lag_seconds=120)
    )
    inbox = Inbox(spark, tmp_path / "in", DELIVERED_LINES_SCHEMA)
    inbox.run(service.start, lines)
    inbox.run(service.start, [])

    assert collect_sorted_rows(service.rejects.read_all(), "seq", "reason") == [
        (3, "late_line"),
        (3, "late_line"),
        (4, "late_line"),
        (5, "malformed_line"),
    ]
    assert collect_sorted_rows(
        service.current_bars.read(), "accepted", "open", "high"
    ) == [(3, 1, 3)]


def test_recorder_seq_and_timestamps_are_monotonic_across_batches_and_restarts(
    spark, tmp_path
):
    inbox_dir = str(tmp_path / "inbox")
    recorder = Recorder(spark, inbox_dir)
    feed_a_rows = [("A", at(1), "one"), ("A", at(50), "three"), ("A", at(50), "four")]
    recorder.step(
        create_df(spark, [*feed_a_rows, ("B", at(2), "two")], LIVE_LINES_SCHEMA), 0
    )
    recorder.step(create_df(spark, [], LIVE_LINES_SCHEMA), 1)
    recorder.step(
        create_df(spark, [("B", at(49.99), "five"), (None, at(51))], LIVE_LINES_SCHEMA),
        2,
    )
    Recorder(spark, inbox_dir).step(
        create_df(spark, [("A", at(52), "six")], LIVE_LINES_SCHEMA), 0
    )

    recorded_df = spark.read.option("recursiveFileLookup", True).parquet(inbox_dir)
    assert [
        row[1:] for row in collect_sorted_rows(recorded_df, "seq", "recv_ts", "line")
    ] == [
        (at(51), None),
        *zip(
            map(at, (1, 2, 50, 50, 50, 52)),
            ("one", "two", "three", "four", "five", "six"),
        ),
    ]


def test_live_reports_continue_while_all_feeds_are_idle(spark, tmp_path):
    feed_inbox = Inbox(spark, tmp_path / "feed", LIVE_LINES_SCHEMA)
    clock_inbox = Inbox(spark, tmp_path / "clock", "recv_ts timestamp")
    feed_inbox.deliver([as_line(make_tick(0, 61, 1.5))[1:]])
    clock_inbox.deliver([[at(30)], [at(180)]])
    console = io.StringIO()
    for query in start_live_service(
        [feed_inbox.stream], clock_inbox.stream, str(tmp_path / "out"), out=console
    ):
        query.processAllAvailable()
        query.stop()

    line_prefix = "Tue Dec 16 10:01:00 UTC 2014\tEURUSD"
    bar_line = line_prefix + "\tSPOT" + "\t1.500000000" * 4
    curve_line = line_prefix + "\t1.500000000" + "\t0.000000000" * 4
    headers_only = [BAR_LAYOUT.header, CURVE_LAYOUT.header]
    full_report = [BAR_LAYOUT.header, bar_line, CURVE_LAYOUT.header, curve_line]
    assert console.getvalue().splitlines() == headers_only + full_report * 2


def test_live_source_schemas_match_recorder_input(spark):
    # Socket streams are lazy: no connection is opened until a query starts.
    lines_df = read_socket(spark, "A", "feed.invalid", 1)
    assert (
        lines_df.isStreaming
        and lines_df.dtypes == create_df(spark, [], LIVE_LINES_SCHEMA).dtypes
    )
    assert wall_clock(spark).dtypes == [("recv_ts", "timestamp")]
