"""Test that each CLI command runs its job on the given input and output paths."""

import pytest

from tests import example_session as example
from tests.awkward_market import write_market_tables
from tests.builders import Inbox, as_line, at, collect_sorted_rows
from tickloom import schemas
from tickloom.cli import main
from tickloom.jobs.archive import QuoteArchive
from tickloom.jobs.backfill import BarBackfill
from tickloom.jobs.capture_replay import CaptureReplay
from tickloom.jobs.incremental import BarStore
from tickloom.jobs.log_replay import LogReplay
from tickloom.jobs.restatement import BarRestatement
from tickloom.jobs.retention import TickStore
from tickloom.plans import inputs
from tickloom.sources.tables import table_path
from tickloom.streaming.service import QuoteService

LINES = [as_line(row) for row in example.TICKS]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("example")
    log = (1, "A", at(300), "\n".join(row[3] for row in LINES))
    captures = {"feed_lines": LINES[1:], "standby_lines": LINES, "feed_logs": [log]}
    write_market_tables(base_dir, quote_ticks=example.TICKS, **captures)
    return str(base_dir)


@pytest.fixture
def run(spark, tmp_path):
    def run_command(*arguments):
        main([*arguments, "--output", f"{tmp_path}/out"], spark)
        return f"{tmp_path}/out"

    return run_command


def test_query(spark, run, data_dir):
    bars_df = spark.read.parquet(run("query", "ohlc_minute", data_dir))
    assert collect_sorted_rows(bars_df, *example.BAR_COLUMNS) == example.BARS


def test_serve(spark, run, tmp_path):
    inbox = Inbox(spark, tmp_path / "in", schemas.LINES)
    inbox.deliver((*row[:3], row[3].replace(" ", "|")) for row in LINES)
    service = QuoteService(
        spark, run("serve", inbox.path, "--finish", "--separator", "|")
    )
    assert (
        collect_sorted_rows(service.current_bars.read(), *example.BAR_COLUMNS)
        == example.CURRENT_BARS
    )


def test_replay_capture(spark, run, data_dir):
    job = CaptureReplay(
        spark, run("replay-capture", table_path(data_dir, "standby_lines"))
    )
    assert collect_sorted_rows(job.bars.read(), *example.BAR_COLUMNS) == example.BARS


def test_replay_logs(spark, run, data_dir):
    with inputs.log_folder(spark, data_dir) as log_dir:
        job = LogReplay(spark, run("replay-logs", log_dir))
    assert job.bar_report.read().count() == len(example.CURRENT_BARS)


def test_archive(spark, run, data_dir):
    job = QuoteArchive(spark, run("archive", table_path(data_dir, "standby_lines")))
    assert job.quotes.read().count() == len(LINES)


def test_backfill(spark, run, data_dir):
    capture_paths = (
        table_path(data_dir, name) for name in ("feed_lines", "standby_lines")
    )
    job = BarBackfill(spark, run("backfill", *capture_paths))
    assert collect_sorted_rows(job.bars.read(), *example.BAR_COLUMNS) == example.BARS


def test_restate(spark, run, data_dir):
    table_paths = (
        table_path(data_dir, name) for name in ("quote_ticks", "tick_reviews")
    )
    job = BarRestatement(spark, run("restate", *table_paths))
    assert collect_sorted_rows(job.versions(), *example.BAR_COLUMNS) == example.BARS


def test_load(spark, run, data_dir):
    ticks_path, *saved_paths = (
        table_path(data_dir, n) for n in ("quote_ticks", "saved_bars", "saved_curves")
    )
    store = BarStore(spark, run("load", ticks_path, "--warm-start", *saved_paths))
    assert collect_sorted_rows(store.history(), *example.BAR_COLUMNS) == example.BARS


def test_retain(spark, run, data_dir, tmp_path, capsys):
    inputs.accepted(spark, data_dir).write.parquet(f"{tmp_path}/accepted")
    run("retain", f"{tmp_path}/accepted", "--cut-off", "2014-12-16T10:00:30")
    assert capsys.readouterr().out == ""
    store = TickStore(spark, run("retain", "--cut-off", "2014-12-16T12:00+01:00"))
    assert collect_sorted_rows(store.read(), *example.BAR_COLUMNS) == example.BARS
    assert capsys.readouterr().out.splitlines() == store.superseded() != []


def test_rehearse(spark, run, data_dir):
    output_dir = run(
        "rehearse", table_path(data_dir, "standby_lines"), "--speed", "240"
    )
    timings_df = spark.read.parquet(f"{output_dir}/timeliness")
    assert collect_sorted_rows(timings_df, "kind", "rows") == [
        ("batch", len(LINES)),
        *[("report", 3)] * 4,
    ]


@pytest.mark.parametrize(
    "arguments",
    [
        ["live", "no-port"],
        ["query", "unknown", "folder"],
        ["archive", "lines", "--conf", "bare"],
    ],
)
def test_invalid_arguments_fail_fast(run, arguments):
    with pytest.raises(SystemExit):
        run(*arguments)
