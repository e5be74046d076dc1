"""Tests for batch job outputs and idempotency. Malformed lines are synthetic."""

import random

import pytest

from tests import example_session as example
from tests.awkward_market import write_market_tables
from tests.builders import (
    create_accepted_quotes,
    as_line,
    at,
    dec,
    create_df,
    collect_sorted_rows,
    make_tick,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tickloom import schemas
from tickloom.jobs.archive import QuoteArchive
from tickloom.jobs.backfill import BarBackfill
from tickloom.jobs.capture_replay import CaptureReplay
from tickloom.jobs.incremental import (
    BarStore,
    CurveStore,
    LateLoadError,
    write_hourly_partitions,
)
from tickloom.jobs.log_replay import LogReplay
from tickloom.jobs.restatement import BarRestatement
from tickloom.plans import inputs, stored
from tickloom.sinks.reports import BAR_LAYOUT, CURVE_LAYOUT, Report
from tickloom.sources.logs import write_log_folder

LINES = [as_line(row) for row in example.TICKS]
BAD_LINES = [
    (13, "A", at(201), "junk"),
    (14, "A", at(202), "A911=6M"),
    (15, "A", at(203), "  "),
]


def write_input_lines(spark, path, rows):
    create_df(spark, rows, schemas.LINES).write.parquet(str(path))
    return str(path)


def list_files(directory):
    return sorted(directory.rglob("*"))


def test_capture_replay_writes_all_outputs_and_is_idempotent(spark, tmp_path):
    main_path = write_input_lines(
        spark, tmp_path / "main", LINES[:2] + LINES[3:] + BAD_LINES
    )
    standby_path = write_input_lines(
        spark, tmp_path / "standby", [(*LINES[1][:3], "cut")] + [LINES[2]] * 2
    )
    job = CaptureReplay(spark, str(tmp_path / "out"))
    job.run(main_path, standby_path)
    job.run(main_path, standby_path)

    assert job.quotes.read().count() == 10
    assert collect_sorted_rows(job.bars.read(), *example.BAR_COLUMNS) == example.BARS
    assert (
        collect_sorted_rows(job.curves.read(), *example.CURVE_COLUMNS) == example.CURVES
    )
    assert collect_sorted_rows(job.rejects.read(), "seq", "reason", "detail") == [
        (4, "stale", "20141216-10:00:15.000"),
        (5, "stale", "20141216-10:00:18.000"),
        (13, "malformed_line", "junk"),
        (14, "bad_tenor", "6M"),
    ]
    assert Report(spark, job.folder, BAR_LAYOUT).read().count() == 12
    assert Report(spark, job.folder, CURVE_LAYOUT).read().count() == 8


def test_log_replay_records_file_id_and_line_number_of_rejects(spark, tmp_path):
    text = "\n".join(row[3] for row in LINES + BAD_LINES)
    write_log_folder(
        create_df(spark, [(9, "A", at(300), text)] * 2, schemas.LOGS),
        f"{tmp_path}/logs",
    )
    job = LogReplay(spark, f"{tmp_path}/out")
    job.run(f"{tmp_path}/logs")
    assert collect_sorted_rows(job.rejects.read(), "file_id", "line_no", "reason") == [
        (9, 4, "stale"),
        (9, 5, "stale"),
        (9, 13, "malformed_line"),
        (9, 14, "bad_tenor"),
    ]
    assert (job.bar_report.read().count(), job.curve_report.read().count()) == (3, 2)


def test_log_replay_writes_headers_when_no_line_is_valid(spark, tmp_path):
    write_log_folder(
        create_df(spark, [(1, "A", at(0), "junk")], schemas.LOGS), f"{tmp_path}/logs"
    )
    LogReplay(spark, f"{tmp_path}/out").run(f"{tmp_path}/logs")
    reports = [
        path.read_text() for path in sorted(tmp_path.glob("out/reports/**/*.txt"))
    ]
    assert reports == [BAR_LAYOUT.header + "\n", CURVE_LAYOUT.header + "\n"]


def test_archive_stores_or_quarantines_each_non_blank_line_once(spark, tmp_path):
    same_second_lines = [
        as_line(make_tick(16, 204, 1)),
        as_line(make_tick(17, 204.5, 2, ts=86_400)),
    ]
    lines_path = write_input_lines(
        spark, tmp_path / "lines", LINES + BAD_LINES + same_second_lines
    )
    job = QuoteArchive(spark, str(tmp_path / "out"))
    job.run(lines_path)
    job.run(lines_path)

    expected_quotes = [(seq, seq in (4, 5)) for seq in (*range(1, 13), 16, 17)]
    assert collect_sorted_rows(job.quotes.read(), "seq", "stale") == expected_quotes
    assert collect_sorted_rows(job.quarantine.read(), "seq", "line", "reason") == [
        (13, "junk", "malformed_line"),
        (14, "A911=6M", "bad_tenor"),
    ]
    date_partitions = {
        path.name for path in tmp_path.glob("out/quotes/**/quote_date=*")
    }
    assert date_partitions == {"quote_date=2014-12-16", "quote_date=2014-12-17"}


@pytest.fixture
def saved_bars(spark):
    prices = [dec(price) for price in (1.1, 1.3, 1.0, 1.25)]
    rows = [("EURUSD", "SPOT", at(20), *prices), ("GONE", "1M", at(-500), *prices)]
    return create_df(spark, rows, schemas.SAVED_BARS)


def test_warm_start_resumes_from_saved_bars_and_is_idempotent(
    spark, tmp_path, saved_bars
):
    def run_load():
        store = BarStore(spark, str(tmp_path))
        store.start_from(saved_bars)
        store.load(create_df(spark, example.TICKS[:7]))
        return store

    store = run_load()
    first_run_files = list_files(tmp_path)
    assert collect_sorted_rows(
        store.current(), *example.BAR_COLUMNS, "ticks", "ts"
    ) == [
        ("EURUSD", "1M", at(0), *[dec(1.2102)] * 4, 1, at(5)),
        (
            "EURUSD",
            "SPOT",
            at(0),
            dec(1.1),
            dec(1.3),
            dec(1.0),
            dec(1.20045),
            2,
            at(20),
        ),
        ("GONE", "1M", at(-540), dec(1.1), dec(1.3), dec(1.0), dec(1.25), 0, at(-500)),
    ]
    run_load()
    assert list_files(tmp_path) == first_run_files


def test_overlapping_loads_count_each_tick_once(spark, tmp_path):
    bar_store = BarStore(spark, str(tmp_path))
    curve_store = CurveStore(spark, str(tmp_path))
    for batch in (
        example.TICKS[:3],
        example.TICKS[1:5],
        example.TICKS[2:],
        example.TICKS[:3],
        [],
    ):
        bar_store.load(create_df(spark, batch))
        curve_store.load(create_df(spark, batch))
    assert (
        collect_sorted_rows(bar_store.history(), *example.BAR_COLUMNS) == example.BARS
    )
    assert bar_store.history().groupBy().sum("ticks").first()[0] == 10
    expected = sorted(curve[1:] for curve in example.CURRENT_CURVES)
    assert (
        collect_sorted_rows(curve_store.curves.read(), *example.CURVE_COLUMNS[1:])
        == expected
    )


@pytest.mark.parametrize("kind", [BarStore, CurveStore])
def test_late_arriving_load_is_rejected(spark, tmp_path, kind):
    store = kind(spark, str(tmp_path))
    store.load(create_df(spark, example.TICKS[:2] + example.TICKS[3:4]))
    store.load(create_df(spark, example.TICKS[8:10]))
    for late_batch in (example.TICKS[4:8], example.TICKS[:4], example.TICKS[7:]):
        with pytest.raises(LateLoadError):
            store.load(create_df(spark, late_batch))


def test_hourly_load_resumes_from_first_unprocessed_partition(
    spark, tmp_path, awkward_market
):
    ticks_df = inputs.ticks(spark, awkward_market)
    write_hourly_partitions(ticks_df, f"{tmp_path}/drops")
    first_partition = sorted(tmp_path.glob("drops/hour=*"))[0]
    BarStore(spark, f"{tmp_path}/store").load(spark.read.parquet(str(first_partition)))

    store = BarStore(spark, f"{tmp_path}/store")
    store.load_hours(f"{tmp_path}/drops")
    assert_same_rows(store.history(), inputs.bars(spark, awkward_market))
    attempt_dirs = tmp_path.glob("store/bars/*/attempt=*")
    hour_dirs = tmp_path.glob("drops/hour=*")
    assert len(list(attempt_dirs)) == len(list(hour_dirs)) > 1


def test_warm_start_upserts_individual_curve_points(spark, tmp_path, saved_bars):
    points = [dec(price) for price in (1, 2, 3, 0, 5)]
    saved_curves_df = create_df(
        spark, [(n, at(20), *points) for n in ("EURUSD", "GONE")], schemas.SAVED_CURVES
    )

    def run_load():
        store = CurveStore(spark, str(tmp_path))
        store.start_from(saved_curves_df, saved_bars)
        store.load(create_df(spark, example.TICKS[:2] + example.TICKS[6:8]))
        return store

    store = run_load()
    first_run_files = list_files(tmp_path)
    assert collect_sorted_rows(
        store.curves.read(), *example.CURVE_COLUMNS[1:], "action"
    ) == [
        ("EURUSD", at(5), 1, dec(1.2102), 3, 0, 5, "updated"),
        ("GONE", at(20), *points, "kept"),
        ("USDJPY", at(59.999), 0, 0, 0, 0, dec(117.12), "inserted"),
    ]
    run_load()
    assert list_files(tmp_path) == first_run_files


def test_backfill_inserts_updates_deletes_and_is_idempotent(spark, tmp_path):
    main_rows = [as_line(make_tick(seq, 60 * seq, seq)) for seq in (0, 2, 4)]
    recovered_rows = [
        as_line(make_tick(1, 30, 7)),
        as_line(make_tick(3, 130, 8, ts=300)),
    ]
    main_df, standby_df = (
        create_df(spark, rows, schemas.LINES)
        for rows in (main_rows, recovered_rows * 2)
    )
    job = BarBackfill(spark, f"{tmp_path}/repaired")
    job.build(main_df)

    assert collect_sorted_rows(
        job.backfill(main_df, standby_df), "minute", "action", "close", "old_close"
    ) == [
        (at(0), "update", 7, 0),
        (at(240), "delete", None, 4),
        (at(300), "insert", 8, None),
    ]
    assert job.backfill(main_df, standby_df).isEmpty()
    rebuild_job = BarBackfill(spark, f"{tmp_path}/rebuilt")
    rebuild_job.build(create_df(spark, main_rows + recovered_rows, schemas.LINES))
    assert_same_rows(job.bars.read(), rebuild_job.bars.read())


def test_backfills_are_cumulative_and_rewrite_only_affected_partitions(spark, tmp_path):
    day = 86_400
    main_rows = [
        as_line(make_tick(seq, seconds, 1))
        for seq, seconds in ((0, 0), (10, day), (20, day + 120))
    ]
    main_rows += [as_line(make_tick(30, 2 * day, 1))]
    first_batch = [
        as_line(make_tick(12, day + 60, 2)),
        (21, "A", at(day + 120.5), "A55=OTHER"),
    ]
    second_batch = [
        (13, "A", at(day + 60.5), "A190_0=4"),
        as_line(make_tick(14, day + 70, 5)),
    ]
    job = BarBackfill(spark, f"{tmp_path}/repaired")
    main_df = create_df(spark, main_rows, schemas.LINES)
    job.build(main_df)
    for standby_rows in (first_batch, second_batch):
        job.backfill(main_df, create_df(spark, standby_rows, schemas.LINES))

    rebuild_job = BarBackfill(spark, f"{tmp_path}/rebuilt")
    rebuild_job.build(
        create_df(spark, main_rows + first_batch + second_batch, schemas.LINES)
    )
    assert_same_rows(job.bars.read(), rebuild_job.bars.read())
    rewritten_partitions = {
        path.name for path in tmp_path.glob("repaired/bars/version=[12]/*/day=*")
    }
    assert rewritten_partitions == {"day=2014-12-17"}


def test_reviews_exclude_and_restore_ticks_idempotently_in_any_order(spark, tmp_path):
    job = BarRestatement(spark, str(tmp_path))
    job.build(
        create_accepted_quotes(
            spark,
            [
                make_tick(1, 1, 1),
                make_tick(2, 2, 9),
                make_tick(3, 3, 5, ts=0),
                make_tick(4, 60, 4),
            ],
        )
    )
    earlier_reviews = [
        (2, at(100), 1),
        (2, at(100), 0),
        (2, at(150), 1),
        (3, at(160), 1),
        (4, at(170), None),
    ]
    later_reviews = [(1, at(200), 1), (2, at(300), 0), (4, at(300), 0)]
    for reviews in (later_reviews, earlier_reviews, earlier_reviews + later_reviews):
        job.apply(create_df(spark, reviews, schemas.VERDICTS))
    columns = ("minute", "version", "open", "high", "ticks", "valid_from", "valid_to")
    assert collect_sorted_rows(job.versions(), *columns) == [
        (at(0), 1, 1, 9, 2, None, at(100)),
        (at(0), 2, 1, 1, 1, at(100), at(200)),
        (at(0), 3, None, None, 0, at(200), at(300)),
        (at(0), 4, 9, 9, 1, at(300), None),
        (at(60), 1, 4, 4, 1, None, None),
    ]


def test_bar_with_many_reviews_has_complete_version_history(spark, tmp_path):
    rng = random.Random(5)
    ticks = [make_tick(seq, seq / 2, rng.randint(1, 9)) for seq in range(40)]
    reviews = [
        (rng.randrange(40), at(rng.randrange(150)), rng.randint(0, 1))
        for _ in range(400)
    ]
    write_market_tables(tmp_path, quote_ticks=ticks, tick_reviews=reviews)
    versions_df = stored.bar_restatement(spark, str(tmp_path))
    assert_matches_sql(versions_df, stored.BAR_RESTATEMENT_SQL, str(tmp_path))
