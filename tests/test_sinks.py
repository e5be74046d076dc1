"""Test the versioned table, append and report file sinks."""

from datetime import date
from pathlib import Path

import pytest

from tests.builders import at, dec, create_df, collect_sorted_rows
from tickloom import schemas
from tickloom.folders import Folder
from tickloom.sinks.appends import FileSink
from tickloom.sinks.reports import (
    BAR_LAYOUT,
    CURVE_LAYOUT,
    Report,
    write_minute_reports,
)
from tickloom.sinks.tables import DatePartitionedTable, Table

BAR_HEADER = "Time(till min)\tCurrency\tTenor\tOpen-Mid\tHigh-Mid\tLow-Mid\tClose-Mid\n"
CURVE_HEADER = "Time(till min)\tCurrencyPair\tSpot\t1M\t2M\t3M\t1Y\n"


def read_text_files(directory: Path, pattern: str) -> list[str]:
    return [path.read_bytes().decode() for path in sorted(directory.glob(pattern))]


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), "id bigint")


def test_table_is_empty_before_first_write(table):
    assert table.latest_version() is None
    assert table.read().isEmpty() and table.read_all().isEmpty()
    with pytest.raises(FileNotFoundError):
        table.read(0)


def test_read_returns_latest_version_and_read_all_unions_versions(spark, table):
    table.write(spark.range(1))
    table.write(spark.range(1, 3))
    assert collect_sorted_rows(table.read(), "id") == [(1,), (2,)]
    assert collect_sorted_rows(table.read_all(), "id") == [(0,), (1,), (2,)]


def test_writing_existing_version_is_noop(spark, table):
    table.write(spark.range(1), 7)
    assert collect_sorted_rows(table.write(spark.range(5), 7), "id") == [(0,)]


def test_interrupted_write_is_not_visible_and_can_be_retried(spark, table):
    def write_then_fail(path):
        spark.range(100, 101).write.parquet(path)
        raise InterruptedError

    table.write(spark.range(1))
    with pytest.raises(InterruptedError):
        table.publish(write_then_fail)
    assert collect_sorted_rows(table.read(), "id") == [(0,)]
    table.write(spark.range(1, 2))
    assert collect_sorted_rows(table.read_all(), "id") == [(0,), (1,)]


def test_retention_preserves_versions_from_earlier_runs(spark, table, tmp_path):
    table.write(spark.range(1))
    reopened_table = Table(spark, table.path, "id bigint", retain=1)
    for _ in range(3):
        reopened_table.write(spark.range(1))
    assert sorted(path.name for path in tmp_path.glob("version=*")) == [
        "version=0",
        "version=3",
    ]
    assert list(table.locations()) == [0, 3]


def test_version_discovery_uses_single_directory_listing(table, tmp_path, monkeypatch):
    for version in range(1_000):
        (tmp_path / "_complete" / f"{version}_first").mkdir(parents=True)
    listing_calls, original_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listing_calls.append(folder) or original_names(folder),
    )
    assert list(table.locations()) == list(range(1_000)) and len(listing_calls) == 1


def test_replace_days_overwrites_only_specified_partitions(spark, tmp_path):
    day1, day2, day3 = (date(2014, 12, day) for day in (1, 2, 3))
    table = DatePartitionedTable(spark, str(tmp_path), "id bigint, day date")
    table.replace_days(
        create_df(spark, [(1, day1), (2, day2), (3, day3)], "id bigint, day date")
    )
    table.replace_days(
        create_df(spark, [(4, day2)], "id bigint, day date"), [day2, day3]
    )
    assert collect_sorted_rows(table.read(), "id", "day") == [(1, day1), (4, day2)]
    assert collect_sorted_rows(table.read(0), "id") == [(1,), (2,), (3,)]


def test_parquet_reader_sees_each_appended_batch_exactly_once(spark, tmp_path):
    sink = FileSink(spark, f"{tmp_path}/rows", "id bigint")
    assert sink.read_all().isEmpty()
    for batch_id in range(25):
        sink.append(
            spark.range(batch_id, batch_id + 1) if batch_id % 12 == 0 else None,
            batch_id,
        )
    FileSink(spark, sink.path, "id bigint").append(spark.range(99), 24)
    assert collect_sorted_rows(spark.read.parquet(sink.path), "id") == [
        (0,),
        (12,),
        (24,),
    ]


def test_reports_are_partitioned_by_boundary_with_unescaped_values(spark, tmp_path):
    instrument = ' "é,\\\t '
    bar = [dec(price) for price in ("0.000000005", "9999999999.99999999", -1, 0)]
    curve = [dec(price) for price in (1.5, 0, 0, 0, 2)]
    rows = [
        (at(seconds), instrument, tenor, at(-3_600), *bar, at(0), *curve)
        for seconds, tenor in [(60, "1Y"), (120, "SPOT"), (120, "1Y")]
    ]
    boundaries_df = create_df(
        spark, [[at(0)], [at(60)], [at(120)]], "snapshot_ts timestamp"
    )
    write_minute_reports(
        create_df(spark, rows, schemas.SNAPSHOTS), boundaries_df, str(tmp_path)
    )

    prices = "0.000000005\t9999999999.999999990\t-1.000000000\t0.000000000"
    one_year_line, spot_line = (
        f"Tue Dec 16 09:00:00 UTC 2014\t{instrument}\t{t}\t{prices}"
        for t in ("1Y", "SPOT")
    )
    points = "1.500000000\t0.000000000\t0.000000000\t0.000000000\t2.000000000"
    curve_line = f"Tue Dec 16 10:00:00 UTC 2014\t{instrument}\t{points}"
    assert read_text_files(tmp_path, "reports/bars/**/boundary=201412161002/*.txt") == [
        f"{BAR_HEADER}{one_year_line}\n{spot_line}\n"
    ]
    curve_report = f"{CURVE_HEADER}{curve_line}\n"
    assert read_text_files(tmp_path, "reports/curves/**/*.txt") == [
        CURVE_HEADER,
        curve_report,
        curve_report,
    ]
    bar_report_df = Report(spark, str(tmp_path), BAR_LAYOUT).read()
    assert collect_sorted_rows(bar_report_df, "snapshot_ts", "line") == [
        (at(60), one_year_line),
        (at(120), one_year_line),
        (at(120), spot_line),
    ]


@pytest.mark.parametrize("instruments", [0, 1, 40])
def test_every_closing_report_file_starts_with_header(spark, tmp_path, instruments):
    rows = [(f"I{i}", at(0), *[dec(1)] * 5) for i in range(instruments)]
    curves_df = create_df(spark, rows, schemas.SAVED_CURVES).withColumnRenamed(
        "ts", "minute"
    )
    report = Report(spark, str(tmp_path), CURVE_LAYOUT)
    report.write_closing(curves_df.repartition(8))
    file_contents = read_text_files(tmp_path, "**/*.txt")
    assert file_contents and all(
        text.startswith(CURVE_HEADER) for text in file_contents
    )
    assert (
        sum(text.count("\n") - 1 for text in file_contents)
        == report.read().count()
        == instruments
    )
