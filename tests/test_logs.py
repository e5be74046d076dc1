"""Tests for reading and writing log folders. Log contents are synthetic."""

from tests.builders import at, create_df, collect_sorted_rows
from tickloom import schemas
from tickloom.sources.logs import read_log_folder, write_log_folder


def test_seq_is_ordered_by_close_time_feed_file_and_line_number(spark, tmp_path):
    logs = [
        (1, "b", at(5), "one\r\n\ntwo \rthree"),
        (1, "b", at(5), "one\r\n\ntwo \rthree"),
        (2, "a", at(5), "\N{BYTE ORDER MARK}é\x0b\n"),
        (3, "a", at(0), None),
        (4, "a", at(0), ""),
        (5, "z", at(-999), "\n"),
    ]
    write_log_folder(create_df(spark, logs, schemas.LOGS), str(tmp_path))
    lines_df = read_log_folder(spark, str(tmp_path))
    assert collect_sorted_rows(
        lines_df, "seq", "feed", "recv_ts", "file_id", "line_no", "line"
    ) == [
        (1, "z", at(-999), 5, 1, ""),
        (2, "a", at(5), 2, 1, "\N{BYTE ORDER MARK}é\x0b"),
        (3, "b", at(5), 1, 1, "one"),
        (4, "b", at(5), 1, 2, ""),
        (5, "b", at(5), 1, 3, "two "),
        (6, "b", at(5), 1, 4, "three"),
    ]


def test_line_order_is_preserved_across_input_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1_000)
    text = "".join(f"{line_no}\r\n" for line_no in range(1, 3_001))
    write_log_folder(
        create_df(session, [(1, "a", at(0), text)], schemas.LOGS), str(tmp_path)
    )
    lines = collect_sorted_rows(
        read_log_folder(session, str(tmp_path)), "seq", "line_no", "line"
    )
    assert lines == [(line_no, line_no, str(line_no)) for line_no in range(1, 3_001)]


def test_log_with_null_text_produces_no_lines(spark, tmp_path):
    write_log_folder(
        create_df(spark, [(1, "a", at(0), None)], schemas.LOGS), str(tmp_path)
    )
    assert read_log_folder(spark, str(tmp_path)).isEmpty()
