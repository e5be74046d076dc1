"""Test that a timed replay accounts for every line and report and measures lag from its due time."""

from tests import example_session as example
from tests.builders import as_line, at, create_df, collect_dicts
from tickloom import schemas
from tickloom.streaming.timeliness import measure_replay_latency


def test_measures_latency_of_every_batch_and_report(spark, tmp_path):
    lines_df = create_df(spark, map(as_line, example.TICKS), schemas.LINES)
    rows = collect_dicts(
        measure_replay_latency(lines_df, str(tmp_path), speed=50).orderBy("until")
    )
    batches, reports = (
        [r for r in rows if r["kind"] == kind] for kind in ("batch", "report")
    )

    due_times = [(report["until"], report["due_seconds"]) for report in reports]
    assert due_times == [(at(60), 1), (at(120), 2), (at(180), 3), (at(240), 4)]
    assert sum(report["rows"] for report in reports) == 12
    assert sum(batch["rows"] for batch in batches) == len(example.TICKS)
    assert (batches[0]["due_seconds"], batches[-1]["until"]) == (0, at(240))
    assert all(
        0 < row["lag_seconds"] == row["done_seconds"] - row["due_seconds"]
        for row in rows
    )
    batch_end_times = {batch["batch_id"]: batch["done_seconds"] for batch in batches}
    assert all(
        report["done_seconds"] <= batch_end_times[report["batch_id"]]
        for report in reports
    )


def test_empty_recording_produces_no_measurements(spark, tmp_path):
    assert measure_replay_latency(
        create_df(spark, [], schemas.LINES), str(tmp_path), speed=1
    ).isEmpty()
