"""Test that tick expiry preserves bars regardless of the order of loads, cutoffs and failures."""

from pathlib import Path

import pytest

from tests.builders import (
    create_accepted_quotes,
    at,
    dec,
    collect_sorted_rows,
    make_tick,
)
from tickloom.functions.clock import SECOND
from tickloom.jobs.incremental import LateLoadError
from tickloom.jobs.retention import TickStore
from tickloom.sinks.tables import TableSet

FIRST_LOAD = [make_tick(1, 5, 3), make_tick(2, 10, 9)]
SECOND_LOAD = [make_tick(3, 20, 1), make_tick(4, 30, 4), make_tick(5, 70, 5)]
NEXT_DAY_LOAD = [make_tick(6, 90_000, 6), make_tick(7, 95_000, 7)]
COLUMNS = ("seq", "tier", "minute", "open", "high", "low", "close", "ticks")
AFTER_THIRTY_SECONDS = [
    (3, "bar", at(0), dec(3), dec(9), dec(1), dec(1), 3),
    (4, "tick", at(0), *[dec(4)] * 4, 1),
    (5, "tick", at(60), *[dec(5)] * 4, 1),
]


def cut_off(seconds):
    return int(at(seconds).timestamp()) * SECOND


def list_data_files(store_dir):
    return set((store_dir / "rows").rglob("*.parquet"))


@pytest.fixture
def store(spark, tmp_path):
    store = TickStore(spark, str(tmp_path))
    for batch in (FIRST_LOAD, SECOND_LOAD):
        store.load(create_accepted_quotes(spark, batch))
    return store


def test_incremental_expiry_matches_single_expiry_without_duplicates(
    spark, store, tmp_path
):
    store.expire(cut_off(6))
    store.expire(cut_off(30))
    assert collect_sorted_rows(store.read(), *COLUMNS) == AFTER_THIRTY_SECONDS
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/rows"), "seq") == [
        (3,),
        (4,),
        (5,),
    ]
    assert store.superseded() == []

    files_after_expiry = list_data_files(tmp_path)
    store.expire(cut_off(30))
    store.load(create_accepted_quotes(spark, FIRST_LOAD))
    with pytest.raises(LateLoadError):
        store.load(create_accepted_quotes(spark, SECOND_LOAD + NEXT_DAY_LOAD))
    assert list_data_files(tmp_path) == files_after_expiry


def test_expiry_compacts_small_files_and_skips_unaffected_periods(
    spark, store, tmp_path
):
    store.expire(cut_off(0))
    assert len(list_data_files(tmp_path)) == 1
    store.expire(cut_off(100))
    first_day_files = list_data_files(tmp_path)
    store.load(create_accepted_quotes(spark, NEXT_DAY_LOAD))
    files_after_load = list_data_files(tmp_path)
    store.expire(cut_off(90_001))
    assert first_day_files < list_data_files(tmp_path) & files_after_load
    assert collect_sorted_rows(store.read(), "seq", "tier") == [
        (4, "bar"),
        (5, "bar"),
        (6, "bar"),
        (7, "tick"),
    ]


def test_later_run_lists_superseded_data_without_deleting_it(spark, store, tmp_path):
    files_after_load = list_data_files(tmp_path)
    reopened_store = TickStore(spark, str(tmp_path))
    reopened_store.expire(cut_off(30))
    assert collect_sorted_rows(reopened_store.read(), *COLUMNS) == AFTER_THIRTY_SECONDS
    assert files_after_load < list_data_files(tmp_path)
    assert set(map(Path, reopened_store.superseded())) == {
        file.parent for file in files_after_load
    }


def test_failure_before_commit_leaves_store_unchanged(store, tmp_path, monkeypatch):
    def fail_write(*args):
        raise OSError("stopped")

    files_after_load = list_data_files(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(TableSet, "write_parts", fail_write)
        store.expire(cut_off(30))
    assert list_data_files(tmp_path) == files_after_load
    store.expire(cut_off(30))
    assert collect_sorted_rows(store.read(), *COLUMNS) == AFTER_THIRTY_SECONDS
