"""Test stale tick filtering, bars, curves and snapshots on the hand-computed example session."""

import pytest
from pyspark.sql.functions import lit

from tests import example_session as example
from tests.builders import (
    create_accepted_quotes,
    at,
    dec,
    create_df,
    collect_sorted_rows,
    make_tick,
)
from tickloom.functions.clock import MINUTE
from tickloom.operators import bars, curves, snapshots
from tickloom.operators.quotes import valid_quotes
from tickloom.operators.staleness import drop_stale


@pytest.fixture(scope="module")
def quotes(spark):
    return valid_quotes(create_df(spark, reversed(example.TICKS)))


def to_snapshot_rows(seqs_by_minute):
    return [
        (at(60 * minute), seq)
        for minute, seqs in seqs_by_minute.items()
        for seq in seqs
    ]


def test_staleness_is_evaluated_per_series(quotes):
    accepted_df = drop_stale(quotes)
    expected = [(seq,) for seq in range(1, 13) if seq not in (4, 5)]
    assert collect_sorted_rows(accepted_df, "seq") == expected
    assert collect_sorted_rows(drop_stale(accepted_df), "seq") == expected


def test_future_dated_tick_makes_subsequent_ticks_stale_only_if_valid(spark):
    invalid_tick = (*make_tick(1, 0, 1, ts=99_999)[:-1], None)
    ticks = [
        invalid_tick,
        make_tick(2, 1, 1, ts=9_000),
        make_tick(3, 8_000, 1),
        make_tick(4, 9_000, 1),
    ]
    assert collect_sorted_rows(create_accepted_quotes(spark, ticks), "seq") == [
        (2,),
        (4,),
    ]


def test_minute_bars(quotes):
    assert (
        collect_sorted_rows(bars.minute_bars(drop_stale(quotes)), *example.BAR_COLUMNS)
        == example.BARS
    )


def test_bars_support_custom_width(quotes):
    two_minute_bars_df = bars.minute_bars(drop_stale(quotes), width=2 * MINUTE).filter(
        "tenor = 'SPOT'"
    )
    assert collect_sorted_rows(
        two_minute_bars_df, "minute", "open", "close", "ticks"
    ) == [
        (at(0), dec(1.2001), dec(1.2021), 5),
        (at(120), dec(1.2031), dec(1.2041), 2),
    ]


def test_current_bar_implementations_are_equivalent(quotes):
    accepted_df = drop_stale(quotes)
    history_df = bars.minute_bars(accepted_df)
    for current_df in (
        bars.current_bars(quotes),
        bars.latest_bars(history_df),
        bars.mark_current(history_df).filter("is_current"),
        bars.latest_bars(bars.running_bars(accepted_df)),
    ):
        assert (
            collect_sorted_rows(current_df, *example.BAR_COLUMNS)
            == example.CURRENT_BARS
        )


def test_running_curves_emit_curve_after_each_tick(quotes):
    assert (
        collect_sorted_rows(curves.running_curves(quotes), *example.CURVE_COLUMNS)
        == example.CURVES
    )


def test_current_curves_match_current_bar_closes(quotes):
    from_bars_df = curves.curves_from_bars(bars.minute_bars(drop_stale(quotes)))
    for current_df in (curves.latest_curves(quotes), from_bars_df):
        assert (
            collect_sorted_rows(current_df, *example.CURVE_COLUMNS)
            == example.CURRENT_CURVES
        )


def test_snapshots_forward_fill_minutes_without_ticks(quotes):
    until = snapshots.closing_boundary(quotes)
    bar_snapshots_df = snapshots.bar_snapshots(
        snapshots.bar_states(drop_stale(quotes)), until
    )
    curve_snapshots_df = snapshots.curve_snapshots(quotes, until)
    assert collect_sorted_rows(
        bar_snapshots_df, "snapshot_ts", "seq"
    ) == to_snapshot_rows(example.PUBLISHED_BAR_SEQS)
    assert collect_sorted_rows(
        curve_snapshots_df, "snapshot_ts", "seq"
    ) == to_snapshot_rows(example.PUBLISHED_CURVE_SEQS)


def test_boundary_tick_appears_in_next_snapshot_and_output_stops_at_cutoff(spark):
    states_df = snapshots.bar_states(
        create_accepted_quotes(spark, [make_tick(1, 60, 1), make_tick(2, 400, 2)])
    )
    result_df = snapshots.bar_snapshots(states_df, lit(at(180)))
    assert collect_sorted_rows(result_df, "snapshot_ts", "seq") == [
        (at(120), 1),
        (at(180), 1),
    ]
