"""Test that indicators computed in blocks or tiles match an unpartitioned computation."""

import random

import numpy as np
import pandas as pd
import pytest

from tests.builders import create_accepted_quotes, collect_sorted_rows, make_tick
from tests.compare import assert_matches_sql
from tickloom.analytics import correlation, indicators
from tickloom.operators.bars import minute_bars
from tickloom.plans import inputs, series


@pytest.mark.parametrize("spans", [(12, 26), (2, 2_000)])
def test_ema_continues_across_day_boundaries_and_gaps(spark, spans):
    rng = random.Random(8)
    minutes = [*range(1_500), *range(5_000, 6_000, 3)]
    closes = [rng.choice([1.5] * 50 + [1.25] * 50 + [9_999_999_999]) for _ in minutes]
    ticks = [
        make_tick(minute, 60 * minute, close) for minute, close in zip(minutes, closes)
    ]
    trend_df = indicators.compute_ema_trend(
        minute_bars(create_accepted_quotes(spark, ticks)), *spans
    )
    _, *ema_series = zip(*collect_sorted_rows(trend_df, "minute", "fast", "slow"))
    for actual, span in zip(ema_series, spans):
        expected = pd.Series(closes).ewm(span=span, adjust=False).mean()
        np.testing.assert_allclose(actual, expected, rtol=1e-11)


def test_correlations_are_independent_of_tile_size(spark, recorded_market):
    result_df = correlation.compute_return_correlation(
        inputs.bars(spark, recorded_market), tile_size=6
    )
    assert_matches_sql(result_df, series.RETURN_CORRELATION_SQL, recorded_market)


def test_correlations_span_weeks_and_are_null_for_constant_returns(spark):
    ticks = []
    for day in range(20):
        returns = {"up": day / 10_000, "down": -day / 5_000, "flat": 0, "drift": 0.003}
        for minute in (0, 1):
            for name, price_return in returns.items():
                seconds = 86_400 * day + 60 * minute
                ticks.append(
                    make_tick(
                        len(ticks), seconds, 1 + price_return * minute, instrument=name
                    )
                )
    result_df = correlation.compute_return_correlation(
        minute_bars(create_accepted_quotes(spark, ticks))
    )
    assert collect_sorted_rows(result_df, *result_df.columns) == [
        ("down", "drift", 20, None),
        ("down", "flat", 20, None),
        ("down", "up", 20, pytest.approx(-1)),
        ("drift", "flat", 20, None),
        ("drift", "up", 20, None),
        ("flat", "up", 20, None),
    ]


def test_max_drawdown_breaks_ties_by_earliest_trough_and_peak(spark):
    price_paths = {"falls": [5, 5, 3, 5, 5, 3, 4], "rises": [1, 1, 2, 3]}
    quotes = sorted(
        (n, name, mid)
        for name, prices in price_paths.items()
        for n, mid in enumerate(prices)
    )
    ticks = [
        make_tick(seq, 30 * n, mid, instrument=name)
        for seq, (n, name, mid) in enumerate(quotes)
    ]
    result_df = indicators.compute_max_drawdown(create_accepted_quotes(spark, ticks))
    assert collect_sorted_rows(
        result_df, "instrument", "drawdown", "peak_seq", "trough_seq"
    ) == [
        ("falls", 2, 0, 4),
        ("rises", 0, 1, 1),
    ]
