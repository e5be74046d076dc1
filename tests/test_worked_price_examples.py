"""Price query tests with small, hand-computed examples."""

import math

import numpy as np
from pytest import approx

from tests.builders import at, dec, make_tick
from tickloom.plans import dealing, series


def make_closing_ticks(prices, instrument="EURUSD", first_seq=0, start=0):
    return [
        make_tick(first_seq + 10 * minute, 60 * minute, price, instrument=instrument)
        for minute, price in enumerate(prices, start)
    ]


def test_ohlc_rollups_are_consistent_across_intervals(answer):
    ticks = [
        make_tick(1, 0, 2),
        make_tick(2, 1, 5),
        make_tick(3, 299.999, 1),
        make_tick(4, 300, 3),
        make_tick(5, 3_600, 4),
    ]
    columns = "width_minutes period_start open high low close ticks bars"
    assert answer(series.ohlc_rollup, columns, quote_ticks=ticks) == [
        (5, at(0), 2, 5, 1, 1, 3, 2),
        (5, at(300), 3, 3, 3, 3, 1, 1),
        (5, at(3_600), 4, 4, 4, 4, 1, 1),
        (15, at(0), 2, 5, 1, 3, 4, 3),
        (15, at(3_600), 4, 4, 4, 4, 1, 1),
        (60, at(0), 2, 5, 1, 3, 4, 3),
        (60, at(3_600), 4, 4, 4, 4, 1, 1),
        (1_440, at(-36_000), 2, 5, 1, 4, 5, 4),
    ]


def test_gaps_are_forward_filled_for_up_to_thirty_minutes(answer):
    ticks = [make_tick(1, 0, 1), make_tick(2, 1, 2), make_tick(3, 32 * 60, 3)]
    columns = "minute open close ticks idle_minutes"
    assert answer(series.ohlc_gap_fill, columns, quote_ticks=ticks) == [
        (at(0), 1, 2, 2, 0),
        *(
            (at(60 * idle_minutes), 2, 2, 0, idle_minutes)
            for idle_minutes in range(1, 31)
        ),
        (at(32 * 60), 3, 3, 1, 0),
    ]


def test_twap_caps_weight_at_five_minutes_and_ignores_zero_duration_ticks(answer):
    ticks = [make_tick(1, 0, 9), make_tick(2, 0, 1), make_tick(3, 800, 5)]
    assert answer(
        series.time_weighted_mid, "period_start covered_us twap", quote_ticks=ticks
    ) == [
        (at(0), 400_000_000, approx(2)),
        (at(900), 200_000_000, approx(5)),
    ]


def test_realized_volatility_includes_returns_across_hours_but_not_gaps(answer):
    ticks = make_closing_ticks([1, 2, 8, 0, 3], start=59) + make_closing_ticks(
        [5], start=65
    )
    rows = answer(
        series.realized_volatility, "hour_ts return_count volatility", quote_ticks=ticks
    )
    assert rows == [(at(3_600), 2, approx(math.sqrt(5) * math.log(2)))]


def test_bollinger_bands_start_at_twentieth_close(answer):
    ticks = make_closing_ticks([-1, 3] * 10) + make_closing_ticks([-1], start=50)
    rows = answer(
        series.moving_bands, "minute average band_low band_high", quote_ticks=ticks
    )
    assert rows == [
        (at(60 * minute), approx(1), approx(-3), approx(5)) for minute in (19, 50)
    ]


def test_top_movers_rank_by_absolute_return_then_instrument(answer):
    closes = {"b": [100, 150], "B": [100, 50], "single": [1], "zero": [0, 9]}
    closes |= {f"I{n}": [100, 100 + n] for n in range(9)}
    ticks = [
        row
        for n, name in enumerate(closes)
        for row in make_closing_ticks(closes[name], name, 1_000 * n)
    ]
    ticks = [
        (seq, *row[1:]) for seq, row in enumerate(sorted(ticks, key=lambda row: row[2]))
    ]
    assert answer(series.top_movers, "place instrument change", quote_ticks=ticks) == [
        (1, "B", -0.5),
        (2, "b", 0.5),
        *((rank, f"I{11 - rank}", approx((11 - rank) / 100)) for rank in range(3, 11)),
    ]


def test_correlation_is_null_only_for_exactly_constant_returns(answer):
    block_boundary_minute = (2 * 24 - 10) * 60
    rising_closes = {
        name: [base_price + dec(0.001) * n for n in range(20)]
        for name, base_price in (("A", 10_000), ("B", 20_000))
    }
    closes = rising_closes | {"FLAT": [7] * 20}
    ticks = [
        row
        for n, name in enumerate(closes)
        for row in make_closing_ticks(closes[name], name, n, block_boundary_minute - 9)
    ]
    returns = [
        [float((b - a) / a) for a, b in zip(prices, prices[1:])]
        for prices in rising_closes.values()
    ]
    columns = "instrument_a instrument_b minutes correlation"
    assert answer(series.return_correlation, columns, quote_ticks=ticks) == [
        ("A", "B", 19, approx(np.corrcoef(returns)[0, 1], abs=1e-9)),
        ("A", "FLAT", 19, None),
        ("B", "FLAT", 19, None),
    ]


def test_crossover_strategy_trades_at_first_quote_of_next_minute(answer):
    ticks = make_closing_ticks([10] * 14 + [12])
    ticks += [
        make_tick(150, 900, 13, 15),
        make_tick(151, 901, 1),
        make_tick(160, 960, 5, 4),
        make_tick(161, 961, 2, 3),
    ]
    columns = "fast slow trades final_position profit spread_cost"
    assert answer(series.crossover_backtest, columns, quote_ticks=ticks) == [
        (fast, 15, 2, -1, -15 + 2 * 2 - 2.5, 1 + 2 * 0.5) for fast in (2, 5, 10)
    ]


def test_spread_bars_count_crossed_locked_and_non_positive_quotes(answer):
    quotes = [(1, 4), (2, 2), (3, 2), (0, 0)]
    ticks = [make_tick(seq, seq, *prices) for seq, prices in enumerate(quotes)] + [
        make_tick(9, 60, -1, 1)
    ]
    columns = "minute ticks close_bid close_ask min_spread max_spread mean_spread crossed locked"
    assert answer(
        dealing.spread_bars, f"{columns} non_positive", quote_ticks=ticks
    ) == [
        (at(0), 4, 0, 0, 0, 3, 1.5, 1, 2, 1),
        (at(60), 1, -1, 1, None, None, None, 0, 0, 1),
    ]


def test_quote_is_live_for_ten_seconds_unless_replaced(answer):
    ticks = [
        make_tick(1, 0, 8, 9),
        make_tick(2, 0.5, 5, 6),
        make_tick(3, 9.9, 5, 7, feed="B"),
    ]
    ticks += [make_tick(4, 10, 3, 4, feed="C"), make_tick(5, 11, 9, 1, feed="C")]
    columns = "second_ts feeds best_bid bid_feed best_ask ask_feed crossed"
    assert answer(dealing.best_bid_offer, columns, quote_ticks=ticks) == [
        (at(0), 1, 5, "A", 6, "A", False),
        (at(9), 2, 5, "A", 6, "A", False),
        (at(10), 2, 5, "B", 4, "C", True),
    ]


def test_scorecard_comparison_requires_three_feeds_and_uses_lower_median(answer):
    ticks = [
        make_tick(1, 0, 999, 1_001),
        make_tick(2, 1, 999, 1_001, feed="B"),
        make_tick(3, 2, 999, 1_003, feed="C"),
    ]
    ticks += [
        make_tick(4, 3, 999, 1_003.1, feed="C"),
        make_tick(5, 60, 1),
        make_tick(6, 61, 2, feed="B"),
    ]
    columns = "feed ticks contests tightest stray mean_spread_bp"
    assert answer(dealing.feed_price_scorecard, columns, quote_ticks=ticks) == [
        ("A", 1, 1, 1, 0, approx(20)),
        ("B", 1, 1, 1, 0, approx(20)),
        ("C", 2, 1, 0, 1, approx((40_000 / 1_001 + 41_000 / 1_001.05) / 2)),
    ]


def test_forward_points_require_positive_accepted_spot(answer):
    ticks = [
        make_tick(1, 1, 3, tenor="1M"),
        make_tick(2, 2, 2),
        make_tick(3, 3, 9, ts=1),
        make_tick(4, 400, 3, tenor="3M"),
    ]
    ticks += [make_tick(5, 401, -1), make_tick(6, 402, 3, tenor="1Y")]
    rows = answer(dealing.forward_points, "seq spot points carry", quote_ticks=ticks)
    assert rows == [(1, 0, None, None), (4, 2, 1, 2), (6, -1, None, None)]


def test_rate_lookup_uses_only_ticks_received_strictly_before_request(answer):
    ticks = [
        make_tick(1, 10, 1),
        make_tick(2, 10, 2),
        make_tick(3, 10, 9, ts=5),
        make_tick(4, 500, 4),
    ]
    requests = [(1, at(10), "EURUSD", "SPOT"), *[(2, at(500), "EURUSD", "SPOT")] * 2]
    requests += [
        (3, None, "EURUSD", "SPOT"),
        (4, at(600), "EURUSD", "6M"),
        (5, at(600), "EURUSD"),
    ]
    rows = answer(
        dealing.rate_lookup,
        "request_id tick_seq mid",
        quote_ticks=ticks,
        rate_requests=requests,
    )
    assert rows == [(1, None, 0), (2, 2, 2), (3, None, 0), (4, None, 0)]


def test_broken_date_rates_interpolate_between_positive_curve_points(answer):
    ticks = [
        make_tick(1, 1, 1),
        make_tick(2, 2, 0, tenor="1M"),
        make_tick(3, 3, 4, tenor="2M"),
    ]
    requests = [(days, at(9), "EURUSD", "1Y", days) for days in (-1, 20, 60, 61)]
    columns = "request_id near_days far_days rate"
    rows = answer(
        dealing.broken_date_rates, columns, quote_ticks=ticks, rate_requests=requests
    )
    assert rows == [
        (-1, None, None, None),
        (20, 0, 60, approx(2)),
        (60, 60, 60, approx(4)),
        (61, None, None, None),
    ]


def test_triangle_check_does_not_invert_pairs_or_forward_fill_closes(answer):
    quotes = [(0, "AAABBB", 2), (0, "BBBCCC", 3), (0, "AAACCC", 9), (60, "BBBAAA", 0.5)]
    quotes += [(60, "BBBCCC", 3), (60, "CCCAAA", 0), (120, "AAACCC", 6)]
    ticks = [
        make_tick(n, time, price, instrument=name)
        for n, (time, name, price) in enumerate(quotes)
    ]
    rows = answer(
        dealing.triangle_check,
        "minute instrument via close implied ratio",
        quote_ticks=ticks,
    )
    assert rows == [(at(0), "AAACCC", "BBB", 9, approx(6), approx(1.5))]
