"""Test range bars against a sequential, pure-Python reference implementation."""

import random
from collections import defaultdict
from decimal import Decimal

import pytest

from tests.builders import create_accepted_quotes, collect_sorted_rows, make_tick
from tickloom.analytics.ranges import build_range_bars
from tickloom.plans import inputs, series


def compute_expected_range_bars(accepted_df, fraction=Decimal("0.001")):
    bars_by_series = defaultdict(list)

    def is_complete(bar):
        mids = [mid for _, mid in bar]
        return max(mids) - min(mids) >= fraction * mids[0]

    for instrument, tenor, seq, mid in collect_sorted_rows(
        accepted_df, "instrument", "tenor", "seq", "mid"
    ):
        if mid > 0:
            series_bars = bars_by_series[instrument, tenor]
            if not series_bars or is_complete(series_bars[-1]):
                series_bars.append([])
            series_bars[-1].append((seq, mid))
    for key, series_bars in bars_by_series.items():
        for bar_number, bar in enumerate(series_bars, 1):
            seqs, mids = zip(*bar)
            ohlc = (mids[0], max(mids), min(mids), mids[-1])
            yield (
                *key,
                bar_number,
                seqs[0],
                seqs[-1],
                len(bar),
                *ohlc,
                is_complete(bar),
            )


@pytest.fixture(scope="module")
def shapes(spark):
    rng = random.Random(5)
    price_paths = {
        "exact steps": [1 + step / 10_000 for step in range(300)],
        "falling": [2 - step / 100_000 for step in range(500)],
        "flat": [3] * 100,
        "jumpy": [rng.choice([1, 1.0004, 1.0009, 1.001, 5, 0, -1]) for _ in range(300)],
        "extreme": [
            rng.choice(["9999999999.99999999", "0.00000001"]) for _ in range(50)
        ],
        "single": [1],
    }
    mids = [(name, mid) for name, path in price_paths.items() for mid in path]
    ticks = [
        make_tick(n, n, mid, instrument=name) for n, (name, mid) in enumerate(mids)
    ]
    return create_accepted_quotes(spark, ticks)


@pytest.mark.parametrize(
    ("chunk_ticks", "fraction"), [(1, "0.001"), (7, "0.001"), (64, "0.001"), (5, "0.5")]
)
def test_range_bars_are_independent_of_chunk_size(shapes, chunk_ticks, fraction):
    result_df = build_range_bars(shapes, Decimal(fraction), chunk_ticks)
    assert collect_sorted_rows(result_df, *result_df.columns) == list(
        compute_expected_range_bars(shapes, Decimal(fraction))
    )


@pytest.mark.parametrize("market", ["recorded_market", "awkward_market"])
def test_range_bars_match_reference_on_market_data(spark, request, market):
    data_dir = request.getfixturevalue(market)
    result_df = series.range_bars(spark, data_dir)
    assert collect_sorted_rows(result_df, *result_df.columns) == list(
        compute_expected_range_bars(inputs.accepted(spark, data_dir))
    )
