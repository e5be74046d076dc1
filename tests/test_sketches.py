"""Test that sketch-based estimates stay within their error bounds of the exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from tests.awkward_market import write_market_tables
from tests.builders import collect_dicts, make_tick
from tickloom.market import QUOTE_COLUMNS
from tickloom.plans import dealing, inputs, quality


@pytest.fixture(scope="module", params=["awkward_market", "dense"])
def data_dir(request, tmp_path_factory):
    """Provide the edge-case dataset, or a dense one with groups too large to sketch exactly."""
    if request.param != "dense":
        return request.getfixturevalue(request.param)
    rng = random.Random(2)
    dense_dir = tmp_path_factory.mktemp("dense")
    ticks = [
        make_tick(
            n,
            n / 10,
            1,
            1 + rng.random(),
            ts=n / 10 - rng.expovariate(1) + 0.1,
            feed=feed,
        )
        for n, feed in enumerate(rng.choices("AAB", k=80_000))
    ]
    write_market_tables(dense_dir, quote_ticks=ticks)
    return str(dense_dir)


def get_arrival_hour(row):
    return row["recv_ts"].replace(minute=0, second=0, microsecond=0)


def test_latency_quantiles_are_within_error_bounds(spark, data_dir):
    latencies = defaultdict(list)
    for row in collect_dicts(inputs.ticks(spark, data_dir).dropna(subset="ts")):
        latency_us = (row["recv_ts"] - row["ts"]) // timedelta(microseconds=1)
        latencies[row["feed"], get_arrival_hour(row)].append(latency_us)

    for row in collect_dicts(quality.latency_quantiles(spark, data_dir)):
        exact = sorted(latencies.pop((row["feed"], row["hour_ts"])))
        assert (row["ticks"], row["ahead"]) == (len(exact), bisect_left(exact, 0))
        for column, quantile in (("p50_us", 0.5), ("p95_us", 0.95), ("p99_us", 0.99)):
            ranks = range(
                bisect_left(exact, row[column]) + 1,
                bisect_right(exact, row[column]) + 1,
            )
            assert (
                min(abs(rank - quantile * len(exact)) for rank in ranks)
                <= len(exact) / 500 + 1
            )
    assert not latencies


def test_distinct_quote_counts_are_within_error_bounds(spark, data_dir):
    quotes = defaultdict(list)
    for row in collect_dicts(inputs.quotes(spark, data_dir)):
        for key in (
            (row["feed"], get_arrival_hour(row)),
            row["feed"],
            get_arrival_hour(row),
        ):
            quotes[key].append(tuple(row[column] for column in QUOTE_COLUMNS))

    estimates = collect_dicts(quality.distinct_quotes(spark, data_dir))
    assert len(estimates) == sum(isinstance(key, tuple) for key in quotes)
    for row in estimates:
        group_key = (row["feed"], row["hour_ts"])
        assert row["ticks"] == len(quotes[group_key])
        for column, key in zip(
            ("quotes", "feed_quotes", "hour_quotes"), (group_key, *group_key)
        ):
            assert row[column] == pytest.approx(len(set(quotes[key])), rel=0.05, abs=3)


def test_spread_quantiles_are_within_error_bounds(spark, data_dir):
    spreads = defaultdict(list)
    for row in collect_dicts(inputs.quotes(spark, data_dir)):
        if 0 < row["bid"] <= row["ask"]:
            spreads[row["instrument"], row["tenor"]].append(row["ask"] - row["bid"])

    for row in collect_dicts(dealing.spread_quantiles(spark, data_dir)):
        exact = sorted(spreads.pop((row["instrument"], row["tenor"])))
        assert row["ticks"] == len(exact)
        assert (row["min_spread"], row["max_spread"]) == (exact[0], exact[-1])
        for percentile in (10, 50, 90):
            low, high = (
                math.ceil(len(exact) * (percentile + offset) / 100) - 1
                for offset in (-3, 3)
            )
            assert exact[low] <= row[f"p{percentile}"] <= exact[high]
    assert not spreads
