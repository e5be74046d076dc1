"""Test currency graph algorithms against brute-force or dense reference solutions per period."""

import math
import random
import re
import statistics
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from tests.builders import (
    create_accepted_quotes,
    at,
    collect_dicts,
    collect_sorted_rows,
    make_tick,
)
from tickloom.analytics import network
from tickloom.plans import inputs


def make_currency_chain(length):
    currencies = ["".join(letters) for letters in product("ZYXWBA", repeat=3)][:length]
    random.Random(1).shuffle(currencies)
    return ["VAL", *currencies]


@pytest.fixture(
    scope="module", params=["recorded_market", "awkward_market", "long chain"]
)
def accepted(spark, request):
    if request.param != "long chain":
        return inputs.accepted(spark, request.getfixturevalue(request.param))
    instruments = [a + b for a, b in pairwise(make_currency_chain(60))] + [
        "QQQRRR",
        "VALVAL",
        "valabc",
    ]
    ticks = [
        make_tick(n, n / 2, 1 + n / 50, 1.01 + n / 50, instrument=name)
        for n, name in enumerate(instruments)
    ]
    return create_accepted_quotes(
        spark, [*ticks, make_tick(99, 7_200, 1, 2, instrument="QQQRRR")]
    )


def group_spot_ticks(accepted_df, period_seconds, predicate):
    """Group accepted spot ticks matching `predicate` by period and currency pair, in `seq` order."""
    ticks_by_period = defaultdict(lambda: defaultdict(list))
    for row in sorted(collect_dicts(accepted_df), key=lambda row: row["seq"]):
        pair = row["instrument"][:3], row["instrument"][3:]
        is_pair = re.fullmatch("[A-Z]{6}", row["instrument"]) and pair[0] != pair[1]
        if is_pair and row["tenor"] == "SPOT" and predicate(row):
            ticks_by_period[row["ts"].timestamp() // period_seconds * period_seconds][
                pair
            ].append(row)
    return ticks_by_period


def select_best_edges(ticks_by_pair, compute_weights, select_best):
    edges = {}
    for (base, counter), rows in ticks_by_pair.items():
        forward_weight, reverse_weight = compute_weights(
            float(rows[-1]["bid"]), float(rows[-1]["ask"])
        )
        for edge, weight in (
            ((base, counter), forward_weight),
            ((counter, base), reverse_weight),
        ):
            edges[edge] = select_best(weight, edges.get(edge, weight))
    return edges


def test_long_chain_forms_single_connected_component(spark):
    currencies = make_currency_chain(200)
    pairs = [a + b for a, b in pairwise(currencies)] + ["RRRQQQ"]
    ticks = [make_tick(n, n / 10, -1, instrument=pair) for n, pair in enumerate(pairs)]
    result_df = network.find_currency_components(create_accepted_quotes(spark, ticks))
    expected = [
        (at(0), currency, min(currencies), 201, True) for currency in currencies
    ]
    expected += [(at(0), currency, "QQQ", 2, False) for currency in ("QQQ", "RRR")]
    assert collect_sorted_rows(result_df, *result_df.columns) == sorted(expected)


def test_cheapest_conversions_are_shortest_paths(accepted):
    expected, edges_by_period = {}, {}
    for period, pairs in group_spot_ticks(
        accepted, 900, lambda row: 0 < row["bid"] < row["ask"]
    ).items():
        edges = select_best_edges(
            pairs, lambda bid, ask: [math.log(ask / bid)] * 2, min
        )
        edges_by_period[period] = edges
        cost = defaultdict(lambda: math.inf, VAL=0.0)
        for _ in edges:
            for (src, dst), weight in edges.items():
                cost[dst] = min(cost[dst], cost[src] + weight)
        expected |= {
            (period, currency): value
            for currency, value in cost.items()
            if 0 < value < math.inf
        }

    actual = {}
    for row in collect_dicts(network.find_cheapest_conversions(accepted)):
        period, route = row["period_start"].timestamp(), row["route"].split(">")
        actual[period, row["currency"]] = row["cost"]
        assert (route[0], route[-1]) == (row["currency"], "VAL")
        assert sum(
            edges_by_period[period][leg] for leg in pairwise(route)
        ) == pytest.approx(row["cost"])
    assert expected and actual == pytest.approx(expected, rel=1e-9)


def test_arbitrage_cycles_are_optimal_for_each_length(accepted):
    expected, edges_by_minute = {}, {}
    for minute, pairs in group_spot_ticks(
        accepted, 60, lambda row: 0 < row["bid"] <= row["ask"]
    ).items():
        edges = edges_by_minute[minute] = select_best_edges(
            pairs, lambda bid, ask: (bid, 1 / ask), max
        )
        best_factors = {"VAL": 1.0}
        for num_legs in range(1, 7):
            candidates = [
                (dst, best_factors[src] * rate)
                for (src, dst), rate in edges.items()
                if src in best_factors
            ]
            best_factors = dict(sorted(candidates))
            if "VAL" in best_factors:
                expected[minute, num_legs] = best_factors["VAL"]

    actual = {}
    for row in collect_dicts(network.find_arbitrage_cycles(accepted)):
        minute, route = row["minute"].timestamp(), row["route"].split(">")
        actual[minute, row["legs"]] = row["factor"]
        assert (route[0], route[-1], len(route)) == ("VAL", "VAL", row["legs"] + 1)
        route_factor = math.prod(
            edges_by_minute[minute][leg] for leg in pairwise(route)
        )
        assert route_factor == pytest.approx(row["factor"], rel=1e-12)
    assert expected and actual == pytest.approx(expected, rel=1e-12)


def test_currency_values_match_least_squares_fit(accepted):
    expected = {}
    for hour, pairs in group_spot_ticks(
        accepted, 3_600, lambda row: row["mid"] > 0
    ).items():
        reachable = {"VAL"}
        for _ in pairs:
            reachable.update(
                currency for pair in pairs if reachable & set(pair) for currency in pair
            )
        currencies, reachable_pairs = sorted(reachable - {"VAL"}), [
            pair for pair in pairs if pair[0] in reachable
        ]
        if reachable_pairs:
            design_matrix = [
                [
                    (currency == pair[0]) - (currency == pair[1])
                    for currency in currencies
                ]
                for pair in reachable_pairs
            ]
            rates = [
                statistics.median_low(row["mid"] for row in pairs[pair])
                for pair in reachable_pairs
            ]
            log_values = np.linalg.lstsq(
                design_matrix, np.log(np.array(rates, float)), rcond=None
            )[0]
            values = zip(["VAL", *currencies], [1.0, *np.exp(log_values)])
            expected |= {(hour, currency): value for currency, value in values}

    rows = collect_dicts(network.fit_currency_values(accepted))
    actual = {
        (row["hour_ts"].timestamp(), row["currency"]): row["value"] for row in rows
    }
    assert expected and actual == pytest.approx(expected, rel=1e-10)
