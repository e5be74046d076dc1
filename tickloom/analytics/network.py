"""Graph analytics on the spot market, with currencies as nodes and quoted pairs as edges.

Spark aggregates the ticks to one edge per pair and period. Regardless of tick volume, a period's
graph then has at most 26^3 nodes and one row per listed pair, so each graph fits in one task and
periods are solved in parallel. This needs one shuffle, whereas iterative joins would need one per
edge of the longest path.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, log, log1p, max_by
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.analytics.medians import compute_median_mids
from tickloom.analytics.pairs import parse_currency_pairs
from tickloom.functions.clock import HOUR, MINUTE, floor_to
from tickloom.functions.prices import is_tradable, relative_change
from tickloom.market import MAIN_CURRENCY, SPOT

_EDGE_KEYS = ("period", "base", "counter")


class _CurrencyGraph(NamedTuple):
    """Currency names in alphabetical order, and an edge list with both directions of each pair."""

    names: list[str]
    source: np.ndarray
    target: np.ndarray
    weight: np.ndarray


def find_currency_components(
    accepted: DataFrame, main_currency: str = MAIN_CURRENCY
) -> DataFrame:
    """Find the connected components of each minute's graph of spot pairs."""

    def solve(graph: _CurrencyGraph) -> list[tuple]:
        names = graph.names
        components = _find_connected_components(graph)
        sizes = np.bincount(components)
        main_component = (
            components[names.index(main_currency)] if main_currency in names else -1
        )
        return [
            (name, names[root], sizes[root], root == main_component)
            for name, root in zip(names, components)
        ]

    edges = _get_spot_ticks(accepted, MINUTE).select(*_EDGE_KEYS).distinct()
    result_ddl = "currency string, bloc string, bloc_size int, has_main boolean"
    return _solve_per_period(edges, lit(0.0), lit(0.0), solve, "minute", result_ddl)


def find_cheapest_conversions(
    accepted: DataFrame, main_currency: str = MAIN_CURRENCY
) -> DataFrame:
    """Find each currency's shortest path to `main_currency` per 15 minutes, weighted by ln(ask / bid)."""

    def solve(graph: _CurrencyGraph) -> list[tuple]:
        names, source = graph.names, graph.source
        if main_currency not in names:
            return []
        cost = np.where(np.array(names) == main_currency, 0.0, np.inf)
        routes = np.array(names, dtype=object)
        route_prefixes = routes + ">"
        while True:
            candidate_costs = cost[source] + graph.weight
            best_edges = _select_best_incoming_edges(graph, -candidate_costs)
            is_cheaper = candidate_costs[best_edges] < cost
            if not is_cheaper.any():
                return [row for row in zip(names, cost, routes) if 0 < row[1] < np.inf]
            cost[is_cheaper] = candidate_costs[best_edges[is_cheaper]]
            routes[is_cheaper] = (
                route_prefixes[is_cheaper] + routes[source[best_edges[is_cheaper]]]
            )

    ticks = accepted.where(is_tradable() & (col("bid") < col("ask")))
    cost = log1p(relative_change(col("bid"), col("ask")))
    result_ddl = "currency string, cost double, route string"
    return _solve_per_period(
        _get_latest_prices(ticks, 15 * MINUTE),
        cost,
        cost,
        solve,
        "period_start",
        result_ddl,
    )


def find_arbitrage_cycles(
    accepted: DataFrame, main_currency: str = MAIN_CURRENCY, max_legs: int = 6
) -> DataFrame:
    """Find the round trip that yields the most per unit of `main_currency`, by minute and leg count."""

    def solve(graph: _CurrencyGraph) -> list[tuple]:
        names, source = graph.names, graph.source
        if main_currency not in names:
            return []
        main_idx, cycles = names.index(main_currency), []
        amount = np.where(np.array(names) == main_currency, 1.0, 0.0)
        routes = np.array(names, dtype=object)
        route_suffixes = ">" + routes
        for legs in range(1, max_legs + 1):
            candidate_amounts = amount[source] * graph.weight
            best_edges = _select_best_incoming_edges(graph, candidate_amounts)
            amount = candidate_amounts[best_edges]
            routes = routes[source[best_edges]] + route_suffixes
            if amount[main_idx] > 0:
                cycles.append((legs, amount[main_idx], routes[main_idx]))
        return cycles

    edges = _get_latest_prices(accepted.where(is_tradable()), MINUTE)
    sell_rate = col("bid").cast("double")
    buy_rate = 1 / col("ask").cast("double")
    result_ddl = "legs int, factor double, route string"
    return _solve_per_period(edges, sell_rate, buy_rate, solve, "minute", result_ddl)


def fit_currency_values(
    accepted: DataFrame, main_currency: str = MAIN_CURRENCY
) -> DataFrame:
    """Fit hourly currency values in `main_currency` by least squares on the pairs' log median mids."""

    def solve(graph: _CurrencyGraph) -> list[tuple]:
        if main_currency not in graph.names:
            return []
        main_idx = graph.names.index(main_currency)
        components = _find_connected_components(graph)
        is_connected = components == components[main_idx]
        log_values = _solve_least_squares(
            graph, is_connected & (np.arange(len(components)) != main_idx)
        )
        return [
            (graph.names[idx], np.exp(log_values[idx]))
            for idx in np.flatnonzero(is_connected)
        ]

    edges = compute_median_mids(
        _get_spot_ticks(accepted.where(col("mid") > 0), HOUR), _EDGE_KEYS
    )
    log_rate = log(col("median").cast("double"))
    result_ddl = "currency string, value double"
    return _solve_per_period(edges, log_rate, -log_rate, solve, "hour_ts", result_ddl)


def _get_spot_ticks(accepted: DataFrame, period: int) -> DataFrame:
    spot = parse_currency_pairs(accepted.where(col("tenor") == SPOT.code))
    return spot.withColumn("period", floor_to("ts", period))


def _get_latest_prices(accepted: DataFrame, period: int) -> DataFrame:
    latest_prices = (max_by(side, "seq").alias(side) for side in ("bid", "ask"))
    return _get_spot_ticks(accepted, period).groupBy(*_EDGE_KEYS).agg(*latest_prices)


def _solve_per_period(
    edges: DataFrame,
    forward_weight: Column,
    reverse_weight: Column,
    solve: Callable[[_CurrencyGraph], list[tuple]],
    period_col: str,
    result_ddl: str,
) -> DataFrame:
    """Apply `solve` to each period's graph.

    Edges have `forward_weight` from base to counter and `reverse_weight` from counter to base.
    """
    schema = StructType.fromDDL(f"{period_col} timestamp, {result_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def solve_period(table: pa.Table) -> pa.Table:
        endpoints = table["base"].to_pylist() + table["counter"].to_pylist()
        names, source = np.unique(endpoints, return_inverse=True)
        weight = np.concatenate([table["onward"].to_numpy(), table["back"].to_numpy()])
        rows = solve(
            _CurrencyGraph(
                names.tolist(), source, np.roll(source, table.num_rows), weight
            )
        )
        if not rows:
            return arrow_schema.empty_table()
        return pa.table(
            [pa.repeat(table["period"][0], len(rows)), *zip(*rows)], arrow_schema
        )

    weighted_edges = edges.select(
        *_EDGE_KEYS, forward_weight.alias("onward"), reverse_weight.alias("back")
    )
    return weighted_edges.groupBy("period").applyInArrow(solve_period, schema)


def _select_best_incoming_edges(
    graph: _CurrencyGraph, scores: np.ndarray
) -> np.ndarray:
    """Return the index of each node's highest-scoring incoming edge; ties go to the first source."""
    sorted_edges = np.lexsort((graph.source, -scores, graph.target))
    return sorted_edges[
        np.searchsorted(graph.target[sorted_edges], np.arange(len(graph.names)))
    ]


def _find_connected_components(graph: _CurrencyGraph) -> np.ndarray:
    """Label each node with the lowest index in its component, using hooking and pointer jumping."""
    root = np.arange(len(graph.names))
    while (root[graph.source] != root[graph.target]).any():
        np.minimum.at(root, root[graph.source], root[graph.target])
        while (root != root[root]).any():
            root = root[root]
    return root


def _solve_least_squares(graph: _CurrencyGraph, free_mask: np.ndarray) -> np.ndarray:
    """Return the x that best fits x[source] - x[target] to the weights, with x = 0 outside `free_mask`.

    Uses the conjugate gradient method on the graph Laplacian, without building the matrix.
    """

    def sum_outgoing(edge_values: np.ndarray) -> np.ndarray:
        return np.bincount(graph.source, edge_values) * free_mask

    solution = np.zeros(len(free_mask))
    residual = direction = sum_outgoing(graph.weight)
    error = residual @ residual
    tolerance = error * 1e-30
    while error > tolerance:
        laplacian_product = sum_outgoing(
            direction[graph.source] - direction[graph.target]
        )
        step = error / (direction @ laplacian_product)
        solution = solution + step * direction
        residual = residual - step * laplacian_product
        error, prev_error = residual @ residual, error
        direction = residual + error / prev_error * direction
    return solution
