"""Correlation matrix of one-minute spot returns.

A self-join on minute would produce one row per instrument pair per minute. Instead, instruments are
hash-partitioned into tiles, and each task multiplies the return matrices of two tiles for one time
block. Tasks emit only partial aggregates per instrument pair and block.
"""

import math
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    when,
)

from tickloom.analytics.indicators import with_previous_close
from tickloom.functions.clock import DAY, floor_to
from tickloom.functions.prices import to_mid_units
from tickloom.market import SPOT
from tickloom.scratch import materialize

_BLOCK_MICROS = 7 * DAY
# Per instrument pair: overlapping minute count, means, and centered sums of squares and products.
_MOMENT_COLUMNS = ("minutes", "a", "b", "aa", "bb", "ab")
# A centered sum of squares below this fraction of the raw sum of squares has lost precision to
# cancellation, and is recomputed directly from the returns.
_ILL_CONDITIONED_THRESHOLD = 1e-4


def compute_return_correlation(
    bars: DataFrame,
    min_minutes: int = 10,
    max_return: Decimal = Decimal("0.01"),
    tile_size: int = 128,
) -> DataFrame:
    """Compute Pearson correlation for instrument pairs with at least `min_minutes` of overlap.

    Returns whose magnitude exceeds `max_return` are treated as price errors and excluded.
    """
    close = col("close")
    previous_close = col("previous_close")
    # Use integer operands so that equal returns produce identical doubles.
    simple_return = try_divide(
        to_mid_units(close) - to_mid_units(previous_close), to_mid_units(previous_close)
    )
    returns = materialize(
        with_previous_close(bars.where(col("tenor") == SPOT.code))
        .where(F.abs(close - previous_close) <= previous_close * max_return)
        .select("instrument", "minute", simple_return.alias("value"))
    )
    num_instruments = returns.agg(approx_count_distinct("instrument")).first()[0]
    num_tiles = max(1, math.ceil(num_instruments / tile_size))

    moments_schema = ", ".join(f"{name} double" for name in _MOMENT_COLUMNS)
    blocks = col("blocks")
    moments = (
        returns.withColumn("tile", pmod(F.hash("instrument"), num_tiles))
        .withColumn("partner", explode(sequence(lit(0), lit(num_tiles - 1))))
        .withColumns(
            {
                "lower": least("tile", "partner"),
                "upper": greatest("tile", "partner"),
                "block": floor_to("minute", _BLOCK_MICROS),
                "minute": unix_micros("minute"),
            }
        )
        .groupBy("lower", "upper", "block")
        .applyInPandas(
            _compute_tile_moments,
            f"instrument_a string, instrument_b string, {moments_schema}",
        )
        .groupBy("instrument_a", "instrument_b")
        .agg(
            F.sum("minutes").alias("minutes"),
            collect_list(struct(*_MOMENT_COLUMNS)).alias("blocks"),
        )
        .withColumn(
            "all",
            aggregate(F.slice(blocks, 2, size(blocks)), blocks[0], _merge_moments),
        )
    )
    has_variance = (col("all.aa") > 0) & (col("all.bb") > 0)
    pearson = col("all.ab") / sqrt(col("all.aa") * col("all.bb"))
    return moments.where(col("minutes") >= min_minutes).select(
        "instrument_a",
        "instrument_b",
        col("minutes").cast("bigint"),
        when(has_variance, greatest(lit(-1.0), least(lit(1.0), pearson))).alias(
            "correlation"
        ),
    )


def _merge_moments(first: Column, second: Column) -> Column:
    """Merge the moments of two blocks. The variance of a constant series stays exactly 0."""
    total_minutes = first["minutes"] + second["minutes"]
    weight = second["minutes"] / total_minutes
    delta = {side: second[side] - first[side] for side in "ab"}
    means = {side: first[side] + delta[side] * weight for side in "ab"}
    comoments = {
        x
        + y: first[x + y]
        + second[x + y]
        + delta[x] * delta[y] * first["minutes"] * weight
        for x, y in ("aa", "bb", "ab")
    }
    merged = {"minutes": total_minutes} | means | comoments
    return struct(*(merged[name].alias(name) for name in _MOMENT_COLUMNS))


def _compute_tile_moments(returns: pd.DataFrame) -> pd.DataFrame:
    """Compute `_MOMENT_COLUMNS` for each instrument pair in one tile pair and time block."""
    col_idx, instruments = pd.factorize(returns["instrument"], sort=True)
    row_idx, minutes = pd.factorize(returns["minute"])
    values, mask = np.zeros((2, len(minutes), len(instruments)))
    values[row_idx, col_idx], mask[row_idx, col_idx] = returns["value"], 1
    tile, partner_tile = np.zeros((2, len(instruments)), dtype=int)
    tile[col_idx], partner_tile[col_idx] = returns["tile"], returns["partner"]

    overlap_counts = mask.T @ mask
    sums = values.T @ mask
    sum_sq = (values**2).T @ mask
    a, b = np.nonzero(
        np.triu((overlap_counts > 0) & (partner_tile[:, None] == tile), 1)
    )
    count = overlap_counts[a, b]
    sum_sq_a = sum_sq[a, b]
    sum_sq_b = sum_sq[b, a]
    mean_a = sums[a, b] / count
    mean_b = sums[b, a] / count
    aa = sum_sq_a - count * mean_a**2
    bb = sum_sq_b - count * mean_b**2
    ab = (values.T @ values)[a, b] - count * mean_a * mean_b
    moments = np.column_stack((count, mean_a, mean_b, aa, bb, ab))

    is_ill_conditioned = (aa < sum_sq_a * _ILL_CONDITIONED_THRESHOLD) | (
        bb < sum_sq_b * _ILL_CONDITIONED_THRESHOLD
    )
    for pair_idx in np.flatnonzero(is_ill_conditioned & (count > 1)):
        pair_cols = [a[pair_idx], b[pair_idx]]
        paired_returns = values[:, pair_cols][mask[:, pair_cols].all(axis=1)]
        offsets = paired_returns - paired_returns[0]
        x, y = (offsets - offsets.mean(axis=0)).T
        moments[pair_idx, 1:] = (
            *(paired_returns[0] + offsets.mean(axis=0)),
            x @ x,
            y @ y,
            x @ y,
        )
    moments_pdf = pd.DataFrame(moments, columns=_MOMENT_COLUMNS)
    return moments_pdf.assign(instrument_a=instruments[a], instrument_b=instruments[b])
