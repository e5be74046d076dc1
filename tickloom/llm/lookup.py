"""A per-task cache of language model weights that reduces the number of shuffled n-grams.

The most frequent n-grams are looked up locally. A Bloom filter over the rest, which has no false
negatives, identifies the n-grams that may be in the uncached part of the model. The cache and
filter sizes affect shuffle volume but never the scores.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.llm.parcels import unpack
from tickloom.llm.tables import workspace
from tickloom.llm.words import run_starts

_FILTER_CELLS = 2**21
_ENTRIES_PER_CELL = 4
# Each key sets two bits in one 64-bit cell, selected by the key's two lowest 6-bit fields.
_BIT_SHIFTS, _CELL_SHIFT = (0, 6), 12
_STRIPE_CELLS = 2**15
_STRIPES = "start long, cells binary"


@dataclass(frozen=True)
class WeightLookup:
    """Cached `keys` and `weights`, plus the Bloom filter `cells` for the model's uncached keys."""

    keys: pd.Index
    weights: np.ndarray
    cells: np.ndarray

    def answer(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's cached weight (0 on a miss) and whether it may be an uncached key."""
        indices = self.keys.get_indexer(keys)
        needs_lookup = indices < 0
        cache_misses = np.flatnonzero(needs_lookup)
        cell_indices, bitmasks = _get_bloom_filter_bits(
            keys[cache_misses], len(self.cells)
        )
        needs_lookup[cache_misses] = self.cells[cell_indices] & bitmasks == bitmasks
        return self.weights[indices], needs_lookup


def sum_by_key(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct `keys` and the sum of `weights` for each."""
    sort_indices = np.argsort(keys)
    keys = keys[sort_indices]
    starts = run_starts(keys)
    return keys[starts], np.add.reduceat(weights[sort_indices], starts)


def split_model(
    weights: DataFrame, max_cached_entries: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return up to `max_cached_entries` most used weights, the remaining rows, and their count."""
    histogram = sorted(weights.groupBy("uses").count().collect(), reverse=True)
    cumulative_counts = np.cumsum([count for _, count in histogram])
    uncached_bins = histogram[
        np.searchsorted(cumulative_counts, max_cached_entries, "right") :
    ]
    is_cached = col("uses") > (uncached_bins[0]["uses"] if uncached_bins else 0)
    uncached_df = weights.where(~is_cached).drop("uses")
    num_uncached = sum(count for _, count in uncached_bins)
    return weights.where(is_cached).drop("uses"), uncached_df, num_uncached


def build_lookup(
    cached_df: DataFrame, uncached_df: DataFrame, num_uncached: int
) -> WeightLookup:
    """Build a lookup from the cached weights and the uncached ones, packed in a `parcel` column."""
    cells = _build_bloom_filter(
        uncached_df,
        min(2 ** (num_uncached // _ENTRIES_PER_CELL).bit_length(), _FILTER_CELLS),
    )
    entries = cached_df.toArrow()
    keys, weight_sums = sum_by_key(
        entries["key"].to_numpy(), entries["weight"].to_numpy()
    )
    # Cache misses have index -1, so append a sentinel weight of 0.
    return WeightLookup(pd.Index(keys), np.append(weight_sums, 0), cells)


def _get_bloom_filter_bits(
    keys: np.ndarray, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's cell index and bitmask. `num_cells` must be a power of two."""
    first_bit, second_bit = (1 << (keys >> shift & 63) for shift in _BIT_SHIFTS)
    return keys >> _CELL_SHIFT & (num_cells - 1), first_bit | second_bit


def _build_bloom_filter(packed_df: DataFrame, num_cells: int) -> np.ndarray:
    """Build a Bloom filter of all keys by shuffling and merging per-task filters in stripes."""

    def build_partial_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(num_cells, np.int64)
        for payload in (payload for batch in batches for payload in batch["parcel"]):
            keys, _ = unpack(payload.as_py())
            np.bitwise_or.at(cells, *_get_bloom_filter_bits(keys, num_cells))
        return _iter_nonempty_stripes(cells)

    stripes = (
        packed_df.select("parcel")
        .mapInArrow(build_partial_filter, _STRIPES)
        .repartition("start")
    )
    stripes = stripes.mapInArrow(
        lambda batches: _iter_nonempty_stripes(_merge_stripes(batches, num_cells)),
        _STRIPES,
    )
    # Materialize the cells to free their shuffle files before scoring writes its own.
    with workspace(packed_df.sparkSession, "filter") as store:
        return _merge_stripes(store(stripes).toArrow().to_batches(), num_cells)


def _iter_nonempty_stripes(cells: np.ndarray) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(cells), _STRIPE_CELLS):
        if (stripe := cells[start : start + _STRIPE_CELLS]).any():
            yield pa.record_batch({"start": [start], "cells": [stripe.tobytes()]})


def _merge_stripes(stripes: Iterable[pa.RecordBatch], num_cells: int) -> np.ndarray:
    cells = np.zeros(num_cells, np.int64)
    for batch in stripes:
        for start, stripe in zip(batch["start"].to_pylist(), batch["cells"]):
            cells[start : start + _STRIPE_CELLS] |= np.frombuffer(
                stripe.as_buffer(), np.int64
            )
    return cells
