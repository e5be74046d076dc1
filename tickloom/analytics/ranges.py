"""Range bars: a bar closes once its high-low range reaches a fixed fraction of its open.

Each bar's start depends on where the previous one ended, which makes the naive algorithm
sequential. To parallelize it, each series is split into chunks with a fixed number of ticks:

1. A bar that is open at the start of a chunk can only close on a tick that sets a new high or low
   for the chunk. For each of these few ticks (*exits*), compute the chunk's resulting end state.
2. Per series, scan only the exits to find the bar that is actually open at each chunk's start.
3. Assign bar numbers to the ticks within each chunk, then aggregate by bar number in Spark.

Tasks receive prices as integers (see `to_mid_units`), so all comparisons are exact.
"""

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    floor,
    inline,
    lit,
    max_by,
    min_by,
    pandas_udf,
    sort_array,
    struct,
)

from tickloom.functions.prices import to_mid_units
from tickloom.market import SERIES_KEYS
from tickloom.operators.scan import with_running_aggregates, total
from tickloom.scratch import materialize

_CHUNK_KEYS = [*SERIES_KEYS, "chunk"]
_CHUNK_SUMMARY_SCHEMA = "ends array<int>, exits array<array<bigint>>"

# A state is the completed bar count followed by the open bar's (high, low, range threshold).
# A threshold of 0 means no bar is open.
_NO_OPEN_BAR = (0, 0, 0)


def build_range_bars(
    accepted: DataFrame, fraction: Decimal = Decimal("0.001"), chunk_size: int = 16_384
) -> DataFrame:
    """Build range bars from each series' positive mids. Only a series' last bar can be incomplete."""
    if not 0 < fraction <= Decimal("0.5"):
        raise ValueError("the fraction must be above 0 and at most 0.5")

    price_units = to_mid_units(col("mid"))
    range_threshold = ceil(price_units * fraction).cast("bigint")
    tick = struct(
        "seq", "mid", price_units.alias("price"), range_threshold.alias("needed")
    )
    numbered_ticks = with_running_aggregates(
        accepted.where(col("mid") > 0), SERIES_KEYS, {"place": total(lit(1))}
    )
    summary_inputs = (col("ticks.price"), col("ticks.needed"))
    chunks = materialize(
        numbered_ticks.groupBy(
            *SERIES_KEYS, floor((col("place") - 1) / chunk_size).alias("chunk")
        )
        .agg(sort_array(collect_list(tick)).alias("ticks"))
        .withColumn(
            "outline",
            pandas_udf(_summarize_chunks, _CHUNK_SUMMARY_SCHEMA)(*summary_inputs),
        )
        .select(*_CHUNK_KEYS, "ticks", "outline.*")
    )

    entry_states = (
        chunks.select(*_CHUNK_KEYS, "exits")
        .repartition(*SERIES_KEYS)
        .sortWithinPartitions(*_CHUNK_KEYS)
        .mapInPandas(
            _propagate_entry_states,
            "instrument string, tenor string, chunk bigint, entry array<bigint>",
        )
    )

    bar_numbers = pandas_udf(_assign_bar_numbers_batch, "array<bigint>")(
        "ticks.price", "ends", "entry"
    )
    return (
        chunks.join(entry_states, _CHUNK_KEYS)
        .select(*SERIES_KEYS, inline(arrays_zip("ticks", bar_numbers.alias("bar_no"))))
        .select(*SERIES_KEYS, "bar_no", "ticks.*")
        .groupBy(*SERIES_KEYS, "bar_no")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            count("*").alias("ticks"),
            min_by("mid", "seq").alias("open"),
            F.max("mid").alias("high"),
            F.min("mid").alias("low"),
            max_by("mid", "seq").alias("close"),
            (F.max("price") - F.min("price") >= min_by("needed", "seq")).alias(
                "complete"
            ),
        )
    )


def _find_bar_ends(price: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """Return the end index of a bar opened at each tick, or the chunk length if it stays open.

    Extends all bars at once by binary lifting over sparse tables of highs and lows.
    """
    size = len(price)
    highs, lows = [price], [price]
    while (stride := 2 ** (len(highs) - 1)) * 2 <= size:
        highs.append(np.maximum(highs[-1][:-stride], highs[-1][stride:]))
        lows.append(np.minimum(lows[-1][:-stride], lows[-1][stride:]))

    high = price
    low = price
    end = np.arange(1, size + 1)
    for level in reversed(range(len(highs))):
        idx = np.minimum(end, size - 2**level)
        new_high = np.maximum(high, highs[level][idx])
        new_low = np.minimum(low, lows[level][idx])
        can_extend = (idx == end) & (new_high - new_low < needed)
        high = np.where(can_extend, new_high, high)
        low = np.where(can_extend, new_low, low)
        end = end + can_extend * 2**level
    return end


def _find_next_bar_starts(ends: np.ndarray) -> np.ndarray:
    """Map each bar start to the next start (or the chunk's end), or to itself if the bar stays open."""
    size = len(ends)
    return np.append(np.where(ends < size, ends + 1, np.arange(size)), size)


def _compute_exit_states(
    price: np.ndarray, needed: np.ndarray, ends: np.ndarray
) -> list[list[int]]:
    """Return a (running high, running low, *end state) row for each way to enter the chunk.

    The first row applies when no bar is open on entry. Each other row applies when the open bar
    closes at the corresponding exit.
    """
    # Pointer jumping: each pass doubles the number of bars traversed from every start index.
    size, last_start = len(price), _find_next_bar_starts(ends)
    completed = np.append(ends < size, False).astype(np.int64)
    while (additional_bars := completed[last_start]).any():
        completed, last_start = completed + additional_bars, last_start[last_start]
    suffix_high = np.maximum.accumulate(price[::-1])[::-1]
    suffix_low = np.minimum.accumulate(price[::-1])[::-1]

    def get_end_state(start: int) -> list[int]:
        last = last_start[start]
        open_bar = (
            (suffix_high[last], suffix_low[last], needed[last])
            if last < size
            else _NO_OPEN_BAR
        )
        return [completed[start], *open_bar]

    high = np.maximum.accumulate(price)
    low = np.minimum.accumulate(price)
    prev_range = np.concatenate([[-1], (high - low)[:-1]])
    # A bar still open after the first tick must have opened below twice that tick's price, so it
    # closes by the time the chunk's range reaches twice that tick's range threshold.
    exits = np.flatnonzero((high - low > prev_range) & (prev_range < 2 * needed[0]))
    return [
        [0, 0, *get_end_state(0)],
        *([high[idx], low[idx], *get_end_state(idx + 1)] for idx in exits),
    ]


def _get_exit_state(entry_state: list[int], exits: np.ndarray) -> list[int]:
    """Return the state at the end of a chunk, given its `entry_state`."""
    completed, high, low, range_threshold = entry_state
    if not range_threshold:
        return [completed + exits[0][2], *exits[0][3:]]
    for chunk_high, chunk_low, additional_bars, *open_bar in exits[1:]:
        high = max(high, chunk_high)
        low = min(low, chunk_low)
        if high - low >= range_threshold:
            return [completed + 1 + additional_bars, *open_bar]
    return [completed, high, low, range_threshold]


def _assign_bar_numbers(
    price: np.ndarray, ends: np.ndarray, entry: np.ndarray
) -> np.ndarray:
    """Return the bar number of each tick in a chunk, given the chunk's `entry` state."""
    completed, high, low, range_threshold = entry
    size, end = len(price), ends[0]
    if range_threshold:
        highs = np.maximum(np.maximum.accumulate(price), high)
        lows = np.minimum(np.minimum.accumulate(price), low)
        end = np.searchsorted(highs - lows, range_threshold)
    is_bar_start = np.zeros(size + 1, bool)
    jump = _find_next_bar_starts(ends)
    is_bar_start[min(end + 1, size)] = True
    while not is_bar_start[next_starts := jump[is_bar_start]].all():
        is_bar_start[next_starts], jump = True, jump[jump]
    return completed + 1 + is_bar_start[:size].cumsum()


def _summarize_chunks(prices: pd.Series, needed: pd.Series) -> pd.DataFrame:
    ends = list(map(_find_bar_ends, prices, needed))
    return pd.DataFrame(
        {"ends": ends, "exits": list(map(_compute_exit_states, prices, needed, ends))}
    )


def _assign_bar_numbers_batch(
    prices: pd.Series, ends: pd.Series, entry_states: pd.Series
) -> pd.Series:
    return pd.Series(map(_assign_bar_numbers, prices, ends, entry_states))


def _propagate_entry_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Iterate over chunks sorted by series and chunk number, adding each chunk's entry state."""
    state = None
    for chunks in batches:
        entry_states = []
        for chunk_idx, exits in zip(chunks["chunk"], chunks["exits"]):
            entry_states.append(state if chunk_idx else [0, *_NO_OPEN_BAR])
            state = _get_exit_state(entry_states[-1], exits)
        yield chunks[_CHUNK_KEYS].assign(entry=entry_states)
