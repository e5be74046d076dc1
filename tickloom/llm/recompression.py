"""Recompress word sequences and select an anchor symbol for each sliding window of words.

Each round replaces every run of one symbol, and then every left-right symbol pair, with a new
symbol (Jeż, "Recompression: a simple and powerful technique for word equations"). A symbol's `name`
is a hash of what it replaces, and its side (left or right) is a hash of its name and the round. All
tasks therefore agree on both without sharing a dictionary.

Identical passages may be parsed differently near their boundaries, so each symbol tracks its
context: the words inspected to form it. Wherever those words recur, so does the symbol.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tickloom.llm.words import combine, run_starts


class Symbols(NamedTuple):
    """Symbols in text order. Each covers words `start:end` and depends on context `low:high`."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _merge_symbol_groups(
    symbols: Symbols,
    first: np.ndarray,
    last: np.ndarray,
    include_prev: np.ndarray,
    include_next: np.ndarray,
) -> Symbols:
    """Merge each group into one symbol, extending its context to the flagged neighbors."""
    low = np.insert(symbols.low, 0, -1)[first + 1 - include_prev]
    high = np.append(symbols.high, symbols.end[-1] + 1)[last + include_next]
    return Symbols(
        symbols.name[first], symbols.start[first], symbols.end[last], low, high
    )


def _compress_runs(symbols: Symbols, words: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Replace each run with one symbol. Return the sequence and the new symbols' indices."""
    first = run_starts(symbols.name)
    last = np.append(first[1:], len(symbols.name)) - 1
    start = symbols.start[first]
    end = symbols.end[last]
    # One word usually identifies a run boundary. Include the neighboring symbol only if it doesn't.
    include_prev = words[start - 1] == words[end - 1]
    include_next = words.take(end, mode="clip") == words[start]
    runs = _merge_symbol_groups(symbols, first, last, include_prev, include_next)
    new_indices = np.flatnonzero(last > first)
    runs.name[new_indices] = combine(
        runs.name[new_indices], (last - first)[new_indices]
    )
    low = np.minimum(runs.low, start - 1)
    high = np.maximum(runs.high, end + 1)
    return runs._replace(low=low, high=high), new_indices


def _compress_pairs(symbols: Symbols, level: int) -> tuple[Symbols, np.ndarray]:
    """Merge each left-right pair. Return the sequence and the new symbols' indices."""
    is_left = combine(symbols.name, level) < 2**63
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    first = np.flatnonzero(~np.roll(is_pair_start, 1))
    last = first + is_pair_start[first]
    pairs = _merge_symbol_groups(symbols, first, last, ~is_left[first], is_left[last])
    new_indices = np.flatnonzero(last > first)
    pairs.name[new_indices] = combine(
        pairs.name[new_indices], symbols.name[last[new_indices]]
    )
    return pairs, new_indices


def _symbols_within(words: np.ndarray, max_context: int) -> Iterator[Symbols]:
    """Yield the words, then each level's new symbols with at most `max_context` context words."""

    def filter_by_context_size(symbols: Symbols, new_indices: np.ndarray) -> Symbols:
        selected = new_indices[
            symbols.high[new_indices] - symbols.low[new_indices] <= max_context
        ]
        return Symbols(*(field[selected] for field in symbols))

    positions = np.arange(len(words))
    symbols = Symbols(words, positions, positions + 1, positions, positions + 1)
    yield symbols
    for level in itertools.count():
        if len(symbols.name) == 1 or (symbols.high - symbols.low).min() > max_context:
            return
        symbols, new_indices = _compress_runs(symbols, words)
        yield filter_by_context_size(symbols, new_indices)
        symbols, new_indices = _compress_pairs(symbols, level)
        yield filter_by_context_size(symbols, new_indices)


def _sliding_max(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.maximum(values[:-step], values[step:])
        current_width += step
    return values


def window_anchors(
    words: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor's hash and occurrence index for each window of `window_size` words.

    The anchor is the longest symbol whose context lies inside the window, falling back to a single
    word. It depends only on the window, so identical windows have the same anchor at the same
    offset. Contexts are capped at two thirds of a window so that adjacent windows usually share
    an occurrence.
    """
    max_context = max(1, 2 * window_size // 3)
    hashes, start, end, low, high = map(
        np.concatenate, zip(*_symbols_within(words, max_context))
    )
    length = np.minimum(end - start, 2**11 - 1)
    tie_break = (hashes >> 44).astype(np.int64)
    priority = length << 52 | tie_break << 32 | np.arange(len(hashes))

    # A symbol is a candidate for windows starting from `high - window_size` to `low`. A few
    # fixed-width blocks cover each such range, and each block is indexed by its last window.
    block_width = window_size - max_context + 1
    max_priority = np.zeros(len(words) + 1, np.int64)
    for block_end in range(block_width - 1, window_size + block_width - 1, block_width):
        np.maximum.at(
            max_priority, np.clip(high - window_size + block_end, -1, low), priority
        )
    occurrence = _sliding_max(max_priority, block_width)[
        : len(words) - window_size + 1
    ] & (2**32 - 1)
    return hashes[occurrence], occurrence


def window_fingerprints(
    words: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two hashes per window that together cover all of its `window_size` words."""
    span = 1
    while 2 * span < window_size:
        words = combine(words[:-span], words[span:])
        span *= 2
    return words[: len(words) - (window_size - span)], words[window_size - span :]
