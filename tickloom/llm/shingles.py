"""Represent texts as weighted bags of word shingles."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tickloom.llm.words import (
    WHITESPACE_LOWER_TABLE,
    TokenizedTexts,
    counts_to_offsets,
    combine,
    concat_ranges,
)


@dataclass(frozen=True)
class Bags:
    """Sorted, distinct shingle hashes with counts; bag `i` spans `bounds[i]` to `bounds[i + 1]`."""

    names: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def entries(self, bag_idx: int) -> slice:
        """Return the slice that selects one bag's entries."""
        return slice(self.bounds[bag_idx], self.bounds[bag_idx + 1])

    def owners(self) -> np.ndarray:
        """Return the bag index of each entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def weights(self) -> np.ndarray:
        """Return each entry's relative frequency within its bag."""
        totals = np.add.reduceat(self.counts, self.bounds[:-1])
        return self.counts / np.repeat(totals, np.diff(self.bounds))


def shingle_bags(texts: pa.Array, width: int) -> Bags:
    """Count each text's shingles of `width` words, splitting on whitespace and lowercasing A-Z.

    A text with fewer words, or none, produces a single shingle, so no bag is empty.
    """
    words = TokenizedTexts(texts, WHITESPACE_LOWER_TABLE)
    text_starts = words.bounds[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words) + width * len(texts), np.uint64)
    padded[concat_ranges(text_starts, words.counts)] = words.names()
    hashes = padded
    for offset in range(1, width):
        hashes = combine(hashes[:-1], padded[offset:])

    sizes = np.maximum(words.counts - width + 1, 1)
    hashes = hashes[concat_ranges(text_starts, sizes)]
    bounds = counts_to_offsets(sizes)
    for start, end in zip(bounds[:-1], bounds[1:]):
        hashes[start:end].sort()
    is_first = np.append(True, hashes[1:] != hashes[:-1])
    is_first[bounds[:-1]] = True
    first_idx = np.flatnonzero(is_first)
    return Bags(
        hashes[first_idx],
        np.diff(first_idx, append=len(hashes)),
        np.searchsorted(first_idx, bounds),
    )
