"""An FM-index over one shard of words, with vectorised search for batches of phrases.

See Ferragina and Manzini, "Opportunistic data structures with applications". The wavelet tree is
stored level by level, using the layout from Claude and Navarro, "The wavelet matrix".
"""

import numpy as np

from tickloom.llm.words import counts_to_offsets


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of `symbols`, which must end with a unique 0 sentinel.

    Uses prefix doubling, re-sorting only the suffixes that are still tied.
    """
    size = len(symbols)
    bits_per_symbol = max(1, int(symbols.max()).bit_length())
    prefix_length = 63 // bits_per_symbol
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << bits_per_symbol | padded[offset : offset + size]

    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        suffix_array[slots] = suffixes
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        ranks[suffixes] = np.maximum.accumulate(slots * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


class _RankBitVector:
    """A packed bit vector with O(1) rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._cells = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones = counts_to_offsets(np.bitwise_count(self._cells))
        self.zeros = len(bits) - self._ones[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._cells[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones[positions >> 6] + np.bitwise_count(
            self._cells[positions >> 6] & low_mask
        )

    def descend(self, positions: np.ndarray, bit: np.ndarray) -> np.ndarray:
        """Map `positions` to the next wavelet matrix level, which orders zeros before ones."""
        ones = self.rank(positions)
        return np.where(bit, self.zeros + ones, positions - ones)


class FMIndex:
    """An FM-index over a sequence of positive symbols. A *row* is an index into its suffix array.

    Wavelet tree levels start at the least significant bit, so the leaves are in symbol order. A
    full descent therefore computes the LF-mapping: the count of smaller symbols plus the rank.
    """

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % sample_every == 0
        self._size = len(symbols)
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]
        self._levels = []
        bwt = symbols[suffix_array - 1]
        for level in range(int(symbols.max()).bit_length()):
            bits = (bwt & (1 << level)) != 0
            self._levels.append(_RankBitVector(bits))
            bwt = np.concatenate((bwt.compress(~bits), bwt.compress(bits)))

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Find the half-open row range of each `symbols[end - length : end]` by backward search.

        The range is empty if the phrase does not occur. Negative symbols never match.
        """
        rows = np.repeat([[0], [self._size]], len(ends), axis=1)
        unknown_counts = counts_to_offsets(symbols < 0)
        rows[1, unknown_counts[ends] > unknown_counts[ends - lengths]] = 0
        active, num_matched = np.arange(len(ends)), 0
        while len(
            active := active[
                (rows[0, active] < rows[1, active]) & (lengths[active] > num_matched)
            ]
        ):
            num_matched += 1
            symbol = symbols[ends[active] - num_matched]
            ranges = rows[:, active]
            for level, bits in enumerate(self._levels):
                ranges = bits.descend(ranges, symbol >> level & 1)
            rows[:, active] = ranges
        return rows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's suffix start offset by following the LF-mapping to a sampled row."""
        starts = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._sampled[rows]
            starts[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            steps = steps + 1
            for bits in self._levels:
                rows = bits.descend(rows, bits[rows])
        return starts
