"""Tokenize batches of texts into NumPy arrays for executor-side processing."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = 0x20
_WHITE_SPACE = b" \t\n\v\f\r"
_NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not bytes([byte]).isalnum())

# Byte translation tables for tokenization, which map every delimiter to a space.
WHITESPACE_TABLE = bytes.maketrans(_WHITE_SPACE, b" " * len(_WHITE_SPACE))
WHITESPACE_LOWER_TABLE = WHITESPACE_TABLE.lower()
ALPHANUMERIC_LOWER_TABLE = bytes.maketrans(
    _NOT_ALPHANUMERIC, b" " * len(_NOT_ALPHANUMERIC)
).lower()

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection that decorrelates similar inputs."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine each hash with another hash or a count into an order-sensitive 64-bit hash."""
    return mix64(
        first * GOLDEN_GAMMA + np.asarray(second).astype(np.uint64, copy=False)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at each `starts[i]`."""
    bounds = counts_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changed)


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that is true inside any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def chunk_slices(
    texts: pa.Array, max_bytes: int = 2**20, max_rows: int = 4096
) -> Iterator[slice]:
    """Yield slices of a batch that bound a task's memory use; individual texts are never split."""
    bounds = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop_by_bytes = (
            int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1
        )
        stop = min(max(stop_by_bytes, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def encode_with_terminator(
    texts: pa.Array, terminator: bytes
) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 texts, each followed by `terminator`, and their offsets."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = counts_to_offsets(pc.binary_length(encoded).to_numpy() + len(terminator))
    return terminator.join([*encoded.to_pylist(), b""]), bounds


def code_points_before(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets in UTF-8 `data` to code point offsets."""
    continuations = np.flatnonzero((data & 0xC0) == 0x80)
    return offsets - np.searchsorted(continuations, offsets)


def group_into_lists(
    values: pa.Array, row_idx: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group `values`, which must be sorted by `row_idx`, into one list per row."""
    offsets = np.searchsorted(row_idx, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class TokenizedTexts:
    """A batch's words, indexed consecutively; text `i` spans `bounds[i]` to `bounds[i + 1]`."""

    def __init__(self, texts: pa.Array, translation_table: bytes):
        joined, self._text_starts = encode_with_terminator(texts, b" ")
        # The padding allows an eight-byte load from any position in a word.
        self.data = np.frombuffer(
            joined.translate(translation_table) + b" " * 8, np.uint8
        )
        edges = np.flatnonzero(np.diff(self.data != _SPACE, prepend=False))
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integers or flags for each text."""
        return np.diff(counts_to_offsets(values)[self.bounds])

    def spellings(self) -> pa.Array:
        """Return the bytes of each word."""
        parts = counts_to_offsets(
            self.ends - self.starts
        ), self.data.tobytes().translate(None, b" ")
        buffers = [None, *map(pa.py_buffer, parts)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def names(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, deterministic across tasks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        hashes = mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_idx = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_tail_blocks)
        offset = 8 * concat_ranges(np.ones_like(long_idx), n_tail_blocks)
        tail_blocks = blocks[self.starts[word_idx] + offset]
        tail_blocks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        np.add.at(hashes, word_idx, combine(tail_blocks, offset))
        return combine(hashes, lengths)

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return, for each text, the code point span of each run of words selected by `mask`."""
        is_boundary = np.zeros(len(self) + 1, bool)
        is_boundary[self.bounds] = True
        is_boundary[1:-1] |= mask[1:] != mask[:-1]
        first = np.flatnonzero(mask & is_boundary[:-1])
        last = np.flatnonzero(mask & is_boundary[1:])
        text_idx = self.owners(first)
        offsets = np.stack(
            (self._text_starts[text_idx], self.starts[first], self.ends[last])
        )
        text_start, start, end = code_points_before(self.data, offsets).astype(np.int32)
        spans = to_struct_array(start=start - text_start, end=end - text_start)
        return group_into_lists(spans, text_idx, len(self.counts))
