"""Texts as n-grams of tokens. A word's token is its 64-bit hash, so there is no vocabulary to fill.

An n-gram has one field for the predicted token and then its context, latest first. Its key is a
hash of those fields, so n-grams of all orders can share one table.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from tickloom.llm.passes import PassSpec
from tickloom.llm.words import (
    WHITESPACE_TABLE,
    TokenizedTexts,
    counts_to_offsets,
    chunk_slices,
    concat_ranges,
)

# Weights are whole multiples of this many nats, so that they add up alike in any order.
WEIGHT_UNIT = 2.0**-10

BEGIN, END = 1, 2
_REPEAT_TOKENS = 64
SPECIAL_TOKENS = range(END, END + _REPEAT_TOKENS + 1)

COUNT_BATCH_BYTES = 4 * 2**20

# The primes of XXH64, and the seed that `xxhash64` starts from.
_PRIME_1 = 0x9E3779B185EBCA87
_PRIME_2 = 0xC2B2AE3D27D4EB4F
_PRIME_3 = 0x165667B19E3779F9
_PRIME_4 = 0x85EBCA77C2B2AE63
_PRIME_5 = 0x27D4EB2F165667C5
_SEED = 42


def ngram_columns(length: int) -> list[str]:
    """The columns of an n-gram of `length` tokens."""
    return [f"token_{back}" for back in range(length)]


def encode_tokens(words: TokenizedTexts) -> np.ndarray:
    """The token of each word.

    A word's n-th repetition in a row is the n-th repeat mark, so stuttering text is improbable
    whatever word it repeats.
    """
    names = words.names().view(np.int64)
    run_start = np.arange(len(words) + 1)
    run_start[1:-1] *= names[1:] != names[:-1]
    run_start[words.bounds] = words.bounds
    repeats = np.arange(len(words)) - np.maximum.accumulate(run_start[:-1])
    return np.where(repeats, END + np.minimum(repeats, _REPEAT_TOKENS), names)


def is_special_token(word_tokens: np.ndarray) -> np.ndarray:
    """Which tokens stand for a repetition or an end, and so have no spelling."""
    return (word_tokens >= SPECIAL_TOKENS.start) & (word_tokens < SPECIAL_TOKENS.stop)


def ngrams(word_tokens: np.ndarray, counts: np.ndarray, order: int) -> list[np.ndarray]:
    """The n-grams of texts of `counts` words in turn, as one array for each field.

    A text has the n-gram of only begin marks, which predicts nothing, then one for each word and
    one for its end.
    """
    origins = counts_to_offsets(counts + order + 1)
    stream = np.full(origins[-1], BEGIN)
    stream[concat_ranges(origins[:-1] + order, counts)] = word_tokens
    stream[origins[1:] - 1] = END
    last = concat_ranges(origins[:-1] + order - 1, counts + 2)
    return [stream[last - back] for back in range(order)]


def ngram_key(gram: Sequence[str]) -> Column:
    """The 63-bit key of the n-gram in these columns."""
    return shiftrightunsigned(xxhash64(*gram), 1)


def suffix_keys(grams: Sequence[np.ndarray]) -> list[np.ndarray]:
    """The `ngram_key` of the last token of each n-gram, of the last two, and so on up to all."""
    keys = []
    name = np.full(len(grams[0]), _SEED, np.uint64)
    for field in grams:
        mixed = field.view(np.uint64) * _PRIME_2
        name += _PRIME_5 + 8
        name ^= (mixed << 31 | mixed >> 33) * _PRIME_1
        name = (name << 27 | name >> 37) * _PRIME_1 + _PRIME_4
        for shift, prime in ((33, _PRIME_2), (29, _PRIME_3)):
            name ^= name >> shift
            name *= prime
        name ^= name >> 32
        keys.append((name >> 1).view(np.int64))
    return keys


def ngram_counts(texts: DataFrame, order: int, turn: PassSpec) -> DataFrame:
    """How often (`count`) each longest n-gram occurs whose context ends in a token of `turn`."""
    names = ngram_columns(order)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunk_slices(batch["text"], COUNT_BATCH_BYTES):
                words = TokenizedTexts(batch["text"][part], WHITESPACE_TABLE)
                grams = ngrams(encode_tokens(words), words.counts, order)
                taken = np.flatnonzero((grams[0] != BEGIN) & turn.takes(grams[1]))
                grams = [field[taken] for field in grams]
                yield pa.record_batch(_partial_counts(grams), [*names, "count"])

    schema = ", ".join(f"{name} long" for name in [*names, "count"])
    counts = texts.select("text").mapInArrow(count, schema)
    return counts.groupBy(names).agg(F.sum("count").alias("count"))


def _partial_counts(grams: Sequence[np.ndarray]) -> list[np.ndarray]:
    """The fields of n-grams and their partial counts, in an order that compresses well.

    They are sorted by some bits of each field, so an n-gram may be left with several rows.
    """
    bits, rank = 63 // len(grams), 0
    for field in grams:
        rank = rank << bits | field & (2**bits - 1)
    ordered = np.stack(grams).take(np.argsort(rank), axis=1)
    fresh = np.ones(len(rank), bool)
    fresh[1:] = (ordered[:, 1:] != ordered[:, :-1]).any(axis=0)
    starts = np.flatnonzero(fresh)
    return [*ordered.take(starts, axis=1), np.diff(starts, append=len(rank))]
