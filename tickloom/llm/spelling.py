"""Score out-of-vocabulary words for a language model by their shape and spelling.

A word shape combines the character classes of the first and last byte with a length bucket.
Spelling is a byte bigram model that includes the surrounding spaces. Both are fitted on the
distinct words of the trusted corpus, because unseen words resemble rare words, not frequent ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.ngrams import (
    COUNT_BATCH_BYTES,
    SPECIAL_TOKENS,
    WEIGHT_UNIT,
    is_special_token,
    encode_tokens,
)
from tickloom.llm.words import (
    WHITESPACE_TABLE,
    TokenizedTexts,
    chunk_slices,
    concat_ranges,
)

_LENGTH_CLASSES = 4
# Character classes: lowercase and other bytes, uppercase, digits, then one per punctuation mark.
_BASE_CHAR_CLASSES = 3
_NUM_CHAR_CLASSES = _BASE_CHAR_CLASSES + len(punctuation)
_NUM_SHAPES = (_BASE_CHAR_CLASSES + 1) * _NUM_CHAR_CLASSES * _LENGTH_CLASSES
_NUM_BYTE_PAIRS = 256 * 256


@dataclass(frozen=True)
class SpellingModel:
    """Log-probabilities of word `shapes`, byte `pairs` and an unseen special token (`mark`).

    Values are in weight units. A special token scores as an average word with an unseen shape.
    """

    shapes: np.ndarray
    pairs: np.ndarray
    mark: int

    def weights(self, words: TokenizedTexts, word_tokens: np.ndarray) -> np.ndarray:
        """Return the out-of-vocabulary log-probability of each word's token, in weight units."""
        pairs = np.ndarray(len(words.data) - 1, ">u2", words.data, strides=1)
        edges = np.stack((words.starts, words.ends), axis=1).ravel()
        log_probs = (
            np.add.reduceat(self.pairs[pairs], edges)[::2]
            + self.shapes[_word_shapes(words)]
        )
        log_probs += self.pairs.reshape(256, 256)[ord(" ")][words.data[words.starts]]
        return np.where(is_special_token(word_tokens), self.mark, log_probs)

    def of_vocabulary(self, vocabulary: DataFrame) -> DataFrame:
        """Return the `token` and out-of-vocabulary weight (`new`) of each `word`."""

        def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for words in _iter_word_chunks(batches):
                tokens = encode_tokens(words)
                yield pa.record_batch(
                    {"token": tokens, "new": self.weights(words, tokens)}
                )

        return vocabulary.mapInArrow(score_words, "token long, new long")


def distinct_words(texts: DataFrame) -> DataFrame:
    """Return one row for each distinct `word` in the `text` column."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"], COUNT_BATCH_BYTES):
                words = (
                    TokenizedTexts(batch["text"][chunk], WHITESPACE_TABLE)
                    .spellings()
                    .unique()
                )
                yield pa.record_batch({"word": words.cast(pa.binary())})

    return texts.select("text").mapInArrow(tokenize, "word binary").distinct()


def fit_spelling_model(vocabulary: DataFrame) -> SpellingModel:
    """Fit a spelling model on `word`, with add-one smoothing so no word has zero probability."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _iter_word_chunks(batches):
            freqs = np.bincount(
                np.concatenate(
                    (_byte_pairs(words), _NUM_BYTE_PAIRS + _word_shapes(words))
                )
            )
            yield pa.record_batch(
                {"slot": np.flatnonzero(freqs), "count": freqs[freqs > 0]}
            )

    slots = vocabulary.mapInArrow(count_features, "slot long, count long").groupBy(
        "slot"
    )
    rows = slots.agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(_NUM_BYTE_PAIRS + _NUM_SHAPES)
    counts[rows["slot"].to_numpy()] = rows["count"].to_numpy()
    pairs = counts[:_NUM_BYTE_PAIRS].reshape(256, 256)
    shapes = counts[_NUM_BYTE_PAIRS:]

    pair_log_probs = np.log((pairs + 1) / (pairs + 1).sum(axis=1, keepdims=True))
    unseen_shape_log_prob = -np.log(shapes.sum() + _NUM_SHAPES + len(SPECIAL_TOKENS))
    mean_word_log_prob = (pairs * pair_log_probs).sum() / max(1, shapes.sum())
    special_weight = int(_units(unseen_shape_log_prob + mean_word_log_prob))
    return SpellingModel(
        _units(np.log1p(shapes) + unseen_shape_log_prob),
        _units(pair_log_probs.ravel()),
        special_weight,
    )


def _iter_word_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenizedTexts]:
    for batch in batches:
        for chunk in chunk_slices(batch["word"], max_rows=len(batch)):
            yield TokenizedTexts(batch["word"][chunk], WHITESPACE_TABLE)


def _word_shapes(words: TokenizedTexts) -> np.ndarray:
    char_classes = np.zeros(256, np.int64)
    char_classes[ord("A") : ord("Z") + 1], char_classes[ord("0") : ord("9") + 1] = 1, 2
    char_classes[list(punctuation.encode())] = np.arange(
        _BASE_CHAR_CLASSES, _NUM_CHAR_CLASSES
    )
    class_pair = (
        np.minimum(char_classes[words.data[words.starts]], _BASE_CHAR_CLASSES)
        * _NUM_CHAR_CLASSES
    )
    class_pair += char_classes[words.data[words.ends - 1]]
    length_bucket = np.minimum((words.ends - words.starts) // 6, _LENGTH_CLASSES - 1)
    return class_pair * _LENGTH_CLASSES + length_bucket


def _byte_pairs(words: TokenizedTexts) -> np.ndarray:
    """Return the byte bigrams of all words in order. Index -1 wraps to a padding space."""
    second_idx = concat_ranges(words.starts, words.ends - words.starts + 1)
    return words.data[second_idx - 1].astype(np.int32) * 256 + words.data[second_idx]


def _units(nats: np.ndarray) -> np.ndarray:
    return np.rint(nats / WEIGHT_UNIT).astype(np.int64)
