"""Document fingerprints using consistent weighted sampling (weighted MinHash).

Each text is treated as a bag of words weighted by term frequency. Each sample selects a word and a
quantised weight. The collision probability for two texts equals their generalised Jaccard
similarity: the sum of the minimum counts divided by the sum of the maximum counts. See Ioffe,
"Improved consistent sampling, weighted minhash and L1 sketching".
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    array_size,
    arrow_udf,
    col,
    length,
    lit,
    regexp_extract_all,
    try_divide,
    zip_with,
)

from tickloom.llm.shingles import Bags, shingle_bags
from tickloom.llm.words import combine, chunk_slices

_DIGITS_PER_SAMPLE = 8
_QUANTILE_LEVELS = 2**16


def with_fingerprints(docs: DataFrame, samples: int = 64) -> DataFrame:
    """Add a `fingerprint` column computed from `text`. Ids and duplicate rows do not affect it."""
    return docs.withColumn("fingerprint", compute_fingerprint(col("text"), samples))


def compute_fingerprint(text: Column, samples: int = 64) -> Column:
    """Return a fingerprint with eight hex digits per sample that depends only on the full text.

    Words are split on ASCII whitespace, with A-Z lowercased. Null, empty and blank texts share one
    fingerprint, which differs from that of any text containing words.
    """
    if samples < 1:
        raise ValueError("a fingerprint needs at least one sample")
    gamma_quantiles = _compute_gamma_quantiles()

    @arrow_udf("string")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        bag_chunks = (shingle_bags(texts[chunk], 1) for chunk in chunk_slices(texts))
        signatures = (
            row
            for bags in bag_chunks
            for row in _compute_signatures(bags, samples, gamma_quantiles)
        )
        return pa.array([row.tobytes().hex() for row in signatures], pa.string())

    return fingerprint_udf(text)


def estimate_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null."""
    sample_pattern = lit("." * _DIGITS_PER_SAMPLE)
    left_samples, right_samples = (
        regexp_extract_all(side, sample_pattern, 0) for side in (left, right)
    )
    matches = array_remove(
        zip_with(left_samples, right_samples, lambda a, b: a == b), False
    )
    return try_divide(array_size(matches) * _DIGITS_PER_SAMPLE, length(left))


def _compute_gamma_quantiles() -> np.ndarray:
    """Build an inverse CDF lookup table for sampling Gamma(2, 1) from 16 random bits."""
    grid = np.linspace(0, 16, 2**18)
    cdf = 1 - (1 + grid) * np.exp(-grid)
    return np.interp(
        (np.arange(_QUANTILE_LEVELS) + 0.5) / _QUANTILE_LEVELS, cdf, grid
    ).astype(np.float32)


def _compute_signatures(
    bags: Bags, samples: int, gamma_quantiles: np.ndarray
) -> np.ndarray:
    """Return a 32-bit hash of the selected word and quantised weight for each text and sample."""
    # Random draws depend only on the word and its weight, so texts in a chunk can share them.
    terms, inverse = np.unique(combine(bags.names, bags.counts), return_inverse=True)
    term_ids = np.arange(len(terms))
    entry_indices = np.empty(len(terms), np.int64)
    entry_indices[inverse] = np.arange(len(inverse))
    word_hashes = bags.names[entry_indices]
    # Compute logs in float64 and round to float32 so that results are reproducible across CPUs.
    log_weights = np.log(bags.counts[entry_indices]).astype(np.float32)
    log_gamma = np.log(gamma_quantiles, dtype=np.float64).astype(np.float32)

    signatures = np.empty((len(bags), samples), ">u4")
    for sample in range(samples):
        random_bits = combine(word_hashes, sample)
        draws = random_bits.view("<u2").reshape(-1, 4).T
        step_size = gamma_quantiles.take(draws[0])
        offset = draws[1] / np.float32(_QUANTILE_LEVELS)
        steps = np.floor(log_weights / step_size + offset)
        log_scores = log_gamma.take(draws[2]) - step_size * (steps - offset + 1)
        # Term ids follow hash order, so ties are broken consistently across chunks.
        sort_keys = (log_scores * 2**24).astype(np.int64) << 32 | term_ids
        selected = np.minimum.reduceat(sort_keys.take(inverse), bags.bounds[:-1]) & (
            2**32 - 1
        )
        signatures[:, sample] = combine(random_bits[selected], steps[selected]) >> 32
    return signatures
