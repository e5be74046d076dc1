"""Probability Jaccard similarity of weighted bags, and ProbMinHash signatures that estimate it.

For weights x and y, it is the sum over shared elements i of 1 / sum_j max(x_j / x_i, y_j / y_i).
If no element repeats, this reduces to standard Jaccard similarity. See Ertl, "ProbMinHash: a class
of locality-sensitive hash algorithms for the (probability) Jaccard similarity".
"""

import numpy as np

from tickloom.llm.shingles import Bags
from tickloom.llm.words import combine


def compute_signatures(bags: Bags, num_registers: int) -> np.ndarray:
    """Compute a signature per bag. Two bags' registers match with probability equal to similarity.

    Each element generates arrivals from a Poisson process whose rate is its count, and each arrival
    is assigned to a random register. A register keeps the element with the earliest arrival. An
    element stops once it can no longer update any register of its bag, so most elements of a long
    text need only one or two draws.
    """
    min_times = np.full(len(bags) * num_registers, np.inf)
    signatures = np.zeros(len(bags) * num_registers, np.uint64)
    hashes = bags.names
    rates = bags.counts
    bag_indices = bags.owners()
    last_times, num_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        # Short texts have few elements that each need many arrivals, so draw in growing batches.
        batch_size = 1 + num_draws // 3
        bits = combine(
            hashes, np.arange(num_draws, num_draws + batch_size)[:, None]
        ).view(np.int64)
        intervals = -np.log(((bits & (2**40 - 1)) + 0.5) / 2**40) / rates
        times = last_times + np.cumsum(intervals, axis=0)
        registers = bag_indices * num_registers + (
            (bits >> 40 & (2**24 - 1)) * num_registers >> 24
        )
        np.minimum.at(min_times, registers.ravel(), times.ravel())
        min_indices = np.flatnonzero(times == min_times[registers])
        signatures[registers.ravel()[min_indices]] = hashes[min_indices % len(hashes)]

        stop_times = min_times.reshape(-1, num_registers).max(axis=1)
        active = np.flatnonzero(times[-1] < stop_times[bag_indices])
        hashes = hashes[active]
        rates = rates[active]
        bag_indices = bag_indices[active]
        last_times = times[-1, active]
        num_draws += batch_size
    return signatures.reshape(-1, num_registers)


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive registers in each signature to a 64-bit key."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for column in signatures.reshape(len(signatures), num_bands, -1).transpose(2, 0, 1):
        keys = combine(keys, column)
    return keys.view(np.int64)


def similarity(bags: Bags, left_index: int, right_index: int) -> float:
    """Compute the exact probability Jaccard similarity of two bags."""
    left = bags.entries(left_index)
    right = bags.entries(right_index)
    positions = np.searchsorted(bags.names[right], bags.names[left])
    is_shared = bags.names[right].take(positions, mode="clip") == bags.names[left]
    x = bags.counts[left][is_shared]
    y = bags.counts[right][positions[is_shared]]
    # When sorted by x / y, the maximum is the y term up to element i and the x term after it.
    by_ratio = np.argsort(x / y)
    x, y = x[by_ratio], y[by_ratio]
    x_suffix_sum = bags.counts[left].sum() - np.cumsum(x)
    y_prefix_sum = bags.counts[right].sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def similarity_upper_bound(
    left_overlap: np.ndarray, right_overlap: np.ndarray
) -> np.ndarray:
    """Return the maximum possible similarity, given the shared elements' fraction of each bag."""
    product = left_overlap * right_overlap
    return np.divide(
        product,
        left_overlap + right_overlap - product,
        out=np.zeros_like(product),
        where=product > 0,
    )
