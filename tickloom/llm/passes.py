"""Run a large shuffle in multiple passes to limit peak disk usage.

Every row belongs to exactly one pass, so the number of passes does not affect the result.
"""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from tickloom.llm.tables import Materializer
from tickloom.session import estimate_size_bytes

_PASSES = 3
# Below this size, the overhead of extra jobs outweighs the disk savings.
_ONE_PASS_BYTES = 256 * 2**20


class PassSpec(NamedTuple):
    """One of `total` passes, identified by its zero-based `number`."""

    number: int
    total: int

    def takes(self, hashes: Column | np.ndarray) -> Column | np.ndarray:
        """Return a boolean mask of the 64-bit `hashes` assigned to this pass."""
        return (hashes % self.total + self.total) % self.total == self.number


def estimate_num_passes(docs: DataFrame) -> int:
    """Return the number of passes for a shuffle roughly the size of `docs`."""
    return _PASSES if estimate_size_bytes(docs) > _ONE_PASS_BYTES else 1


def run_in_passes(
    build_pass: Callable[[PassSpec], DataFrame], passes: int, materialize: Materializer
) -> DataFrame:
    """Union all passes, materializing each to free its shuffle files before the next starts."""
    return reduce(
        DataFrame.union,
        (materialize(build_pass(PassSpec(n, passes))) for n in range(passes)),
    )
