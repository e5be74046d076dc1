"""Stale quote filtering: drop any quote older than the last accepted quote of its series.

Equal timestamps are accepted, and the rule applies across all feeds. Two properties make it cheap
to apply in parallel:

* A stale quote never advances the high-water mark, so the last accepted timestamp is the running
  maximum of `ts`.
* The last accepted quote in any sequence is the one with the highest `(ts, seq)`. Queries that need
  only the latest value can therefore aggregate without checking each quote for staleness.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tickloom.market import SERIES_KEYS
from tickloom.operators.scan import highest, with_running_aggregates


def acceptance_rank(*payload_cols: str) -> Column:
    """Return a struct whose maximum over a series' quotes is its last accepted quote."""
    return struct("ts", "seq", *payload_cols)


def mark_stale(quotes: DataFrame, initial_state: DataFrame | None = None) -> DataFrame:
    """Add the `stale` flag. A row with a null `ts` gets a null flag and does not affect other rows.

    `initial_state` holds each series' latest `ts` before these quotes.
    """
    with_max_ts = with_running_aggregates(
        quotes, SERIES_KEYS, {"newest_ts": highest(col("ts"))}, seed=initial_state
    )
    return with_max_ts.withColumn("stale", col("ts") < col("newest_ts")).drop(
        "newest_ts"
    )


def drop_stale(quotes: DataFrame, initial_state: DataFrame | None = None) -> DataFrame:
    """Filter out stale quotes, leaving each series' `ts` non-decreasing in `seq` order."""
    return mark_stale(quotes, initial_state).filter(~col("stale")).drop("stale")


def with_previous_accepted(quotes: DataFrame, *payload_cols: str) -> DataFrame:
    """Add a `previous` struct with `ts`, `seq` and `payload_cols` of the series' prior accepted quote."""
    previous = highest(acceptance_rank(*payload_cols))
    return with_running_aggregates(
        quotes, SERIES_KEYS, {"previous": previous}, inclusive=False
    )


def last_accepted(quotes: DataFrame) -> DataFrame:
    """Return `ts`, `seq`, `recv_ts` and `mid` of each series' last accepted quote."""
    last = F.max(acceptance_rank("recv_ts", "mid")).alias("last")
    return quotes.groupBy(*SERIES_KEYS).agg(last).select(*SERIES_KEYS, "last.*")
