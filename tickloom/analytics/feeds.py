"""Feed health metrics computed from typed ticks: volume, latency, duplicates and frozen quotes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lead,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from tickloom.functions.clock import HOUR, MINUTE, SECOND, floor_to, micros_between
from tickloom.market import QUOTE_COLUMNS, SERIES_KEYS
from tickloom.operators.scan import SLICE, with_slice, within_slice_window
from tickloom.operators.staleness import with_previous_accepted

_SOURCE_KEYS = ("feed", *SERIES_KEYS)
# These give a rank error of 1/2000 for latency and a standard error of 0.8% for distinct counts.
_LATENCY_PERCENTILE_ACCURACY = 2_000
_SKETCH_BITS = 14


def _arrival_hour() -> Column:
    return floor_to("recv_ts", HOUR).alias("hour_ts")


def find_busiest_sources(ticks: DataFrame, min_share: float = 0.0025) -> DataFrame:
    """Find the (feed, instrument) pairs that account for at least `min_share` of all ticks.

    Counts are exact: key cardinality is low enough that each task's partial counts are no larger
    than a sketch would be.
    """
    counts = ticks.filter(isnotnull("instrument")).groupBy("feed", "instrument").count()
    total_ticks = counts.agg(F.sum("count")).scalar()
    return counts.filter(col("count") >= total_ticks * min_share).withColumnRenamed(
        "count", "ticks"
    )


def estimate_latency_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate quantiles of latency (arrival time minus quote time) per feed and arrival hour."""
    latency = micros_between("ts", "recv_ts")
    probabilities = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
    quantiles = percentile_approx(
        latency, list(probabilities.values()), _LATENCY_PERCENTILE_ACCURACY
    )
    return (
        ticks.filter(isnotnull("ts"))
        .groupBy("feed", _arrival_hour())
        .agg(
            count("*").alias("ticks"),
            count_if(latency < 0).alias("ahead"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def estimate_distinct_quotes(quotes: DataFrame) -> DataFrame:
    """Estimate distinct quote counts per (feed, hour), per feed and per hour in a single scan."""
    sketches = quotes.groupBy("feed", _arrival_hour()).agg(
        count("*").alias("ticks"),
        hll_sketch_agg(xxhash64(*QUOTE_COLUMNS), _SKETCH_BITS).alias("sketch"),
    )

    def estimate_distinct_by(key: str) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("sketch").over(Window.partitionBy(key))
        )

    return sketches.select(
        "feed",
        "hour_ts",
        "ticks",
        hll_sketch_estimate("sketch").alias("quotes"),
        estimate_distinct_by("feed").alias("feed_quotes"),
        estimate_distinct_by("hour_ts").alias("hour_quotes"),
    )


def attribute_stale_quotes(quotes: DataFrame) -> DataFrame:
    """Aggregate stale quote counts and lag by source feed and the feed that blocked them."""
    lag = micros_between("ts", "previous.ts")
    return (
        with_previous_accepted(quotes, "feed", "recv_ts")
        .filter(lag > 0)
        .groupBy("feed", col("previous.feed").alias("blocking_feed"))
        .agg(
            count("*").alias("stale"),
            count_if(lag <= SECOND).alias("within_second"),
            count_if(col("previous.ts") > col("previous.recv_ts")).alias(
                "blocker_ahead"
            ),
            F.max(lag).alias("max_lag_us"),
        )
    )


def compute_feed_dependence(accepted: DataFrame) -> DataFrame:
    """Count the bars each feed contributes to, closes, and is the only source of, per instrument."""
    bar_window = Window.partitionBy(*SERIES_KEYS, "minute")
    contributions = (
        accepted.groupBy(*SERIES_KEYS, floor_to("ts", MINUTE).alias("minute"), "feed")
        .agg(F.max("seq").alias("seq"))
        .withColumns(
            {
                "feeds": count("*").over(bar_window),
                "closing_seq": F.max("seq").over(bar_window),
            }
        )
    )
    return contributions.groupBy("feed", "instrument").agg(
        count("*").alias("bars"),
        count_if(col("seq") == col("closing_seq")).alias("closed"),
        count_if(col("feeds") == 1).alias("alone"),
    )


def find_constant_price_runs(
    quotes: DataFrame, min_ticks: int = 5, min_duration: int = 10 * SECOND
) -> DataFrame:
    """Find runs of unchanged bid and ask prices per feed and series.

    A run must have at least `min_ticks` ticks and last at least `min_duration`. Runs are detected
    within each slice first. Only a slice's first and last runs can cross its boundaries, so only
    those are compared with runs from the source's other slices.
    """
    slice_window = within_slice_window(_SOURCE_KEYS)
    single_tick_runs = with_slice(quotes).withColumns(
        {
            "first_seq": col("seq"),
            "started_at": col("recv_ts"),
            "ticks": lit(1),
            "opens_slice": isnull(F.lag("seq").over(slice_window)),
            "closes_slice": isnull(lead("seq").over(slice_window)),
        }
    )
    is_interior = ~col("opens_slice") & ~col("closes_slice")
    is_frozen = (col("ticks") >= min_ticks) & (
        micros_between("started_at", "recv_ts") >= min_duration
    )
    slice_runs = _merge_adjacent_runs(single_tick_runs, SLICE, lit(True)).filter(
        ~is_interior | is_frozen
    )
    slice_runs = slice_runs.withColumn("inner_run", when(is_interior, col("seq")))
    runs = _merge_adjacent_runs(slice_runs, "inner_run", col("opens_slice")).filter(
        is_frozen
    )
    return runs.select(
        *_SOURCE_KEYS,
        "first_seq",
        col("seq").alias("last_seq"),
        "started_at",
        col("recv_ts").alias("ended_at"),
        "ticks",
        "bid",
        "ask",
    )


def _merge_adjacent_runs(
    runs: DataFrame, partition_col: str, can_merge: Column
) -> DataFrame:
    """Merge each run into the previous one if `can_merge` is true and their prices match.

    Runs are partitioned by source and `partition_col`.
    """
    run_window = Window.partitionBy(*_SOURCE_KEYS, partition_col).orderBy("seq")
    prices = struct("bid", "ask")
    return (
        runs.withColumn(
            "is_new", ~can_merge | (prices != F.lag(prices).over(run_window))
        )
        .withColumn("run", count_if("is_new").over(run_window))
        .groupBy(*_SOURCE_KEYS, partition_col, "run", "bid", "ask")
        .agg(
            *(F.min(name).alias(name) for name in ("first_seq", "started_at")),
            *(F.max(name).alias(name) for name in ("seq", "recv_ts")),
            *(bool_or(name).alias(name) for name in ("opens_slice", "closes_slice")),
            F.sum("ticks").alias("ticks"),
        )
    )
