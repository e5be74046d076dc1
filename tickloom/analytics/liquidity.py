"""Liquidity analytics: bid-ask spreads, best bid and offer, and price quality per feed."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    explode,
    greatest,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lead,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from tickloom.analytics.medians import with_median_mid
from tickloom.functions.clock import HOUR, MINUTE, SECOND, floor_to
from tickloom.functions.prices import is_tradable, tradable_spread
from tickloom.market import PRICE_TYPE, SERIES_KEYS
from tickloom.session import estimate_num_partitions

SPREAD_SUMMARY_SCHEMA = (
    "instrument string, tenor string, hour_ts timestamp, ticks bigint, "
    f"min_spread {PRICE_TYPE}, max_spread {PRICE_TYPE}, sketch binary"
)

_PRICE_STEP = Decimal("0.00000001")
# Keeps the rank error of a spread sketch near 0.7%, at a few kilobytes each.
_SKETCH_SIZE = 400
# Small enough for a bigint bitmask to hold one bit per second of the bucket.
_TIME_BUCKET_SECONDS = 60
# Kept small because stored quotes grow many times over when decompressed and exploded per live second.
_BOOK_TASK_BYTES = 4 * 2**20


def build_spread_bars(accepted: DataFrame) -> DataFrame:
    """Aggregate tradable spreads and count anomalous ticks per series and minute."""
    bid = col("bid")
    ask = col("ask")
    spread = tradable_spread()
    return accepted.groupBy(*SERIES_KEYS, floor_to("ts", MINUTE).alias("minute")).agg(
        count("*").alias("ticks"),
        max_by(bid, "seq").alias("close_bid"),
        max_by(ask, "seq").alias("close_ask"),
        F.min(spread).alias("min_spread"),
        F.max(spread).alias("max_spread"),
        try_divide(F.sum(spread).cast("double"), count(spread)).alias("mean_spread"),
        count_if(bid > ask).alias("crossed"),
        count_if(bid == ask).alias("locked"),
        count_if(least(bid, ask) <= 0).alias("non_positive"),
    )


def summarize_hourly_spreads(quotes: DataFrame) -> DataFrame:
    """Build a mergeable summary of tradable spreads per series and arrival hour."""
    spread = tradable_spread()
    spread_steps = (spread * int(1 / _PRICE_STEP)).cast("bigint")
    by_hour = quotes.filter(is_tradable()).groupBy(
        *SERIES_KEYS, floor_to("recv_ts", HOUR).alias("hour_ts")
    )
    return by_hour.agg(
        count("*").alias("ticks"),
        F.min(spread).alias("min_spread"),
        F.max(spread).alias("max_spread"),
        kll_sketch_agg_bigint(spread_steps, _SKETCH_SIZE).alias("sketch"),
    )


def estimate_spread_quantiles(
    summaries: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Estimate spread percentiles per series by merging any selection of hourly summaries."""
    merged = summaries.groupBy(*SERIES_KEYS).agg(
        F.sum("ticks").alias("ticks"),
        F.min("min_spread").alias("min_spread"),
        F.max("max_spread").alias("max_spread"),
        kll_merge_agg_bigint("sketch", _SKETCH_SIZE).alias("sketch"),
    )
    quantile_steps = {
        f"p{percentile}": kll_sketch_get_quantile_bigint(
            "sketch", lit(percentile / 100)
        )
        for percentile in percentiles
    }
    spreads = {
        name: (steps * _PRICE_STEP).cast(PRICE_TYPE)
        for name, steps in quantile_steps.items()
    }
    return merged.withColumns(spreads).drop("sketch")


def compute_best_bid_offer(quotes: DataFrame, ttl_seconds: int = 10) -> DataFrame:
    """Compute the best live bid and ask across feeds, per series and second in which a quote arrives.

    A tradable quote is live for `ttl_seconds` whole seconds, or until its feed sends the next one.
    Each quote is replicated to every one-minute bucket in which it is live. Within a bucket, the
    `active` bitmask marks the seconds in which any quote arrived. The partition count scales with
    the input size, so the amount of data sorted per task does not grow.
    """
    second = col("second")
    latest_quotes = (
        quotes.filter(is_tradable())
        .groupBy(
            *SERIES_KEYS,
            "feed",
            unix_seconds(floor_to("recv_ts", SECOND)).alias("second"),
        )
        .agg(*(max_by(name, "seq").alias(name) for name in ("seq", "bid", "ask")))
    )

    bucket_start = col("stretch")
    expiry = second + (ttl_seconds - 1)
    arrival_bucket = second - pmod(second, _TIME_BUCKET_SECONDS)
    buckets = sequence(arrival_bucket, expiry, lit(_TIME_BUCKET_SECONDS))
    arrival_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), (second - bucket_start).cast("int")
    )
    active_mask = bit_or(when(second >= bucket_start, arrival_bit)).over(
        Window.partitionBy(*SERIES_KEYS, bucket_start)
    )
    replaced_at = lead(second).over(
        Window.partitionBy(*SERIES_KEYS, bucket_start, "feed").orderBy(second)
    )
    first_live = greatest(second, bucket_start)
    last_live = col("last_live")
    live_quotes = (
        latest_quotes.withColumn("stretch", explode(buckets))
        .repartition(
            estimate_num_partitions(quotes, _BOOK_TASK_BYTES),
            *SERIES_KEYS,
            bucket_start,
        )
        .withColumn("active", active_mask)
        .withColumn(
            "last_live",
            least(expiry, replaced_at - 1, bucket_start + (_TIME_BUCKET_SECONDS - 1)),
        )
        .withColumn(
            "at",
            explode(when(first_live <= last_live, sequence(first_live, last_live))),
        )
        .filter(bit_get("active", (col("at") - bucket_start).cast("int")) == 1)
    )

    highest_bid = F.min(struct(-col("bid"), "seq", "bid", "feed"))
    lowest_ask = F.min(struct("ask", "seq", "feed"))
    book = live_quotes.groupBy(
        *SERIES_KEYS, bucket_start, timestamp_seconds("at").alias("second_ts")
    ).agg(
        count("*").cast("int").alias("feeds"),
        highest_bid["bid"].alias("best_bid"),
        highest_bid["feed"].alias("bid_feed"),
        lowest_ask["ask"].alias("best_ask"),
        lowest_ask["feed"].alias("ask_feed"),
    )
    return book.drop("stretch").withColumn("crossed", col("best_bid") > col("best_ask"))


def build_price_scorecard(
    quotes: DataFrame, min_feeds: int = 3, tolerance: Decimal = Decimal("0.001")
) -> DataFrame:
    """Count how often each feed quotes the tightest spread or an outlier, per instrument.

    Feeds are compared per series and arrival minute. A tick is an outlier if its mid deviates from
    that group's median by more than the relative `tolerance`.
    """
    group_keys = [*SERIES_KEYS, "minute"]
    spread = tradable_spread()
    mid = col("mid")
    median = col("median")
    price_levels = (
        quotes.filter(is_tradable())
        .withColumn("minute", floor_to("recv_ts", MINUTE))
        .groupBy(*group_keys, "feed", "mid")
        .agg(
            count("*").alias("ticks"),
            F.min(spread).alias("spread"),
            F.sum(10_000 * spread.cast("double") / mid.cast("double")).alias(
                "spread_bp"
            ),
        )
    )
    outlier_ticks = when(
        F.abs(mid - median) > median * tolerance, col("ticks")
    ).otherwise(0)
    group_window = Window.partitionBy(*group_keys)
    feed_stats = (
        with_median_mid(price_levels, group_keys)
        .groupBy(*group_keys, "feed")
        .agg(
            F.sum("ticks").alias("ticks"),
            F.sum(outlier_ticks).alias("stray"),
            F.sum("spread_bp").alias("spread_bp"),
            F.min("spread").alias("spread"),
        )
        .withColumns(
            {
                "feeds": count("*").over(group_window),
                "best": F.min("spread").over(group_window),
            }
        )
    )
    return (
        feed_stats.filter(col("feeds") >= min_feeds)
        .groupBy("feed", "instrument")
        .agg(
            F.sum("ticks").alias("ticks"),
            count("*").alias("contests"),
            count_if(col("spread") == col("best")).alias("tightest"),
            F.sum("stray").alias("stray"),
            (F.sum("spread_bp") / F.sum("ticks")).alias("mean_spread_bp"),
        )
    )
