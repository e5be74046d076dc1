"""Lead-lag analysis: which feeds lead price moves and which follow them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    asinh,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    least,
    lit,
    log,
    max_by,
    percentile,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tickloom.functions.clock import SECOND, floor_to
from tickloom.functions.prices import is_tradable
from tickloom.market import SERIES_KEYS
from tickloom.operators.scan import highest, lowest, with_running_aggregates
from tickloom.scratch import materialize

# Scale of the asinh transform, which is roughly linear below this and logarithmic above. It limits
# the influence of a few bad prices without clipping any move.
_BASIS_POINT = 1e-4
# Neighbouring ticks are compared with each other, so only time blocks are treated as independent.
_BLOCK = 10 * SECOND


def price_leadership(quotes: DataFrame, significance: float = 3.0) -> DataFrame:
    """Measure how well each feed anticipates the other feeds' next move, per instrument.

    Each tradable quote is compared with the other feeds' previous and next prices. `anticipation`
    is the robust slope, from 0 to 1, of its gap from the previous price against that move: 1 if the
    feed already reflects the whole move, 0 if it reflects none of it, and 0.5 if it moves in step
    with the others. Quote noise is symmetric, so it does not count as a lead.

    `lead_score` is the stronger of two t-statistics: this feed's bias towards the others' next
    price, and the others' bias towards this feed's previous price. `role` is `leader` above
    `significance`, `follower` below `-significance`, and `neutral` otherwise. `discovery_share` is
    the feed's share of the instrument's ticks weighted by anticipation, and `contribution` is its
    share of the anticipated moves. Both are null if no two feeds quote the same series.
    """
    grouped_quotes = quotes.filter(is_tradable()).groupBy(
        *SERIES_KEYS, "recv_ts", "feed"
    )
    levels = grouped_quotes.agg(
        count("*").alias("ticks"), log(max_by("mid", "seq")).alias("level")
    )
    quotes_by_ts = levels.groupBy(*SERIES_KEYS, "recv_ts").agg(
        sort_array(collect_list(struct("feed", "ticks", "level"))).alias("quotes")
    )
    feed_quotes = _with_neighbours(quotes_by_ts).select("*", inline("quotes"))
    feed_quotes = feed_quotes.withColumns(
        {side: _other_feed_quotes(side) for side in ("before", "after")}
    )

    before = _mean_level("before")
    after = _mean_level("after")
    move = after - before
    gap = col("level") - before
    lead_signal = asinh((gap - move / 2) * move / _BASIS_POINT**2)
    move_fraction = F.round(
        least(greatest(try_divide(gap, move), lit(0.0)), lit(1.0)), 2
    )
    weight = coalesce(
        F.round(1_000 * asinh(F.abs(move) / _BASIS_POINT)).cast("bigint"), lit(0)
    )
    peer_feeds = array_union("before.feed", "after.feed")
    sole_peer = when(size(peer_feeds) == 1, peer_feeds[0])
    metrics = (
        lead_signal.alias("lean"),
        move_fraction.alias("made"),
        weight.alias("weight"),
        sole_peer.alias("rival"),
    )
    observations = materialize(
        feed_quotes.select("instrument", "feed", "recv_ts", "ticks", *metrics)
    )

    slopes = observations.groupBy("instrument", "feed").agg(
        F.sum("ticks").alias("ticks"),
        percentile("made", 0.5, col("weight")).alias("anticipation"),
        F.sum(col("made") * col("weight")).alias("anticipated"),
    )

    def instrument_share(amount: Column) -> Column:
        return try_divide(amount, F.sum(amount).over(Window.partitionBy("instrument")))

    score = col("lead_score")
    role = when(score > significance, "leader").when(score < -significance, "follower")
    return slopes.join(_lead_scores(observations), ["instrument", "feed"]).select(
        "instrument",
        "feed",
        "ticks",
        instrument_share(col("ticks")).alias("tick_share"),
        "anticipation",
        instrument_share(col("anticipated")).alias("contribution"),
        instrument_share(col("ticks") * zeroifnull("anticipation")).alias(
            "discovery_share"
        ),
        score,
        role.otherwise("neutral").alias("role"),
    )


def _lead_scores(observations: DataFrame) -> DataFrame:
    """Score each feed in both directions, as a lead is clearest against the less noisy side."""
    sides = posexplode(array("feed", "rival")).alias("is_rival", "feed")
    lead_signal = col("lean") * (1 - 2 * col("is_rival"))
    t_statistic = zeroifnull(try_divide(F.sum("lean"), sqrt(F.sum(F.pow("lean", 2)))))
    return (
        observations.select("instrument", "recv_ts", "lean", sides)
        .groupBy("instrument", "feed", "is_rival", floor_to("recv_ts", _BLOCK))
        .agg(F.sum(lead_signal).alias("lean"))
        .groupBy("instrument", "feed", "is_rival")
        .agg(t_statistic.alias("t"))
        .groupBy("instrument", "feed")
        .agg(
            max_by("t", struct(F.round(F.abs("t"), 9), "is_rival")).alias("lead_score")
        )
    )


def _with_nearest_quotes(df: DataFrame, **quote_columns: Column) -> DataFrame:
    """Add the previous non-null value of the first of `quote_columns` and the next of the second."""
    for (name, value), backward in zip(
        quote_columns.items(), (False, True), strict=True
    ):
        timestamped = when(value.isNotNull(), struct("recv_ts", value.alias("quotes")))
        aggregates = {name: (lowest if backward else highest)(timestamped)}
        df = with_running_aggregates(
            df,
            SERIES_KEYS,
            aggregates,
            order=["recv_ts"],
            inclusive=False,
            backward=backward,
        )
        df = df.withColumn(name, col(name)["quotes"])
    return df


def _with_neighbours(df: DataFrame) -> DataFrame:
    """Add the quotes at the previous (`before`) and next (`after`) arrival timestamps.

    `beyond_before` and `beyond_after` hold the nearest quotes from a different set of feeds.
    """
    quotes = col("quotes")
    adjacent = materialize(
        _with_nearest_quotes(materialize(df), before=quotes, after=quotes)
    )
    run_boundaries = {
        f"beyond_{side}": when(col(side)["feed"] != quotes["feed"], col(side))
        for side in ("before", "after")
    }
    return _with_nearest_quotes(adjacent, **run_boundaries)


def _other_feed_quotes(side: str) -> Column:
    """Return the other feeds' quotes at the nearest timestamp on `side` that has any."""
    is_own_feed_only = col(side)["feed"] == array("feed")
    nearest = when(is_own_feed_only, col(f"beyond_{side}")).otherwise(col(side))
    return F.filter(nearest, lambda quote: quote["feed"] != col("feed"))


def _mean_level(side: str) -> Column:
    level_sum = aggregate(f"{side}.level", lit(0.0), lambda acc, level: acc + level)
    return level_sum / size(side)
