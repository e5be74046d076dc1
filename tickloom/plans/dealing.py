"""Pricing queries: spreads, best bid and offer, forwards, rate requests and cross rates."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import liquidity, network, pairs, pricing
from tickloom.plans import inputs, sql
from tickloom.scratch import new_scratch_path
from tickloom.sinks.tables import Table
from tickloom.sources.tables import read_table

_TERMS = "(VALUES ('SPOT', 0), ('1M', 30), ('2M', 60), ('3M', 90), ('1Y', 360)) term(tenor, days)"


def spread_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute spread bars with counts of crossed, locked and non-positive quotes."""
    return liquidity.build_spread_bars(inputs.accepted(spark, data_dir))


SPREAD_BARS_SQL = f"""
WITH {sql.TICK_STAGES}
SELECT instrument, tenor, minute, count(*) AS ticks,
       arg_max(bid, seq) AS close_bid, arg_max(ask, seq) AS close_ask,
       min(spread) AS min_spread, max(spread) AS max_spread, avg(spread) AS mean_spread,
       count(*) FILTER (bid > ask) AS crossed, count(*) FILTER (bid = ask) AS locked,
       count(*) FILTER (bid <= 0 OR ask <= 0) AS non_positive
FROM (SELECT *, if(0 < bid AND bid <= ask, ask - bid, NULL)::DECIMAL(18, 8) AS spread FROM accepted)
GROUP BY ALL"""


def spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly spread summaries and estimate each series' percentiles from them.

    The summaries are mergeable, so any range of hours can be queried without rescanning its ticks.
    """
    summaries = Table(
        spark,
        new_scratch_path(spark, "spread-summaries"),
        liquidity.SPREAD_SUMMARY_SCHEMA,
    )
    summaries.write(liquidity.summarize_hourly_spreads(inputs.quotes(spark, data_dir)))
    return liquidity.estimate_spread_quantiles(summaries.read())


def best_bid_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the best bid and ask across all feeds, per series and second.

    A quote stays live for ten seconds or until the feed's next quote. `crossed` means that one
    feed's bid exceeds another's ask.
    """
    return liquidity.compute_best_bid_offer(inputs.quotes(spark, data_dir))


BEST_BID_OFFER_SQL = f"""
WITH tradable AS (
    SELECT *, date_trunc('second', recv_ts) AS sent
    FROM {sql.VALID_TICKS} WHERE 0 < bid AND bid <= ask),
live AS (
    FROM (SELECT *, sent + to_seconds(unnest(range(10))) AS second_ts FROM tradable)
    QUALIFY seq = max(seq) OVER (PARTITION BY instrument, tenor, second_ts, feed))
SELECT instrument, tenor, second_ts, count(*)::INT AS feeds,
       max(bid) AS best_bid, arg_min(feed, (-bid, seq)) AS bid_feed,
       min(ask) AS best_ask, arg_min(feed, (ask, seq)) AS ask_feed, max(bid) > min(ask) AS crossed
FROM live GROUP BY ALL HAVING max(sent) = second_ts"""


def feed_price_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per instrument, how often each feed has the tightest spread or quotes an outlier.

    Only minutes in which at least three feeds quote a series are included, to ensure a consensus.
    """
    return liquidity.build_price_scorecard(inputs.quotes(spark, data_dir))


FEED_PRICE_SCORECARD_SQL = f"""
WITH entries AS (
    SELECT *, min(seq) OVER contest AS contest_id, min(ask - bid) OVER contest AS best,
           quantile_disc(mid, 0.5) OVER contest AS consensus
    FROM {sql.VALID_TICKS} WHERE 0 < bid AND bid <= ask
    WINDOW contest AS (PARTITION BY instrument, tenor, date_trunc('minute', recv_ts))
    QUALIFY count(DISTINCT feed) OVER contest >= 3)
SELECT feed, instrument, count(*) AS ticks, count(DISTINCT contest_id) AS contests,
       count(DISTINCT contest_id) FILTER (ask - bid = best) AS tightest,
       count(*) FILTER (abs(mid - consensus) > 0.001 * consensus) AS stray,
       avg(10000 * (ask - bid)::DOUBLE / mid::DOUBLE) AS mean_spread_bp
FROM entries GROUP BY ALL"""


def forward_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forward tick's points and annualized carry against the prevailing spot.

    Both are null until the instrument has a positive spot.
    """
    return pricing.compute_forward_points(inputs.quotes(spark, data_dir))


FORWARD_POINTS_SQL = f"""
WITH {sql.TICK_STAGES}
SELECT seq, ts, instrument, tenor, mid, spot,
       if(spot > 0, mid::DECIMAL(20, 9) - spot, NULL)::DECIMAL(20, 9) AS points,
       points::DOUBLE / spot::DOUBLE * (360 / days) AS carry
FROM accepted JOIN (SELECT seq, spot FROM curve_updates) USING (seq) JOIN {_TERMS} USING (tenor)
WHERE days > 0"""


def rate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the curve point for each tenor request as of the request time.

    Only ticks received strictly before the request are used. If there are none, the mid defaults
    to 0, as it does on a curve.
    """
    requests = read_table(spark, data_dir, "rate_requests")
    return pricing.look_up_rates(requests, inputs.quotes(spark, data_dir))


RATE_LOOKUP_SQL = f"""
WITH {sql.TICK_STAGES}
SELECT request_id, seq AS tick_seq, ts, coalesce(close, 0) AS mid
FROM {sql.REQUESTS} AS request ASOF LEFT JOIN last_of_instant AS tick
    ON tick.instrument = request.instrument AND tick.tenor = request.tenor AND asked_at > recv_ts
WHERE request.tenor IS NOT NULL"""


def broken_date_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each broken-date request (a date between tenors) from the curve as of the request time.

    `rate` is linearly interpolated between the points at `near_days` and `far_days`, and is null
    unless there is a point on each side.
    """
    requests = read_table(spark, data_dir, "rate_requests")
    return pricing.interpolate_broken_date_rates(
        requests, inputs.quotes(spark, data_dir)
    )


BROKEN_DATE_RATES_SQL = f"""
WITH {sql.TICK_STAGES},
asked AS (SELECT * EXCLUDE (tenor) FROM {sql.REQUESTS} WHERE days_out IS NOT NULL),
brackets AS (
    SELECT request_id,
           max(days) FILTER (days <= days_out) AS near_days,
           min(days) FILTER (days >= days_out) AS far_days,
           arg_max(close::DOUBLE, days) FILTER (days <= days_out) AS near_mid,
           arg_min(close::DOUBLE, days) FILTER (days >= days_out) AS far_mid
    FROM (FROM asked, {_TERMS}) AS request ASOF JOIN last_of_instant AS tick
        ON tick.instrument = request.instrument AND tick.tenor = request.tenor
        AND asked_at > recv_ts
    WHERE close > 0 GROUP BY request_id HAVING near_days <= far_days)
SELECT request_id, near_days, far_days,
       near_mid + (far_mid - near_mid) * (days_out - near_days) / greatest(far_days - near_days, 1)
           AS rate
FROM asked LEFT JOIN brackets USING (request_id)"""


def triangle_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each quoted cross rate with the rate implied by two other pairs, per minute.

    A `ratio` that deviates from 1 means that one of the three pairs is mispriced.
    """
    return pairs.compute_implied_cross_rates(inputs.bars(spark, data_dir))


TRIANGLE_CHECK_SQL = f"""
WITH {sql.TICK_STAGES},
pairs AS (
    SELECT *, instrument[1:3] AS base, instrument[4:6] AS counter
    FROM bars WHERE close > 0 AND {sql.IS_PAIR})
SELECT minute, ac.instrument, tenor, ab.counter AS via, ac.close,
       ab.close::DOUBLE * bc.close::DOUBLE AS implied, ac.close::DOUBLE / implied AS ratio
FROM pairs AS ac JOIN pairs AS ab USING (minute, tenor, base) JOIN pairs AS bc USING (minute, tenor)
WHERE bc.base = ab.counter AND bc.counter = ac.counter"""


def currency_blocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the currency graph formed by each minute's spot quotes.

    `bloc` identifies a component by its alphabetically first currency. If `has_main` is false, none
    of its currencies can be valued in the main currency for that minute.
    """
    return network.find_currency_components(inputs.accepted(spark, data_dir))


CURRENCY_BLOCS_SQL = f"""
WITH RECURSIVE links AS (
    WITH {sql.TICK_STAGES}
    SELECT minute, unnest([instrument[1:3], instrument[4:6]]) AS currency,
           unnest([instrument[4:6], instrument[1:3]]) AS other
    FROM bars WHERE tenor = 'SPOT' AND {sql.IS_PAIR}),
reach AS (
    FROM links
    UNION
    SELECT reach.minute, reach.currency, links.other
    FROM reach JOIN links ON links.minute = reach.minute AND links.currency = reach.other)
SELECT minute, currency, min(other) AS bloc, count(*)::INT AS bloc_size,
       bool_or(other = 'VAL') AS has_main
FROM reach GROUP BY ALL"""


def cheapest_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each currency's cheapest conversion path to the main currency, per 15-minute window.

    An edge costs ln(ask / bid), so a multi-hop path with tight spreads can be cheaper than a direct
    quote with a wide spread.
    """
    return network.find_cheapest_conversions(inputs.accepted(spark, data_dir))


def currency_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one consistent value per currency and hour to all quoted spot pairs.

    The main currency is fixed at 1, and any cross rate is the ratio of two values.
    """
    return network.fit_currency_values(inputs.accepted(spark, data_dir))


def arbitrage_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each minute's most profitable cycles that start and end in the main currency.

    Returns one row per cycle length, from two to six legs. A `factor` above 1 is a profit after
    spreads, which usually indicates a bad price.
    """
    return network.find_arbitrage_cycles(inputs.accepted(spark, data_dir))
