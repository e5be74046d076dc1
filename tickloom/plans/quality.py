"""Data quality queries: feed metrics and the data that the service's rules drop or mask."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import blind_spots, feeds, lines
from tickloom.operators.snapshots import closing_boundary, point_snapshots
from tickloom.plans import inputs, sql


def feed_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records at each ingestion stage, from raw line to accepted tick, per feed and hour.

    Shows at which stage a feed loses data. The outcome counts from `bad_tenor` on sum to `packets`.
    """
    return lines.compute_ingestion_funnel(inputs.lines_to_decode(spark, data_dir))


FEED_FUNNEL_SQL = f"""
WITH {sql.line_stages()}
SELECT feed, date_trunc('hour', recv_ts) AS hour_ts, count(*) AS line_count,
       count(*) FILTER (malformed) AS malformed, count(*) FILTER (blank) AS blank,
       count(verdict) AS packets,
       count(*) FILTER (verdict = 'bad_tenor') AS bad_tenor,
       count(*) FILTER (verdict = 'bad_time') AS bad_time,
       count(*) FILTER (verdict = 'incomplete') AS incomplete,
       count(*) FILTER (verdict = 'bad_price') AS bad_price,
       count(*) FILTER (stale) AS stale, count(*) FILTER (NOT stale) AS accepted
FROM lines LEFT JOIN (SELECT seq, verdict FROM packets) USING (seq)
LEFT JOIN (SELECT seq, stale FROM judged) USING (seq)
GROUP BY ALL"""


def packet_merge_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quotes per feed that the one-second packet merge loses, recovers or alters.

    The baseline is line-by-line parsing. Use this to decide whether a feed should be parsed as one
    quote per line.
    """
    return lines.compute_merge_loss(inputs.lines_to_decode(spark, data_dir))


PACKET_MERGE_LOSS_SQL = f"""
WITH {sql.line_stages()},
alone AS (
    WITH {sql.validate_sql(sql.LINE_PACKETS)}
    SELECT feed, second_ts, count(*) AS good,
           arg_max([time_text, instrument, tenor, bid_text, ask_text], seq) AS last_good
    FROM valid GROUP BY ALL)
SELECT feed, count(*) AS packets, count(*) FILTER (verdict = 'valid') AS valid_packets,
       coalesce(sum(good), 0)::BIGINT AS valid_lines,
       count(*) FILTER (verdict = 'valid' AND good IS NULL) AS rescued,
       count(good) FILTER (verdict <> 'valid') AS spoiled,
       count(good) FILTER (verdict = 'valid'
           AND last_good <> [time_text, instrument, tenor, bid_text, ask_text]) AS altered,
       coalesce(sum(good - 1), 0)::BIGINT AS overwritten
FROM packets LEFT JOIN alone USING (feed, second_ts) GROUP BY feed"""


def tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the tags observed in each feed.

    `first_seen` and `last_seen` show when a feed's dialect changed.
    """
    return lines.profile_tags(inputs.lines_to_decode(spark, data_dir))


TAG_PROFILE_SQL = f"""
WITH {sql.decode_sql(sql.LINES)}
SELECT feed, tag, count(*) AS occurrences, count(DISTINCT seq) AS line_count,
       count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_length,
       min(recv_ts) AS first_seen, max(recv_ts) AS last_seen
FROM tags GROUP BY ALL"""


def busiest_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feed and instrument pairs with the highest tick volume.

    Each accounts for at least 0.25% of all ticks, including invalid ones.
    """
    return feeds.find_busiest_sources(inputs.ticks(spark, data_dir))


BUSIEST_SOURCES_SQL = """
SELECT feed, instrument, count(*) AS ticks FROM quote_ticks WHERE instrument IS NOT NULL
GROUP BY feed, instrument QUALIFY ticks >= 0.0025::DOUBLE * sum(ticks) OVER ()"""


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per feed and hour.

    Latencies are in microseconds. `ahead` counts negative values, which mean that the sender's
    clock is ahead.
    """
    return feeds.estimate_latency_quantiles(inputs.ticks(spark, data_dir))


def distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's distinct quote count and report it alongside the tick count.

    The difference between `ticks` and `quotes` is duplicate traffic. `feed_quotes` aggregates over
    all hours, and `hour_quotes` over all feeds.
    """
    return feeds.estimate_distinct_quotes(inputs.quotes(spark, data_dir))


def stale_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stale ticks and measure their lag, by source feed and blocking feed.

    Distinguishes a slow feed from one blocked by another feed's clock skew (`blocker_ahead`).
    """
    return feeds.attribute_stale_quotes(inputs.quotes(spark, data_dir))


STALE_ATTRIBUTION_SQL = f"""
WITH {sql.TICK_STAGES}
SELECT late.feed, blocker.feed AS blocking_feed, count(*) AS stale,
       count(*) FILTER (blocker.ts <= late.ts + INTERVAL 1 SECOND) AS within_second,
       count(*) FILTER (blocker.ts > blocker.recv_ts) AS blocker_ahead,
       max(epoch_us(blocker.ts) - epoch_us(late.ts)) AS max_lag_us
FROM (FROM judged WHERE stale) AS late ASOF JOIN accepted AS blocker USING (instrument, tenor, seq)
GROUP BY ALL"""


def series_blackouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks with far-future timestamps that blocked their series, and count the ticks lost.

    `blocked_until` is the arrival time of the last tick that the blocking tick made stale.
    """
    return blind_spots.find_blackouts(inputs.quotes(spark, data_dir))


SERIES_BLACKOUTS_SQL = f"""
WITH {sql.TICK_STAGES}
SELECT blocker.seq, blocker.feed, blocker.recv_ts, blocker.ts, instrument, tenor,
       count(*) AS blocked_ticks, max(late.recv_ts) AS blocked_until
FROM (FROM judged WHERE stale) AS late ASOF JOIN accepted AS blocker USING (instrument, tenor, seq)
WHERE blocker.ts > blocker.recv_ts + INTERVAL 1 MINUTE GROUP BY ALL"""


def feed_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars per instrument that each feed contributes to, closes or solely supplies.

    `alone` counts the bars in which no other feed has an accepted tick.
    """
    return feeds.compute_feed_dependence(inputs.accepted(spark, data_dir))


FEED_DEPENDENCE_SQL = f"""
WITH {sql.TICK_STAGES},
suppliers AS (
    SELECT instrument, tenor, minute, list(DISTINCT feed) AS feeds, arg_max(feed, seq) AS closer
    FROM accepted GROUP BY ALL)
SELECT feed, instrument, count(*) AS bars, count(*) FILTER (feed = closer) AS closed,
       count(*) FILTER (feeds = [feed]) AS alone
FROM (SELECT *, unnest(feeds) AS feed FROM suppliers) GROUP BY ALL"""


def frozen_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive ticks in which a feed repeats the same bid and ask.

    Validation does not catch a stuck feed. A run must span at least five ticks and ten seconds.
    """
    return feeds.find_constant_price_runs(inputs.quotes(spark, data_dir))


FROZEN_QUOTES_SQL = f"""
SELECT feed, instrument, tenor, min(seq) AS first_seq, max(seq) AS last_seq,
       min(recv_ts) AS started_at, max(recv_ts) AS ended_at, count(*) AS ticks, bid, ask
FROM (SELECT *, row_number() OVER (PARTITION BY feed, instrument, tenor ORDER BY seq)
          - row_number() OVER (PARTITION BY feed, instrument, tenor, bid, ask ORDER BY seq) AS run
      FROM {sql.VALID_TICKS})
GROUP BY feed, instrument, tenor, bid, ask, run
HAVING ticks >= 5 AND ended_at >= started_at + INTERVAL 10 SECOND"""


def stale_bar_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the bars with late ticks included and flag those the stale filter changed or dropped.

    Quantifies the effect of dropping late ticks. `impact` is `same`, `changed` or `lost`.
    """
    return blind_spots.compute_stale_bar_impact(inputs.quotes(spark, data_dir))


STALE_BAR_IMPACT_SQL = f"""
WITH {sql.TICK_STAGES},
whole AS (
    SELECT instrument, tenor, minute, arg_min(mid, (ts, seq)) AS open, max(mid) AS high,
           min(mid) AS low, arg_max(mid, (ts, seq)) AS close, count(*) AS ticks,
           count(*) FILTER (stale) AS stale
    FROM judged GROUP BY ALL)
SELECT whole.*,
       CASE WHEN bars.seq IS NULL THEN 'lost'
            WHEN [whole.open, whole.high, whole.low, whole.close]
                = [bars.open, bars.high, bars.low, bars.close] THEN 'same'
            ELSE 'changed' END AS impact
FROM whole LEFT JOIN bars USING (instrument, tenor, minute)"""


def unpublished_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose final prices never appeared in a minute report.

    A report contains only the current bar, so a bar superseded between two reports is partly or
    entirely missed. `missed_ticks` counts its ticks after the last published one.
    """
    return blind_spots.find_unpublished_bars(inputs.accepted(spark, data_dir))


UNPUBLISHED_BARS_SQL = f"""
WITH {sql.TICK_STAGES}, {sql.snapshots(sql.TICKS)},
showings AS (
    SELECT instrument, tenor, minute, count(*) AS times, max(seq) AS shown_seq,
           arg_max(close, seq) AS shown_close
    FROM bar_snapshots GROUP BY ALL)
SELECT instrument, tenor, minute, arg_max(mid, seq) AS close, coalesce(times, 0) AS times_shown,
       shown_close, count(*) AS missed_ticks
FROM accepted LEFT JOIN showings USING (instrument, tenor, minute)
WHERE shown_seq IS NULL OR seq > shown_seq GROUP BY ALL"""


def curve_point_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of the points in each published curve.

    Points never expire, so a recently updated curve can contain old points. `outdated` counts the
    points that arrived more than five minutes before the snapshot boundary.
    """
    end_boundary = closing_boundary(inputs.ticks(spark, data_dir))
    return blind_spots.compute_point_ages(
        point_snapshots(inputs.quotes(spark, data_dir), end_boundary)
    )


CURVE_POINT_AGE_SQL = f"""
WITH {sql.TICK_STAGES}, {sql.snapshots(sql.TICKS)}
SELECT snapshot_ts, instrument, count(*)::INT AS quoted,
       (count(*) FILTER (recv_ts < snapshot_ts - INTERVAL 300 SECOND))::INT AS outdated,
       arg_min(tenor, (recv_ts, seq)) AS oldest_tenor, min(recv_ts) AS oldest_recv_ts
FROM bar_snapshots GROUP BY ALL"""


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted ticks whose mid deviates more than 0.5% from the series' rolling median.

    Validation ignores price levels, so these outliers are included in the bars. `usual_mid` is the
    median of the previous eleven accepted ticks.
    """
    return blind_spots.find_price_spikes(inputs.accepted(spark, data_dir))


PRICE_SPIKES_SQL = f"""
WITH {sql.TICK_STAGES}
SELECT seq, feed, ts, instrument, tenor, mid, quantile_disc(mid, 0.5) OVER recent AS usual_mid
FROM accepted WINDOW recent AS ({sql.SERIES_BY_SEQ} ROWS BETWEEN 11 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 11 AND abs(mid - usual_mid) > 0.005 * abs(usual_mid)"""
