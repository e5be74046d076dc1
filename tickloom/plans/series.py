"""Per-instrument time-series queries: resampled bars, risk metrics and trend indicators."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import backtest, correlation, indicators, ranges, resampling
from tickloom.plans import inputs, sql

_RETURNS = f"""
WITH {sql.TICK_STAGES},
returns AS (
    SELECT later.*, earlier.close AS previous
    FROM bars AS later JOIN bars AS earlier
        ON later.instrument = earlier.instrument AND later.tenor = earlier.tenor
        AND later.minute = earlier.minute + INTERVAL 1 MINUTE
    WHERE later.close > 0 AND earlier.close > 0)"""


def ohlc_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up minute bars into 5-minute, 15-minute, hourly and daily bars."""
    return resampling.roll_up(inputs.bars(spark, data_dir))


OHLC_ROLLUP_SQL = f"""
WITH {sql.TICK_STAGES}
SELECT width_minutes, instrument, tenor, time_bucket(to_minutes(width_minutes), ts) AS period_start,
       {sql.OHLC}, count(*) AS ticks, count(DISTINCT minute)::INT AS bars
FROM (SELECT *, unnest([5, 15, 60, 1440]) AS width_minutes FROM accepted) GROUP BY ALL"""


def ohlc_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill gaps in the minute bars with the last close, for up to 30 minutes.

    Intended for charts and models that need regular intervals. A filled bar has zero `ticks`, and
    `idle_minutes` is the age of its price.
    """
    return resampling.fill_gaps(inputs.bars(spark, data_dir))


OHLC_GAP_FILL_SQL = f"""
WITH {sql.TICK_STAGES}
SELECT instrument, tenor, minute, open, high, low, close, ticks, 0 AS idle_minutes FROM bars
UNION ALL
SELECT instrument, tenor, minute + to_minutes(idle), close, close, close, close, 0, idle::INT
FROM (SELECT *, unnest(range(1, 31)) AS idle
      FROM (SELECT *, lead(minute) OVER ({sql.SERIES_BY_MINUTE}) AS next_minute FROM bars))
WHERE minute + to_minutes(idle) < next_minute"""


def range_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build range bars that close once the mid's range spans 0.1% of the open.

    Bars close frequently in a volatile market and rarely in a flat one.
    """
    return ranges.build_range_bars(inputs.accepted(spark, data_dir))


def time_weighted_mid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted average mid (TWAP) per series and 15-minute period.

    This benchmark rate is not skewed by bursts of ticks. A mid is carried forward for at most five
    minutes, and `covered_us` is the time within the period that had a mid.
    """
    return resampling.compute_time_weighted_mids(inputs.quotes(spark, data_dir))


TIME_WEIGHTED_MID_SQL = f"""
WITH {sql.TICK_STAGES},
holds AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) AS quarter,
           least(lead(ts) OVER ({sql.SERIES_BY_SEQ}), ts + INTERVAL 5 MINUTE) AS until
    FROM accepted),
parts AS (
    SELECT *, epoch_us(least(until, period_start + INTERVAL 15 MINUTE))
              - epoch_us(greatest(ts, period_start)) AS held
    FROM (SELECT *, unnest([quarter, quarter + INTERVAL 15 MINUTE]) AS period_start FROM holds))
SELECT instrument, tenor, period_start, sum(held)::BIGINT AS covered_us,
       sum(mid * held)::DOUBLE / covered_us AS twap
FROM parts WHERE held > 0 GROUP BY instrument, tenor, period_start"""


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly realized volatility per series from minute closes.

    Returns are computed only between consecutive minutes, and the result is not annualized.
    """
    return indicators.compute_realized_volatility(inputs.bars(spark, data_dir))


REALIZED_VOLATILITY_SQL = f"""{_RETURNS}
SELECT instrument, tenor, date_trunc('hour', minute) AS hour_ts, count(*)::INT AS return_count,
       sqrt(sum(ln(close::DOUBLE / previous::DOUBLE) ** 2)) AS volatility
FROM returns GROUP BY ALL"""


def moving_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands two standard deviations around the 20-bar moving average."""
    return indicators.compute_bollinger_bands(inputs.bars(spark, data_dir))


MOVING_BANDS_SQL = f"""
WITH {sql.TICK_STAGES}
SELECT instrument, tenor, minute, close, avg(close) OVER recent AS average,
       average - 2 * stddev_pop(close) OVER recent AS band_low,
       average + 2 * stddev_pop(close) OVER recent AS band_high
FROM bars WINDOW recent AS ({sql.SERIES_BY_MINUTE} ROWS 19 PRECEDING)
QUALIFY count(*) OVER recent = 20"""


def smoothed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages (EMAs) of each series' minute closes.

    The spans are 12 and 26 closes; a crossover signals a trend reversal.
    """
    return indicators.compute_ema_trend(inputs.bars(spark, data_dir))


SMOOTHED_TREND_SQL = f"""
WITH {sql.TICK_STAGES}
SELECT instrument, tenor, minute, close,
       list_reduce(history, lambda level, price: level + (price - level) * 2 / 13) AS fast,
       list_reduce(history, lambda level, price: level + (price - level) * 2 / 27) AS slow
FROM (SELECT *, list(close::DOUBLE) OVER ({sql.SERIES_BY_MINUTE}) AS history
      FROM bars WHERE close > 0)"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum peak-to-trough drawdown of the mid, per series and day.

    Uses ticks because minute bars do not record whether the high or the low came first.
    """
    return indicators.compute_max_drawdown(inputs.accepted(spark, data_dir))


MAX_DRAWDOWN_SQL = f"""
WITH {sql.TICK_STAGES},
falls AS (
    SELECT instrument, tenor, ts::DATE AS quote_date,
           (max(mid) OVER so_far - mid)::DECIMAL(19, 9) AS drawdown,
           arg_min(seq, (-mid, seq)) OVER so_far AS peak_seq, max(mid) OVER so_far AS peak_mid,
           seq AS trough_seq, mid AS trough_mid
    FROM accepted WHERE 0 < bid AND bid <= ask
    WINDOW so_far AS (PARTITION BY instrument, tenor, ts::DATE ORDER BY seq))
FROM falls QUALIFY 1 = row_number() OVER (
    PARTITION BY instrument, tenor, quote_date ORDER BY drawdown DESC, trough_seq)"""


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten instruments with the largest absolute return per hour and tenor."""
    return indicators.find_top_movers(inputs.accepted(spark, data_dir))


TOP_MOVERS_SQL = f"""
WITH {sql.TICK_STAGES},
hours AS (
    SELECT date_trunc('hour', ts) AS hour_ts, instrument, tenor, {sql.OHLC}
    FROM accepted GROUP BY ALL HAVING count(*) >= 2 AND open > 0 AND close > 0)
SELECT hour_ts, tenor,
       row_number() OVER (PARTITION BY hour_ts, tenor ORDER BY abs(change) DESC, instrument)::INT
           AS place,
       instrument, open, close, change
FROM (SELECT *, (close - open)::DOUBLE / open::DOUBLE AS change FROM hours) QUALIFY place <= 10"""


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlation of one-minute spot returns between instruments.

    A pair needs at least ten overlapping minutes. The correlation is null if either instrument's
    returns are constant.
    """
    return correlation.compute_return_correlation(inputs.bars(spark, data_dir))


RETURN_CORRELATION_SQL = f"""{_RETURNS},
spot AS (
    SELECT instrument, minute, (close - previous)::DOUBLE / previous::DOUBLE AS value
    FROM returns WHERE tenor = 'SPOT' AND abs(close - previous) <= 0.01 * previous)
SELECT a.instrument AS instrument_a, b.instrument AS instrument_b, count(*) AS minutes,
       if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL)
           AS correlation
FROM spot AS a JOIN spot AS b ON a.minute = b.minute AND a.instrument < b.instrument
GROUP BY ALL HAVING count(*) >= 10"""


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nine moving-average crossover strategies on every series, without look-ahead bias.

    Trades execute at the quoted bid or ask, so `spread_cost` shows how much the bid-ask spread
    reduced each strategy's `profit`.
    """
    return backtest.backtest_crossovers(inputs.accepted(spark, data_dir))


CROSSOVER_BACKTEST_SQL = f"""
WITH {sql.TICK_STAGES},
minutes AS (
    SELECT instrument, tenor, minute, arg_min(bid, seq) AS bid, arg_min(ask, seq) AS ask,
           arg_max(mid, seq) AS close
    FROM accepted WHERE accepted.bid > 0 AND accepted.bid <= accepted.ask GROUP BY ALL),
decisions AS (
    SELECT *, sign(list_sum(closes[-fast:]) * slow - list_sum(closes[-slow:]) * fast)::INT AS held
    FROM (SELECT *, list(close) OVER (
              {sql.SERIES_BY_MINUTE} ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS closes
          FROM minutes),
         (VALUES (2), (5), (10)) AS f(fast), (VALUES (15), (30), (60)) AS s(slow)
    WHERE len(closes) >= slow),
trades AS (
    SELECT *, held - lag(held, 1, 0) OVER (
               PARTITION BY instrument, tenor, fast, slow ORDER BY minute) AS bought
    FROM decisions)
SELECT instrument, tenor, fast, slow, count(*) FILTER (bought <> 0) AS trades,
       arg_max(held, minute) AS final_position,
       (arg_max(held * close, minute)
        - sum(bought * if(bought > 0, ask, bid)::DECIMAL(20, 8)))::DECIMAL(28, 9) AS profit,
       (sum(abs(bought) * (ask::DECIMAL(20, 8) - bid)) * 0.5)::DECIMAL(28, 9) AS spread_cost
FROM trades GROUP BY ALL"""
