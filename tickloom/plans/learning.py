"""Machine learning queries over the ticks, evaluated on accuracy rather than against reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import (
    curve_shape,
    feed_behaviour,
    leadership,
    off_market,
    regimes,
    volatility,
)
from tickloom.operators.curves import running_curves
from tickloom.plans import inputs
from tickloom.sources.tables import read_table


def off_market_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an off-market classifier on the desk's review labels and score every valid tick.

    Ticks whose `seq` is a multiple of five are `held_out` from training for evaluation.
    """
    labels = read_table(spark, data_dir, "tick_reviews")
    return off_market.score_ticks(inputs.quotes(spark, data_dir), labels)


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast how far each series' close will move in the next minute.

    The last 25% of closes are `held_out`, so that `forecast` can be evaluated against `actual`.
    """
    return volatility.forecast_moves(inputs.bars(spark, data_dir))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit calm and turbulent volatility regimes per instrument and label each bar with its regime.

    `turbulence` is the probability of the high-volatility regime and `activity` is the volatility
    per minute. An instrument explained by a single regime is calm throughout; one with almost no
    price moves is `unknown`.
    """
    return regimes.label_regimes(inputs.bars(spark, data_dir))


def missing_tenor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a curve's three-month point from its spot and one-year points.

    Imputes the minutes that have no 3M quote. `baseline` is plain interpolation, for comparison.
    """
    return curve_shape.estimate_three_month(inputs.bars(spark, data_dir))


def curve_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the forward curves' implied carry.

    Components are ranked by descending `variance`, and each has one row per forward tenor.
    """
    return curve_shape.carry_factors(running_curves(inputs.quotes(spark, data_dir)))


def feed_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the hourly behaviour profiles of all feeds into four clusters.

    The rates of invalid, stale and slow ticks separate healthy hours from those with poor data
    quality or high latency.
    """
    profiles = feed_behaviour.hourly_profiles(inputs.ticks(spark, data_dir))
    return feed_behaviour.cluster_profiles(profiles)


def feed_price_leadership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify feeds by whether they lead or lag an instrument's price moves.

    A `leader`'s prices are significantly closer to the other feeds' next quotes than to their
    previous ones, and the reverse holds for a `follower`. Otherwise a feed is `neutral`.
    """
    return leadership.price_leadership(inputs.quotes(spark, data_dir))
