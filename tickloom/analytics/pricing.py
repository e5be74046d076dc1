"""Point-in-time pricing from the forward curve."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from tickloom.functions.prices import zero_if_null, relative_change
from tickloom.market import DAYS_PER_YEAR, FORWARDS, SERIES_KEYS, SPOT, TENORS
from tickloom.operators.curves import quoted_points, running_curves
from tickloom.operators.scan import as_of_join, highest
from tickloom.operators.staleness import acceptance_rank


def compute_forward_points(quotes: DataFrame) -> DataFrame:
    """Compute points and annualized carry for each accepted forward tick against the prevailing spot."""
    mid = col("mid")
    spot = col(SPOT.column)
    tenor = col("tenor")
    annualization_factor = coalesce(
        *(when(tenor == t.code, DAYS_PER_YEAR / t.days) for t in FORWARDS)
    )
    return (
        running_curves(quotes, carried=("tenor", "mid"))
        .filter(tenor != SPOT.code)
        .select(
            "seq",
            "ts",
            *SERIES_KEYS,
            mid,
            spot,
            when(spot > 0, mid - spot).alias("points"),
            (relative_change(spot, mid) * annualization_factor).alias("carry"),
        )
    )


def look_up_rates(requests: DataFrame, quotes: DataFrame) -> DataFrame:
    """Look up the as-of curve point for each request with a tenor; the mid is 0 if there is none."""
    tenor_requests = requests.filter(isnotnull("tenor")).select(
        "request_id", "asked_at", *SERIES_KEYS
    )
    return _join_as_of(
        tenor_requests, quotes, SERIES_KEYS, {"point": acceptance_rank("mid")}
    ).select(
        "request_id",
        col("point.seq").alias("tick_seq"),
        "point.ts",
        zero_if_null(col("point.mid")).alias("mid"),
    )


def interpolate_broken_date_rates(requests: DataFrame, quotes: DataFrame) -> DataFrame:
    """Linearly interpolate between the two nearest curve points for each request with `days_out`.

    Only points with a positive mid are used, and rates are never extrapolated.
    """
    days = col("days_out")
    broken_date_requests = requests.filter(days.isNotNull()).select(
        "request_id", "asked_at", "instrument", days
    )
    points = [
        struct(lit(tenor.days).alias("days"), col(tenor.column)["mid"].alias("mid"))
        for tenor in TENORS
    ]
    near = greatest(
        *(when((point["mid"] > 0) & (point["days"] <= days), point) for point in points)
    )
    far = least(
        *(when((point["mid"] > 0) & (point["days"] >= days), point) for point in points)
    )
    bracketed = _join_as_of(
        broken_date_requests, quotes, ["instrument"], quoted_points()
    ).select("request_id", days, near.alias("near"), far.alias("far"))

    near_days = col("near.days")
    far_days = col("far.days")
    weighted_sum = col("near.mid") * (far_days - days) + col("far.mid") * (
        days - near_days
    )
    rate = when(near_days == far_days, col("near.mid").cast("double")).otherwise(
        weighted_sum.cast("double") / (far_days - near_days)
    )
    return bracketed.select(
        "request_id",
        when(far_days.isNotNull(), near_days).alias("near_days"),
        when(near_days.isNotNull(), far_days).alias("far_days"),
        rate.alias("rate"),
    )


def _join_as_of(
    requests: DataFrame,
    quotes: DataFrame,
    join_keys: Sequence[str],
    points: Mapping[str, Column],
) -> DataFrame:
    """Deduplicate requests and join each to its key's latest `points` strictly before `asked_at`."""
    distinct_requests = requests.distinct().withColumnRenamed("asked_at", "recv_ts")
    aggregates = {name: highest(point) for name, point in points.items()}
    return as_of_join(distinct_requests, quotes, join_keys, aggregates, inclusive=False)
