"""Forward curve shape models: principal components and tenor interpolation."""

from decimal import Decimal
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_samp,
    least,
    lit,
    percentile_approx,
    when,
)

from tickloom.functions.clock import HOUR, minute_of
from tickloom.functions.prices import relative_change
from tickloom.market import DAYS_PER_YEAR, FORWARDS, POINT_COLUMNS, SPOT
from tickloom.scratch import materialize

_FACTORS_SCHEMA = (
    "component int, tenor string, loading double, variance double, observations bigint"
)


def carry_factors(curves: DataFrame, max_carry: Decimal = Decimal("0.5")) -> DataFrame:
    """Compute the principal components of the annualized carries implied by complete curves.

    Spark computes the covariance matrix of the four forward tenors in one pass; only that matrix is
    decomposed on the driver. Each component is signed so that its largest loading is positive.
    """
    spot = col(SPOT.column)
    is_plausible = least(*POINT_COLUMNS) > 0
    carries = {}
    for tenor in FORWARDS:
        forward = col(tenor.column)
        is_plausible &= F.abs(forward - spot) * DAYS_PER_YEAR <= spot * (
            max_carry * tenor.days
        )
        carries[tenor.column] = relative_change(spot, forward) * (
            DAYS_PER_YEAR / tenor.days
        )

    covariances = (covar_samp(*sorted(pair)) for pair in product(carries, repeat=2))
    carry_df = curves.filter(is_plausible).withColumns(carries)
    n_observations, *cov_values = carry_df.agg(count("*"), *covariances).first()

    rows = []
    if n_observations > len(FORWARDS):
        variances, vectors = np.linalg.eigh(np.reshape(cov_values, (len(FORWARDS), -1)))
        for component, (variance, vector) in enumerate(
            zip(variances[::-1], vectors.T[::-1]), 1
        ):
            loadings = vector * np.sign(vector[np.abs(vector).argmax()])
            rows += [
                (
                    component,
                    tenor.code,
                    float(loading),
                    max(float(variance), 0.0),
                    n_observations,
                )
                for tenor, loading in zip(FORWARDS, loadings)
            ]
    return curves.sparkSession.createDataFrame(rows, _FACTORS_SCHEMA)


def estimate_three_month(bars: DataFrame, hold_out_every: int = 5) -> DataFrame:
    """Compute an `estimate` of the 3M close for each instrument and minute with spot and 1Y closes.

    With a flat rate curve, the 3M point is the log-linear interpolation a quarter of the way from
    spot to 1Y. Each instrument deviates from that by a fairly stable curvature factor, estimated
    as a median for robustness to bad prices. Minutes of the hour that are a multiple of
    `hold_out_every` are flagged `held_out` and excluded from fitting.
    """

    def get_close(tenor: str) -> Column:
        return F.max(when(col("tenor") == tenor, col("close")))

    spot = col("spot").cast("double")
    one_year = col("year").cast("double")
    closes = materialize(
        bars.filter((col("close") > 0) & col("tenor").isin("SPOT", "3M", "1Y"))
        .groupBy("instrument", "minute")
        .agg(
            get_close("SPOT").alias("spot"),
            get_close("3M").alias("actual"),
            get_close("1Y").alias("year"),
        )
        .dropna(subset=["spot", "year"])
        .withColumn("held_out", minute_of("minute", HOUR) % hold_out_every == 0)
    )
    interpolated = spot * F.pow(one_year / spot, 0.25)
    curvature = percentile_approx(col("actual").cast("double") / interpolated, 0.5)
    curvature_df = (
        closes.filter(~col("held_out"))
        .groupBy("instrument")
        .agg(curvature.alias("bend"))
    )
    return closes.join(curvature_df, "instrument", "left").select(
        "instrument",
        "minute",
        "held_out",
        "actual",
        (0.75 * spot + 0.25 * one_year).alias("baseline"),
        (interpolated * coalesce("bend", lit(1.0))).alias("estimate"),
    )
