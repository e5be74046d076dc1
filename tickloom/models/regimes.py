"""Calm and turbulent regimes: a hidden Markov model of each instrument's one-minute moves."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, median, nullifzero, unix_seconds, when

from tickloom.market import SERIES_KEYS
from tickloom.models.volatility import move_per_minute
from tickloom.scratch import materialize

# Outlier component: in either regime this fraction of moves comes from bad prices, whose log
# magnitude is uniform over a wide range.
_BAD_PRICE_SHARE, _BAD_PRICE_RANGE = 0.02, 40
# The two-state model adds a second volatility and two transition probabilities.
_EXTRA_PARAMETERS = 3
_MAX_ITERATIONS = 60


def label_regimes(bars: DataFrame, persistence: int = 10) -> DataFrame:
    """Label each bar `calm` or `turbulent`, using a model fitted per instrument.

    An instrument's move in a minute is the median over its tenors. Moves are Gaussian in one of two
    volatility states, which last at least `persistence` minutes on average, counting only minutes
    with bars. Unless this model beats a single-state one by the Bayesian information criterion, the
    instrument is calm throughout. With fewer than `2 * persistence` moves, `regime` is `unknown`.

    `turbulence` is the probability of the high-volatility state, and `activity` is the expected
    volatility per minute. An unchanged close is treated as missing, as the feed may be frozen. A
    task receives one value per instrument and minute, regardless of tick volume.
    """
    moves = bars.select(
        *SERIES_KEYS, "minute", "close", F.abs(move_per_minute()).alias("size")
    )
    moves = materialize(moves.withColumn("at", unix_seconds("minute")))
    magnitudes = moves.groupBy("instrument", "at").agg(
        median(nullifzero("size")).alias("size")
    )

    def fit_instrument(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("at")
        turbulence = activity = None
        if pdf["size"].count() >= 2 * persistence:
            turbulence, activity = _infer_regimes(
                pdf["size"].to_numpy(), 1 / persistence
            )
        return pdf.drop(columns="size").assign(turbulence=turbulence, activity=activity)

    schema = "instrument string, at bigint, turbulence double, activity double"
    fitted = magnitudes.groupBy("instrument").applyInPandas(fit_instrument, schema)
    prob = col("turbulence")
    regime = (
        when(prob > 0.5, "turbulent").when(prob <= 0.5, "calm").otherwise("unknown")
    )
    labelled = moves.join(fitted, ["instrument", "at"])
    return labelled.select(
        *SERIES_KEYS, "minute", "close", "activity", prob, regime.alias("regime")
    )


def _infer_regimes(
    magnitudes: np.ndarray, max_switch_prob: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probability of turbulence and the expected volatility for each minute."""
    low_sigma, base_sigma, high_sigma = np.nanquantile(magnitudes, [0.4, 0.68, 0.97])
    base_loglik, base_sigmas, _ = _fit_hmm(
        magnitudes, np.array([base_sigma, base_sigma]), max_switch_prob
    )
    loglik, sigmas, posteriors = _fit_hmm(
        magnitudes, np.array([low_sigma, high_sigma]), max_switch_prob
    )
    if loglik - base_loglik <= _EXTRA_PARAMETERS / 2 * np.log(
        np.isfinite(magnitudes).sum()
    ):
        return np.zeros(len(magnitudes)), np.full(len(magnitudes), base_sigmas[0])
    return posteriors[:, sigmas.argmax()], posteriors @ sigmas


def _fit_hmm(
    magnitudes: np.ndarray, sigmas: np.ndarray, max_switch_prob: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run Baum-Welch and return the log-likelihood, volatilities and per-minute state posteriors.

    `sigmas` holds the two initial volatilities. Equal values stay equal, giving a single-state model.
    """
    is_observed = np.isfinite(magnitudes)[:, None]
    x = np.nan_to_num(magnitudes)[:, None]
    switch_probs = np.full(2, max_switch_prob / 2)
    prev_loglik = -np.inf
    for _ in range(_MAX_ITERATIONS):
        # Emission densities are defined over the log magnitude.
        z = x / sigmas
        inlier_density = (
            (1 - _BAD_PRICE_SHARE) * np.sqrt(2 / np.pi) * z * np.exp(-(z**2) / 2)
        )
        density = np.where(
            is_observed, inlier_density + _BAD_PRICE_SHARE / _BAD_PRICE_RANGE, 1
        )
        steps = (
            np.where(np.eye(2), 1 - switch_probs[:, None], switch_probs[:, None])
            * density[:, None, :]
        )

        forward = np.vstack(([0.5, 0.5], _cumulative_products(steps).sum(axis=1)[:-1]))
        backward = np.vstack(
            (_cumulative_products(steps[::-1].mT).sum(axis=1)[-2::-1], [0.5, 0.5])
        )
        joint_probs = forward[:, :, None] * steps
        loglik = np.log(joint_probs.sum(axis=(1, 2))).sum()
        joint_probs = _normalise(joint_probs * backward[:, None, :])
        posteriors = joint_probs.sum(axis=1)
        if loglik - prev_loglik < 1e-3:
            break

        weights = posteriors * inlier_density / density + 1e-12
        transitions = joint_probs.sum(axis=0)
        prev_loglik = loglik
        squares = np.where(inlier_density > 0, x, sigmas) ** 2
        sigmas = np.sqrt((weights * squares).sum(axis=0) / weights.sum(axis=0))
        switch_probs = np.clip(
            1 - transitions.diagonal() / transitions.sum(axis=1), 1e-6, max_switch_prob
        )
    return loglik, sigmas, posteriors


def _normalise(matrices: np.ndarray) -> np.ndarray:
    return matrices / matrices.sum(axis=(1, 2), keepdims=True)


def _cumulative_products(matrices: np.ndarray) -> np.ndarray:
    """Compute cumulative matrix products by recursive doubling, normalising each to sum to 1."""
    products, stride = _normalise(matrices), 1
    while stride < len(products):
        products[stride:] = _normalise(products[:-stride] @ products[stride:])
        stride *= 2
    return products
