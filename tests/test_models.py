"""Test models for holdout accuracy, recovery of synthetic patterns and look-ahead bias."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, to_json, unix_seconds, when

from tests.awkward_market import write_market_tables
from tests.builders import (
    create_accepted_quotes,
    at,
    create_df,
    collect_dicts,
    collect_sorted_rows,
    make_tick,
)
from tests.compare import assert_same_rows
from tickloom import schemas
from tickloom.models import (
    curve_shape,
    feed_behaviour,
    leadership,
    off_market,
    regimes,
    volatility,
)
from tickloom.operators.bars import minute_bars
from tickloom.operators.quotes import valid_quotes
from tickloom.plans import inputs, learning, publishing
from tickloom.sources.tables import read_table

SHARE_COLUMNS = ["invalid_share", "stale_share", "slow_share"]
PREDICTION_COLUMNS = {
    learning.off_market_classifier: "score",
    learning.volatility_forecast: "forecast",
    learning.volatility_regimes: "regime",
    learning.missing_tenor_model: "estimate",
    learning.curve_factors: "loading",
    learning.feed_clusters: "cluster",
    learning.feed_price_leadership: "role",
}


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.mark.parametrize("query", PREDICTION_COLUMNS)
def test_predictions_are_non_null_for_sparse_and_edge_case_ticks(
    spark, tmp_path, awkward_market, query
):
    write_market_tables(
        tmp_path,
        quote_ticks=[
            make_tick(1, 0, 1),
            make_tick(2, 1, 0),
            make_tick(3, 2, 2, tenor="1Y"),
        ],
    )
    assert (
        to_pandas(query(spark, str(tmp_path)))[PREDICTION_COLUMNS[query]].notna().all()
    )
    predictions = to_pandas(query(spark, awkward_market))[PREDICTION_COLUMNS[query]]
    assert len(predictions) and predictions.notna().all()


def test_label_is_latest_valid_verdict(spark):
    verdicts = [
        (1, at(0), 1),
        (1, at(1), 0),
        (1, at(2), None),
        (2, at(0), 0),
        (2, at(0), 1),
    ]
    labels_df = off_market.latest_labels(
        create_df(spark, [*verdicts, (3, at(0), 7)], schemas.VERDICTS)
    )
    assert collect_sorted_rows(labels_df, "seq", "label") == [(1, 0), (2, 1)]


def test_off_market_scores_meet_holdout_auc_without_label_leakage(
    spark, recorded_market
):
    scored_pdf = to_pandas(
        learning.off_market_classifier(spark, recorded_market)
    ).set_index("seq")
    assert scored_pdf["score"].between(0, 1).all()
    holdout_pdf = scored_pdf[scored_pdf["held_out"]]
    positive_scores, negative_scores = (
        holdout_pdf["score"][holdout_pdf["label"] == label].to_numpy()
        for label in (1, 0)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.9

    train_reviews_df = read_table(spark, recorded_market, "tick_reviews").where(
        "seq % 5 <> 0"
    )
    rescored_pdf = to_pandas(
        off_market.score_ticks(inputs.quotes(spark, recorded_market), train_reviews_df)
    )
    np.testing.assert_allclose(
        rescored_pdf["score"], scored_pdf["score"][rescored_pdf["seq"]], atol=1e-9
    )


def test_tick_features_have_no_look_ahead(spark, awkward_market):
    quotes_df = inputs.quotes(spark, awkward_market)
    full_features_df, truncated_features_df = (
        off_market.tick_features(df).withColumn("features", to_json("features"))
        for df in (quotes_df, quotes_df.where("seq < 0"))
    )
    assert_same_rows(full_features_df.where("seq < 0"), truncated_features_df)


def test_forecasts_correlate_with_holdout_moves_without_look_ahead(
    spark, recorded_market
):
    result_df = learning.volatility_forecast(spark, recorded_market)
    forecasts_pdf = to_pandas(result_df)
    cutoff = (
        forecasts_pdf["minute"]
        .sort_values()
        .iloc[int(np.ceil(0.75 * len(forecasts_pdf))) - 1]
    )
    assert (forecasts_pdf["held_out"] == (forecasts_pdf["minute"] > cutoff)).all()
    holdout_pdf = forecasts_pdf[forecasts_pdf["held_out"]].dropna()
    assert holdout_pdf["actual"].rank().corr(holdout_pdf["forecast"].rank()) >= 0.2

    is_early = unix_seconds("minute") <= cutoff.timestamp() + 600
    perturbed_close = when(is_early, col("close")).otherwise(col("high") + 1)
    perturbed_df = (
        inputs.bars(spark, recorded_market)
        .where("close > 0")
        .withColumn("close", perturbed_close)
    )
    expected_df = result_df.where(is_early).drop("actual")
    assert_same_rows(
        volatility.forecast_moves(perturbed_df).where(is_early), expected_df
    )


def test_actual_move_requires_positive_close_in_next_minute(spark):
    closes = {0: 2, 1: 3, 2: -1, 3: 4, 5: 5, 6: 4}
    bars_df = minute_bars(
        create_accepted_quotes(
            spark, [make_tick(n, 60 * n, mid) for n, mid in closes.items()]
        )
    )
    actuals = [
        actual
        for _, actual in collect_sorted_rows(
            volatility.forecast_moves(bars_df), "minute", "actual"
        )
    ]
    assert actuals == [0.5, None, None, 0.2, None]


def test_regimes_flag_only_injected_high_volatility_period(spark):
    rng = random.Random(4)
    ticks = []
    prices = {"STORMY": 1.0, "STEADY": 1.0}
    volatile_minutes = range(150, 250)
    for minute in range(400):
        for name in prices:
            return_scale = (
                8e-4 if name == "STORMY" and minute in volatile_minutes else 1e-4
            )
            prices[name] *= 1 + return_scale * rng.choice([-1, 1]) * rng.uniform(
                0.3, 1.7
            )
            ticks.append(
                make_tick(len(ticks), 60 * minute, prices[name], instrument=name)
            )
    labelled_df = regimes.label_regimes(
        minute_bars(create_accepted_quotes(spark, ticks))
    )
    turbulent_bars = set(
        collect_sorted_rows(
            labelled_df.where("regime = 'turbulent'"), "instrument", "minute"
        )
    )
    assert labelled_df.count() == len(ticks)
    assert (
        len(
            turbulent_bars
            ^ {("STORMY", at(60 * minute)) for minute in volatile_minutes}
        )
        <= 8
    )


def test_regimes_are_robust_to_noise_outliers_and_volatility_scale(spark):
    rng = np.random.default_rng(4)
    volatile_minutes = range(150, 250)
    sigmas = {f"STEADY{n}": np.full(400, 8e-4) for n in range(20)}
    sigmas["WILD"] = np.where(np.isin(np.arange(400), volatile_minutes), 0.03, 0.008)
    price_paths = {
        name: np.exp(np.cumsum(rng.normal(0, sigma))) for name, sigma in sigmas.items()
    }
    price_paths["STEADY0"][::50] *= 1.05
    price_paths["THIN"] = price_paths["WILD"][:5]
    quotes = sorted(
        (m, name, p)
        for name, prices in price_paths.items()
        for m, p in enumerate(prices)
    )
    ticks = [
        make_tick(seq, 60 * m, p, instrument=name)
        for seq, (m, name, p) in enumerate(quotes)
    ]
    labelled_pdf = to_pandas(
        regimes.label_regimes(minute_bars(create_accepted_quotes(spark, ticks)))
    )
    regimes_by_instrument = (
        labelled_pdf.sort_values("minute").groupby("instrument")["regime"].agg(list)
    )

    assert (
        sum(regimes_by_instrument[f"STEADY{n}"].count("turbulent") for n in range(20))
        < 0.01 * 8_000
    )
    detected_minutes = {
        minute
        for minute, regime in enumerate(regimes_by_instrument["WILD"])
        if regime == "turbulent"
    }
    assert (
        len(detected_minutes ^ set(volatile_minutes)) <= 10
        and regimes_by_instrument["THIN"] == ["unknown"] * 5
    )


def test_three_month_estimates_halve_baseline_error_without_leakage(
    spark, recorded_market
):
    result_df = learning.missing_tenor_model(spark, recorded_market)
    holdout_pdf = to_pandas(result_df.where("held_out").dropna())
    actual = holdout_pdf["actual"].astype(float)
    model_error, baseline_error = (
        (holdout_pdf[name] / actual - 1).abs() for name in ("estimate", "baseline")
    )
    assert (
        len(holdout_pdf) >= 50 and model_error.median() <= baseline_error.median() / 2
    )

    is_holdout = (col("tenor") == "3M") & (unix_seconds("minute") % 300 == 0)
    reestimated_df = curve_shape.estimate_three_month(
        inputs.bars(spark, recorded_market).where(~is_holdout)
    )
    assert_same_rows(reestimated_df, result_df.drop("actual"))


def test_curve_factors_match_principal_components(spark, recorded_market):
    curves_pdf = to_pandas(publishing.curve_running(spark, recorded_market))
    points = curves_pdf[["spot", "m1", "m2", "m3", "y1"]].to_numpy(float)
    points = points[(points > 0).all(axis=1)]
    carries = (points[:, 1:] / points[:, :1] - 1) * [12, 6, 4, 1]
    carries = carries[(np.abs(carries) <= 0.5).all(axis=1)]
    _, singular_values, singular_vectors = np.linalg.svd(
        carries - carries.mean(axis=0), full_matrices=False
    )

    factors_pdf = to_pandas(learning.curve_factors(spark, recorded_market))
    assert set(factors_pdf["observations"]) == {len(carries)}
    for component, (singular_value, vector) in enumerate(
        zip(singular_values, singular_vectors), 1
    ):
        component_pdf = factors_pdf[factors_pdf["component"] == component].set_index(
            "tenor"
        )
        expected_loadings = vector * np.sign(max(vector, key=abs))
        np.testing.assert_allclose(
            component_pdf["loading"][["1M", "2M", "3M", "1Y"]],
            expected_loadings,
            atol=1e-8,
        )
        np.testing.assert_allclose(
            component_pdf["variance"], singular_value**2 / (len(carries) - 1)
        )


@pytest.mark.parametrize("market", ["recorded_market", "awkward_market"])
def test_feed_cluster_inertia_is_close_to_best_kmeans_restart(spark, request, market):
    profiles_pdf = to_pandas(
        learning.feed_clusters(spark, request.getfixturevalue(market))
    )
    points = (
        profiles_pdf[SHARE_COLUMNS] / profiles_pdf[SHARE_COLUMNS].std(ddof=0)
    ).to_numpy()

    def compute_centroids(labels):
        return np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )

    def assign_clusters(centroids):
        return np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)

    def compute_inertia(labels):
        return np.square(
            points
            - compute_centroids(labels)[np.unique(labels, return_inverse=True)[1]]
        ).sum()

    def run_kmeans(seed):
        labels = assign_clusters(
            np.random.default_rng(seed).choice(points, 4, replace=False)
        )
        for _ in range(15):
            labels = assign_clusters(compute_centroids(labels))
        return compute_inertia(labels)

    assert set(profiles_pdf["cluster"]) == {0, 1, 2, 3}
    assert compute_inertia(profiles_pdf["cluster"].to_numpy()) <= 1.2 * min(
        map(run_kmeans, range(300))
    )


def test_hourly_profiles_compute_invalid_stale_and_slow_shares(spark):
    ticks = [make_tick(n, n, 1, ts=n - 0.1) for n in range(16)] + [
        make_tick(99, 30, 1, feed="rare")
    ]
    ticks += [make_tick(16, 16, 1, ts=0), make_tick(17, 17, 1, ts=16.8)]
    ticks += [make_tick(18, 18, 1, ts=0, tenor="6M"), (19, "A", at(19))]
    profiles_df = feed_behaviour.hourly_profiles(create_df(spark, ticks))
    assert collect_sorted_rows(profiles_df, "feed", "hour_ts", *SHARE_COLUMNS) == [
        ("A", at(0), 0.1, 0.05, 0.1)
    ]
    assert collect_sorted_rows(
        feed_behaviour.cluster_profiles(profiles_df), "cluster"
    ) == [(0,)]


def test_price_leader_is_first_feed_to_move(spark):
    rng = random.Random(6)
    price_path = [1.0] * 4
    ticks = []
    for second in range(9_000):
        price_path.append(price_path[-1] * (1 + rng.gauss(0, 2e-5)))
        prices = {
            "first": price_path[-1],
            "copy": price_path[-1],
            "slow": price_path[-4],
        }
        for feed_index, (feed, price) in enumerate(prices.items()):
            price *= 1.05 if rng.random() < 0.001 else 1
            ticks.append(
                make_tick(len(ticks), second + feed_index / 10, price, feed=feed)
            )
    rows = collect_dicts(
        leadership.price_leadership(valid_quotes(create_df(spark, ticks)))
    )
    rows_by_feed = {row["feed"]: row for row in rows}
    assert rows_by_feed["first"]["discovery_share"] > 0.85
    assert [rows_by_feed[name]["role"] for name in prices] == [
        "leader",
        "follower",
        "follower",
    ]
    for share_column in ("tick_share", "contribution", "discovery_share"):
        assert sum(row[share_column] for row in rows) == pytest.approx(1)


def test_price_leadership_ignores_noise_and_detects_large_jumps(spark):
    rng = np.random.default_rng(6)
    seconds = np.arange(2_500)
    quotes = []
    expected = []

    def simulate_instrument(instrument, log_returns, **feeds):
        log_prices = np.cumsum(log_returns)
        for feed, (delay, noise_std, role) in feeds.items():
            prices = np.exp(
                log_prices[np.maximum(seconds - delay, 0)]
                + rng.normal(0, noise_std, len(log_prices))
            )
            times = seconds + rng.uniform(0, 1, len(log_prices)).round(3)
            quotes.extend(
                (time, price, instrument, feed) for time, price in zip(times, prices)
            )
            expected.append((instrument, feed, role))

    for trial in range(3):
        gaussian_returns = rng.normal(0, 1e-4, len(seconds))
        jump_returns = rng.choice(
            [0, 0.003, -0.003], len(seconds), p=[0.96, 0.02, 0.02]
        )
        simulate_instrument(
            f"NOISY{trial}",
            gaussian_returns,
            exact=(0, 0, "leader"),
            late=(3, 2e-4, "follower"),
        )
        simulate_instrument(
            f"JUMPY{trial}",
            jump_returns,
            first=(0, 1e-5, "leader"),
            second=(3, 1e-5, "follower"),
        )
        simulate_instrument(
            f"EQUAL{trial}",
            gaussian_returns,
            a=(0, 0, "neutral"),
            b=(0, 2e-4, "neutral"),
        )
    ticks = [
        make_tick(n, t, p, instrument=i, feed=f)
        for n, (t, p, i, f) in enumerate(sorted(quotes))
    ]
    result_df = leadership.price_leadership(valid_quotes(create_df(spark, ticks)))
    assert collect_sorted_rows(result_df, "instrument", "feed", "role") == sorted(
        expected
    )
