"""Off-market tick classifier, trained on a desk's review verdicts.

A bad price stands out from the preceding quotes, so the features compare a tick with the recent
mids of its series. Distances are relative and log-scaled, so one model serves all series.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    size,
    sort_array,
    struct,
    try_divide,
)

from tickloom.market import SERIES_KEYS
from tickloom.operators.scan import with_trailing_values
from tickloom.scratch import cached, materialize

_LOOKBACK = 11
# Relative distances are clamped to this range, as more extreme values add no information.
_CLOSE, _FAR = 1e-4, 3e-2


def latest_labels(verdicts: DataFrame) -> DataFrame:
    """Return each reviewed tick's latest 0 or 1 verdict as `label`, with ties resolved to 1."""
    decided = verdicts.filter(col("off_market").isin(0, 1))
    latest = F.max(struct("reviewed_at", "off_market"))["off_market"]
    return decided.groupBy("seq").agg(latest.alias("label"))


def tick_features(quotes: DataFrame) -> DataFrame:
    """Return `seq` and a `features` array, using only the tick and earlier ticks of its series."""
    mid = col("mid").cast("double")
    history_size = size("recent")

    def quantile(q: float) -> Column:
        return get("ranked", (history_size * q).cast("int"))

    def log_scale(distance: Column) -> Column:
        relative = try_divide(
            F.abs(distance), greatest(F.abs(quantile(0.5)), F.abs(mid))
        )
        return log(least(greatest(relative, lit(_CLOSE)), lit(_FAR)))

    features = array(
        log_scale(mid - quantile(0.5)),
        log_scale(
            least(
                *(F.abs(mid - get("recent", history_size - lag)) for lag in (1, 2, 3))
            )
        ),
        log_scale(quantile(0.7) - quantile(0.3)),
        log_scale(col("ask").cast("double") - col("bid").cast("double")),
        (least("bid", "ask") <= 0).cast("double"),
        (col("bid") > col("ask")).cast("double"),
        (history_size == 0).cast("double"),
    )
    history = with_trailing_values(
        quotes.withColumn("mid", mid), SERIES_KEYS, mid, _LOOKBACK, "recent"
    )
    return history.withColumn("ranked", sort_array("recent")).select(
        "seq", features.alias("features")
    )


def score_ticks(
    quotes: DataFrame, verdicts: DataFrame, hold_out_every: int = 5
) -> DataFrame:
    """Return each tick's `label`, if any, and `score`: the probability that it is off-market.

    Ticks whose `seq` is a multiple of `hold_out_every` are scored but excluded from training.
    """
    ticks = materialize(
        tick_features(quotes)
        .join(latest_labels(verdicts), "seq", "left")
        .withColumn("held_out", col("seq") % hold_out_every == 0)
    ).withColumn("features", array_to_vector(col("features")))

    with cached(ticks.filter(isnotnull("label") & ~col("held_out"))) as train_df:
        base_rate = train_df.agg(avg("label")).first()[0] or 0.0
        if 0 < base_rate < 1:
            model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(train_df)
            ticks, score = (
                model.transform(ticks),
                vector_to_array(col("probability"))[1],
            )
        else:
            score = lit(base_rate)
    return ticks.select("seq", "label", "held_out", score.alias("score"))
