"""Currency pair parsing and implied cross rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, substring

from tickloom.scratch import materialize

# Six uppercase letters: a base currency followed by a different counter currency.
_CURRENCY_PAIR_PATTERN = r"\A([A-Z]{3})(?!\1)[A-Z]{3}\z"


def parse_currency_pairs(df: DataFrame) -> DataFrame:
    """Keep rows whose instrument is a currency pair and add its `base` and `counter` currencies."""
    return df.filter(col("instrument").rlike(_CURRENCY_PAIR_PATTERN)).withColumns(
        {
            "base": substring("instrument", 1, 3),
            "counter": substring("instrument", 4, 3),
        }
    )


def compute_implied_cross_rates(bars: DataFrame) -> DataFrame:
    """Compare each close of a pair AC with the rate implied by AB and BC in the same tenor and minute.

    Candidates for B come from whichever currency of AC has fewer pairs, and are then confirmed by
    joining on the other leg. This avoids a self-join explosion on a currency that is quoted against
    all others.
    """
    snapshot_keys = ["tenor", "minute"]
    base_pair_count = count("*").over(Window.partitionBy(*snapshot_keys, "base"))
    counter_pair_count = count("*").over(Window.partitionBy(*snapshot_keys, "counter"))
    closes = materialize(
        parse_currency_pairs(bars.filter(col("close") > 0))
        .select(*snapshot_keys, "instrument", "base", "counter", "close")
        .repartition(*snapshot_keys)
        .withColumn("from_base", base_pair_count <= counter_pair_count)
    )

    def build_leg(via_col: str, rate_col: str) -> DataFrame:
        rates = closes.select(
            *snapshot_keys,
            "base",
            "counter",
            col("close").cast("double").alias(rate_col)
        )
        return rates.withColumnRenamed(via_col, "via")

    first_leg = build_leg("counter", "first_rate")
    second_leg = build_leg("base", "second_rate")
    from_base = (
        closes.filter(col("from_base"))
        .join(first_leg, [*snapshot_keys, "base"])
        .join(second_leg, [*snapshot_keys, "via", "counter"])
    )
    from_counter = (
        closes.filter(~col("from_base"))
        .join(second_leg, [*snapshot_keys, "counter"])
        .join(first_leg, [*snapshot_keys, "base", "via"])
    )
    implied_rate = col("first_rate") * col("second_rate")
    return from_base.unionByName(from_counter).select(
        "minute",
        "instrument",
        "tenor",
        "via",
        "close",
        implied_rate.alias("implied"),
        (col("close").cast("double") / implied_rate).alias("ratio"),
    )
