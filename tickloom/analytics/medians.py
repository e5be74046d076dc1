"""Exact median mids (the lower middle value for even counts), without collecting a group's ticks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, log, when

from tickloom.scratch import materialize

# Price bands are one basis point wide.
_BANDS_PER_LOG_UNIT = 10_000


def with_median_mid(price_levels: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add each group's `median` to `price_levels`, which holds the number of `ticks` per `mid`.

    Each group is sorted in a single task, so this is best suited to groups that span a short time.
    """
    group_window = Window.partitionBy(*group_keys)
    reaches_median = 2 * F.sum("ticks").over(group_window.orderBy("mid")) >= F.sum(
        "ticks"
    ).over(group_window)
    candidates = price_levels.withColumn("median", when(reaches_median, col("mid")))
    return candidates.withColumn("median", F.min("median").over(group_window))


def compute_median_mids(quotes: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return one row per group with its `median` mid. Mids must be positive.

    Scales to groups of any size: tick counts per price band identify the band that contains the
    median and its `rank` within that band, so only that band's mids need sorting.
    """
    band_keys = [*group_keys, "band"]
    tick_count = col("ticks")
    banded = quotes.withColumn("band", floor(log("mid") * _BANDS_PER_LOG_UNIT))
    price_levels = materialize(
        banded.groupBy(*band_keys, "mid").agg(count("*").alias("ticks"))
    )

    group_window = Window.partitionBy(*group_keys)
    ticks_below = F.sum(tick_count).over(group_window.orderBy("band")) - tick_count
    median_bands = (
        price_levels.groupBy(*band_keys)
        .agg(F.sum(tick_count).alias("ticks"))
        .withColumn(
            "rank", ceil(F.sum(tick_count).over(group_window) / 2) - ticks_below
        )
        .filter(col("rank").between(1, tick_count))
    )
    return (
        price_levels.join(median_bands.drop("ticks"), band_keys)
        .withColumn(
            "through",
            F.sum(tick_count).over(Window.partitionBy(*band_keys).orderBy("mid")),
        )
        .filter(col("through") >= col("rank"))
        .groupBy(*group_keys)
        .agg(F.min("mid").alias("median"))
    )
