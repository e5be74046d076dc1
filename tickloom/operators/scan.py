"""Skew-resistant running aggregates per key, in arrival order.

A plain window partitioned by key sorts all of a key's rows in one task, and one instrument can be a
third of the market. Each key is therefore split into *slices* of arrival time. Rows are sorted only
within their slice, and earlier slices contribute through one summary row each. This requires
`recv_ts` to be non-decreasing in `seq` order.

Results keep their `SLICE` column, which lets a later step on the same keys reuse the shuffle.
"""

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    desc_nulls_first,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from tickloom.functions.clock import HOUR, SECOND, floor_to, add_micros
from tickloom.session import estimate_size_bytes

SLICE = "_scan_slice"
SLICE_SECONDS = "spark.tickloom.sliceSeconds"
SKEW_THRESHOLD_BYTES = "spark.tickloom.burstGuardBytes"

_CARRIED = "_scan_carried"
_SPAN_OVER_ALL_PARTITIONS = 2 * HOUR
_SMALL_INPUT_BYTES = 256 * 2**20
_MAX_QUANTILES = 2_000


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def slice_width(spark: SparkSession) -> int:
    """Return the slice width in microseconds, using the `SLICE_SECONDS` setting if present.

    By default, two hours of one key are spread over all shuffle partitions: slices last 15 minutes
    with 8 partitions, 36 seconds with 200, and one second with 7,200 or more.
    """
    seconds = spark.conf.get(SLICE_SECONDS, None)
    if seconds is not None:
        return max(round(float(seconds) * SECOND), 1)
    return max(_SPAN_OVER_ALL_PARTITIONS // _shuffle_partitions(spark), SECOND)


def with_slice(df: DataFrame, order_col: str = "seq") -> DataFrame:
    """Add a `SLICE` column that is non-decreasing in `order_col`, unless one already exists.

    A burst can concentrate many rows in one time bucket. Inputs larger than the
    `SKEW_THRESHOLD_BYTES` setting are therefore also split at quantiles of `order_col`, which bounds
    each slice's share of the rows. Computing the quantiles triggers an extra, eager pass. Smaller
    inputs skip it because they fit in a single task anyway.
    """
    if SLICE in df.columns:
        return df
    spark = df.sparkSession
    time_bucket = floor_to("recv_ts", slice_width(spark))
    if estimate_size_bytes(df) <= int(
        spark.conf.get(SKEW_THRESHOLD_BYTES, str(_SMALL_INPUT_BYTES))
    ):
        return df.withColumn(SLICE, time_bucket)

    num_buckets = min(_shuffle_partitions(spark), _MAX_QUANTILES)
    with_position = df.withColumn("_position", col(order_col).cast("double"))
    quantiles = with_position.approxQuantile(
        "_position", [n / num_buckets for n in range(num_buckets)], 0.25 / num_buckets
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol="_position", outputCol="_part"
    ).transform(with_position)
    return bucketed.select(
        *df.columns, add_micros(time_bucket, col("_part").cast("bigint")).alias(SLICE)
    )


def within_slice_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by key and slice, ordered by `seq`."""
    return Window.partitionBy(*keys, SLICE).orderBy("seq")


def preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over all of a key's preceding slices, for use on per-slice summaries."""
    return (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class Fold:
    """An aggregate of `value` whose partial results can be combined. Nulls are skipped."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def highest(value: Column) -> Fold:
    """Return a running maximum. Structs compare field by field, so trailing fields can hold a payload."""
    return Fold(value, F.max, greatest)


def lowest(value: Column) -> Fold:
    """Return a running minimum."""
    return Fold(value, F.min, least)


def total(value: Column) -> Fold:
    """Return a running sum."""
    return Fold(value, F.sum, lambda left, right: coalesce(left + right, left, right))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    folds: Mapping[str, Fold],
    *,
    order: Sequence[str] = ("seq",),
    inclusive: bool = True,
    backward: bool = False,
    seed: DataFrame | None = None,
) -> DataFrame:
    """Add one column per fold, holding its running aggregate per key.

    Args:
        df: Input with a `recv_ts` column. It is scanned two or three times and shuffled once.
        keys: Partition key columns. Rows with a null key are aggregated only within their slice.
        folds: Aggregates to compute, keyed by output column name.
        order: Sort columns within a key. The ordering must be consistent with `recv_ts`.
        inclusive: Whether to include the current row.
        backward: Whether to aggregate from the last row to the first.
        seed: Rows treated as preceding all of `df`, such as the state from a previous run.
    """
    df = with_slice(df, order[0])
    slice_keys = [*keys, SLICE]
    direction = desc_nulls_first if backward else asc_nulls_first

    value_cols = [fold.value.alias(name) for name, fold in folds.items()]
    values = df.select(*slice_keys, *value_cols)
    if seed is not None:
        # The seed gets a null slice, which sorts first.
        values = values.unionByName(
            seed.select(*keys, *value_cols), allowMissingColumns=True
        )
    agg_exprs = {name: fold.aggregate(col(name)) for name, fold in folds.items()}
    summaries = values.groupBy(*slice_keys).agg(
        *(agg_exprs[name].alias(name) for name in folds)
    )
    preceding_window = preceding_slices_window(keys).orderBy(direction(SLICE))
    prefix_struct = struct(
        *(agg_exprs[name].over(preceding_window).alias(name) for name in folds)
    )
    prefix_aggs = summaries.select(*slice_keys, prefix_struct.alias(_CARRIED))

    running_window = within_slice_window(keys).orderBy(*map(direction, order))
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    local_aggs = {
        name: fold.aggregate(fold.value).over(running_window)
        for name, fold in folds.items()
    }
    combined_aggs = (
        fold.combine(col(_CARRIED)[name], col(name)).alias(name)
        for name, fold in folds.items()
    )
    return (
        df.withColumns(local_aggs)
        .join(prefix_aggs, slice_keys, "left")
        .select(*df.columns, *combined_aggs)
    )


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when all of `columns` are non-null.

    Unlike `dropna`, this merges with a join's null checks, so identical inputs keep identical plans.
    """
    return reduce(operator.and_, map(isnotnull, columns))


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    folds: Mapping[str, Fold],
    *,
    inclusive: bool,
    backward: bool = False,
) -> DataFrame:
    """Join each `left` row to its key's running aggregates over `right` as of its `recv_ts`.

    Both sides are first reduced to one row per key and timestamp, so duplicate timestamps are safe.
    `inclusive` controls whether `right` rows with exactly the same timestamp are included. Rows with
    a null key or timestamp get null aggregates.
    """
    join_keys = [*keys, "recv_ts"]
    values = right.select(
        *join_keys, *(fold.value.alias(name) for name, fold in folds.items())
    )
    # `turn` breaks timestamp ties: left rows are scanned after right rows if inclusive, else before.
    left_tiebreaker = lit(inclusive != backward)
    if left is right:
        # A self-join looks up every timestamp, so no second scan is needed to collect the lookup keys.
        timeline = values.withColumn("turn", left_tiebreaker)
    else:
        lookups = left.select(*join_keys, left_tiebreaker.alias("turn"))
        timeline = values.withColumn("turn", ~left_tiebreaker).unionByName(
            lookups, allowMissingColumns=True
        )
    # Both passes of the scan use this entire aggregation, so they share its shuffle.
    agg_exprs = (fold.aggregate(col(name)).alias(name) for name, fold in folds.items())
    per_timestamp = (
        timeline.filter(all_not_null(*join_keys))
        .groupBy(*join_keys, "turn")
        .agg(*agg_exprs)
    )
    running_folds = {
        f"{name}_so_far": replace(fold, value=col(name)) for name, fold in folds.items()
    }
    running_aggs = with_running_aggregates(
        per_timestamp,
        keys,
        running_folds,
        order=["recv_ts", "turn"],
        inclusive=inclusive,
        backward=backward,
    )
    as_of_values = running_aggs.filter(col("turn") == left_tiebreaker).select(
        *join_keys, *running_folds
    )
    return left.join(as_of_values.toDF(*join_keys, *folds), join_keys, "left")


def with_trailing_values(
    df: DataFrame, keys: Sequence[str], value: Column, count: int, output_col: str
) -> DataFrame:
    """Add `output_col`, an array of `value` from the key's previous `count` rows, oldest first.

    `value` must not be null. The array is shorter when fewer than `count` rows precede the row.
    """
    df = with_slice(df)
    slice_keys = [*keys, SLICE]

    def take_last(values: Column) -> Column:
        return F.slice(values, greatest(size(values) - count + 1, lit(1)), count)

    # Sort each slice's tail as full-row structs so that both passes read the same columns and
    # share one shuffle.
    df = df.withColumn(output_col, value)
    reverse_rank = row_number().over(
        Window.partitionBy(*slice_keys).orderBy(desc("seq"))
    )
    row_struct = struct("seq", *(column for column in df.columns if column != "seq"))
    tails = (
        df.withColumn(_CARRIED, reverse_rank)
        .filter(col(_CARRIED) <= count)
        .groupBy(*slice_keys)
        .agg(sort_array(collect_list(row_struct))[output_col].alias("tail"))
    )
    recent_tails = collect_list("tail").over(
        preceding_slices_window(keys).rowsBetween(-count, -1)
    )
    preceding_values = tails.select(
        *slice_keys, take_last(flatten(recent_tails)).alias(_CARRIED)
    )

    lags = array(
        *(
            lag(output_col, offset).over(within_slice_window(keys))
            for offset in range(count, 0, -1)
        )
    )
    joined = df.withColumn(output_col, lags).join(preceding_values, slice_keys, "left")
    filled = when(
        isnull(get(output_col, 0)),
        take_last(concat(_CARRIED, array_compact(output_col))),
    )
    return joined.withColumn(output_col, coalesce(filled, output_col)).select(
        *df.columns
    )
