"""Restate a stored bar history from desk reviews, retaining every version of each bar."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    ceil,
    col,
    count,
    dense_rank,
    explode,
    isnull,
    lag,
    lead,
    lit,
    log2,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from tickloom import schemas
from tickloom.functions.clock import utc_date
from tickloom.market import MID_TYPE, OHLC_COLUMNS, SERIES_KEYS
from tickloom.operators.bars import merged_bar, minute_bars, tick_bars
from tickloom.scratch import cached
from tickloom.sinks.tables import DatePartitionedTable, Table

_BAR_KEYS = [*SERIES_KEYS, "minute"]
_NODE_KEYS = ["level", "node"]
_VERSIONS_SCHEMA = (
    "instrument string, tenor string, minute timestamp, revision int, "
    + "".join(f"{name} {MID_TYPE}, " for name in OHLC_COLUMNS)
    + "ticks bigint, valid_from timestamp, valid_to timestamp, day date"
)
# Sentinel segment tree level for the single node holding a bar's ticks that were never excluded.
_ALWAYS = -1


class BarRestatement:
    """Maintains the accepted ticks, the applied reviews, and all bar versions (SCD Type 2).

    A tick is excluded while its latest review flags it as off-market; that flag takes precedence
    among reviews with the same timestamp. Staleness is never re-evaluated. A run recomputes only
    the bars affected by new reviews, using their full review history, so applying reviews is
    idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._ticks = Table(spark, f"{folder}/ticks", f"{schemas.QUOTES}, day date")
        self._reviews = Table(spark, f"{folder}/reviews", schemas.VERDICTS)
        self._bars = DatePartitionedTable(spark, f"{folder}/bars", _VERSIONS_SCHEMA)

    def versions(self) -> DataFrame:
        """Return every version of every bar, with its validity interval in review time."""
        return self._bars.read().drop("day").withColumnRenamed("revision", "version")

    def build(self, accepted_ticks: DataFrame) -> None:
        """Write the initial, unreviewed bars, unless a history already exists."""
        if self._bars.latest_version() is None:
            dated_ticks = accepted_ticks.withColumn("day", utc_date("ts"))
            bars = minute_bars(self._ticks.write(dated_ticks, partition_by=["day"]))
            initial_bars = bars.withColumns(
                {"revision": lit(1), "day": utc_date("minute")}
            )
            self._bars.replace_days(initial_bars, version=0)

    def apply(self, reviews: DataFrame) -> None:
        """Restate the history from `reviews`, ignoring undecided reviews and unknown ticks."""
        # Bars are written last, so only reviews with a matching bar version have been applied.
        applied_reviews = self._reviews.read_all(list(self._bars.locations()))
        decided_reviews = reviews.filter(col("off_market").isin(0, 1)).select(
            *applied_reviews.columns
        )
        version = max(self._reviews.next_version(), 1)
        new_reviews = self._reviews.write(
            decided_reviews.subtract(applied_reviews), version
        )

        ticks = tick_bars(self._ticks.read()).withColumn("first_seq", col("seq"))
        with cached(
            ticks.join(new_reviews, "seq", "semi").select(*_BAR_KEYS, "day").distinct()
        ) as affected_keys:
            affected_days = [
                row.day for row in affected_keys.select("day").distinct().collect()
            ]
            partition_filter = col("day").isin(affected_days)
            ticks = ticks.filter(partition_filter).join(
                affected_keys, _BAR_KEYS, "semi"
            )
            unchanged_bars = (
                self._bars.read()
                .filter(partition_filter)
                .join(affected_keys, _BAR_KEYS, "anti")
            )
            with cached(
                _get_exclusion_changes(ticks, applied_reviews.union(new_reviews))
            ) as exclusion_changes:
                restated_bars = _assign_revisions(
                    _compute_bar_states(ticks, exclusion_changes)
                ).select(*unchanged_bars.columns)
                self._bars.replace_days(
                    unchanged_bars.union(restated_bars), affected_days, version
                )


def _get_exclusion_changes(ticks: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row for each time a tick is excluded (`struck`) or restored.

    `step` is the dense rank of the change's review time within its bar.
    """
    decisions = reviews.groupBy("seq", "reviewed_at").agg(
        (F.max("off_market") == 1).alias("struck")
    )
    was_excluded = lag("struck", 1, False).over(
        Window.partitionBy("seq").orderBy("reviewed_at")
    )
    changes = (
        decisions.withColumn("previous", was_excluded)
        .filter("struck != previous")
        .join(ticks, "seq")
    )
    bar_window = Window.partitionBy(*_BAR_KEYS)
    ranked_changes = changes.withColumn(
        "step", dense_rank().over(bar_window.orderBy("reviewed_at"))
    )
    return ranked_changes.withColumn("steps", F.max("step").over(bar_window) + 1)


def _merge_interleaved_bar_parts() -> list[Column]:
    """Return `merged_bar` aggregates for interleaved partial bars, taking `open` by `first_seq`."""
    _, *other_aggs = merged_bar()
    first_seq = F.min("first_seq").alias("first_seq")
    return [min_by("open", "first_seq").alias("open"), first_seq, *other_aggs]


def _compute_bar_states(ticks: DataFrame, exclusion_changes: DataFrame) -> DataFrame:
    """Compute each bar before any review and after each step, with review time as `valid_from`.

    Joining steps to ticks would be quadratic for a heavily reviewed bar. Instead, each tick is
    aggregated into the segment tree nodes covering the step intervals in which it is included, and
    each step merges the few nodes on its path to the root.
    """
    step = col("step")
    num_steps = col("steps")
    level = col("level")
    tick_window = Window.partitionBy(*_BAR_KEYS, "seq").orderBy("step")
    inclusion_intervals = exclusion_changes.withColumns(
        {
            "start": when(col("struck"), lag(step, 1, 0).over(tick_window)).otherwise(
                step
            ),
            "stop": when(col("struck"), step).when(
                isnull(lead(step).over(tick_window)), num_steps
            ),
        }
    )

    def get_node_index(position: Column) -> Column:
        return call_function("shiftright", position, level)

    def explode_levels(min_level: int) -> Column:
        return explode(sequence(lit(min_level), ceil(log2(num_steps)).cast("int")))

    low = -get_node_index(-col("start"))
    high = get_node_index(col("stop"))
    boundary_nodes = array(when(low % 2 == 1, low), when(high % 2 == 1, high - 1))
    changed_ticks = inclusion_intervals.withColumn("level", explode_levels(0)).filter(
        low < high
    )
    changed_ticks = changed_ticks.withColumn(
        "node", explode(array_compact(boundary_nodes))
    )
    unchanged_ticks = ticks.join(exclusion_changes, "seq", "anti").withColumns(
        {"level": lit(_ALWAYS), "node": lit(0)}
    )
    nodes = (
        unchanged_ticks.union(changed_ticks.select(*unchanged_ticks.columns))
        .groupBy(*_BAR_KEYS, *_NODE_KEYS)
        .agg(*_merge_interleaved_bar_parts())
    )

    initial_steps = ticks.select(*_BAR_KEYS, lit(0).alias("step"))
    review_steps = exclusion_changes.select(
        *_BAR_KEYS, "step", col("reviewed_at").alias("valid_from")
    )
    all_steps = initial_steps.unionByName(
        review_steps, allowMissingColumns=True
    ).distinct()
    return (
        all_steps.withColumn("steps", count("*").over(Window.partitionBy(*_BAR_KEYS)))
        .withColumn("level", explode_levels(_ALWAYS))
        .withColumn("node", when(level == _ALWAYS, 0).otherwise(get_node_index(step)))
        .join(nodes, [*_BAR_KEYS, *_NODE_KEYS], "left")
        .groupBy(*_BAR_KEYS, "valid_from")
        .agg(*_merge_interleaved_bar_parts())
        .fillna({"ticks": 0})
    )


def _assign_revisions(states: DataFrame) -> DataFrame:
    """Drop consecutive duplicate states, then assign revision numbers and `valid_to` timestamps."""
    bar_window = Window.partitionBy(*_BAR_KEYS).orderBy("valid_from")
    values = struct(*OHLC_COLUMNS, "ticks")
    flagged_states = states.withColumn(
        "same", values.eqNullSafe(lag(values).over(bar_window))
    )
    return flagged_states.filter("NOT same").withColumns(
        {
            "revision": row_number().over(bar_window),
            "valid_to": lead("valid_from").over(bar_window),
            "day": utc_date("minute"),
        }
    )
