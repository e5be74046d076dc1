"""Backfill a stored bar history with lines captured only by a standby recorder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from tickloom import schemas
from tickloom.functions.clock import MINUTE, SECOND, floor_to, utc_date
from tickloom.market import (
    MID_TYPE,
    OHLC_COLUMNS,
    SERIES_KEYS,
    STANDARD_DIALECT,
    Dialect,
)
from tickloom.operators.bars import minute_bars
from tickloom.operators.captures import recovered_lines
from tickloom.operators.quotes import extract_quotes, validated_packets, with_mid
from tickloom.operators.staleness import drop_stale
from tickloom.scratch import broadcast_if_small, cached
from tickloom.sinks.tables import DatePartitionedTable, Table

_BAR_KEYS = [*SERIES_KEYS, "minute"]
_PACKET_KEYS = ["feed", "second_ts"]
_PRICE_FIELDS = ", ".join(f"{name} {MID_TYPE}" for name in (*OHLC_COLUMNS, "old_close"))
_CHANGES_SCHEMA = (
    f"instrument string, tenor string, minute timestamp, action string, {_PRICE_FIELDS}"
)


class BarBackfill:
    """Maintains `bars` partitioned by day, their source quotes, and each backfill's `changes`.

    Backfills are cumulative: recovered lines and the quotes of affected packets are persisted. A
    backfill decodes only the affected packets, rechecks staleness only for their series from the
    first changed `seq` onward, and rewrites only the day partitions with changed bars. Bars are
    written last, and their version determines which versions of the other tables are committed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, dialect: Dialect = STANDARD_DIALECT
    ) -> None:
        self.dialect = dialect
        self.bars = DatePartitionedTable(
            spark, f"{folder}/bars", f"{schemas.BARS}, day date"
        )
        self.changes = Table(spark, f"{folder}/changes", _CHANGES_SCHEMA)
        self._main_quotes = Table(
            spark, f"{folder}/main_quotes", f"{schemas.TICKS}, day date"
        )
        self._recovered = Table(spark, f"{folder}/recovered_lines", schemas.LINES)
        self._repaired = Table(
            spark, f"{folder}/repaired_quotes", f"{schemas.TICKS}, day date"
        )

    def build(self, main_lines: DataFrame) -> None:
        """Build the initial bar history from the main capture, unless a history already exists."""
        if self.bars.latest_version() is None:
            quotes = self._main_quotes.write(
                self._quotes_of(main_lines), partition_by=["day"]
            )
            self.bars.replace_days(_build_bars(quotes), version=0)

    def backfill(self, main_lines: DataFrame, standby_lines: DataFrame) -> DataFrame:
        """Apply the standby lines missing from the history and return the bar price changes."""
        committed_versions = list(self.bars.locations())
        version = max(self._recovered.next_version(), 1)
        previously_recovered = self._recovered.read_all(committed_versions)
        known_lines = main_lines.select(*previously_recovered.columns).union(
            previously_recovered
        )
        newly_recovered = self._recovered.write(
            recovered_lines(known_lines, standby_lines), version
        )

        new_repairs = self._quotes_of(
            _filter_by_packet_keys(known_lines, newly_recovered, "semi").union(
                newly_recovered
            )
        )
        previous_repairs = self._repaired.read_all(committed_versions[-1:])
        repaired_quotes = self._repaired.write(
            _filter_by_packet_keys(previous_repairs, newly_recovered, "anti").union(
                new_repairs
            ),
            version,
        )
        unmodified_quotes = _filter_by_packet_keys(
            self._main_quotes.read(), previously_recovered, "anti"
        )
        quotes = _filter_by_packet_keys(
            unmodified_quotes, newly_recovered, "anti"
        ).union(repaired_quotes)
        affected_quotes = _filter_by_packet_keys(
            unmodified_quotes.union(previous_repairs).union(repaired_quotes),
            newly_recovered,
            "semi",
        )

        stored_bars = self.bars.read()
        recompute_bounds = broadcast_if_small(
            _find_earliest_affected_minutes(affected_quotes, stored_bars)
        )
        first_day = recompute_bounds.agg(utc_date(F.min("from_minute"))).first()[0]

        def filter_affected_range(df: DataFrame) -> DataFrame:
            candidates = df.filter(col("day") >= lit(first_day)).join(
                recompute_bounds, list(SERIES_KEYS)
            )
            return candidates.filter(col("ts") >= col("from_minute")).select(
                *df.columns
            )

        with cached(
            _diff_bars(
                filter_affected_range(stored_bars),
                _build_bars(filter_affected_range(quotes)),
            )
        ) as bar_diffs:
            changes = self.changes.write(_get_price_changes(bar_diffs), version)
            affected_days = [
                row.day for row in bar_diffs.select("day").distinct().collect()
            ]
            unchanged_bars = stored_bars.filter(col("day").isin(affected_days)).join(
                bar_diffs, _BAR_KEYS, "anti"
            )
            upserts = bar_diffs.filter(isnotnull("new")).select(
                *_BAR_KEYS, "day", "new.*"
            )
            self.bars.replace_days(
                unchanged_bars.unionByName(upserts), affected_days, version
            )
        return changes

    def _quotes_of(self, lines: DataFrame) -> DataFrame:
        return extract_quotes(validated_packets(lines, self.dialect)).withColumn(
            "day", utc_date("ts")
        )


def _filter_by_packet_keys(
    df: DataFrame, lines: DataFrame, join_type: str
) -> DataFrame:
    """Filter `df` with a `semi` or `anti` join against `lines` on feed and arrival second."""
    arrival_second = floor_to("recv_ts", SECOND).alias("second_ts")
    packet_keys = lines.select("feed", arrival_second).distinct()
    return (
        df.select("*", arrival_second)
        .join(packet_keys, _PACKET_KEYS, join_type)
        .select(*df.columns)
    )


def _find_earliest_affected_minutes(
    affected_quotes: DataFrame, bars: DataFrame
) -> DataFrame:
    """Return the earliest minute (`from_minute`) whose bar can change, for each affected series.

    Quotes accepted after the first change are never older than the bar that was current at that
    point. A bar does not depend on quotes from earlier minutes, so those need not be read.
    """
    first_changes = affected_quotes.groupBy(*SERIES_KEYS).agg(
        F.min("seq").alias("first_seq"), floor_to(F.min("ts"), MINUTE).alias("oldest")
    )
    last_minute_before_change = F.max(
        when(col("seq") < col("first_seq"), col("minute"))
    )
    from_minute = coalesce(
        last_minute_before_change, least(F.min("minute"), F.min("oldest"))
    )
    return (
        first_changes.join(bars, list(SERIES_KEYS), "left")
        .groupBy(*SERIES_KEYS)
        .agg(from_minute.alias("from_minute"))
    )


def _build_bars(quotes: DataFrame) -> DataFrame:
    return minute_bars(drop_stale(with_mid(quotes))).withColumn(
        "day", utc_date("minute")
    )


def _diff_bars(old_bars: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Return bars that differ in any column as `old` and `new` structs; a missing side is null."""
    join_keys = [*_BAR_KEYS, "day"]
    values = struct(*old_bars.drop(*join_keys).columns)
    before = old_bars.select(*join_keys, values.alias("old"))
    after = new_bars.select(*join_keys, values.alias("new"))
    return before.join(after, join_keys, "full").filter(
        ~col("old").eqNullSafe(col("new"))
    )


def _get_price_changes(bar_diffs: DataFrame) -> DataFrame:
    old_ohlc, new_ohlc = (
        array(*(f"{side}.{name}" for name in OHLC_COLUMNS)) for side in ("old", "new")
    )
    action = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    return bar_diffs.filter(old_ohlc != new_ohlc).select(
        *_BAR_KEYS, action.alias("action"), "new.*", col("old.close").alias("old_close")
    )
