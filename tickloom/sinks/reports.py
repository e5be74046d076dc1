"""The two tab-separated reports: current bars and current curves.

Fields must never be quoted, escaped or trimmed, which the CSV writer cannot guarantee. Headers and
rows are therefore formatted manually and written as text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    when,
)

from tickloom.functions.clock import (
    from_minute_code,
    to_minute_code,
    format_minute_label,
)
from tickloom.functions.prices import price_label
from tickloom.market import OHLC_COLUMNS, POINT_COLUMNS, SERIES_KEYS
from tickloom.session import run_concurrently, setting
from tickloom.sinks.tables import VersionStore

# `monotonically_increasing_id` stores the 0-based row number per partition in this many low bits.
_ROW_NUMBER_BITS = 33
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class ReportLayout:
    """A report's column titles, and the key and price columns that follow `minute` in each row."""

    name: str
    titles: tuple[str, ...]
    keys: tuple[str, ...]
    prices: tuple[str, ...]

    @property
    def header(self) -> str:
        """The header line of every report file."""
        return "\t".join(self.titles)

    def line(self) -> Column:
        """Format a row as a tab-separated report line."""
        return concat_ws(
            "\t",
            format_minute_label("minute"),
            *self.keys,
            *map(price_label, self.prices),
        )


# The column titles that consumers of the two reports expect.
BAR_TITLES = (
    "Time(till min)",
    "Currency",
    "Tenor",
    "Open-Mid",
    "High-Mid",
    "Low-Mid",
    "Close-Mid",
)
CURVE_TITLES = ("Time(till min)", "CurrencyPair", "Spot", "1M", "2M", "3M", "1Y")

BAR_LAYOUT = ReportLayout("bars", BAR_TITLES, SERIES_KEYS, OHLC_COLUMNS)
CURVE_LAYOUT = ReportLayout("curves", CURVE_TITLES, ("instrument",), POINT_COLUMNS)


class Report(VersionStore):
    """The versioned files of one report, stored under `<base_dir>/reports/<layout name>`."""

    def __init__(
        self, spark: SparkSession, base_dir: str, layout: ReportLayout
    ) -> None:
        super().__init__(spark, f"{base_dir}/reports/{layout.name}")
        self.layout = layout

    def write_boundaries(
        self,
        snapshots_df: DataFrame,
        boundaries_df: DataFrame,
        version: int | None = None,
    ) -> None:
        """Write one file per row of `boundaries_df`, partitioned as `boundary=<yyyyMMddHHmm>`.

        Both inputs need a `snapshot_ts` column. A boundary with no snapshots gets only the header.
        """
        headers_df = boundaries_df.withColumn("header", lit(self.layout.header))
        # Formatting and file creation dominate the cost, so the partitions must not be coalesced.
        text_df = (
            snapshots_df.unionByName(headers_df, allowMissingColumns=True)
            .withColumn("boundary", to_minute_code("snapshot_ts"))
            .repartition(self.spark.sparkContext.defaultParallelism, "boundary")
            .sortWithinPartitions(
                "boundary", asc_nulls_last("header"), *self.layout.keys
            )
            .select("boundary", coalesce("header", self.layout.line()))
        )
        self._write(text_df, version)

    def write_closing(self, df: DataFrame) -> None:
        """Write `df` to the `boundary=closing` partition, or only the header if it is empty."""
        header = lit(self.layout.header)
        if df.isEmpty():
            text_df = self.spark.range(1).select(header)
        else:
            is_first_row = monotonically_increasing_id() % 2**_ROW_NUMBER_BITS == 0
            text_df = df.select(
                concat_ws("\n", when(is_first_row, header), self.layout.line())
            )
        self._write(text_df.withColumn("boundary", lit("closing")), None)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version as `snapshot_ts` (null in a closing report) and `line`, minus headers."""
        # By default Spark would start one task per boundary just to list its single file.
        with setting(
            self.spark,
            _LISTING_PARALLELISM_KEY,
            self.spark.sparkContext.defaultParallelism,
        ):
            text_df = self.spark.read.text(self.location(version), lineSep="\n")
        boundary = col("boundary") if "boundary" in text_df.columns else lit(None)
        return text_df.filter(col("value") != self.layout.header).select(
            from_minute_code(boundary).alias("snapshot_ts"), col("value").alias("line")
        )

    def _write(self, text_df: DataFrame, version: int | None) -> None:
        writer = text_df.write.partitionBy("boundary").option("maxRecordsPerFile", 0)
        self.publish(writer.text, version)


def write_minute_reports(
    snapshots_df: DataFrame,
    boundaries_df: DataFrame,
    base_dir: str,
    version: int | None = None,
) -> None:
    """Write both reports for every boundary, from stored snapshots with bar and curve columns."""
    spark = snapshots_df.sparkSession
    minute = col("curve_minute").alias("minute")
    curves_df = snapshots_df.select(
        "snapshot_ts", minute, "instrument", *POINT_COLUMNS
    ).distinct()
    run_concurrently(
        spark,
        lambda: Report(spark, base_dir, BAR_LAYOUT).write_boundaries(
            snapshots_df, boundaries_df, version
        ),
        lambda: Report(spark, base_dir, CURVE_LAYOUT).write_boundaries(
            curves_df, boundaries_df, version
        ),
    )
