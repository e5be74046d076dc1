"""Build the closing bar and curve reports from a folder of shipped logs."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, floor

from tickloom.market import STANDARD_DIALECT, Dialect
from tickloom.operators.bars import latest_bars, minute_bars
from tickloom.operators.curves import curves_from_bars
from tickloom.operators.packets import EMPTY
from tickloom.operators.quotes import VALIDATED_COLUMNS, validate_lines
from tickloom.operators.rejects import ACCEPTED, accepted_quotes, with_outcome
from tickloom.operators.scan import SLICE
from tickloom.scratch import cached
from tickloom.session import run_concurrently
from tickloom.sinks.reports import BAR_LAYOUT, CURVE_LAYOUT, Report
from tickloom.sinks.tables import Table
from tickloom.sources.logs import LOG_LINES_SCHEMA, read_log_folder

_LINES_PER_SLICE = 100_000


class LogReplay:
    """Writes both closing reports and the rejected lines under one folder; each run replaces them.

    Log lines have no arrival second to merge on, so each line is treated as a separate packet.
    """

    def __init__(
        self, spark: SparkSession, folder: str, dialect: Dialect = STANDARD_DIALECT
    ) -> None:
        self.spark = spark
        self.dialect = dialect
        self.rejects = Table(
            spark, f"{folder}/rejects", f"{LOG_LINES_SCHEMA}, reason string"
        )
        self.bar_report = Report(spark, folder, BAR_LAYOUT)
        self.curve_report = Report(spark, folder, CURVE_LAYOUT)

    def run(self, log_folder: str) -> None:
        """Replay all logs in `log_folder` in the order they were closed."""
        # Many logs can share a close timestamp, so slice by the contiguous `seq` instead of time.
        lines = read_log_folder(self.spark, log_folder)
        lines = lines.withColumn(SLICE, floor(col("seq") / _LINES_PER_SLICE))
        packets = validate_lines(lines, self.dialect)
        with (
            cached(
                packets.select(*VALIDATED_COLUMNS, "file_id", "line_no", "line")
            ) as packets,
            cached(with_outcome(packets)) as outcomes,
            cached(latest_bars(minute_bars(accepted_quotes(outcomes)))) as bars,
        ):
            rejected_lines = outcomes.filter(~col("outcome").isin(ACCEPTED, EMPTY))
            self.rejects.write(rejected_lines.withColumnRenamed("outcome", "reason"))
            curves = curves_from_bars(bars).withColumnRenamed("ts", "minute")
            run_concurrently(
                self.spark,
                lambda: self.bar_report.write_closing(bars),
                lambda: self.curve_report.write_closing(curves),
            )
