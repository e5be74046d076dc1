"""Replay a recorded session in one batch, from raw lines to stored tables and minute reports."""

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.market import STANDARD_DIALECT, Dialect
from tickloom.operators import snapshots
from tickloom.operators.bars import minute_bars
from tickloom.operators.captures import recovered_lines
from tickloom.operators.curves import running_curves
from tickloom.operators.quotes import validated_packets
from tickloom.operators.rejects import accepted_quotes, audit_rejects, with_outcome
from tickloom.scratch import cached
from tickloom.session import run_concurrently
from tickloom.sinks.reports import write_minute_reports
from tickloom.sinks.tables import Table
from tickloom.sources.tables import read_lines


class CaptureReplay:
    """Writes `quotes`, `rejects`, `bars`, `curves` and `reports` under one folder.

    Each run replaces all outputs with a new version.
    """

    def __init__(
        self, spark: SparkSession, folder: str, dialect: Dialect = STANDARD_DIALECT
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.dialect = dialect
        self.quotes = Table(spark, f"{folder}/quotes", schemas.QUOTES)
        self.rejects = Table(spark, f"{folder}/rejects", schemas.REJECTS)
        self.bars = Table(spark, f"{folder}/bars", schemas.BARS)
        self.curves = Table(spark, f"{folder}/curves", schemas.CURVES)

    def run(self, main_path: str, standby_path: str | None = None) -> None:
        """Replay the main capture, recovering missing lines from the standby capture if given."""
        main_lines = read_lines(self.spark, main_path)
        if standby_path is None:
            self._replay(main_lines)
            return
        with cached(
            recovered_lines(main_lines, read_lines(self.spark, standby_path))
        ) as recovered:
            self._replay(main_lines.unionByName(recovered))

    def _replay(self, lines: DataFrame) -> None:
        with (
            cached(validated_packets(lines, self.dialect)) as packets,
            cached(with_outcome(packets)) as outcomes,
        ):
            quotes = self.quotes.write(accepted_quotes(outcomes))
            run_concurrently(
                self.spark,
                lambda: self._write_reports(quotes, lines),
                lambda: self.rejects.write(
                    audit_rejects(lines, outcomes, self.dialect)
                ),
                lambda: self.bars.write(minute_bars(quotes)),
                lambda: self.curves.write(running_curves(quotes)),
            )

    def _write_reports(self, quotes: DataFrame, lines: DataFrame) -> None:
        end_boundary = snapshots.closing_boundary(lines)
        bars = snapshots.bar_snapshots(snapshots.bar_states(quotes), end_boundary)
        with cached(snapshots.with_curves(bars)) as report_snapshots:
            write_minute_reports(
                report_snapshots, snapshots.all_boundaries(lines), self.folder
            )
