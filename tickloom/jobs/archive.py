"""A typed archive of every captured quote."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, when

from tickloom import schemas
from tickloom.functions.clock import utc_date
from tickloom.market import ARRIVAL_COLUMNS, QUOTE_COLUMNS, STANDARD_DIALECT, Dialect
from tickloom.operators.packets import EMPTY
from tickloom.operators.quotes import VALID, validate_lines, with_mid
from tickloom.operators.staleness import mark_stale
from tickloom.scratch import cached
from tickloom.session import repartition_small_scan
from tickloom.sinks.tables import Table
from tickloom.sources.tables import read_lines


class QuoteArchive:
    """Writes `quotes`, partitioned by `quote_date`, and a `quarantine` table of invalid lines.

    Each line is validated independently, so no quote is lost to the one-second merge, and stale
    quotes are flagged instead of dropped. Each run replaces both tables under `folder`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, dialect: Dialect = STANDARD_DIALECT
    ) -> None:
        self.spark = spark
        self.dialect = dialect
        self.quotes = Table(
            spark,
            f"{folder}/quotes",
            f"{schemas.QUOTES}, quote_date date, stale boolean",
        )
        self.quarantine = Table(
            spark, f"{folder}/quarantine", f"{schemas.LINES}, reason string"
        )

    def run(self, lines_path: str) -> None:
        """Archive or quarantine each non-blank line of a capture."""
        validation_status = col("verdict")
        lines = repartition_small_scan(read_lines(self.spark, lines_path))
        validated_lines = validate_lines(lines, self.dialect).select(
            *ARRIVAL_COLUMNS,
            *QUOTE_COLUMNS,
            validation_status,
            when(validation_status != VALID, col("line")).alias("line"),
        )
        with cached(validated_lines) as validated_lines:
            invalid_lines = validated_lines.filter(
                ~validation_status.isin(VALID, EMPTY)
            )
            self.quarantine.write(invalid_lines.withColumnRenamed("verdict", "reason"))
            quotes = with_mid(
                mark_stale(validated_lines.filter(validation_status == VALID))
            )
            dated_quotes = quotes.withColumn("quote_date", utc_date("ts"))
            # Rebalance to avoid small files and to split dates that are too large for one task.
            self.quotes.write(
                dated_quotes.hint("rebalance", "quote_date"),
                partition_by=["quote_date"],
            )
