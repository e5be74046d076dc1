"""Source tables and tick processing stages shared by most queries."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.bars import minute_bars
from tickloom.operators.quotes import valid_quotes
from tickloom.operators.staleness import drop_stale
from tickloom.scratch import temporary_folder
from tickloom.session import repartition_small_scan
from tickloom.sources.logs import write_log_folder
from tickloom.sources.tables import read_table


def ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw ticks."""
    return read_table(spark, data_dir, "quote_ticks")


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid ticks with their mid prices."""
    return valid_quotes(ticks(spark, data_dir))


def accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid ticks that are not stale."""
    return drop_stale(quotes(spark, data_dir))


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the accepted ticks into one-minute bars."""
    return minute_bars(accepted(spark, data_dir))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the main recorder's raw lines."""
    return read_table(spark, data_dir, "feed_lines")


def lines_to_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the main recorder's lines, repartitioned as needed so that decoding uses every core."""
    return repartition_small_scan(lines(spark, data_dir))


def standby_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the standby recorder's raw lines."""
    return read_table(spark, data_dir, "standby_lines")


@contextmanager
def log_folder(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Write the shipped logs to a temporary folder as text files and yield its path."""
    with temporary_folder(spark, "logs") as folder:
        write_log_folder(read_table(spark, data_dir, "feed_logs"), folder.path)
        yield folder.path
