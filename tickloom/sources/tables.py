"""Recorded market data tables, stored as `<name>.parquet` in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas

TABLE_SCHEMAS = {
    "quote_ticks": schemas.TICKS,
    "feed_lines": schemas.LINES,
    "standby_lines": schemas.LINES,
    "relay_lines": schemas.RELAYED_LINES,
    "feed_packets": schemas.PACKETS,
    "feed_logs": schemas.LOGS,
    "rate_requests": schemas.REQUESTS,
    "tick_reviews": schemas.VERDICTS,
    "saved_bars": schemas.SAVED_BARS,
    "saved_curves": schemas.SAVED_CURVES,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a capture of raw lines with its declared schema."""
    return spark.read.schema(schemas.LINES).parquet(path)
