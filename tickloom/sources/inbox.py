"""Inbox directories: Parquet files that land in arrival order and are read as a stream.

Besides data, an inbox may contain *heartbeats*: rows that are null except for their timestamp. A
heartbeat guarantees that no earlier row will follow, which lets jobs finalize a second, a window or
a report while the feeds are idle or after they have ended.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.folders import Folder


def read_inbox(
    spark: SparkSession, inbox_dir: str, schema: StructType | str
) -> DataFrame:
    """Read the files delivered to `inbox_dir` as a stream.

    A delivery is a single file, or a directory of files moved in atomically. Rows within a delivery
    are unordered, so a micro-batch always consumes all available files.
    """
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(inbox_dir)
    )


def ensure_and_read_inbox(
    spark: SparkSession, inbox_dir: str, schema: StructType | str
) -> DataFrame:
    """Create the caller-owned `inbox_dir` if it is missing, then read it with `read_inbox`."""
    Folder(spark, inbox_dir).create()
    return read_inbox(spark, inbox_dir, schema)


def create_heartbeat(
    spark: SparkSession, timestamp: Column, time_col: str = "recv_ts"
) -> DataFrame:
    """Create a heartbeat row at `timestamp` for an inbox whose time column is `time_col`."""
    return spark.range(1, numPartitions=1).select(timestamp.alias(time_col))
