"""Live sources: one text socket per feed, and wall-clock heartbeats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit


def read_socket(spark: SparkSession, feed: str, host: str, port: int) -> DataFrame:
    """Read a feed's text socket as a stream of `feed`, `recv_ts` and `line`."""
    # Spark distributes socket lines round-robin across partitions; using one preserves their order.
    reader = spark.readStream.format("socket").options(
        host=host, port=port, includeTimestamp=True, numPartitions=1
    )
    return reader.load().select(
        lit(feed).alias("feed"),
        col("timestamp").alias("recv_ts"),
        col("value").alias("line"),
    )


def wall_clock(spark: SparkSession) -> DataFrame:
    """Return a stream of one heartbeat per second, so time advances while all feeds are idle."""
    rate_df = (
        spark.readStream.format("rate").options(rowsPerSecond=1, numPartitions=1).load()
    )
    return rate_df.select(col("timestamp").alias("recv_ts"))
