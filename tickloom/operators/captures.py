"""Combining and reconciling captures from multiple recorders behind one gateway."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, isnotnull, isnull, lit, when

from tickloom.functions.clock import HOUR, floor_to, timestamp_sequence
from tickloom.market import ARRIVAL_COLUMNS


def union_captures(captures: Mapping[str, DataFrame]) -> DataFrame:
    """Union batch or streaming captures, adding each row's source name as `capture`."""
    labelled = (df.withColumn("capture", lit(name)) for name, df in captures.items())
    return reduce(DataFrame.unionByName, labelled)


def recovered_lines(main: DataFrame, standby: DataFrame) -> DataFrame:
    """Return the deduplicated lines that only the standby recorder captured."""
    return standby.join(main.select("seq"), "seq", "left_anti").distinct()


def reconcile(main: DataFrame, standby: DataFrame) -> DataFrame:
    """Return the lines that are missing from one capture or differ, each with its `finding`.

    The standby recorder is not always running, so a line only counts as missing from it if the line
    falls within the standby's `seq` range for that feed.
    """
    joined = main.alias("main").join(standby.distinct().alias("standby"), "seq", "full")
    finding = (
        when(isnull("main.feed"), "standby_only")
        .when(isnull("standby.feed"), "main_only")
        .when(~col("main.line").eqNullSafe(col("standby.line")), "differs")
    )
    findings = joined.select(
        "seq",
        coalesce("main.feed", "standby.feed").alias("feed"),
        coalesce("main.recv_ts", "standby.recv_ts").alias("recv_ts"),
        finding.alias("finding"),
        col("main.line").alias("main_line"),
        col("standby.line").alias("standby_line"),
    ).filter(isnotnull("finding"))

    in_standby_range = col("seq").between(col("first_seq"), col("last_seq"))
    return (
        findings.withColumn("hour_ts", floor_to("recv_ts", HOUR))
        .join(_hourly_coverage(standby), ["feed", "hour_ts"], "left")
        .filter((col("finding") != "main_only") | in_standby_range)
        .select(*ARRIVAL_COLUMNS, "finding", "main_line", "standby_line")
    )


def _hourly_coverage(capture: DataFrame) -> DataFrame:
    """Return each feed's `seq` range, repeated for every hour it spans to avoid join key skew."""
    hours = timestamp_sequence(floor_to(F.min("recv_ts"), HOUR), F.max("recv_ts"), HOUR)
    ranges = capture.groupBy("feed").agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        hours.alias("hours"),
    )
    return ranges.select(
        "feed", "first_seq", "last_seq", explode("hours").alias("hour_ts")
    )
