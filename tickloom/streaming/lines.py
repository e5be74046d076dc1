"""Line stream transformations that use Spark's built-in streaming operators. See `AppendJob`."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    struct,
    when,
    window,
)

from tickloom import schemas
from tickloom.functions.clock import parse_quote_time
from tickloom.market import STANDARD_DIALECT, Dialect
from tickloom.operators.captures import union_captures
from tickloom.operators.packets import MALFORMED, assemble_packets
from tickloom.operators.quotes import (
    VALIDATION_ERRORS,
    extract_quotes,
    validate_lines,
    with_mid,
)

PRICED_LINES_SCHEMA = f"capture string, {schemas.QUOTES}"
CLOSED_PACKETS_SCHEMA = f"{schemas.PACKETS}, second_ts timestamp, line_count bigint"
REPAIRED_TIMES_SCHEMA = "seq bigint, feed string, time_text string, ts timestamp, reading string, verdict string"
REJECT_RATES_SCHEMA = (
    "feed string, window_start timestamp, line_count bigint, malformed bigint, invalid bigint, "
    "reject_rate double"
)


def _with_arrival_watermark(lines_df: DataFrame) -> DataFrame:
    return lines_df.withWatermark("recv_ts", "0 seconds")


def parse_valid_quotes(
    captures: Mapping[str, DataFrame], dialect: Dialect = STANDARD_DIALECT
) -> DataFrame:
    """Parse a quote from every individually valid line across the named captures."""
    return with_mid(
        extract_quotes(validate_lines(union_captures(captures), dialect), "capture")
    )


def repair_timestamps(
    lines_df: DataFrame, timezone: str, dialect: Dialect = STANDARD_DIALECT
) -> DataFrame:
    """Validate every line that has a time tag, parsing it leniently as local time in `timezone`.

    `reading` is `strict` if the text also parses strictly, otherwise `repaired` or `unreadable`.
    """
    validated_df = validate_lines(
        lines_df, replace(dialect, lenient_time=True, zone=timezone)
    )
    is_strict = isnotnull(parse_quote_time(col("time_text")))
    parse_status = (
        when(isnull("ts"), "unreadable").when(is_strict, "strict").otherwise("repaired")
    )
    row = struct(
        "seq", "feed", "time_text", "ts", parse_status.alias("reading"), "verdict"
    )
    return validated_df.select(inline(when(isnotnull("time_text"), array(row))))


def assemble_closed_packets(
    lines_df: DataFrame, dialect: Dialect = STANDARD_DIALECT
) -> DataFrame:
    """Emit one packet per feed and second, with all its tags, once the watermark passes it."""
    return assemble_packets(_with_arrival_watermark(lines_df), dialect)


def compute_reject_rates(
    lines_df: DataFrame, window_minutes: int = 5, dialect: Dialect = STANDARD_DIALECT
) -> DataFrame:
    """Compute each feed's reject rate over windows that slide by a minute, emitted as they close."""
    verdict = col("verdict")
    counts_df = (
        validate_lines(_with_arrival_watermark(lines_df), dialect)
        .groupBy("feed", window("recv_ts", f"{window_minutes} minutes", "1 minute"))
        .agg(
            count("seq").alias("line_count"),
            count_if(verdict == MALFORMED).alias("malformed"),
            count_if(verdict.isin(*VALIDATION_ERRORS)).alias("invalid"),
        )
    )
    # Drop heartbeats by line count: a filter on `feed` would be pushed down below the watermark.
    return counts_df.filter(col("line_count") > 0).select(
        "feed",
        col("window.start").alias("window_start"),
        "line_count",
        "malformed",
        "invalid",
        ((col("malformed") + col("invalid")) / col("line_count")).alias("reject_rate"),
    )
