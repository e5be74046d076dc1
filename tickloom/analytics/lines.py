"""Profiling of raw feed lines and metrics for data lost during decoding and merging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    get,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from tickloom.functions import messages
from tickloom.functions.clock import HOUR, floor_to
from tickloom.market import QUOTE_TEXT_COLUMNS, STANDARD_DIALECT, Dialect
from tickloom.operators.packets import (
    EMPTY,
    MALFORMED,
    line_packets,
    merge_packets_by_second,
)
from tickloom.operators.quotes import (
    VALIDATION_ERRORS,
    VALIDATED_COLUMNS,
    VALID,
    validate,
    validate_lines,
)
from tickloom.operators.rejects import ACCEPTED, STALE, with_outcome
from tickloom.scratch import materialize


def compute_ingestion_funnel(
    lines: DataFrame, dialect: Dialect = STANDARD_DIALECT
) -> DataFrame:
    """Count lines, packets and packet outcomes per feed and arrival hour."""
    line_counts = {
        "line_count": F.count("*"),
        "malformed": count_if(col("defect") == MALFORMED),
        "blank": count_if(col("defect") == EMPTY),
    }
    count_aggs = (count.alias(name) for name, count in line_counts.items())
    packets = validate(
        merge_packets_by_second(line_packets(lines, dialect), *count_aggs), dialect
    )
    outcomes = with_outcome(
        materialize(packets.select(*VALIDATED_COLUMNS, *line_counts))
    )
    outcome = col("outcome")
    return outcomes.groupBy("feed", floor_to("recv_ts", HOUR).alias("hour_ts")).agg(
        *(F.sum(name).alias(name) for name in line_counts),
        count_if(outcome != EMPTY).alias("packets"),
        *(
            count_if(outcome == name).alias(name)
            for name in (*VALIDATION_ERRORS, STALE, ACCEPTED)
        ),
    )


def compute_merge_loss(
    lines: DataFrame, dialect: Dialect = STANDARD_DIALECT
) -> DataFrame:
    """Count quotes per feed that per-second merging makes valid, invalidates, alters or overwrites."""
    is_valid = col("verdict") == VALID
    quote_fields = struct(*QUOTE_TEXT_COLUMNS)
    packets = merge_packets_by_second(
        validate_lines(lines, dialect),
        count_if(is_valid).alias("valid_lines"),
        max_by(quote_fields, when(is_valid, col("seq"))).alias("last_valid_line"),
    )
    valid_lines = col("valid_lines")
    packets_by_feed = validate(packets, dialect).groupBy("feed")
    return packets_by_feed.agg(
        count_if(isnull("defect")).alias("packets"),
        count_if(is_valid).alias("valid_packets"),
        F.sum(valid_lines).alias("valid_lines"),
        count_if(is_valid & (valid_lines == 0)).alias("rescued"),
        count_if(~is_valid & (valid_lines > 0)).alias("spoiled"),
        count_if(is_valid & (quote_fields != col("last_valid_line"))).alias("altered"),
        F.sum(greatest(valid_lines - 1, lit(0))).alias("overwritten"),
    ).filter(col("packets") > 0)


def profile_tags(lines: DataFrame, dialect: Dialect = STANDARD_DIALECT) -> DataFrame:
    """Compute frequency, cardinality, max value length and first/last seen time per feed and tag."""
    line = col("line")
    token = col("token")
    separator = dialect.separator
    valid_tokens = when(
        messages.has_tags(line, separator), messages.split_tokens(line, separator)
    )
    tag = messages.extract_token_tag(token)
    # Sorting groups a line's tokens by tag, so a change of tag marks its first occurrence.
    is_first_occurrence = ~tag.eqNullSafe(
        messages.extract_token_tag(get("tokens", col("pos") - 1))
    )
    value_stats = (
        lines.withColumn("tokens", sort_array(valid_tokens))
        .select(
            "feed",
            "recv_ts",
            "tokens",
            posexplode_outer("tokens").alias("pos", "token"),
        )
        .filter(isnotnull("pos"))
        .groupBy("feed", tag.alias("tag"), messages.token_value(token).alias("value"))
        .agg(
            F.count("*").alias("occurrences"),
            count_if(is_first_occurrence).alias("first_in_line"),
            F.min("recv_ts").alias("first_seen"),
            F.max("recv_ts").alias("last_seen"),
        )
    )
    return value_stats.groupBy("feed", "tag").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("first_in_line").alias("line_count"),
        F.count("*").alias("distinct_values"),
        F.max(length("value")).alias("max_length"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
