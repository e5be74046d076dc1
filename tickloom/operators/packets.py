"""Decoding raw lines and merging them into packets by feed and arrival second.

Packets have two schemas. `assemble_packets` keeps every tag in a map, for storage and inspection.
`line_packets`, `second_packets` and `with_quote_texts` extract only the five quote tags as text
columns, which is all that validation needs. Their `defect` column gives the reason a row has no
tags, and is null otherwise.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    window,
)

from tickloom.functions import messages
from tickloom.functions.clock import SECOND, floor_to
from tickloom.market import (
    ARRIVAL_COLUMNS,
    QUOTE_TEXT_COLUMNS,
    STANDARD_DIALECT,
    Dialect,
)

MALFORMED = "malformed_line"
EMPTY = "empty"


def _arrival_second() -> Column:
    return floor_to("recv_ts", SECOND).alias("second_ts")


def decode(lines: DataFrame, dialect: Dialect = STANDARD_DIALECT) -> DataFrame:
    """Explode well-formed lines into one row per token, with zero-based `pos`, `tag` and `value`."""
    line, separator = col("line"), dialect.separator
    valid_tokens = when(
        messages.has_tags(line, separator), messages.split_tokens(line, separator)
    )
    token = col("token")
    return lines.select(
        *ARRIVAL_COLUMNS, posexplode(valid_tokens).alias("pos", "token")
    ).select(
        *ARRIVAL_COLUMNS,
        "pos",
        messages.extract_token_tag(token).alias("tag"),
        messages.token_value(token).alias("value"),
    )


def assemble_packets(
    lines: DataFrame, dialect: Dialect = STANDARD_DIALECT
) -> DataFrame:
    """Build one packet per feed and arrival second, with the last value of each tag in `fields`.

    A line supersedes all earlier lines with the same tags, so each second is first deduplicated to
    its latest line per tag layout. This leaves only a few rows regardless of feed volume.

    Also works on a stream with a watermark on `recv_ts`. For that reason, lines are dropped by a
    generator: a filter would be pushed below the watermark, so dropped lines would not advance it.
    """
    line, separator = col("line"), dialect.separator
    valid_line = when(
        messages.has_tags(line, separator),
        array(messages.strip_trailing_separators(line, separator)),
    )
    arrival_aggs = [F.max("seq").alias("seq"), F.max("recv_ts").alias("recv_ts")]
    layout = messages.layout(line, separator).alias("layout")
    latest_per_layout = (
        lines.select(*ARRIVAL_COLUMNS, explode(valid_line).alias("line"))
        .groupBy(_arrival_second(), "feed", window("recv_ts", "1 second"), layout)
        .agg(
            *arrival_aggs,
            count("*").alias("line_count"),
            max_by(line, "seq").alias("line"),
        )
    )
    sorted_lines = sort_array(collect_list(struct("seq", line)))["line"]
    packets = latest_per_layout.groupBy("second_ts", "feed", "window").agg(
        *arrival_aggs,
        F.sum("line_count").alias("line_count"),
        array_join(sorted_lines, separator).alias("line"),
    )

    fields = messages.build_last_value_map(col("tokens"), col("tags")).alias("fields")
    token_columns = {
        "tokens": messages.split_tokens(line, separator),
        "tags": messages.extract_tags(line, separator),
    }
    return packets.withColumns(token_columns).select(
        *ARRIVAL_COLUMNS, "second_ts", "line_count", fields
    )


def with_quote_texts(
    packets: DataFrame, dialect: Dialect = STANDARD_DIALECT
) -> DataFrame:
    """Add `defect` and the quote text columns to packets that hold their tags in a `fields` map."""
    fields = col("fields")
    text_columns = {
        name: try_element_at(fields, lit(tag))
        for name, tag in dialect.quote_tags.items()
    }
    defect = when(fields.isNull() | (size(fields) == 0), EMPTY)
    return packets.withColumns({"defect": defect, **text_columns})


@cache
def _line_parsing_columns(dialect: Dialect) -> tuple[Column, dict[str, Column]]:
    """Build a line's `defect` and quote text columns. Cached, as every micro-batch needs them."""
    line, separator = col("line"), dialect.separator
    defect_reason = when(messages.is_blank(line, separator), EMPTY).otherwise(MALFORMED)
    text_columns = {
        name: when(isnull("defect"), messages.extract_last_value(line, tag, separator))
        for name, tag in dialect.quote_tags.items()
    }
    return when(~messages.has_tags(line, separator), defect_reason), text_columns


def line_packets(lines: DataFrame, dialect: Dialect = STANDARD_DIALECT) -> DataFrame:
    """Parse each line as a separate packet. No rows are dropped."""
    defect, text_columns = _line_parsing_columns(dialect)
    return lines.withColumn("defect", defect).withColumns(text_columns)


def malformed_lines(lines: DataFrame, dialect: Dialect = STANDARD_DIALECT) -> DataFrame:
    """Return the malformed lines, which the pipeline drops entirely."""
    defect, _ = _line_parsing_columns(dialect)
    return lines.filter(defect == MALFORMED)


@cache
def _packet_aggregates() -> tuple[Column, ...]:
    has_tags = isnull("defect")
    arrival_aggs = [
        coalesce(F.max(when(has_tags, col(name))), F.max(name)).alias(name)
        for name in ("seq", "recv_ts")
    ]
    text_aggs = [
        max_by(name, when(isnotnull(name), col("seq"))).alias(name)
        for name in QUOTE_TEXT_COLUMNS
    ]
    return *arrival_aggs, when(~bool_or(has_tags), EMPTY).alias("defect"), *text_aggs


def merge_packets_by_second(packets: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge `line_packets` by feed and arrival second, keeping the last value of each tag.

    A packet takes `seq` and `recv_ts` from its last line with tags, and is `EMPTY` if it has no
    such line. `extra_aggs` are computed over all of the feed's lines in that second.
    """
    return packets.groupBy(_arrival_second(), "feed").agg(
        *_packet_aggregates(), *extra_aggs
    )


def second_packets(lines: DataFrame, dialect: Dialect = STANDARD_DIALECT) -> DataFrame:
    """Merge lines into one packet per feed and arrival second, keeping each tag's last value."""
    return merge_packets_by_second(line_packets(lines, dialect))
