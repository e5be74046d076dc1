"""From packets to typed quotes: validation, extraction and the mid price."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnotnull, isnull, struct, when

from tickloom.functions.clock import (
    local_to_utc,
    parse_lenient_quote_time,
    parse_quote_time,
)
from tickloom.functions.prices import mid_price, parse_price
from tickloom.market import (
    ARRIVAL_COLUMNS,
    QUOTE_COLUMNS,
    STANDARD_DIALECT,
    TENOR_CODES,
    Dialect,
)
from tickloom.operators.packets import line_packets, second_packets

BAD_TENOR = "bad_tenor"
BAD_TIME = "bad_time"
INCOMPLETE = "incomplete"
BAD_PRICE = "bad_price"
VALID = "valid"
VALIDATION_ERRORS = (BAD_TENOR, BAD_TIME, INCOMPLETE, BAD_PRICE)

# Columns of a validated packet required by the staleness check and the audit trail.
VALIDATED_COLUMNS = (*ARRIVAL_COLUMNS, *QUOTE_COLUMNS, "time_text", "verdict")


def validate(packets: DataFrame, dialect: Dialect = STANDARD_DIALECT) -> DataFrame:
    """Add the typed `ts`, `bid` and `ask`, and a `verdict`: `VALID` or the first failed check.

    Price levels are not checked: zero, negative and crossed quotes are valid.
    """
    for columns in _validation_steps(dialect):
        packets = packets.withColumns(columns)
    return packets


@cache
def _validation_steps(dialect: Dialect) -> tuple[dict[str, Column], ...]:
    parse_time = parse_lenient_quote_time if dialect.lenient_time else parse_quote_time
    typed_columns = {
        "ts": parse_time(col("time_text")),
        "bid": parse_price(col("bid_text")),
        "ask": parse_price(col("ask_text")),
    }
    verdict = (
        when(isnotnull("defect"), col("defect"))
        .when(isnull("tenor") | ~col("tenor").isin(*TENOR_CODES), BAD_TENOR)
        .when(isnull("ts"), BAD_TIME)
        .when(
            isnull("instrument") | isnull("bid_text") | isnull("ask_text"), INCOMPLETE
        )
        .when(isnull("bid") | isnull("ask"), BAD_PRICE)
        .otherwise(VALID)
    )
    return typed_columns, {
        "ts": local_to_utc(col("ts"), dialect.zone),
        "verdict": verdict,
    }


def validate_lines(lines: DataFrame, dialect: Dialect = STANDARD_DIALECT) -> DataFrame:
    """Validate each line as a separate packet, keeping all rows and columns."""
    return validate(line_packets(lines, dialect), dialect)


def validated_packets(
    lines: DataFrame, dialect: Dialect = STANDARD_DIALECT
) -> DataFrame:
    """Build and validate packets from `lines` in this dialect, selecting `VALIDATED_COLUMNS`."""
    build_packets = line_packets if dialect.quote_per_line else second_packets
    return validate(build_packets(lines, dialect), dialect).select(*VALIDATED_COLUMNS)


def extract_quotes(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Extract typed quotes from the valid packets, passing through `extra_columns`.

    Rows are dropped by a generator. A filter would be pushed below the parsing, which would then
    be re-evaluated for every reference to a parsed column.
    """
    quote = struct(*extra_columns, *ARRIVAL_COLUMNS, *QUOTE_COLUMNS)
    return validated.select(inline(when(col("verdict") == VALID, array(quote))))


def with_mid(quotes: DataFrame) -> DataFrame:
    """Add the exact `mid` of every quote."""
    return quotes.withColumn("mid", mid_price(col("bid"), col("ask")))


def is_valid_tick() -> Column:
    """Check that a typed tick has all five quote fields and a supported tenor."""
    is_valid = col("tenor").isin(*TENOR_CODES)
    for name in QUOTE_COLUMNS:
        is_valid &= col(name).isNotNull()
    return is_valid


def valid_quotes(ticks: DataFrame) -> DataFrame:
    """Filter typed ticks to the valid ones and add their `mid`."""
    return with_mid(ticks.filter(is_valid_tick()))
