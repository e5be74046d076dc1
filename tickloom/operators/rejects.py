"""Packet outcome classification and the audit trail of rejected records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tickloom.market import ARRIVAL_COLUMNS, QUOTE_COLUMNS, STANDARD_DIALECT, Dialect
from tickloom.operators.packets import MALFORMED, malformed_lines
from tickloom.operators.quotes import (
    BAD_TENOR,
    BAD_TIME,
    VALIDATION_ERRORS,
    VALID,
    with_mid,
)
from tickloom.operators.staleness import mark_stale

STALE = "stale"
ACCEPTED = "accepted"


def with_outcome(
    validated: DataFrame, previous_state: DataFrame | None = None
) -> DataFrame:
    """Add `outcome`: the verdict for an invalid packet, otherwise `STALE` or `ACCEPTED`.

    `validated` is read repeatedly, so cache or materialize it if it is expensive to compute.
    """
    is_valid = col("verdict") == VALID
    flagged = mark_stale(
        validated.withColumn("ts", when(is_valid, col("ts"))), previous_state
    )
    outcome = (
        when(~is_valid, col("verdict")).when(col("stale"), STALE).otherwise(ACCEPTED)
    )
    return flagged.withColumn("outcome", outcome)


def accepted_quotes(outcomes: DataFrame) -> DataFrame:
    """Return the quotes, with mids, of the packets whose outcome is `ACCEPTED`."""
    return with_mid(
        outcomes.filter(col("outcome") == ACCEPTED).select(
            *ARRIVAL_COLUMNS, *QUOTE_COLUMNS
        )
    )


def packet_rejects(outcomes: DataFrame) -> DataFrame:
    """Return invalid and stale packets, with the offending text as `detail` where available."""
    outcome = col("outcome")
    detail = when(outcome == BAD_TENOR, col("tenor")).when(
        outcome.isin(BAD_TIME, STALE), col("time_text")
    )
    rejected = outcomes.filter(outcome.isin(*VALIDATION_ERRORS, STALE))
    return rejected.select(
        *ARRIVAL_COLUMNS, outcome.alias("reason"), detail.alias("detail")
    )


def audit_rejects(
    lines: DataFrame, outcomes: DataFrame, dialect: Dialect = STANDARD_DIALECT
) -> DataFrame:
    """Return all rejected records: malformed `lines` plus invalid or stale merged packets."""
    malformed = malformed_lines(lines, dialect)
    return malformed.select(
        *ARRIVAL_COLUMNS, lit(MALFORMED).alias("reason"), col("line").alias("detail")
    ).unionByName(packet_rejects(outcomes))
