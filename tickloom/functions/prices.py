"""Exact decimal prices: parsing, mid prices, spreads and formatting."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when

from tickloom.market import MID_TYPE, PRICE_TYPE

_MID_STEP = Decimal("0.000000005")

_MANTISSA_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)"
_DECIMAL_PATTERN = _MANTISSA_PATTERN + r"\z"
_SCIENTIFIC_PATTERN = _MANTISSA_PATTERN + r"[eE][+-]?\d++\z"


def parse_price(text: Column) -> Column:
    """Parse a price, rounding half away from zero; return null if non-numeric or too large.

    Values in scientific notation are range-checked as doubles first, because rescaling something
    like `1e-99999999` as a decimal would stall a task for minutes.
    """
    decimal_price = text.try_cast(PRICE_TYPE)
    magnitude = F.abs(text.try_cast("double"))
    scientific_price = when(magnitude < 1e-9, lit(0).cast(PRICE_TYPE)).when(
        magnitude < 1e11, decimal_price
    )
    return when(text.rlike(_DECIMAL_PATTERN), decimal_price).when(
        text.rlike(_SCIENTIFIC_PATTERN), scientific_price
    )


def mid_price(bid: Column, ask: Column) -> Column:
    """Compute (bid + ask) / 2 without loss of precision."""
    return ((bid + ask) * lit(Decimal("0.5"))).cast(MID_TYPE)


def to_mid_units(mid: Column) -> Column:
    """Encode a mid price losslessly as a fixed-point integer, far cheaper to sort and copy."""
    return (mid * int(1 / _MID_STEP)).cast("bigint")


def from_mid_units(units: Column) -> Column:
    """Decode a `to_mid_units` value to a decimal mid price."""
    return (units * _MID_STEP).cast(MID_TYPE)


def is_tradable() -> Column:
    """Check whether a tick's `bid` and `ask` are positive and not crossed."""
    return (col("bid") > 0) & (col("bid") <= col("ask"))


def tradable_spread() -> Column:
    """Return the bid-ask spread, or null if the tick is not tradable."""
    return when(is_tradable(), (col("ask") - col("bid")).cast(PRICE_TYPE))


def zero_if_null(mid: Column) -> Column:
    """Replace a null `mid` with 0, the sentinel for a tenor that was never quoted."""
    return coalesce(mid, lit(0).cast(MID_TYPE))


def relative_change(earlier: Column, later: Column) -> Column:
    """Return (later - earlier) / earlier using exact subtraction, or null unless `earlier` > 0."""
    return when(earlier > 0, (later - earlier).cast("double") / earlier.cast("double"))


def price_label(mid: Column | str) -> Column:
    """Format a mid price for reports, in plain notation with nine decimal places."""
    return call_function("format_number", mid, lit("0.000000000"))
