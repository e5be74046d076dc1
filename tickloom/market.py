"""Market data definitions: message tags, tenors, series keys and price types."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Dialect:
    """The message format of a quote feed.

    Attributes:
        separator: The character between tokens.
        time, instrument, tenor, bid, ask: The tags of the five quote fields to parse.
        lenient_time: Accept malformed timestamps, such as 30 February or a trailing `Z`.
        quote_per_line: Each line is a complete quote, so jobs do not merge lines within a second.
        zone: The time zone of feed timestamps, such as `America/New_York`.
    """

    separator: str = " "
    time: str = "52"
    instrument: str = "A55"
    tenor: str = "A911"
    bid: str = "A188_0"
    ask: str = "A190_0"
    lenient_time: bool = False
    quote_per_line: bool = False
    zone: str = "UTC"

    def __post_init__(self) -> None:
        if len(self.separator) != 1 or self.separator == "=":
            raise ValueError("the separator must be one character other than '='")

    @property
    def quote_tags(self) -> dict[str, str]:
        """Map each column in `QUOTE_TEXT_COLUMNS` to its message tag."""
        return dict(
            zip(
                QUOTE_TEXT_COLUMNS,
                (self.time, self.instrument, self.tenor, self.bid, self.ask),
            )
        )


@dataclass(frozen=True)
class Tenor:
    """A settlement tenor: its message code, curve column name and number of days after spot."""

    code: str
    column: str
    days: int


STANDARD_DIALECT = Dialect()
QUOTE_TEXT_COLUMNS = ("time_text", "instrument", "tenor", "bid_text", "ask_text")

# The supported tenors in curve order, using the 30/360 day count convention.
TENORS = (
    Tenor("SPOT", "spot", 0),
    Tenor("1M", "m1", 30),
    Tenor("2M", "m2", 60),
    Tenor("3M", "m3", 90),
    Tenor("1Y", "y1", 360),
)
DAYS_PER_YEAR = 360
SPOT, *FORWARDS = TENORS
TENOR_CODES = tuple(tenor.code for tenor in TENORS)
POINT_COLUMNS = tuple(tenor.column for tenor in TENORS)

SERIES_KEYS = ("instrument", "tenor")
ARRIVAL_COLUMNS = ("seq", "feed", "recv_ts")
QUOTE_COLUMNS = ("ts", "instrument", "tenor", "bid", "ask")
OHLC_COLUMNS = ("open", "high", "low", "close")

MAIN_CURRENCY = "VAL"

# Mid prices have one extra decimal place so that dividing by two is exact.
PRICE_TYPE = "decimal(18,8)"
MID_TYPE = "decimal(19,9)"
