"""UTC time arithmetic on epoch microseconds, independent of the session time zone."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    concat_ws,
    date_format,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    make_date,
    make_interval,
    pmod,
    regexp_extract,
    sequence,
    timestamp_micros,
    to_utc_timestamp,
    try_add,
    try_multiply,
    try_to_timestamp,
    unix_date,
    unix_micros,
    when,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Quote time format used in messages. The regex rejects input that the parser alone would accept.
_QUOTE_TIME_FORMAT = "yyyyMMdd-HH:mm:ss.SSS"
_QUOTE_TIME_PATTERN = r"\A(?!0000)\d{8}-\d\d:\d\d:\d\d\.\d{1,3}\z"
_LENIENT_TIME_PATTERN = r"\A(\d{4})(\d\d)(\d\d)-(\d++):(\d++):(\d++)\.(\d++)"
# Bounds of the years 1 to 9999, in days since the Unix epoch.
_FIRST_DAY, _DAY_AFTER_LAST = -719_162, 2_932_897


def add_micros(ts: Column | str, micros: Column | int) -> Column:
    """Add `micros` microseconds to `ts`."""
    return timestamp_micros(unix_micros(ts) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def floor_to(ts: Column | str, interval_micros: Column | int) -> Column:
    """Round `ts` down to a multiple of `interval_micros`."""
    micros = unix_micros(ts)
    return timestamp_micros(micros - pmod(micros, interval_micros))


def next_minute_boundary(ts: Column | str) -> Column:
    """Return the first minute boundary strictly after `ts`, when a report can first include it."""
    return add_micros(floor_to(ts, MINUTE), MINUTE)


def timestamp_sequence(
    start: Column | str, end: Column | str, step_micros: int
) -> Column:
    """Return timestamps every `step_micros` from `start` to `end` inclusive, or null if none."""
    step = make_interval(secs=lit(Decimal(step_micros) / SECOND))
    return when(micros_between(start, end) >= 0, sequence(start, end, step))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of `ts`."""
    return date_from_unix_date((unix_micros(floor_to(ts, DAY)) / DAY).cast("int"))


def minute_of(ts: Column | str, interval_micros: int) -> Column:
    """Return the minute of the hour or day, for an `interval_micros` of `HOUR` or `DAY`."""
    return floor(pmod(unix_micros(ts), interval_micros) / MINUTE)


def parse_quote_time(text: Column) -> Column:
    """Parse a message's time tag as a UTC timestamp, returning null if it is invalid."""
    parsed_ts = try_to_timestamp(concat(text, lit("Z")), lit(_QUOTE_TIME_FORMAT + "X"))
    return when(text.rlike(_QUOTE_TIME_PATTERN), parsed_ts)


def parse_lenient_quote_time(text: Column) -> Column:
    """Parse like `parse_quote_time`, but roll out-of-range fields over into the next larger unit.

    The fractional part is read as a millisecond count regardless of its length, and trailing text
    is ignored. Returns null if the result falls outside the years 1 to 9999.
    """
    year, month, day, hours, minutes, seconds, millis = (
        regexp_extract(text, _LENIENT_TIME_PATTERN, group).try_cast("bigint")
        for group in range(1, 8)
    )
    year_start = make_date(year.cast("int"), lit(1), lit(1))
    epoch_days = unix_date(add_months(year_start, (month - 1).cast("int"))) + day - 1
    micros = epoch_days * DAY
    for count, unit in (
        (hours, HOUR),
        (minutes, MINUTE),
        (seconds, SECOND),
        (millis, 1_000),
    ):
        micros = try_add(micros, try_multiply(count, lit(unit)))
    in_range = micros.between(_FIRST_DAY * DAY, _DAY_AFTER_LAST * DAY - 1)
    return when(in_range, timestamp_micros(micros))


def local_to_utc(local_ts: Column, zone: str) -> Column:
    """Convert `local_ts`, a wall-clock time in `zone` that was parsed as UTC, to its UTC instant.

    Nonexistent and ambiguous times at DST transitions are treated as standard time.
    """
    if zone == "UTC":
        return local_ts
    # Spark resolves an ambiguous time to the earlier instant. The next day's offset gives the later.
    later_ts = add_micros(to_utc_timestamp(add_micros(local_ts, DAY), zone), -DAY)
    round_trip_matches = from_utc_timestamp(later_ts, zone) == local_ts
    return when(round_trip_matches, later_ts).otherwise(
        to_utc_timestamp(local_ts, zone)
    )


def format_minute_label(ts: Column | str) -> Column:
    """Format the minute of `ts` for reports, e.g. `Tue Mar 04 09:05:00 UTC 2025`."""
    date, minute = utc_date(ts), minute_of(ts, DAY)
    time_parts = (
        lpad(part.cast("string"), 2, "0") for part in (floor(minute / 60), minute % 60)
    )
    time_of_day = concat_ws(":", *time_parts, lit("00 UTC"))
    return concat_ws(" ", date_format(date, "EEE MMM dd"), time_of_day, F.year(date))


def to_minute_code(ts: Column | str) -> Column:
    """Encode the minute of `ts` as a yyyyMMddHHmm integer, which is safe in directory names."""
    day = date_format(utc_date(ts), "yyyyMMdd").cast("bigint")
    minute = minute_of(ts, DAY)
    return day * 10_000 + floor(minute / 60) * 100 + minute % 60


def from_minute_code(code: Column) -> Column:
    """Decode a `to_minute_code` value to a timestamp, returning null if it is invalid."""
    digits = lpad(code.cast("string"), 12, "0")
    return try_to_timestamp(concat(digits, lit("Z")), lit("yyyyMMddHHmmX"))
