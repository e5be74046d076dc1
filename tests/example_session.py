"""An example trading session of twelve ticks, with hand-computed expected results."""

from tests.builders import at, dec, make_tick

TICKS = [
    make_tick(1, 1, 1.2000, 1.2002),
    make_tick(2, 10, 1.2010, 1.2012),
    make_tick(3, 20, 1.1990, 1.1992),
    # Both are stale, even though their bar is still open and the second is later than the first.
    make_tick(4, 22, 9, ts=15, feed="B"),
    make_tick(5, 24, 8, ts=18, feed="B"),
    # A tied timestamp is accepted, and this mid price needs a fifth decimal place.
    make_tick(6, 26, 1.2004, 1.2005, ts=20),
    # Each tenor has its own high-water mark, so the curve's timestamp moves backwards.
    make_tick(7, 30, 1.2100, 1.2104, ts=5, tenor="1M", feed="B"),
    make_tick(8, 55, 117.10, 117.14, ts=59.999, instrument="USDJPY", tenor="1Y"),
    make_tick(9, 62, 1.2020, 1.2022, ts=60),
    # Updates a bar that has already been published.
    make_tick(10, 65, 1.2110, 1.2112, ts=50, tenor="1M", feed="B"),
    # Opens a bar that the next tick supersedes before it is published.
    make_tick(11, 190, 1.2030, 1.2032, ts=150),
    make_tick(12, 200, 1.2040, 1.2042),
]

BAR_COLUMNS = ("instrument", "tenor", "minute", "open", "high", "low", "close")
BARS = [
    (instrument, tenor, at(60 * minute), *map(dec, prices))
    for instrument, tenor, minute, *prices in [
        ("EURUSD", "1M", 0, 1.2102, 1.2111, 1.2102, 1.2111),
        ("EURUSD", "SPOT", 0, 1.2001, 1.2011, 1.1991, 1.20045),
        ("EURUSD", "SPOT", 1, 1.2021, 1.2021, 1.2021, 1.2021),
        ("EURUSD", "SPOT", 2, 1.2031, 1.2031, 1.2031, 1.2031),
        ("EURUSD", "SPOT", 3, 1.2041, 1.2041, 1.2041, 1.2041),
        ("USDJPY", "1Y", 0, 117.12, 117.12, 117.12, 117.12),
    ]
]
CURRENT_BARS = [BARS[0], BARS[4], BARS[5]]

CURVE_COLUMNS = ("seq", "instrument", "ts", "spot", "m1", "m2", "m3", "y1")
CURVES = [
    (seq, instrument, at(ts), *map(dec, points))
    for seq, instrument, ts, *points in [
        (1, "EURUSD", 1, 1.2001, 0, 0, 0, 0),
        (2, "EURUSD", 10, 1.2011, 0, 0, 0, 0),
        (3, "EURUSD", 20, 1.1991, 0, 0, 0, 0),
        (6, "EURUSD", 20, 1.20045, 0, 0, 0, 0),
        (7, "EURUSD", 5, 1.20045, 1.2102, 0, 0, 0),
        (8, "USDJPY", 59.999, 0, 0, 0, 0, 117.12),
        (9, "EURUSD", 60, 1.2021, 1.2102, 0, 0, 0),
        (10, "EURUSD", 50, 1.2021, 1.2111, 0, 0, 0),
        (11, "EURUSD", 150, 1.2031, 1.2111, 0, 0, 0),
        (12, "EURUSD", 200, 1.2041, 1.2111, 0, 0, 0),
    ]
]
CURRENT_CURVES = [CURVES[5], CURVES[9]]

# The `seq` values in each published snapshot, keyed by minutes after 10:00.
PUBLISHED_BAR_SEQS = {1: (6, 7, 8), 2: (8, 9, 10), 3: (8, 9, 10), 4: (8, 10, 12)}
PUBLISHED_CURVE_SEQS = {1: (7, 8), 2: (8, 10), 3: (8, 10), 4: (8, 12)}
