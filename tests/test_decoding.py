"""Tests for decoding, validation and per-second merging. Malformed messages are synthetic."""

import time

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.builders import at, dec, create_df, collect_sorted_rows, make_tick
from tickloom import schemas
from tickloom.analytics.lines import profile_tags
from tickloom.functions.clock import parse_lenient_quote_time, parse_quote_time
from tickloom.functions.prices import parse_price
from tickloom.market import Dialect
from tickloom.operators.packets import (
    assemble_packets,
    decode,
    line_packets,
    with_quote_texts,
    second_packets,
)
from tickloom.operators.quotes import (
    extract_quotes,
    validate,
    validated_packets,
    with_mid,
)

QUOTE_HEADER = "52=20141216-10:00:01.000 A55=EURUSD A911=SPOT"
PRICES = "A188_0=1.2000 A190_0=1.2002"
QUOTE = f"{QUOTE_HEADER} {PRICES}"


def create_lines_df(spark, texts):
    rows = [(seq, "A", at(seq), text) for seq, text in enumerate(texts)]
    return create_df(spark, rows, schemas.LINES)


def collect_pairs_by_line(lines_df, line_count):
    pairs = [[] for _ in range(line_count)]
    for seq, _, tag, value in collect_sorted_rows(
        decode(lines_df), "seq", "pos", "tag", "value"
    ):
        pairs[seq].append((tag, value))
    return pairs


def parse_texts(spark, parse, texts):
    texts_df = create_df(spark, [[text] for text in texts], "text string")
    return dict(
        collect_sorted_rows(
            texts_df.withColumn("value", parse(col("text"))), "text", "value"
        )
    )


def test_decode_returns_tag_value_pairs_in_order(spark):
    expected = {
        "a=1 b=2": [("a", "1"), ("b", "2")],
        "a=1 b=2  ": [("a", "1"), ("b", "2")],
        "a=1 a=2": [("a", "1"), ("a", "2")],
        "a=b=c": [("a", "b")],
        "a==b": [("a", "")],
        "=b": [("", "b")],
        "a=1\x01b=2": [("a", "1\x01b")],
        "a=\n": [("a", "\n")],
        "a=1 " * 20_000: [("a", "1")] * 20_000,
    }
    assert collect_pairs_by_line(
        create_lines_df(spark, expected), len(expected)
    ) == list(expected.values())


def test_invalid_token_marks_line_malformed_and_blank_line_is_empty(spark):
    malformed = [None, "", " a=1", "a=1  b=2", "a=1 junk", "a=", "a==", "=", "\t"]
    lines_df = create_lines_df(spark, [*malformed, "   "])
    assert decode(lines_df).isEmpty()
    defects = [
        defect
        for _, defect in collect_sorted_rows(line_packets(lines_df), "seq", "defect")
    ]
    assert defects == ["malformed_line"] * len(malformed) + ["empty"]


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.text("ab== \n", max_size=9), min_size=300, max_size=300))
def test_decode_matches_reference_implementation(spark, texts):
    def decode_in_python(text):
        parts = [token.split("=") for token in text.rstrip(" ").split(" ")]
        return (
            [tuple(part[:2]) for part in parts]
            if all(any(p[1:]) for p in parts)
            else []
        )

    lines_df = create_lines_df(spark, texts)
    expected = [decode_in_python(text) for text in texts]
    assert collect_pairs_by_line(lines_df, len(texts)) == expected
    last_values = collect_sorted_rows(
        line_packets(lines_df, Dialect(tenor="a")), "seq", "tenor"
    )
    assert last_values == [
        (seq, dict(pairs).get("a")) for seq, pairs in enumerate(expected)
    ]


def test_validate_reports_first_failed_check(spark):
    expected = {
        QUOTE: "valid",
        f"35=W {QUOTE} 152=x a55=y A188_1=z": "valid",
        f"{QUOTE_HEADER} A188_0=2 A190_0=-1": "valid",
        f"{QUOTE} A55==x": "valid",
        f"A911=6M {QUOTE}": "valid",
        f"{QUOTE} A911=spot": "bad_tenor",
        f"{QUOTE} A911=6M 52=soon": "bad_tenor",
        PRICES: "bad_tenor",
        "A911=SPOT A188_0=abc": "bad_time",
        f"{QUOTE_HEADER} A188_0=abc": "incomplete",
        f"{QUOTE} A190_0=abc": "bad_price",
    }
    validated_df = validate(line_packets(create_lines_df(spark, expected)))
    assert dict(collect_sorted_rows(validated_df, "line", "verdict")) == expected


def test_null_map_value_is_treated_as_missing(spark):
    fields = dict(token.split("=") for token in QUOTE.split())
    tag_maps = [fields, None, {}, {**fields, "A55": None}, {"A911": None}]
    packets_df = create_df(
        spark,
        [(n, "A", at(0), tags) for n, tags in enumerate(tag_maps)],
        schemas.PACKETS,
    )
    verdicts = [
        row[1]
        for row in collect_sorted_rows(
            validate(with_quote_texts(packets_df)), "seq", "verdict"
        )
    ]
    assert verdicts == ["valid", "empty", "empty", "incomplete", "bad_tenor"]


def test_parse_price_accepts_in_range_decimal_and_scientific_notation(spark):
    valid_cases = {
        "+1.5": "1.5",
        "7.": "7",
        "-.5": "-0.5",
        "1.2E+02": "120",
        "1.123456785": "1.12345679",
        "-1.123456785": "-1.12345679",
        "1.1234567849": "1.12345678",
        "5e-9": "0.00000001",
        "9999999999.999999994": "9999999999.99999999",
        "0" * 60 + "1." + "0" * 60: "1",
        "0e99": "0",
        "1e-99999999": "0",
    }
    invalid_texts = [
        "",
        "-",
        ".",
        "1,5",
        " 1",
        "1\n",
        "1d",
        "NaN",
        "Infinity",
        "0x1",
        "١",
        "1e",
        "1e10",
    ]
    invalid_texts += ["9999999999.999999995", "1e2147483647", "9" * 20_000]
    expected = {
        text: dec(value) for text, value in valid_cases.items()
    } | dict.fromkeys(invalid_texts)
    assert parse_texts(spark, parse_price, expected) == expected


def test_parse_quote_time_requires_valid_complete_timestamp(spark):
    valid_cases = {"20141216-10:00:01.5": 1.5, "20141216-10:00:01.05": 1.05}
    valid_cases["20141216-09:59:59.999"] = -0.001
    invalid_texts = [
        "20141216-10:00:01",
        "20141216-10:00:01.",
        "20141216-10:00:01.1234",
        "soon",
        "",
    ]
    invalid_texts += [
        "20140230-10:00:01.000",
        "20141216-24:00:00.000",
        "20141216-10:00:60.000",
    ]
    invalid_texts += [
        "20141216-10:00:01.123Z",
        "20141216-10:00:01.123\n",
        "00000101-00:00:00.000",
    ]
    expected = {
        text: at(seconds) for text, seconds in valid_cases.items()
    } | dict.fromkeys(invalid_texts)
    assert parse_texts(spark, parse_quote_time, expected) == expected


def test_lenient_time_parsing_rolls_over_fields_and_reads_fraction_as_milliseconds(
    spark,
):
    valid_cases = {
        "20141216-10:00:01.123Z": 1.123,
        "20141216-10:00:01.5": 1.005,
        "20141216-10:00:01.123456": 124.456,
        "20141146-9:59:61.000": 1,
        "20150015-34:0:0.0": 0,
    }
    invalid_texts = ["20141216-10:00:01", "20141216T10:00:01.000", "soon", ""]
    expected = {
        text: at(seconds) for text, seconds in valid_cases.items()
    } | dict.fromkeys(invalid_texts)
    assert parse_texts(spark, parse_lenient_quote_time, expected) == expected


def test_mid_price_is_exact_at_decimal_limits(spark):
    max_price = "9999999999.99999999"
    ticks = [
        make_tick(1, 0, max_price),
        make_tick(2, 0, 0, "0.00000001"),
        make_tick(3, 0, -1, 0),
        (4, "A", at(0)),
    ]
    mids = [
        mid
        for _, mid in collect_sorted_rows(
            with_mid(create_df(spark, ticks)), "seq", "mid"
        )
    ]
    assert mids == [dec(max_price), dec("0.000000005"), dec(-0.5), None]


def test_merging_many_tags_in_same_second_runs_in_near_linear_time(spark):
    rows = [
        (seq, "A", at(0), " ".join(f"t{n}={seq}" for n in range(seq, 80_000)))
        for seq in (0, 1)
    ]
    lines_df = create_df(spark, rows, schemas.LINES)
    start_time = time.monotonic()
    packet_df = assemble_packets(lines_df).selectExpr(
        "size(fields)", "fields.t0", "fields.t79999"
    )
    assert tuple(packet_df.first()) == (80_000, "0", "1")
    assert profile_tags(lines_df).filter("line_count = 2").count() == 79_999
    assert time.monotonic() - start_time < 30


def test_lines_with_same_feed_and_second_are_merged_by_tag(spark):
    texts_by_feed = {
        "replaced": [QUOTE, f"{QUOTE_HEADER} A188_0=1.3 A190_0=1.4"],
        "completed": [QUOTE_HEADER, PRICES],
        "altered": [QUOTE, "A188_0=1.1000"],
        "spoiled": [QUOTE, "A911=6M"],
        "unharmed": [QUOTE, "A188_0=5 junk"],
    }
    rows = [
        (10 * line_index + feed_index, feed, at(line_index * 0.999), text)
        for feed_index, (feed, texts) in enumerate(texts_by_feed.items())
        for line_index, text in enumerate(texts)
    ]
    lines_df = create_df(
        spark, [*rows, (20, "unharmed", at(1), "A911=6M")], schemas.LINES
    )
    expected = [
        ("altered", 12, dec(1.1501)),
        ("completed", 11, dec(1.2001)),
        ("replaced", 10, dec(1.35)),
        ("unharmed", 4, dec(1.2001)),
    ]
    for packets_df in (
        second_packets(lines_df),
        with_quote_texts(assemble_packets(lines_df)),
    ):
        assert (
            collect_sorted_rows(
                with_mid(extract_quotes(validate(packets_df))), "feed", "seq", "mid"
            )
            == expected
        )


@pytest.mark.parametrize("separator", ["\x01", "|", "]"])
def test_dialect_supports_custom_separator_and_tags(spark, separator):
    dialect = Dialect(separator, instrument="55")
    text = QUOTE.replace(" ", separator).replace("A55=EURUSD", "55=EUR USD") + separator
    quotes_df = extract_quotes(
        validate(line_packets(create_lines_df(spark, [text]), dialect))
    )
    assert collect_sorted_rows(quotes_df, "instrument", "ask") == [
        ("EUR USD", dec(1.2002))
    ]


def test_dialect_supports_quote_per_line_and_lenient_time(spark):
    rows = [(1, "A", at(0), QUOTE.replace(".000", ".000Z")), (2, "A", at(0), QUOTE)]
    lines_df = create_df(spark, rows, schemas.LINES)
    for dialect, expected in (
        (Dialect(), [(2, "valid")]),
        (Dialect(quote_per_line=True), [(1, "bad_time"), (2, "valid")]),
        (Dialect(quote_per_line=True, lenient_time=True), [(1, "valid"), (2, "valid")]),
    ):
        assert (
            collect_sorted_rows(validated_packets(lines_df, dialect), "seq", "verdict")
            == expected
        )


@pytest.mark.parametrize("separator", ["", "=", ", "])
def test_dialect_rejects_invalid_separator(separator):
    with pytest.raises(ValueError):
        Dialect(separator)
