"""Feed query tests with small, hand-computed examples. Malformed lines are synthetic."""

from tests.builders import at, make_tick
from tickloom.plans import intake, quality

QUOTE_HEADER = "52=20141216-10:00:01.000 A55=EURUSD A911=SPOT"
QUOTE = f"{QUOTE_HEADER} A188_0=1 A190_0=2"


def line(seq, seconds, text, feed="A"):
    return (seq, feed, at(seconds), text)


def test_feed_union_preserves_all_rows_including_duplicates(answer):
    main = [line(1, 0, None), line(2, 1, "x")]
    standby = [line(2, 1, "x")] * 2 + [line(3, 2, "")]
    rows = answer(
        intake.feed_union, "seq capture line", feed_lines=main, standby_lines=standby
    )
    assert rows == [
        (1, "main", None),
        (2, "main", "x"),
        *[(2, "standby", "x")] * 2,
        (3, "standby", ""),
    ]


def test_capture_reconcile_reports_missing_lines_only_within_feed_coverage(answer):
    main = [
        line(seq, seq, text)
        for seq, text in enumerate(["early", None, "gap", "full"], 1)
    ]
    main += [line(5, 5, "other feed", "B"), line(7, 7, "after")]
    standby = [line(2, 2, None), line(4, 4, None), line(6, 6, "new"), line(6, 6, "new")]
    columns = "seq finding main_line standby_line"
    assert answer(
        intake.capture_reconcile, columns, feed_lines=main, standby_lines=standby
    ) == [
        (3, "main_only", "gap", None),
        (4, "differs", "full", None),
        (6, "standby_only", None, "new"),
    ]


def test_feed_funnel_accounts_for_every_line(answer):
    texts = [QUOTE, None, " ", "A911=6M", "A911=1M", QUOTE_HEADER, f"{QUOTE} A188_0=x"]
    lines = [line(seq, seq, text) for seq, text in enumerate(texts)]
    lines += [
        line(7, 3_600, QUOTE.replace(":01.", ":00."), "B"),
        line(8, 3_600.9, "x=1", "B"),
    ]
    columns = (
        "feed hour_ts line_count malformed blank packets bad_tenor bad_time incomplete"
    )
    assert answer(
        quality.feed_funnel, f"{columns} bad_price stale accepted", feed_lines=lines
    ) == [
        ("A", at(0), 7, 1, 1, 5, 1, 1, 1, 1, 0, 1),
        ("B", at(3_600), 2, 0, 0, 1, 0, 0, 0, 0, 1, 0),
    ]


def test_packet_merge_loss_distinguishes_all_four_outcomes(answer):
    texts_by_second = [
        [QUOTE_HEADER, "A188_0=1 A190_0=2"],
        [QUOTE, "A911=6M"],
        [QUOTE, "A188_0=1.0"],
        [QUOTE] * 3,
    ]
    lines = [
        line(9 * n + i, n, text)
        for n, texts in enumerate(texts_by_second)
        for i, text in enumerate(texts)
    ]
    columns = (
        "feed packets valid_packets valid_lines rescued spoiled altered overwritten"
    )
    rows = answer(
        quality.packet_merge_loss,
        columns,
        feed_lines=[*lines, line(99, 9, "junk", "B")],
    )
    assert rows == [("A", 4, 3, 5, 1, 1, 1, 2)]


def test_tag_profile_counts_tokens_and_lines(answer):
    lines = [
        line(1, 1, "a=1 ab=1 a=😀😀 =e a=1"),
        line(2, 2, "a==x"),
        line(3, 3, "a=9 junk"),
    ]
    columns = (
        "tag occurrences line_count distinct_values max_length first_seen last_seen"
    )
    assert answer(quality.tag_profile, columns, feed_lines=lines) == [
        ("", 1, 1, 1, 1, at(1), at(1)),
        ("a", 4, 2, 3, 2, at(1), at(2)),
        ("ab", 1, 1, 1, 1, at(1), at(1)),
    ]


def test_busiest_sources_excludes_sources_below_min_share(answer):
    instruments = ["BIG"] * 996 + ["EDGE"] * 3 + ["RARE"] + [None] * 900
    ticks = [
        make_tick(seq, 0, 1, instrument=name, tenor="6M")
        for seq, name in enumerate(instruments)
    ]
    rows = answer(quality.busiest_sources, "instrument ticks", quote_ticks=ticks)
    assert rows == [("BIG", 996), ("EDGE", 3)]


def test_stale_ticks_are_attributed_to_last_accepted_tick(answer):
    ticks = [
        make_tick(1, 10, 1),
        make_tick(2, 10, 1, feed="B"),
        make_tick(3, 11, 1, ts=9),
        make_tick(4, 12, 1, ts=8.999),
    ]
    ticks += [make_tick(5, 13, 1, ts=14), make_tick(6, 13.5, 1)]
    columns = "feed blocking_feed stale within_second blocker_ahead max_lag_us"
    assert answer(quality.stale_attribution, columns, quote_ticks=ticks) == [
        ("A", "A", 1, 1, 1, 500_000),
        ("A", "B", 2, 1, 0, 1_001_000),
    ]


def test_blackout_requires_timestamp_over_one_minute_ahead(answer):
    ticks = [
        make_tick(1, 0, 1, ts=60),
        make_tick(2, 1, 1),
        make_tick(3, 100, 1, ts=160.001, feed="B"),
    ]
    ticks += [
        make_tick(4, 101, 1),
        make_tick(5, 160, 1),
        make_tick(6, 161, 1),
        make_tick(7, 162, 1, ts=999),
    ]
    rows = answer(
        quality.series_blackouts,
        "seq feed blocked_ticks blocked_until",
        quote_ticks=ticks,
    )
    assert rows == [(3, "B", 2, at(160))]


def test_feed_dependence_ignores_stale_ticks(answer):
    ticks = [
        make_tick(1, 0, 1),
        make_tick(2, 1, 1, feed="B"),
        make_tick(3, 61, 1),
        make_tick(4, 62, 1, ts=60, feed="B"),
    ]
    rows = answer(quality.feed_dependence, "feed bars closed alone", quote_ticks=ticks)
    assert rows == [("A", 2, 1, 1), ("B", 1, 1, 0)]


def test_frozen_run_requires_five_ticks_and_ten_seconds(answer):
    times_by_price = {
        1: [40, 42, 44, 46, 50],
        2: [60, 61, 62, 63, 69.999],
        3: [80, 90, 100, 110],
    }
    ticks = [
        make_tick(round(10 * time), time, price)
        for price, times in times_by_price.items()
        for time in times
    ]
    ticks += [
        make_tick(430, 43, 9, feed="B"),
        (450, "A", at(45), None, "EURUSD", "SPOT"),
    ]
    columns = "first_seq last_seq started_at ended_at ticks bid"
    assert answer(quality.frozen_quotes, columns, quote_ticks=ticks) == [
        (400, 500, at(40), at(50), 5, 1)
    ]


def test_stale_bar_impact_finds_same_changed_and_lost_bars(answer):
    quotes = [(10, 1), (30, 3), (20, 2), (70, 5), (60, 4), (190, 7), (130, 6)]
    ticks = [
        make_tick(seq, 200 + seq, price, ts=ts)
        for seq, (ts, price) in enumerate(quotes)
    ]
    columns = "minute open high low close ticks stale impact"
    assert answer(quality.stale_bar_impact, columns, quote_ticks=ticks) == [
        (at(0), 1, 3, 1, 3, 3, 1, "same"),
        (at(60), 4, 5, 4, 5, 2, 1, "changed"),
        (at(120), 6, 6, 6, 6, 1, 1, "lost"),
        (at(180), 7, 7, 7, 7, 1, 0, "same"),
    ]


def test_tick_received_on_snapshot_boundary_can_remain_unpublished(answer):
    ticks = [
        make_tick(1, 10, 1),
        make_tick(2, 120, 2, ts=20),
        make_tick(3, 121, 3, ts=70),
        make_tick(4, 122, 4),
    ]
    columns = "minute close times_shown shown_close missed_ticks"
    assert answer(quality.unpublished_bars, columns, quote_ticks=ticks) == [
        (at(0), 2, 2, 1, 1),
        (at(60), 3, 0, None, 1),
    ]


def test_curve_point_is_outdated_after_more_than_five_minutes(answer):
    ticks = [
        make_tick(1, 0, 1, tenor="1Y"),
        make_tick(2, 0, 1, tenor="1M"),
        make_tick(3, 300, 1),
    ]
    columns = "snapshot_ts quoted outdated oldest_tenor oldest_recv_ts"
    assert answer(quality.curve_point_age, columns, quote_ticks=ticks) == [
        *((at(60 * minute), 2, 0, "1Y", at(0)) for minute in range(1, 6)),
        (at(360), 3, 2, "1Y", at(0)),
    ]


def test_spike_deviates_over_half_percent_from_median_of_previous_eleven_ticks(answer):
    prices = [100] * 10 + [500, 100.5, 99.49999999, -1]
    ticks = [make_tick(seq, 20 * seq, price) for seq, price in enumerate(prices)]
    rows = answer(quality.price_spikes, "seq usual_mid", quote_ticks=ticks)
    assert rows == [(12, 100), (13, 100)]
