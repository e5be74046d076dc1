"""Test the physical plan properties that queries rely on to scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.builders import create_accepted_quotes, create_df, make_tick
from tests.compare import assert_same_rows
from tickloom.analytics.liquidity import compute_best_bid_offer
from tickloom.operators.scan import SLICE, with_slice
from tickloom.plans import dealing, inputs, intake, publishing, quality, series
from tickloom.scratch import broadcast_if_small, scratch_root, temporary_folder
from tickloom.sources.logs import read_log_folder
from tickloom.streaming.memory import HighWaterMark, Progress
from tickloom.streaming.requests import NextQuoteJob

_HASH_EXCHANGE_PATTERN = re.compile(
    r"(?<!Reused)Exchange hashpartitioning\((.*?), \d+\)"
)


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with adaptive query execution and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1_000)
    return session


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return get_physical_plan


def find_unaggregated_shuffle_keys(plan):
    """Return the partition keys of each shuffle with no aggregation between it and its file scan."""
    shuffle_keys, pending_keys = [], None
    for line in plan.splitlines():
        if "Aggregate" in line or "ReusedExchange" in line:
            pending_keys = None
        elif exchange_match := _HASH_EXCHANGE_PATTERN.search(line):
            pending_keys = exchange_match[1]
        elif "FileScan" in line and pending_keys:
            shuffle_keys.append(pending_keys)
            pending_keys = None
    return shuffle_keys


@pytest.mark.parametrize(
    ("query", "keys"),
    [
        (intake.stale_filter, ["instrument, tenor, _scan_slice"]),
        (publishing.ohlc_minute, ["instrument, tenor, _scan_slice"]),
        (publishing.ohlc_running, ["instrument, tenor, _scan_slice"]),
        (publishing.ohlc_snapshots, ["instrument, tenor, _scan_slice"]),
        (series.max_drawdown, ["instrument, tenor, _scan_slice"]),
        (quality.price_spikes, ["instrument, tenor, _scan_slice"]),
        (quality.frozen_quotes, ["feed, instrument, tenor, _scan_slice"]),
        (publishing.curve_running, ["instrument, _scan_slice"]),
        (dealing.forward_points, ["instrument, _scan_slice"]),
        (publishing.curve_latest, []),
        (publishing.curve_snapshots, []),
        (dealing.best_bid_offer, []),
        (intake.packet_assemble, []),
    ],
)
def test_raw_rows_are_shuffled_at_most_once_and_never_by_key_alone(
    large, awkward_market, plan_of, query, keys
):
    plan = plan_of(query(large, awkward_market))
    assert find_unaggregated_shuffle_keys(plan) == keys
    assert not re.search("Cartesian|Broadcast|Python", plan)


def test_rate_lookup_aggregates_ticks_before_shuffling(large, awkward_market, plan_of):
    plan = plan_of(dealing.rate_lookup(large, awkward_market))
    ticks_plan = re.sub(r"FileScan.*rate_requests", "ReusedExchange", plan)
    assert (
        "quote_ticks" in ticks_plan and find_unaggregated_shuffle_keys(ticks_plan) == []
    )


def test_next_quote_job_scans_ticks_and_requests_once_each(
    large, awkward_market, plan_of, tmp_path
):
    batch_df = inputs.ticks(large, awkward_market).withColumn("request_id", col("seq"))
    before, after = (
        dict.fromkeys(["requests", "ticks"], HighWaterMark(n, n)) for n in (0, 2**60)
    )
    plan = plan_of(
        NextQuoteJob(large, str(tmp_path)).emit(
            batch_df, Progress(before, after, False)
        )
    )
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert sorted("bid:decimal" in scan for scan in scans) == [False, True]


def test_log_files_are_not_rescanned_after_line_numbering(large, awkward_market):
    with inputs.log_folder(large, awkward_market) as log_dir:
        lines_df = read_log_folder(large, log_dir)
        assert not any(name.endswith(".log") for name in lines_df.inputFiles())


def test_scans_use_predicate_pushdown_and_column_pruning(
    large, awkward_market, plan_of
):
    plan = plan_of(
        publishing.ohlc_minute(large, awkward_market).filter("instrument = 'AAAVAL'")
    )
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("EqualTo(instrument,AAAVAL)" in scan for scan in scans)
    assert not any("feed:string" in scan for scan in scans)


def test_single_series_is_distributed_across_all_partitions(large):
    accepted_df = create_accepted_quotes(
        large, [make_tick(seq, seq, 1) for seq in range(20_000)]
    )
    sizes = [
        row["count"]
        for row in accepted_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(sizes) == 8 and max(sizes) < 20_000 / 5


def test_skewed_timestamp_is_split_across_slices_without_changing_results(
    spark, guarded
):
    ticks = [
        make_tick(seq, max(seq - 6_000, 0), 1, ts=seq % 1_000 + seq // 9)
        for seq in range(8_000)
    ]
    sizes = [
        size
        for _, size in with_slice(create_df(guarded, ticks))
        .groupBy(SLICE)
        .count()
        .collect()
    ]
    assert max(sizes) <= 8_000 / 8 * 1.5
    assert_same_rows(
        create_accepted_quotes(guarded, ticks),
        create_accepted_quotes(spark, ticks).drop(SLICE),
    )
    assert with_slice(
        create_df(guarded, ticks).repartition(2).filter("seq < 0")
    ).isEmpty()


def test_best_bid_offer_partition_count_scales_linearly_with_input(large):
    def count_partitions(ids_df):
        arrival_exprs = (
            "id AS seq",
            "string(id % 9) AS feed",
            "timestamp_millis(id) AS recv_ts",
        )
        quote_exprs = (
            "string(id % 3) AS instrument",
            "string(id % 2) AS tenor",
            "id AS bid",
            "id AS ask",
        )
        return compute_best_bid_offer(
            ids_df.selectExpr(*arrival_exprs, *quote_exprs)
        ).rdd.getNumPartitions()

    num_rows = 1_000_000 * large.sparkContext.defaultParallelism
    assert count_partitions(large.range(10 * num_rows)) == pytest.approx(
        10 * count_partitions(large.range(num_rows)), rel=0.05
    )
    assert (
        count_partitions(
            large.createDataFrame(large.sparkContext.emptyRDD(), "id long")
        )
        == 8
    )


def test_join_side_is_broadcast_only_below_size_threshold(large, plan_of):
    for max_bytes, is_broadcast in ((10_000, True), (100, False)):
        right_df = broadcast_if_small(large.range(100), max_bytes)
        assert (
            "Broadcast" in plan_of(large.range(1_000).join(right_df, "id"))
        ) == is_broadcast


def test_scratch_root_requires_shared_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_folder_is_created_under_scratch_root_and_cleaned_up(spark):
    with temporary_folder(spark, "test") as folder:
        assert folder.exists() and folder.path.startswith(scratch_root(spark))
    assert not folder.exists()
