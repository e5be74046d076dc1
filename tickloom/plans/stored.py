"""Queries that run the batch jobs on a data directory and return their persisted output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros

from tickloom.functions.clock import HOUR, MINUTE, floor_to
from tickloom.jobs.archive import QuoteArchive
from tickloom.jobs.backfill import BarBackfill
from tickloom.jobs.capture_replay import CaptureReplay
from tickloom.jobs.incremental import BarStore, CurveStore, write_hourly_partitions
from tickloom.jobs.log_replay import LogReplay
from tickloom.jobs.restatement import BarRestatement
from tickloom.jobs.retention import TickStore
from tickloom.market import OHLC_COLUMNS, POINT_COLUMNS, SERIES_KEYS
from tickloom.plans import inputs, sql
from tickloom.scratch import materialize, new_scratch_path, temporary_folder
from tickloom.sources.tables import read_table, table_path

_BAR = (*SERIES_KEYS, "minute", *OHLC_COLUMNS, "ticks")

_RESUMED_STAGES = f"""
saved AS {sql.utc_subquery("saved_bars", "ts")},
valid AS (
    SELECT tick.* FROM {sql.VALID_TICKS} AS tick LEFT JOIN saved USING (instrument, tenor)
    WHERE saved.ts IS NULL OR tick.ts >= saved.ts),
{sql.STAGES}"""


def capture_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both captures into tables and reports; return each bar joined to its closing curve.

    Rebuilds a past session in batch, which is much faster than streaming it again.
    """
    job = CaptureReplay(spark, new_scratch_path(spark, "capture-replay"))
    job.run(table_path(data_dir, "feed_lines"), table_path(data_dir, "standby_lines"))
    curves = job.curves.read().select("seq", *POINT_COLUMNS)
    return job.bars.read().join(curves, "seq").select(*_BAR, "seq", *POINT_COLUMNS)


CAPTURE_REPLAY_SQL = f"""
WITH {sql.line_stages(sql.BOTH_CAPTURES)}
SELECT bars.* EXCLUDE (recv_ts, ts), spot, m1, m2, m3, y1
FROM bars JOIN curve_updates USING (seq)"""


def log_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed logs and return the lines of the closing bar and curve reports."""
    job = LogReplay(spark, new_scratch_path(spark, "log-replay"))
    with inputs.log_folder(spark, data_dir) as log_dir:
        job.run(log_dir)
    bar_lines, curve_lines = (
        report.read().select(lit(report.layout.name).alias("report"), "line")
        for report in (job.bar_report, job.curve_report)
    )
    return bar_lines.unionByName(curve_lines)


LOG_REPLAY_SQL = f"""
WITH {sql.line_stages(sql.LOG_LINES, sql.LINE_PACKETS)}
SELECT 'bars' AS report, {sql.BAR_LINE} FROM current_bars
UNION ALL SELECT 'curves', {sql.CURVE_LINE} FROM current_curves"""


def quote_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive valid lines by quote date, quarantine invalid ones, and return the archive.

    Researchers can use it without decoding again, and it retains quotes lost in the packet merge.
    """
    job = QuoteArchive(spark, new_scratch_path(spark, "archive"))
    job.run(table_path(data_dir, "feed_lines"))
    return job.quotes.read()


QUOTE_ARCHIVE_SQL = f"""
WITH {sql.line_stages(packets=sql.LINE_PACKETS)}
SELECT seq, feed, recv_ts, ts, instrument, tenor, bid, ask, mid, ts::DATE AS quote_date, stale
FROM judged"""


def bar_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new ticks into the bars saved by a previous run.

    The stale filter takes the saved timestamps into account, and `ticks` counts new ticks only.
    """
    store = BarStore(spark, new_scratch_path(spark, "bar-store"))
    store.start_from(read_table(spark, data_dir, "saved_bars"))
    store.load(inputs.ticks(spark, data_dir))
    return store.history().select(*_BAR, "is_current")


BAR_RESUME_SQL = f"""
WITH {_RESUMED_STAGES}
SELECT instrument, tenor, minute, coalesce(open_mid, open) AS open,
       greatest(high_mid, high) AS high, least(low_mid, low) AS low,
       coalesce(close, close_mid) AS close, coalesce(ticks, 0) AS ticks,
       minute = max(minute) OVER (PARTITION BY instrument, tenor) AS is_current
FROM bars FULL JOIN (SELECT *, date_trunc('minute', ts) AS minute FROM saved)
USING (instrument, tenor, minute)"""


def curve_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new ticks into the curves saved by a previous run.

    Points with no new quote keep their saved values. `action` is `inserted`, `updated` or `kept`.
    """
    store = CurveStore(spark, new_scratch_path(spark, "curve-store"))
    saved_curves = read_table(spark, data_dir, "saved_curves")
    store.start_from(saved_curves, read_table(spark, data_dir, "saved_bars"))
    store.load(inputs.ticks(spark, data_dir))
    return store.curves.read()


CURVE_RESUME_SQL = f"""
WITH {_RESUMED_STAGES},
new AS (
    SELECT instrument, arg_max(ts, seq) AS ts,
           {sql.per_tenor("arg_max(mid, seq) FILTER (tenor = {code})")}
    FROM accepted GROUP BY instrument)
SELECT instrument, coalesce(new.ts, old.ts) AS ts,
       {sql.per_tenor("coalesce(new.{column}, old.{column}, 0)")},
       CASE WHEN old.ts IS NULL THEN 'inserted' WHEN new.ts IS NULL THEN 'kept'
            ELSE 'updated' END AS action
FROM {sql.utc_subquery("saved_curves", "ts")} AS old FULL JOIN new USING (instrument)"""


def bar_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load ticks into the bar history, one arrival-hour partition at a time.

    The bars match those of a full load. `first_load` and `last_load` are the hours of the loads
    that created and last updated each bar.
    """
    store = BarStore(spark, new_scratch_path(spark, "bar-store"))
    with temporary_folder(spark, "hourly-ticks") as folder:
        landing_path = (folder / "drops").path
        write_hourly_partitions(inputs.ticks(spark, data_dir), landing_path)
        store.load_hours(landing_path)
    return store.history().select(
        *_BAR,
        floor_to("opened_at", HOUR).alias("first_load"),
        floor_to("recv_ts", HOUR).alias("last_load"),
    )


BAR_INCREMENTAL_LOAD_SQL = f"""
WITH {sql.TICK_STAGES}
SELECT instrument, tenor, minute, {sql.OHLC}, count(*) AS ticks,
       date_trunc('hour', min(recv_ts)) AS first_load, date_trunc('hour', max(recv_ts)) AS last_load
FROM accepted GROUP BY ALL"""


def bar_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the primary capture's bars, backfill them from the standby, and return the changes.

    A recovered line can invalidate its packet or make later ticks stale, so bars may be deleted.
    """
    primary_lines = inputs.lines(spark, data_dir)
    job = BarBackfill(spark, new_scratch_path(spark, "backfill"))
    job.build(primary_lines)
    return job.backfill(primary_lines, inputs.standby_lines(spark, data_dir))


BAR_BACKFILL_SQL = f"""
WITH old AS (WITH {sql.line_stages()} FROM bars),
new AS (WITH {sql.line_stages(sql.BOTH_CAPTURES)} FROM bars)
SELECT instrument, tenor, minute,
       CASE WHEN old.seq IS NULL THEN 'insert' WHEN new.seq IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       new.open, new.high, new.low, new.close, old.close AS old_close
FROM old FULL JOIN new USING (instrument, tenor, minute)
WHERE [old.open, old.high, old.low, old.close]
    IS DISTINCT FROM [new.open, new.high, new.low, new.close]"""


def bar_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the bars, exclude or reinstate ticks per the desk's reviews, and return all versions.

    Reviews are applied in two batches, the older half first. Version 1 is the bar as published;
    `valid_from` and `valid_to` give each later version's validity range for point-in-time queries.
    """
    job = BarRestatement(spark, new_scratch_path(spark, "restatement"))
    job.build(inputs.accepted(spark, data_dir))
    reviews = read_table(spark, data_dir, "tick_reviews")
    reviewed_us = unix_micros("reviewed_at")
    median_us = reviews.agg(percentile_approx(reviewed_us, 0.5)).first()[0] or 0
    job.apply(reviews.filter(reviewed_us <= median_us))
    job.apply(reviews.filter(reviewed_us > median_us))
    return job.versions()


BAR_RESTATEMENT_SQL = f"""
WITH {sql.TICK_STAGES},
reviews AS (
    SELECT seq, reviewed_at, max(off_market) AS struck
    FROM {sql.utc_subquery("tick_reviews", "reviewed_at")} WHERE off_market IN (0, 1) GROUP BY ALL),
moments AS (
    SELECT instrument, tenor, minute, reviewed_at AS valid_from
    FROM accepted JOIN reviews USING (seq)
    UNION SELECT instrument, tenor, minute, NULL FROM bars),
standing AS (
    SELECT instrument, tenor, minute, valid_from, accepted.seq,
           if(arg_max(struck, reviewed_at) = 1, NULL, any_value(mid)) AS mid
    FROM moments JOIN accepted USING (instrument, tenor, minute)
    LEFT JOIN reviews ON reviews.seq = accepted.seq AND reviewed_at <= valid_from
    GROUP BY ALL),
states AS (
    SELECT instrument, tenor, minute, valid_from, {sql.OHLC}, count(mid) AS ticks
    FROM standing GROUP BY ALL),
versions AS (
    FROM states
    WINDOW bar AS (PARTITION BY instrument, tenor, minute ORDER BY valid_from NULLS FIRST)
    QUALIFY (open, high, low, close, ticks)
        IS DISTINCT FROM lag((open, high, low, close, ticks)) OVER bar)
SELECT instrument, tenor, minute, (row_number() OVER bar)::INT AS version, open, high, low, close,
       ticks, valid_from, lead(valid_from) OVER bar AS valid_to
FROM versions
WINDOW bar AS (PARTITION BY instrument, tenor, minute ORDER BY valid_from NULLS FIRST)"""


def tick_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store accepted ticks, downsample all but the last 30 minutes to bars, and return both tiers.

    Ticks are loaded in three batches and expired in two runs. `tier` is `tick` for retained ticks
    and `bar` for aggregates of expired ones. Merging the tiers reproduces `ohlc_minute`.
    """
    store = TickStore(spark, new_scratch_path(spark, "tick-store"))
    accepted = materialize(inputs.accepted(spark, data_dir))
    low_seq, high_seq = accepted.agg(percentile_approx("seq", [1 / 3, 2 / 3])).first()[
        0
    ] or (0, 0)
    seq = col("seq")
    for batch_filter in (
        seq <= low_seq,
        (seq > low_seq) & (seq <= high_seq),
        seq > high_seq,
    ):
        store.load(accepted.filter(batch_filter))

    latest_us = (
        inputs.ticks(spark, data_dir).agg(F.max(unix_micros("recv_ts"))).first()[0] or 0
    )
    for retention_minutes in (45, 30):
        store.expire((latest_us // MINUTE - retention_minutes) * MINUTE)
    return store.read().select("tier", "seq", "ts", *_BAR)


TICK_RETENTION_SQL = f"""
WITH {sql.TICK_STAGES},
aged AS (
    SELECT *, recv_ts < (
        SELECT date_trunc('minute', max(recv_ts)) - INTERVAL 30 MINUTE FROM {sql.TICKS}) AS expired
    FROM accepted)
SELECT 'tick' AS tier, seq, ts, instrument, tenor, minute,
       mid AS open, mid AS high, mid AS low, mid AS close, 1::BIGINT AS ticks
FROM aged WHERE NOT expired
UNION ALL
SELECT 'bar', max(seq), arg_max(ts, seq), instrument, tenor, minute, {sql.OHLC}, count(*)
FROM aged WHERE expired GROUP BY instrument, tenor, minute"""
