"""Ingestion queries, one for each stage from raw captures and logs to accepted quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode_outer

from tickloom.market import ARRIVAL_COLUMNS, QUOTE_COLUMNS
from tickloom.operators import captures, packets, quotes, rejects
from tickloom.plans import inputs, sql
from tickloom.scratch import materialize, new_scratch_path
from tickloom.sinks.tables import Table
from tickloom.sources.logs import LOG_LINES_SCHEMA, read_log_folder
from tickloom.sources.tables import read_table

_GATEWAY_PACKETS = f"""(
    SELECT seq, feed, recv_ts, coalesce(cardinality(fields), 0) AS tag_count,
           fields['52'] AS time_text, fields['A55'] AS instrument, fields['A911'] AS tenor,
           fields['A188_0'] AS bid_text, fields['A190_0'] AS ask_text
    FROM {sql.utc_subquery("feed_packets", "recv_ts")})"""


def _validated_gateway_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.validate(
        packets.with_quote_texts(read_table(spark, data_dir, "feed_packets"))
    )


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest shipped log files into a table of lines and assign their arrival order.

    Logs have no arrival metadata, but every downstream step needs an ordering. A line's `recv_ts`
    is its file's closing time, and `seq` increases across the files in that order.
    """
    table = Table(spark, new_scratch_path(spark, "log-lines"), LOG_LINES_SCHEMA)
    with inputs.log_folder(spark, data_dir) as log_dir:
        return table.write(read_log_folder(spark, log_dir))


FEED_INGEST_SQL = f"FROM {sql.LOG_LINES}"


def feed_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both recorders' lines without deduplicating."""
    main = inputs.lines(spark, data_dir)
    standby = inputs.standby_lines(spark, data_dir)
    return captures.union_captures({"main": main, "standby": standby})


FEED_UNION_SQL = f"""
SELECT *, 'main' AS capture FROM {sql.LINES}
UNION ALL SELECT *, 'standby' FROM {sql.STANDBY_LINES}"""


def capture_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that are missing from one recorder or differ between the two.

    Use this to verify a recording before replaying it. `finding` is `standby_only`, `main_only` or
    `differs`.
    """
    return captures.reconcile(
        inputs.lines(spark, data_dir), inputs.standby_lines(spark, data_dir)
    )


CAPTURE_RECONCILE_SQL = f"""
WITH standby AS (SELECT DISTINCT * FROM {sql.STANDBY_LINES}),
coverage AS (SELECT feed, min(seq) AS first_seq, max(seq) AS last_seq FROM standby GROUP BY feed)
SELECT seq, coalesce(main.feed, standby.feed) AS feed,
       coalesce(main.recv_ts, standby.recv_ts) AS recv_ts,
       CASE WHEN main.feed IS NULL THEN 'standby_only'
            WHEN standby.feed IS NULL THEN if(seq > first_seq AND seq < last_seq, 'main_only', NULL)
            WHEN main.line IS DISTINCT FROM standby.line THEN 'differs' END AS finding,
       main.line AS main_line, standby.line AS standby_line
FROM {sql.LINES} AS main FULL JOIN standby USING (seq)
LEFT JOIN coverage ON coverage.feed = main.feed
WHERE finding IS NOT NULL"""


def fix_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each well-formed line into one row per tag.

    Unknown and repeated tags are kept so that the raw wire data can be inspected.
    """
    return packets.decode(inputs.lines_to_decode(spark, data_dir))


FIX_DECODE_SQL = (
    f"WITH {sql.decode_sql(sql.LINES)} SELECT * EXCLUDE (second_ts) FROM tags"
)


def packet_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group lines into packets by feed and second, returning the latest value per packet and tag.

    A packet takes the `seq` and `recv_ts` of its last tagged line. `line_count` counts tagged lines.
    """
    assembled = packets.assemble_packets(inputs.lines_to_decode(spark, data_dir))
    # The maps are never empty; `explode_outer` just stops Spark from rebuilding each one to check.
    return assembled.select(
        *ARRIVAL_COLUMNS, "line_count", explode_outer("fields").alias("tag", "value")
    )


PACKET_ASSEMBLE_SQL = f"""
WITH {sql.decode_sql(sql.LINES)}
SELECT seq, feed, recv_ts, line_count, tag, value
FROM {sql.SECOND_PACKETS}
JOIN (SELECT feed, second_ts, tag, arg_max(value, (seq, pos)) AS value FROM tags GROUP BY ALL)
USING (feed, second_ts)"""


def packet_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each gateway packet. `verdict` is `valid` or the first failed check."""
    return _validated_gateway_packets(spark, data_dir).select(
        *ARRIVAL_COLUMNS, "verdict"
    )


PACKET_VALIDATE_SQL = f"""
WITH {sql.validate_sql(_GATEWAY_PACKETS)} SELECT seq, feed, recv_ts, verdict FROM packets"""


def quote_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a typed quote from each valid gateway packet."""
    return quotes.extract_quotes(_validated_gateway_packets(spark, data_dir))


QUOTE_EXTRACT_SQL = f"""
WITH {sql.validate_sql(_GATEWAY_PACKETS)}
SELECT seq, feed, recv_ts, ts, instrument, tenor, bid, ask FROM valid"""


def quote_mid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the exact mid price to every tick, including invalid ones."""
    return quotes.with_mid(inputs.ticks(spark, data_dir))


QUOTE_MID_SQL = f"SELECT *, {sql.MID} AS mid FROM {sql.TICKS}"


def stale_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid ticks that are not older than the last accepted tick of their series."""
    return inputs.accepted(spark, data_dir).select(
        *ARRIVAL_COLUMNS, *QUOTE_COLUMNS, "mid"
    )


STALE_FILTER_SQL = (
    f"WITH {sql.TICK_STAGES} SELECT * EXCLUDE (minute, stale) FROM accepted"
)


def reject_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line and packet that the service would drop, with its first rejection reason.

    `detail` holds the malformed line, the invalid tenor, or the invalid or stale timestamp, so that
    the problem can be reported to the feed's owner.
    """
    validated = materialize(
        quotes.validated_packets(inputs.lines_to_decode(spark, data_dir))
    )
    return rejects.audit_rejects(
        inputs.lines(spark, data_dir), rejects.with_outcome(validated)
    )


REJECT_AUDIT_SQL = f"""
WITH {sql.line_stages()}
SELECT seq, feed, recv_ts, 'malformed_line' AS reason, line AS detail FROM lines WHERE malformed
UNION ALL
SELECT seq, feed, recv_ts, verdict,
       CASE verdict WHEN 'bad_tenor' THEN tenor WHEN 'bad_time' THEN time_text END
FROM packets WHERE verdict <> 'valid'
UNION ALL SELECT seq, feed, recv_ts, 'stale', time_text FROM judged WHERE stale"""
