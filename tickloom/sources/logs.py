"""Read and write logs that feeds ship as complete files.

A log directory stores each log as the UTF-8 text file `files/<file_id>.log`, plus a Parquet
`manifest` of each log's feed and close time. Lines have no arrival order, so it is assigned on read.
"""

import re
import uuid
from collections.abc import Iterator

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    row_number,
    substring_index,
)

from tickloom import schemas
from tickloom.folders import Folder
from tickloom.operators.scan import with_running_aggregates, with_slice, total
from tickloom.scratch import materialize

LOG_LINES_SCHEMA = "seq bigint, feed string, recv_ts timestamp, file_id bigint, line_no bigint, line string"


def write_log_folder(logs_df: DataFrame, log_dir: str) -> None:
    """Write `logs_df` to a new log directory, deduplicating the files by `file_id`.

    Tasks write the files directly, because Spark's writers can neither set a file name nor omit the
    trailing newline. Each file is published with a single rename, so task retries are safe.
    """
    logs_df.select("file_id", "feed", "closed_at").distinct().write.parquet(
        f"{log_dir}/manifest"
    )
    files_dir = Folder(logs_df.sparkSession, log_dir) / "files"
    files_dir.create()
    uri = re.sub("^s3a:", "s3:", files_dir.uri)

    def write_files(rows: Iterator[Row]) -> None:
        fs, path = FileSystem.from_uri(uri)
        for file_id, text in rows:
            # Readers strip one leading BOM, so add an extra one if the text starts with a BOM.
            encoding = (
                "utf-8-sig" if text.startswith("\N{BYTE ORDER MARK}") else "utf-8"
            )
            temp_path = f"{path}/.{uuid.uuid4()}"
            with fs.open_output_stream(temp_path) as file:
                file.write(text.encode(encoding))
            fs.move(temp_path, f"{path}/{file_id}.log")

    contents_df = (
        logs_df.select("file_id", "log_text").fillna("").dropDuplicates(["file_id"])
    )
    contents_df.foreachPartition(write_files)


def read_log_folder(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read a log directory's lines as `LOG_LINES_SCHEMA`. LF, CRLF and CR all end a line.

    `recv_ts` is the log's close time. `seq` is a gapless sequence from 1, ordered by that time,
    feed, file and line. Spark may split a large log into blocks, so lines are numbered per block and
    then offset by the line counts of the preceding blocks. Every file is read once.
    """
    manifest_df = (
        spark.read.schema(schemas.LOG_MANIFEST)
        .parquet(f"{log_dir}/manifest")
        .distinct()
    )
    block_keys = ["file_id", "block_start"]
    lines_df = spark.read.text(f"{log_dir}/files").select(
        substring_index("_metadata.file_name", ".", 1).cast("bigint").alias("file_id"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line"),
    )
    block_line_no = row_number().over(
        Window.partitionBy(*block_keys).orderBy("position")
    )
    lines_df = materialize(
        lines_df.select(*block_keys, block_line_no.alias("place"), "line")
    )

    cumulative_count = F.sum("count").over(
        Window.partitionBy("file_id").orderBy("block_start")
    )
    blocks_df = (
        lines_df.groupBy(*block_keys)
        .count()
        .withColumn("earlier_in_file", cumulative_count - col("count"))
        .join(
            with_slice(
                manifest_df.withColumnRenamed("closed_at", "recv_ts"), "recv_ts"
            ),
            "file_id",
        )
    )
    # Even with no partition keys, only the per-time-slice totals go through a single task.
    arrival_order = ["recv_ts", "feed", *block_keys]
    blocks_df = with_running_aggregates(
        blocks_df, [], {"through": total(col("count"))}, order=arrival_order
    )
    return lines_df.join(blocks_df, block_keys).select(
        (col("through") - col("count") + col("place")).alias("seq"),
        "feed",
        "recv_ts",
        "file_id",
        (col("earlier_in_file") + col("place")).alias("line_no"),
        "line",
    )
