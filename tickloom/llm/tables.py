"""Read a corpus, materialize intermediate tables and join results back to documents."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tickloom.scratch import new_scratch_path, temporary_folder
from tickloom.session import setting
from tickloom.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

Materializer = Callable[[DataFrame], DataFrame]

_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH, _ANY_BATCH = 4 * 2**20, 2**31 - 1


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` from a corpus directory using its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(table_path(data_dir, name))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_batch_bytes(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to a few MiB within the context; rows are never split.

    Each task holds several copies of a batch off-heap, where Spark cannot spill them.
    """
    return setting(spark, _BATCH_BYTES, _SMALL_BATCH)


def limit_batch_rows(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit batches by row count only, skipping per-row size checks for narrow numeric rows."""
    return setting(spark, _BATCH_BYTES, _ANY_BATCH)


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write `rows` as Parquet, by default to the shared scratch space, and read them back.

    The table survives executor loss, so upstream shuffle files are cleaned up immediately.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "table")
    with setting(spark, _FREE_SHUFFLE_FILES, "true"):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a materializer like `stored` whose tables are deleted when the context exits."""
    with temporary_folder(spark, purpose) as folder:
        yield lambda rows: stored(rows, (folder / uuid.uuid4().hex).path)


def document_key() -> dict[str, Column]:
    """Return the document key: the id, plus a text hash to disambiguate null or duplicate ids."""
    return {"doc_id": col("doc_id"), "variant": F.hash("text")}


def select_with_document_key(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the `document_key` columns, followed by `columns`."""
    return docs.select(
        *(key.alias(name) for name, key in document_key().items()), *columns
    )


def unused_column_name(*dfs: DataFrame) -> str:
    """Return a column name that does not collide with any column in `dfs`."""
    return "_" * (1 + max(len(name) for df in dfs for name in df.columns))


def expand_struct(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` to `rows` as a top-level column."""
    temp_col = unused_column_name(rows)
    rows = rows.withColumn(temp_col, struct_col)
    field_names = rows.schema[temp_col].dataType.names
    return rows.withColumns({name: col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def join_lookup(rows: DataFrame, lookup_df: DataFrame, **keys: Column) -> DataFrame:
    """Left join the non-key columns of `lookup_df`, which has at most one row per key, to `rows`.

    `keys` maps each join key of `lookup_df` to an expression over `rows`; the join is null-safe.
    If hot keys are possible, materialize `lookup_df` so that Spark can split the skewed join.
    """
    left_col = unused_column_name(rows, lookup_df)
    right_col = f"{left_col}_"
    # Compute keys before the join to avoid shuffling text that is only used to derive a key.
    keyed = rows.withColumn(
        left_col, struct(*(value.alias(name) for name, value in keys.items()))
    )
    conditions = [col(left_col)[name].eqNullSafe(col(right_col)[name]) for name in keys]
    joined = keyed.join(
        lookup_df.select(struct("*").alias(right_col)), conditions, "left"
    )
    value_cols = {
        name: col(right_col)[name] for name in lookup_df.columns if name not in keys
    }
    return joined.withColumns(value_cols).drop(left_col, right_col)


def filter_unique_keys(rows: DataFrame, *key: str) -> DataFrame:
    """Return the non-key columns of the rows whose key occurs exactly once.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in key]
    count_col = unused_column_name(rows)
    groups = rows.groupBy(*key).agg(
        count("*").alias(count_col), *(F.min(c).alias(c) for c in value_cols)
    )
    return groups.filter(col(count_col) == 1).select(*value_cols)
