"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

from tickloom.folders import Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_BROADCAST_BYTES = 32 * 2**20


def scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory; only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tickloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under the scratch root."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[Folder]:
    """Create a directory at a `new_scratch_path` and delete it on exit."""
    folder = Folder(spark, new_scratch_path(spark, prefix))
    folder.create()
    try:
        yield folder
    finally:
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a reliable checkpoint so that a plan can reuse it without recomputing it."""
    scratch_root(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_bytes: int = _BROADCAST_BYTES) -> DataFrame:
    """Materialize `df` and add a broadcast hint if its measured size is at most `max_bytes`."""
    df = materialize(df)
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(df) if size_bytes <= max_bytes else df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for reuse across several actions and unpersist it on exit.

    The cache is populated eagerly so that concurrent actions do not each compute the same
    partitions. Lost partitions are recomputed from lineage.
    """
    df = df.persist()
    try:
        df.select().write.format("noop").mode("append").save()
        yield df
    finally:
        df.unpersist()
