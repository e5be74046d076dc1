"""Exactly-once table appends from `foreachBatch`."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.folders import Folder
from tickloom.sinks.tables import create_empty_df

_SINKS_PACKAGE = "org.apache.spark.sql.execution.streaming.sinks"
_PARQUET_FORMAT_CLASS = (
    "org.apache.spark.sql.execution.datasources.parquet.ParquetFileFormat"
)


class FileSink:
    """Wrapper around Spark's `FileStreamSink`, which PySpark exposes only as a query-level sink.

    Its metadata log records the files of each committed batch, making retries idempotent. Batch and
    streaming Spark readers of `path` use that log instead of listing directories.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def append(self, df: DataFrame | None, batch_id: int) -> None:
        """Commit a micro-batch.

        The metadata log needs an entry for every batch. Pass None to commit an empty batch without
        running a job or writing a data file.
        """
        if df is None:
            status_cls = self._class(f"{_SINKS_PACKAGE}.SinkFileStatus")
            self._log.add(
                batch_id, self.spark.sparkContext._gateway.new_array(status_cls, 0)
            )
        else:
            self._sink.addBatch(batch_id, df.to(self.schema)._jdf)

    def read_all(self) -> DataFrame:
        """Read all committed rows."""
        if not Folder(self.spark, self.path).exists():
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    @cached_property
    def _sink(self):
        utils = self.spark._jvm.PythonUtils
        sink_args = (
            self._class(_PARQUET_FORMAT_CLASS)(),
            utils.toSeq([]),
            utils.toScalaMap({}),
        )
        return self._class(f"{_SINKS_PACKAGE}.FileStreamSink")(
            self.spark._jsparkSession, self.path, *sink_args
        )

    @cached_property
    def _log(self):
        log_cls = self._class(f"{_SINKS_PACKAGE}.FileStreamSinkLog")
        path = f"{self.path}/_spark_metadata"
        no_expiry = self._class("scala.Option").empty()
        return log_cls(log_cls.VERSION(), self.spark._jsparkSession, path, no_expiry)

    def _class(self, name: str):
        return getattr(self.spark._jvm, name)
