"""Versioned outputs that support atomic replace and append on plain files.

Every write goes to a new directory, `version=<n>/attempt=<id>`, and is committed by a marker in
`_complete`, so a single listing finds all committed versions. Readers never see a partial write, a
job can read the version it is replacing, and writes are idempotent. No write overwrites or deletes
data from an earlier run.
"""

import uuid
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tickloom.folders import Folder
from tickloom.session import coalesce_if_small

_COMMIT_MARKER = "_complete"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame in a form that lets the optimizer prune downstream operators."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


class VersionStore:
    """Numbered, atomically committed versions under one path.

    If `retain` is set, only that many of the versions created by this instance are kept.
    """

    def __init__(
        self, spark: SparkSession, path: str, retain: int | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._root = Folder(spark, path)
        self._retain = retain
        self._created: deque[tuple[Folder, Folder]] = deque()

    def locations(self) -> dict[int, str]:
        """Return the path of each committed version, oldest first."""
        markers = (
            name.partition("_") for name in (self._root / _COMMIT_MARKER).names()
        )
        paths = {
            int(version): self._folder(version, attempt_id).path
            for version, _, attempt_id in markers
        }
        return dict(sorted(paths.items()))

    def location(self, version: int | None = None) -> str:
        """Return the path of a committed version, by default the latest."""
        locations = self.locations()
        version = max(locations, default=0) if version is None else version
        if version not in locations:
            raise FileNotFoundError(f"{self.path} has no complete version {version}")
        return locations[version]

    def latest_version(self) -> int | None:
        """Return the highest committed version number, or None if there is none."""
        return max(self.locations(), default=None)

    def next_version(self) -> int:
        """Return the highest committed version number plus one, or 0 if there is none."""
        return max(self.locations(), default=-1) + 1

    def publish(
        self, write_fn: Callable[[str], None], version: int | None = None
    ) -> int:
        """Write and commit `version` (default: next) using `write_fn`, unless already committed."""
        if version is None:
            version = self.next_version()
        elif version in self.locations():
            return version
        attempt_id = str(uuid.uuid4())
        version_dir = self._root / f"version={version}"
        attempt_dir = self._folder(version, attempt_id)
        marker = self._root / _COMMIT_MARKER / f"{version}_{attempt_id}"
        cleanup_dir = attempt_dir if version_dir.exists() else version_dir
        write_fn(attempt_dir.path)
        marker.create()
        if self._retain:
            self._created.append((marker, cleanup_dir))
            if len(self._created) > self._retain:
                for expired in self._created.popleft():
                    expired.remove()
        return version

    def _folder(self, version: int | str, attempt_id: str) -> Folder:
        return self._root / f"version={version}" / f"attempt={attempt_id}"


class Table(VersionStore):
    """A Parquet table. `read` treats versions as full snapshots, `read_all` as appends."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, retain: int | None = None
    ) -> None:
        super().__init__(spark, path, retain)
        self.schema = StructType.fromDDL(schema)

    def write(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write `df` as `version` using the table's schema, and read that version back."""
        writer = df.to(self.schema).write.partitionBy(*partition_by)
        return self.read(self.publish(writer.parquet, version))

    def read(self, version: int | None = None) -> DataFrame:
        """Read `version`. Defaults to the latest, or an empty DataFrame if none is committed."""
        if version is None and self.latest_version() is None:
            return self.empty()
        return self._load([self.location(version)])

    def read_all(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the union of all committed versions, optionally restricted to `versions`."""
        locations = self.locations()
        selected_versions = (
            locations.keys() if versions is None else locations.keys() & versions
        )
        return self._load([locations[version] for version in selected_versions])

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return create_empty_df(self.spark, self.schema)

    def _load(self, locations: Sequence[str]) -> DataFrame:
        if not locations:
            return self.empty()
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*locations).to(self.schema)


class DatePartitionedTable(Table):
    """A table partitioned by `day`, where each version replaces only the partitions it contains."""

    def replace_days(
        self, df: DataFrame, days: Sequence[date] = (), version: int | None = None
    ) -> None:
        """Replace the partitions present in `df`, and clear any of `days` that `df` lacks."""

        def write_partitions(path: str) -> None:
            df.to(self.schema).hint("rebalance", "day").write.partitionBy(
                "day"
            ).parquet(path)
            for day in days:
                (Folder(self.spark, path) / f"day={day}").create()

        self.publish(write_partitions, version)

    def read(self, version: int | None = None) -> DataFrame:
        """Read every partition as of `version`, by default the latest."""
        latest_partitions = {
            name: f"{location}/{name}"
            for committed_version, location in self.locations().items()
            if version is None or committed_version <= version
            for name in Folder(self.spark, location).names()
            if name.startswith("day=")
        }
        return self._load(list(latest_partitions.values()))


class TableSet(Table):
    """Several tables committed atomically, with `part` as the discriminator column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schemas: Mapping[str, str],
        retain: int | None = None,
    ) -> None:
        super().__init__(spark, path, "part string", retain)
        self._schemas = {
            name: StructType.fromDDL(schema) for name, schema in schemas.items()
        }
        fields = {
            field.name: field for schema in self._schemas.values() for field in schema
        }
        self.schema = StructType([*fields.values(), *self.schema])

    def __getitem__(self, name: str) -> "Part":
        return Part(self, name)

    def write_parts(
        self, parts: Mapping[str, DataFrame], version: int | None = None
    ) -> None:
        """Write all tables in a single commit."""
        tagged_dfs = (df.withColumn("part", lit(name)) for name, df in parts.items())
        combined_df = reduce(DataFrame.union, (df.to(self.schema) for df in tagged_dfs))
        self.publish(combined_df.write.parquet, version)

    def parts(self, version: int | None) -> dict[str, DataFrame]:
        """Return each table at `version`, keyed by name. All are empty if `version` is None."""
        df = self.empty() if version is None else coalesce_if_small(self.read(version))
        return {
            name: df.filter(f"part = '{name}'").to(schema)
            for name, schema in self._schemas.items()
        }


@dataclass(frozen=True)
class Part:
    """One table of a `TableSet`."""

    tables: TableSet
    name: str

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if none is committed."""
        return self.tables.parts(self.tables.latest_version())[self.name]
