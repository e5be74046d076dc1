"""Directory operations on the Hadoop file system that Spark resolves for a path."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A location on a Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._location).toUri().toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it is missing."""
        if not self.exists():
            return []
        # Fetch all paths as a single string to avoid several Py4J calls per entry.
        paths = self._hadoop("fs.FileUtil").stat2Paths(
            self._system.listStatus(self._location)
        )
        array_seq = getattr(self.spark._jvm, "scala.collection.immutable.ArraySeq")
        joined_paths = array_seq.unsafeWrapArray(paths).mkString("\0")
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._system.mkdirs(self._location)

    def move_to(self, target: "Folder") -> None:
        """Rename the folder to `target`, which must not exist."""
        if target.exists() or not self._system.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the folder recursively. Only use this on folders created by the running job."""
        self._system.delete(self._location, True)

    @cached_property
    def _location(self):
        return self._hadoop("fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _hadoop(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.{name}")
