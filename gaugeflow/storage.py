"""Directory operations on any Hadoop-compatible file system."""

import tempfile
import uuid
from collections.abc import Callable
from contextlib import closing
from functools import cache
from typing import Self

from pyspark.sql import SparkSession

from gaugeflow.session import is_local

SHARED_FOLDER_KEY = "spark.checkpoint.dir"


class Folder:
    """A directory path or URI. An instance can delete only the entries it created."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Self:
        """A new folder inside the one that the cluster shares through `spark.checkpoint.dir`."""
        root = (
            spark.conf.get(SHARED_FOLDER_KEY, None)
            or spark.sparkContext.getCheckpointDir()
        )
        if root is None:
            if not is_local(spark):
                raise ValueError(
                    f"set {SHARED_FOLDER_KEY} to a folder that all executors see"
                )
            root = _get_local_root()
        return cls(spark, f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def create(self) -> Self:
        self._files.mkdirs(self._hadoop_path(self.path))
        return self

    def names(self) -> list[str]:
        """List entry names, excluding hidden ones that start with `_` or `.`."""
        dir_path = self._hadoop_path(self.path)
        if not self._files.exists(dir_path):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(dir_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the size in bytes of the file at this path, or of all files under it."""
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path)).toUri().toString()
        )

    def publish(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Atomically create the entry `name`, unless it already exists.

        `write_fn` writes to a hidden temporary path, which is then renamed. The call is safe to
        retry after a crash and never overwrites existing data.
        """
        if name not in self:
            self.reveal(self.draft(write_fn), name)

    def draft(self, write_fn: Callable[[str], None]) -> str:
        """Write a new hidden temporary entry with `write_fn` and return its name."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self._made.add(temp_name)
        try:
            write_fn(self / temp_name)
        except BaseException:
            self.discard(temp_name)
            raise
        return temp_name

    def reveal(self, temp_name: str, name: str) -> None:
        """Rename this instance's temporary entry, or a path within it, to the new entry `name`."""
        if temp_name.partition("/")[0] not in self._made:
            raise ValueError(f"{self / temp_name} is not a draft of this run")
        if name in self or not self._files.rename(
            self._child(temp_name), self._child(name)
        ):
            raise OSError(
                f"could not publish {self / name}; is another job writing there?"
            )
        self._made.discard(temp_name)
        self._made.add(name)

    def discard(self, name: str) -> None:
        """Delete the entry `name` if this instance created it; otherwise do nothing."""
        if name in self._made:
            self._files.delete(self._child(name), True)
            self._made.remove(name)

    def publish_text(self, name: str, text: str) -> None:
        def write_text(path: str) -> None:
            with closing(self._files.create(self._hadoop_path(path), False)) as stream:
                stream.write(text.encode())

        self.publish(name, write_text)

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def _child(self, name: str):
        return self._hadoop_path(self / name)


@cache
def _get_local_root() -> str:
    """Return the temporary directory used in place of the shared directory in local mode."""
    return tempfile.mkdtemp(prefix="gaugeflow-")
