"""File system operations that the DataFrame API lacks, for any Hadoop-compatible storage."""

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class Folder:
    """A path that Spark can write to. An instance only deletes subfolders that it allocated."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made_here: set[str] = set()
        self.path = path

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, as Spark's file sources do."""
        return self._files.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        """Return whether a child with this name exists."""
        return self._files.exists(self._hadoop_path(self._root, name))

    def last_child(self, pattern: str) -> str | None:
        """Return the last child name in sort order that matches a glob pattern, or None."""
        matches = self._files.globStatus(self._hadoop_path(self._root, pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def count_children(self, pattern: str) -> int:
        """Count the children whose names match a glob pattern."""
        return len(self._files.globStatus(self._hadoop_path(self._root, pattern)) or ())

    def new_child(self, prefix: str) -> str:
        """Allocate a unique subfolder path that cannot collide with output from failed attempts."""
        child = f"{self.path}/{prefix}_{uuid.uuid4().hex}"
        self._made_here.add(child)
        return child

    def rename_own(self, child: str, name: str) -> None:
        """Rename a subfolder from ``new_child`` to ``name``, which must not already exist."""
        self._made_here.remove(child)
        target = self._hadoop_path(self._root, name)
        if self.has(name) or not self._files.rename(self._hadoop_path(child), target):
            raise OSError(
                f"{child} cannot become {name}; is another job writing there?"
            )
        self._made_here.add(f"{self.path}/{name}")

    def discard_own(self, keep: Iterable[str] = ()) -> None:
        """Delete the subfolders allocated by this instance, except those in ``keep``."""
        for child in self._made_here.difference(keep):
            self._files.delete(self._hadoop_path(child), True)
            self._made_here.remove(child)

    def discard_own_at_exit(self) -> None:
        """Mark the subfolders allocated by this instance for deletion on application exit."""
        for child in self._made_here:
            self._files.deleteOnExit(self._hadoop_path(child))
