"""File operations that DataFrame readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for a given path."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def locate(self, pattern: str) -> str:
        """Return the fully qualified path or glob pattern. Raises FileNotFoundError if nothing matches."""
        if not self._fs.globStatus(self._path(pattern)):
            raise FileNotFoundError(f"there is nothing at {pattern}")
        return self.absolute(pattern)

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Never overwrites an existing target."""
        self._fs.mkdirs(self._path(target).getParent())
        if self.exists(target):
            raise FileExistsError(f"{target} already exists")
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_note(self, path: str) -> str:
        """Read a small metadata file as text."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_note(self, path: str, text: str) -> None:
        """Atomically create a small metadata file. Fails if it already exists."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        with closing(self._fs.create(self._path(temp_path), False)) as stream:
            stream.write(bytearray(text.encode()))
        self.move(temp_path, path)

    def sizes(self, folder: str) -> dict[str, int]:
        """Return the size in bytes of each directory entry, keyed by name."""
        return {
            status.getPath().getName(): status.getLen()
            for status in self._fs.listStatus(self._path(folder))
        }

    def can_concat(self, path: str) -> bool:
        return self._fs.hasPathCapability(
            self._path(path), "fs.capability.paths.concat"
        )

    def concat(self, part_paths: list[str], target: str) -> None:
        """Concatenate files into a new file by relinking their blocks."""
        sources = self._gateway.new_array(self._path, len(part_paths))
        for index, part_path in enumerate(part_paths):
            sources[index] = self._path(part_path)
        self._fs.create(self._path(target), False).close()
        self._fs.concat(self._path(target), sources)


class ManagedFolder(HadoopFileSystem):
    """A new, uniquely named directory. This is the only kind of path the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self.make_folder(self.path)
        self._fs.deleteOnExit(self._path(self.path))

    def keep(self) -> None:
        """Cancel delete-on-exit so the directory persists after the application ends."""
        self._fs.cancelDeleteOnExit(self._path(self.path))

    def remove(self) -> None:
        """Delete the directory now instead of on application exit."""
        self._fs.delete(self._path(self.path), True)
        self._fs.cancelDeleteOnExit(self._path(self.path))


@contextmanager
def workshop_for(spark: SparkSession, target: str) -> Iterator[ManagedFolder]:
    """Yield a hidden staging directory next to a new `target`, for building output before moving it into place."""
    if HadoopFileSystem(spark, target).exists(target):
        raise FileExistsError(f"{target} already exists")
    staging_dir = ManagedFolder(
        spark, target.rstrip("/").rpartition("/")[0] or ".", "_workshop"
    )
    try:
        yield staging_dir
    finally:
        staging_dir.remove()
