"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark can read."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Holds an ownership marker for each subfolder that this library created and may therefore overwrite.
_CLAIMS_DIR = "_claimed"
# Archive for replaced files. The library never deletes output from an earlier run.
REPLACED_DIR = "_replaced"


def literal_glob(path: str) -> str:
    """Escape glob characters so that readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on a Hadoop file system. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(path)
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(root).toString().rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def _name_of(self, status) -> str:
        return status.getPath().toString().removeprefix(self.path + "/")

    def _matches(self, pattern: str):
        return (
            self._fs.globStatus(
                self._hadoop_path(f"{literal_glob(self.path)}/{pattern}")
            )
            or []
        )

    def exists(self, name: str) -> bool:
        """Return False only if the path is missing; other file system errors propagate."""
        return self._fs.exists(self._at(name))

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def glob(self, pattern: str) -> list[str]:
        return [self._name_of(status) for status in self._matches(pattern)]

    def last(self, pattern: str) -> str | None:
        """Return the last match in sort order without fetching the other names."""
        matches = self._matches(pattern)
        return self._name_of(matches[len(matches) - 1]) if matches else None

    def read_line(self, name: str) -> str:
        """Return the first non-empty line of a file."""
        stream = self._fs.open(self._at(name))
        try:
            decoder = getattr(self._jvm, "java.io.InputStreamReader")(stream, "UTF-8")
            reader = getattr(self._jvm, "java.io.BufferedReader")(decoder)
            return next(filter(None, iter(reader.readLine, None)), "")
        finally:
            stream.close()

    def write_line(self, name: str, line: str) -> None:
        """Atomically create a single-line file."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(f"{line}\n".encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def claim(self, name: str, force: bool = False) -> str:
        """Mark a subfolder as safe for this library to overwrite and return its path.

        An existing folder created elsewhere raises an error, unless `force` is set, which archives it intact.
        """
        if not self.is_claimed(name):
            if self.exists(name) and not force:
                raise FileExistsError(
                    f"{self / name} comes from elsewhere and will not be overwritten"
                )
            if self.exists(name):
                self.publish(name, f"{REPLACED_DIR}/{name}")
            self.write_line(f"{_CLAIMS_DIR}/{name}", "")
        return self / name

    def is_claimed(self, name: str) -> bool:
        return self.exists(f"{_CLAIMS_DIR}/{name}")

    def publish(self, source: str, name: str) -> None:
        """Rename a completed file or folder to `name`, failing if the target already exists."""
        target = self._at(name)
        if self._fs.exists(target):
            raise FileExistsError(self / name)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._at(source), target):
            raise OSError(f"could not publish {self / name}")
