"""List directories and read or write JSON metadata on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from contextlib import closing
from functools import cached_property
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

# Spark's directory name for an empty partition value.
EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def parse_partition_values(relative_path: str) -> tuple[str, ...]:
    """Parse partition values from the Hive-style `column=value` segments of a path."""
    values = (
        unquote(part.split("=", 1)[1])
        for part in relative_path.split("/")
        if "=" in part
    )
    return tuple("" if value == EMPTY_PARTITION_VALUE else value for value in values)


class Location:
    """A file or directory, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.path.rpartition("/")[0])

    @property
    def literal(self) -> str:
        """The path escaped for Spark's readers, which treat every path as a glob pattern."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    @cached_property
    def qualified(self) -> str:
        """The absolute path with its scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    @property
    def uri(self) -> str:
        """The URI that PyArrow uses to access this path from any node."""
        return quote(re.sub(r"^s3[an]:", "s3:", self.qualified), safe=":/@")

    @cached_property
    def hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self) -> Any:
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def glob(self, pattern: str) -> set[str]:
        """Return the relative paths under this directory that match `pattern`."""
        return set(self._relative_paths(self._matches(pattern)))

    def data_files(self, depth: int = 0) -> dict[str, int]:
        """Map each Spark part file `depth` partition levels deep to its size in bytes."""
        statuses = self._matches("*=*/" * depth + "part-*")
        return {
            path: statuses[i].getLen()
            for i, path in enumerate(self._relative_paths(statuses))
        }

    def n_bytes(self) -> int:
        """Return the size of this file, or the total size of all files under this directory."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def fingerprint(self) -> str:
        """Return a string that changes if this path is rewritten or has files added or removed."""
        summary = self.file_system.getContentSummary(self.hadoop_path)
        status = self.file_system.getFileStatus(self.hadoop_path)
        if status.isDirectory():
            # Object stores have no directory modification time, so use the first file's instead.
            files = self.file_system.listFiles(self.hadoop_path, True)
            status = files.next() if files.hasNext() else None
        mtime = status.getModificationTime() if status else 0
        return f"{summary.getFileCount()}-{summary.getLength()}-{mtime}"

    def read_json(self) -> Any:
        with closing(self.file_system.open(self.hadoop_path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def create_json(self, content: Any) -> None:
        """Atomically write `content` as JSON. The file must not already exist."""
        parent_dir, _, name = self.path.rpartition("/")
        temp_file = Location(self.spark, f"{parent_dir}/.{name}.{uuid.uuid4().hex}")
        with closing(self.file_system.create(temp_file.hadoop_path, False)) as stream:
            stream.write(json.dumps(content, indent=1).encode())
        temp_file.publish_as(self)

    def publish_as(self, target: Location) -> None:
        """Rename this fully written temporary path to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not rename {self} to {target}")

    def _matches(self, pattern: str) -> Any:
        glob_location = Location(self.spark, f"{self.literal}/{pattern}")
        return self.file_system.globStatus(glob_location.hadoop_path)

    def _relative_paths(self, statuses: Any) -> list[str]:
        """Return relative paths, fetched as one string to avoid a slow JVM round trip per path."""
        if not statuses:
            return []
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        serialized = getattr(
            self.spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return f",{serialized[1:-1]}".split(f",{self.qualified}/")[1:]
