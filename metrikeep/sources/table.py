"""Versioned Parquet tables that a job can update atomically, even while reading them.

Overwriting a Parquet directory loses data if the job fails midway. Instead, each write goes to a
new directory and is committed by a small JSON manifest listing the table's directories:

    <table>/data/write=load-<id>/<column>=<value>/part-*.parquet
    <table>/versions/0000000007.json

Readers see the previous version until the new manifest exists. This module never deletes files:
`Table.unused_folders` lists the directories that the storage owner can clean up.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from metrikeep.session import (
    estimated_bytes,
    shuffle_partitions,
    create_small_dataframe,
)
from metrikeep.sources.location import Location, parse_partition_values

Partition = tuple[str, ...]

SMALL_WRITE_BYTES = 32 * 2**20

# Once a partition has this many directories of one kind, they are merged into one of the next kind.
FOLDERS_PER_MERGE = 8
MERGED_KINDS = ("load", "merge1", "merge2", "merge3", "merge4", "merge5")
COMPACTED_KIND = "compact"


class WriteConflictError(RuntimeError):
    """A concurrent job committed a conflicting change first. Its commit is left intact."""


class ProgressMarker(NamedTuple):
    """A writer's position, committed with its data to make writes idempotent across restarts."""

    writer: str
    position: int


class DataFile(NamedTuple):
    partition: Partition
    n_bytes: int


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    folders: Sequence[str] = ()
    marks: dict[str, int] = field(default_factory=dict)
    origin: str | None = None
    is_merge: bool = False


class Table:
    """A snapshot of a table, taken when it is opened and refreshed by this instance's commits.

    `partition_by` names non-null string columns, and `sort_by` sets the sort order within files.
    Both are stored in the manifest, so they can be omitted when opening an existing table. The
    manifest also stores `origin`, the source that the table was originally created from.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | Location,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = Location(spark, str(path))
        self._data = self.location / "data"
        self._version = self._latest()
        self.partition_by = tuple(
            self._version.partition_by if self.exists() else partition_by
        )
        self.sort_by = tuple(self._version.sort_by if self.exists() else sort_by)
        self.origin = self._version.origin
        if partition_by and tuple(partition_by) != self.partition_by:
            raise ValueError(
                f"{path} is partitioned by {self.partition_by}, not {partition_by}"
            )

    @property
    def version(self) -> int:
        """The snapshot's version number, which is the number of commits so far."""
        return self._version.number

    def exists(self) -> bool:
        return self.version > 0

    def marks(self) -> dict[str, int]:
        return dict(self._version.marks)

    def position(self, writer: str) -> int | None:
        """Return the position of the last progress marker committed by `writer`."""
        return self._version.marks.get(writer)

    def has_reached(self, mark: ProgressMarker) -> bool:
        position = self.position(mark.writer)
        return position is not None and position >= mark.position

    def partitions(self) -> set[Partition]:
        return {_parse_partition(folder) for folder in self._version.folders}

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table. Later commits do not affect the result."""
        if not self.exists():
            raise FileNotFoundError(f"no table at {self.location}")
        return self._read(self._folders(partitions))

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
        mark: ProgressMarker | None = None,
    ) -> Table:
        """Overwrite the given partitions, or the whole table, with `df`.

        Rows appended by another job since the table was opened are preserved, with nulls in any
        columns that `df` adds. This is a no-op if the table has already reached `mark`.
        """
        if mark and self.has_reached(mark):
            return self
        if partitions is not None and self.exists():
            self._require_stored_columns(df)
        new_folders = self._write(self._gathered(df), MERGED_KINDS[0])
        return self._commit(self._folders(partitions), new_folders, df.schema, mark)

    def reset(self, df: DataFrame, marks: Mapping[str, int]) -> Table:
        """Overwrite the whole table and its progress markers, allowing them to be rolled back."""
        new_folders = self._write(self._gathered(df), MERGED_KINDS[0])
        return self._commit(self._folders(), new_folders, df.schema, marks=marks)

    def append(self, df: DataFrame, mark: ProgressMarker | None = None) -> Table:
        """Append `df` without rewriting existing files."""
        return self.replace(df, partitions=(), mark=mark)

    def reorganize(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
        mark: ProgressMarker | None = None,
    ) -> Table:
        """Overwrite the whole table using new partition and sort columns."""
        self.partition_by, self.sort_by = tuple(partition_by), tuple(sort_by)
        return self.replace(df, mark=mark)

    def replace_compacted(
        self, df: DataFrame, partitions: Collection[Partition]
    ) -> Table:
        """Like `replace`, for a DataFrame already repartitioned into the target file layout."""
        return self._commit(self._folders(partitions), self._write(df, COMPACTED_KIND))

    def merge_appends(self) -> Table:
        """Merge directories to limit their number. Frequent writers call this after each append.

        Merging is tiered: only directories of the same tier are combined, so a row is rewritten
        only a few times over the table's lifetime. A merge is skipped on a write conflict.
        """
        for kind, next_kind in pairwise(MERGED_KINDS):
            folders_by_partition = defaultdict(set)
            for folder in self._version.folders:
                if _parse_write_kind(folder) == kind:
                    folders_by_partition[_parse_partition(folder)].add(folder)
            to_merge = set().union(
                *(
                    group
                    for group in folders_by_partition.values()
                    if len(group) >= FOLDERS_PER_MERGE
                )
            )
            if to_merge:
                merged_df = self._read(to_merge).hint("rebalance", *self.partition_by)
                with suppress(WriteConflictError):
                    self._commit(to_merge, self._write(merged_df, next_kind))
        return self

    def drop(self, partitions: Collection[Partition]) -> Table:
        """Drop the given partitions in a metadata-only commit."""
        return self._commit(self._folders(partitions), set())

    def uncompacted_partitions(self) -> set[Partition]:
        """Return the partitions written to since their last compaction, without listing files."""
        folders = self._version.folders
        return {
            _parse_partition(folder)
            for folder in folders
            if _parse_write_kind(folder) != COMPACTED_KIND
        }

    def files(self, partitions: Collection[Partition] | None = None) -> list[DataFile]:
        """List the data files in storage for the given partitions, or for the whole table."""
        paths = self._paths(self._folders(partitions))
        if not paths:
            return []
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        depth = len(self.partition_by)
        return [
            DataFile(
                parse_partition_values("/".join(path.split("/")[-1 - depth : -1])),
                n_bytes,
            )
            for path, n_bytes in files_df.select("path", "length").collect()
        ]

    def unused_folders(self) -> list[str]:
        """List directories that hold overwritten or dropped data, or uncommitted writes."""
        active_folders = set(self._latest().folders)
        active_write_dirs = {_parse_write_dir(folder) for folder in active_folders}
        unused = self._data.glob("write=*") - active_write_dirs
        for write_dir in active_write_dirs:
            unused |= self._folders_of(write_dir) - active_folders
        return sorted((self._data / folder).path for folder in unused)

    def _folders(self, partitions: Collection[Partition] | None = None) -> set[str]:
        if partitions is None:
            return set(self._version.folders)
        requested = set(partitions)
        return {
            folder
            for folder in self._version.folders
            if _parse_partition(folder) in requested
        }

    def _paths(self, folders: Collection[str]) -> list[str]:
        return [(self._data / folder).literal for folder in sorted(folders)]

    def _read(self, folders: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(self._version.schema)
        if not folders:
            return create_small_dataframe(self.spark, [], schema.toDDL())
        reader = self.spark.read.schema(schema).option("basePath", self._data.path)
        df = reader.parquet(*self._paths(folders))
        if self.partition_by:
            df = df.fillna("", list(self.partition_by))
        return df.select(*schema.names)

    def _require_stored_columns(self, df: DataFrame) -> None:
        schema = StructType.fromJson(self._version.schema)
        stored_types = {
            column.name: column.dataType.simpleString() for column in schema
        }
        if not stored_types.items() <= set(df.dtypes):
            raise ValueError(
                f"{self.location} has the columns {stored_types}, not {dict(df.dtypes)}"
            )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Shuffle by the partition columns to reduce the number of output files."""
        if not self.partition_by:
            return df
        if estimated_bytes(df) <= SMALL_WRITE_BYTES:
            # Rebalancing a small input would leave a single task writing every partition's files.
            return df.repartition(shuffle_partitions(self.spark), *self.partition_by)
        # Rebalancing splits a large partition across tasks according to its size.
        return df.hint("rebalance", *self.partition_by)

    def _write(self, df: DataFrame, kind: str) -> set[str]:
        write_dir = f"write={kind}-{uuid.uuid4().hex}"
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        df.write.partitionBy(*self.partition_by).parquet((self._data / write_dir).path)
        return self._folders_of(write_dir)

    def _folders_of(self, write_dir: str) -> set[str]:
        return self._data.glob(write_dir + "/*=*" * len(self.partition_by))

    def _commit(
        self,
        removed: set[str],
        added: set[str],
        schema: StructType | None = None,
        mark: ProgressMarker | None = None,
        marks: Mapping[str, int] | None = None,
    ) -> Table:
        latest = self._latest()
        if not removed.issubset(latest.folders):
            latest = self._without_recent_merges(latest)
        retained = set(latest.folders) - removed
        conflicts = {
            "created the table": latest.number > 0 and not self.exists(),
            "replaced the same rows": not removed.issubset(latest.folders),
            "used another layout": retained
            and tuple(latest.partition_by) != self.partition_by,
            "moved the mark": mark
            and latest.marks.get(mark.writer) != self.position(mark.writer),
        }
        for reason, has_conflict in conflicts.items():
            if has_conflict:
                raise WriteConflictError(f"another job has {reason} in {self.location}")
        version = _Version(
            number=latest.number + 1,
            schema=schema.jsonValue() if schema else latest.schema,
            partition_by=self.partition_by,
            sort_by=self.sort_by,
            folders=sorted(retained | added),
            marks=dict(latest.marks if marks is None else marks)
            | dict([mark] if mark else []),
            origin=self.origin,
            is_merge=any(
                _parse_write_kind(folder) in MERGED_KINDS[1:] for folder in added
            ),
        )
        self._version_file(version.number).create_json(asdict(version))
        self._version = version
        return self

    def _without_recent_merges(self, latest: _Version) -> _Version:
        """Return `latest` with all merges since this snapshot reverted. The rows are unchanged.

        If a merged directory has since been replaced, reverting is impossible: return `latest`.
        """
        folders = self._folders()
        for previous, current in pairwise(
            map(self._load, range(self.version, latest.number + 1))
        ):
            if not current.is_merge:
                removed = set(previous.folders).difference(current.folders)
                if not removed <= folders:
                    return latest
                folders = folders - removed | set(current.folders).difference(
                    previous.folders
                )
        return replace(latest, folders=sorted(folders))

    def _version_file(self, version: int) -> Location:
        return self.location / f"versions/{version:010d}.json"

    def _latest(self) -> _Version:
        """Find the latest version by exponential search.

        Version numbers are contiguous, so the many manifests a stream creates need not be listed.
        """
        version, step = 0, 1
        while step:
            if self._version_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return self._load(version)

    def _load(self, version: int) -> _Version:
        return (
            _Version(**self._version_file(version).read_json())
            if version
            else _Version()
        )


def _parse_write_dir(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_write_kind(folder: str) -> str:
    return folder.removeprefix("write=").partition("-")[0]


def _parse_partition(folder: str) -> Partition:
    return parse_partition_values(folder)[1:]
