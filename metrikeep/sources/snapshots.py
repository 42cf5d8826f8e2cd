"""Snapshots: copies of a set of tables, committed by writing a manifest.

    <snapshot>/data-<attempt>/<table>/part-*.parquet
    <snapshot>/manifest.json

An interrupted attempt leaves no manifest, and each retry writes to a new directory.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from metrikeep import codes
from metrikeep.session import run_in_parallel
from metrikeep.sources.location import Location, parse_partition_values

FAST_CODEC = "lz4"
ARCHIVE_CODEC = "zstd"
ARCHIVE_CODEC_OPTIONS = {"parquet.compression.codec.zstd.level": "9"}

SAMPLE_TABLES = frozenset({"mon_samples", *codes.SERIES})


@dataclass(frozen=True)
class SnapshotProfile:
    """Controls whether a snapshot includes each table's schema and data."""

    schemas: bool = True
    data: bool = True
    without_schema: frozenset[str] = frozenset()
    without_data: frozenset[str] = frozenset()

    def stores_schema(self, table: str) -> bool:
        return self.schemas and table not in self.without_schema

    def stores_data(self, table: str) -> bool:
        return self.data and table not in self.without_data


PROFILES = {
    "schema": SnapshotProfile(data=False),
    "config": SnapshotProfile(without_schema=SAMPLE_TABLES, without_data=SAMPLE_TABLES),
    "config_data": SnapshotProfile(schemas=False, without_data=SAMPLE_TABLES),
    "no_raw_numeric": SnapshotProfile(
        schemas=False, without_data=frozenset(codes.RAW_NUMERIC_SERIES)
    ),
    "empty_series": SnapshotProfile(without_data=SAMPLE_TABLES),
}


class IncompleteSnapshotError(RuntimeError):
    """A snapshot was never committed, or its files no longer match the manifest."""


@dataclass(frozen=True)
class Entry:
    """A table's manifest entry. `folder` is None without data; `schema` is None if not stored."""

    schema: dict | None
    folder: str | None = None
    partition_by: Sequence[str] = ()
    n_rows: int = 0
    n_bytes: int = 0
    marks: Mapping[str, int] = field(default_factory=dict)


class Snapshot:
    def __init__(self, location: Location):
        self.location = location
        self._manifest = location / "manifest.json"

    def is_complete(self) -> bool:
        return self._manifest.exists()

    def write(
        self,
        tables: Mapping[str, DataFrame],
        profile_name: str,
        codec: str = ARCHIVE_CODEC,
        partition_by: Mapping[str, Sequence[str]] | None = None,
        marks: Mapping[str, Mapping[str, int]] | None = None,
    ) -> Snapshot:
        """Write `tables` according to the named profile, unless the snapshot is already complete.

        No shuffle is performed: each task writes a file for every partition it has rows for.
        """
        if self.is_complete():
            return self
        profile = PROFILES[profile_name]
        attempt_dir = f"data-{uuid.uuid4().hex}"

        def write_table(name: str) -> Entry:
            df = tables[name]
            schema = df.schema.jsonValue() if profile.stores_schema(name) else None
            if not profile.stores_data(name):
                return Entry(schema)
            partition_cols = tuple((partition_by or {}).get(name, ()))
            table_dir = f"{attempt_dir}/{name}"
            stats = _write_rows(df, self.location / table_dir, codec, partition_cols)
            return Entry(
                schema, table_dir, partition_cols, *stats, (marks or {}).get(name, {})
            )

        names = [
            name
            for name in tables
            if profile.stores_schema(name) or profile.stores_data(name)
        ]
        entries = run_in_parallel(
            self.location.spark, [partial(write_table, name) for name in names]
        )
        table_entries = dict(zip(names, map(asdict, entries), strict=True))
        self._manifest.create_json(
            {"profile": profile_name, "codec": codec, "tables": table_entries}
        )
        return self

    @cached_property
    def entries(self) -> dict[str, Entry]:
        if not self.is_complete():
            raise IncompleteSnapshotError(f"{self.location} has no manifest")
        return {
            name: Entry(**raw)
            for name, raw in self._manifest.read_json()["tables"].items()
        }

    def n_bytes(self) -> int:
        return sum(entry.n_bytes for entry in self.entries.values())

    def verify(self) -> None:
        """Raise if the total size of any table's data files differs from the manifest."""
        for name, entry in self.entries.items():
            if (
                entry.folder
                and sum(self.bytes_by_partition(name).values()) != entry.n_bytes
            ):
                raise IncompleteSnapshotError(
                    f"files of {name} in {self.location} have changed"
                )

    def bytes_by_partition(self, table: str) -> dict[str, int]:
        """Return the current size of each partition. Unpartitioned tables use one empty key."""
        entry = self.entries[table]
        sizes: Counter[str] = Counter()
        files = (self.location / entry.folder).data_files(len(entry.partition_by))
        for path, size in files.items():
            sizes["/".join(parse_partition_values(path))] += size
        return sizes

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. If the profile stores no schema, pass `schema` or it will be inferred."""
        entry = self.entries[table]
        if entry.folder is None:
            raise KeyError(f"{self.location} holds no data of {table}")
        reader = self.location.spark.read
        if schema or entry.schema:
            reader = reader.schema(schema or StructType.fromJson(entry.schema))
        df = reader.parquet((self.location / entry.folder).literal)
        return df.fillna("", list(entry.partition_by)) if entry.partition_by else df


def _write_rows(
    df: DataFrame, output_dir: Location, codec: str, partition_by: Sequence[str]
) -> tuple[int, int]:
    """Write `df` as Parquet and return the row count and byte size of the written files."""
    writer = df.write.options(**ARCHIVE_CODEC_OPTIONS).partitionBy(*partition_by)
    writer.parquet(output_dir.path, compression=codec)
    n_rows = output_dir.spark.read.schema(df.schema).parquet(output_dir.literal).count()
    return n_rows, sum(output_dir.data_files(len(partition_by)).values())
