"""A directory of named tables, used by jobs as their source and target."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from metrikeep.session import run_in_parallel, logger
from metrikeep.sources.layouts import PARTITION_COLUMNS, apply_partition_layout
from metrikeep.sources.location import Location
from metrikeep.sources.merging import overwrite_partitions
from metrikeep.sources.schemas import TABLE_COLUMNS, conform_to_schema
from metrikeep.sources.table import ProgressMarker, Partition, Table

MAX_EXAMPLES_PER_WARNING = 5


class SourceTableChangedError(RuntimeError):
    """A table's source Parquet changed after a job had stored its own version of the table."""


class Database:
    """A collection of tables under one directory.

    A table is either read-only source Parquet named `<name>.parquet`, delivered by an upstream
    system, or a stored `Table` named `<name>`, which takes precedence once written. If the source
    changes after that, `read` fails until `settle_delivery` resolves the conflict.

    To update tables in place, pass the same instance as a job's source and target. The job then
    replaces only the rows it has read, preserving any that are appended concurrently.
    """

    def __init__(self, spark: SparkSession, path: str | Location):
        self.spark = spark
        self.location = Location(spark, str(path))
        self._opened: dict[str, Table] = {}

    def table(
        self, name: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()
    ) -> Table:
        """Return a handle to the stored table `name`, which may not exist yet."""
        table = self._opened.get(name)
        if table is None or (
            partition_by and table.partition_by != tuple(partition_by)
        ):
            table = Table(self.spark, self.location / name, partition_by, sort_by)
            if not table.exists():
                table.origin = self._delivery(name)
            self._opened[name] = table
        return table

    def is_same_as(self, other: Database) -> bool:
        return self.location.qualified == other.location.qualified

    def has(self, name: str) -> bool:
        return self.table(name).exists() or self._delivered(name).exists()

    def read(self, name: str, needed: Iterable[str] | None = None) -> DataFrame:
        """Read a table. Input tables are cast to declared types and must have `needed` columns."""
        table = self.table(name)
        source_fingerprint = self._delivery(name)
        if not table.exists():
            table.origin = source_fingerprint
            df = self.spark.read.parquet(self._delivered(name).literal)
        elif source_fingerprint in (None, table.origin):
            df = table.read()
        else:
            raise SourceTableChangedError(
                f"{self._delivered(name)} is not what {table.location} was made from; "
                "choose one of them with the command settle-delivery"
            )
        return conform_to_schema(df, name, needed) if name in TABLE_COLUMNS else df

    def read_all(self, *names: str) -> list[DataFrame]:
        """Read several tables, listing their files in parallel."""
        return run_in_parallel(self.spark, [partial(self.read, name) for name in names])

    def read_named(self, names: Sequence[str]) -> dict[str, DataFrame]:
        return dict(zip(names, self.read_all(*names), strict=True))

    def store(
        self, name: str, df: DataFrame, marks: Mapping[str, int] | None = None
    ) -> DataFrame:
        """Overwrite table `name` with `df` and return the stored rows.

        Existing progress markers are preserved unless `marks` is given.
        """
        table = self.table(name)
        df = apply_partition_layout(df, table.partition_by)
        return (table.replace(df) if marks is None else table.reset(df, marks)).read()

    def store_from(self, source: Database, name: str, df: DataFrame) -> DataFrame:
        """Store `df`, derived from table `name` in `source`, with that table's progress markers.

        `mon_samples` keeps its own markers, since they track what this database has set aside.
        """
        return self.store(
            name, df, None if name == "mon_samples" else source.table(name).marks()
        )

    def change(
        self,
        name: str,
        df: DataFrame,
        partitions: Collection[Partition],
        marker: ProgressMarker | None = None,
    ) -> None:
        """Like `store`, for a `df` that differs from the table only in the given `partitions`.

        A large table that is still unpartitioned is fully rewritten once to partition it.
        """
        table = self.table(name)
        if table.partition_by:
            overwrite_partitions(table, df, partitions, marker)
        else:
            partition_by = PARTITION_COLUMNS.get(name, ())
            table.reorganize(
                apply_partition_layout(df, partition_by), partition_by, mark=marker
            )

    def store_findings(self, name: str, df: DataFrame, message: str) -> None:
        """Store rows that need review and, if any exist, log a warning with count and examples."""
        stored_df = self.store(name, df)
        if n_rows := stored_df.count():
            examples = [
                row.asDict() for row in stored_df.take(MAX_EXAMPLES_PER_WARNING)
            ]
            location = self.location / name
            logger.warning(
                "%s: all %d are in %s, such as %s", message, n_rows, location, examples
            )

    def settle_delivery(self, name: str, keep_stored: bool) -> None:
        """Resolve a source change by keeping the stored table or reloading it from the source.

        In both cases, requests already applied to the stored table are not reapplied.
        """
        table = self.table(name)
        table.origin = self._delivery(name)
        if keep_stored:
            table.drop([])
        else:
            table.reorganize(self.spark.read.parquet(self._delivered(name).literal), ())

    def stored_tables(self) -> list[str]:
        return sorted(
            path.partition("/")[0] for path in self.location.glob("*/versions")
        )

    def _delivered(self, name: str) -> Location:
        return self.location / f"{name}.parquet"

    def _delivery(self, name: str) -> str | None:
        source_location = self._delivered(name)
        return source_location.fingerprint() if source_location.exists() else None
