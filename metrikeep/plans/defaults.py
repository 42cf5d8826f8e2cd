"""Default job arguments used by the built-in queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from metrikeep.jobs.backups import BackupRoot
from metrikeep.sources.database import Database
from metrikeep.sources.location import Location
from metrikeep.sources.scratch import new_folder
from metrikeep.streaming.feed import Feed

# Default for `now` (2024-02-05 12:00 UTC), fixed so that results are reproducible.
AS_OF = 1_707_134_400


def create_temp_target(spark: SparkSession) -> Database:
    return Database(spark, new_folder(spark, "target"))


def create_temp_backup_root(spark: SparkSession) -> BackupRoot:
    return BackupRoot(spark, new_folder(spark, "backups"))


def table_as_feed(spark: SparkSession, data_dir: str, table: str) -> Feed:
    """Create a stream source that reads a table's files in one batch, since they are unordered."""
    # File streams accept a directory or glob but not a file; a table may be a file or a directory.
    pattern = f"{Location(spark, data_dir).literal}/{{{table}.parquet}}"
    return Feed(
        spark, pattern, new_folder(spark, "progress").path, bytes_per_batch=None
    )
