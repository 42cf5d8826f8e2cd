"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from metrikeep.sources.location import Location

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SCOPE_SETTING = "metrikeep.scratch.scope"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Writes a DataFrame under a descriptive name and returns it read back from storage.
SaveFn = Callable[[DataFrame, str], DataFrame]


def new_folder(spark: SparkSession, purpose: str) -> Location:
    """Return a unique scratch directory path that all executors can access."""
    checkpoint_dir = _get_checkpoint_dir(spark) or _create_local_checkpoint_dir(spark)
    return (
        Location(spark, checkpoint_dir)
        / f"{_get_scope(spark)}{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On successful exit, delete all scratch data that the session created within the block.

    DataFrames created in the block must not be used after it. Commands and streaming micro-batches
    meet this requirement, since they write all their output to storage.
    """
    parent_scope = _get_scope(spark)
    scope = f"{parent_scope}run-{uuid.uuid4().hex}/"
    with _override_conf(spark, SCOPE_SETTING, scope, parent_scope):
        yield
    if checkpoint_dir := _get_checkpoint_dir(spark):
        _delete_folder(Location(spark, checkpoint_dir) / scope)


@contextmanager
def staging_folder(spark: SparkSession, purpose: str) -> Iterator[Location]:
    """Yield a unique staging directory that is deleted on success and kept on failure."""
    folder = new_folder(spark, purpose)
    yield folder
    _delete_folder(folder)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to shared scratch storage and read them back.

    This truncates the lineage, survives executor loss, and gives downstream joins accurate sizes.
    """
    return _materialize(rows, new_folder(rows.sparkSession, purpose))


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[SaveFn]:
    """Yield a `materialize` function for intermediate tables used only within the block.

    The tables are deleted on successful exit. Each step's shuffle files are cleaned up as soon as
    that step finishes.
    """
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with (
        _override_conf(spark, SHUFFLE_CLEANUP_SETTING, "true", previous_setting),
        staging_folder(spark, purpose) as folder,
    ):
        yield lambda rows, name: _materialize(
            rows, folder / f"{name}-{uuid.uuid4().hex}"
        )


@contextmanager
def _override_conf(
    spark: SparkSession, key: str, during: str, after: str
) -> Iterator[None]:
    spark.conf.set(key, during)
    try:
        yield
    finally:
        spark.conf.set(key, after)


def _delete_folder(scratch_dir: Location) -> None:
    scratch_dir.file_system.delete(scratch_dir.hadoop_path, True)


def _materialize(rows: DataFrame, folder: Location) -> DataFrame:
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.literal)


def _get_scope(spark: SparkSession) -> str:
    return spark.conf.get(SCOPE_SETTING, "")


def _get_checkpoint_dir(spark: SparkSession) -> str | None:
    return (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


def _create_local_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="metrikeep-"))
    return sc.getCheckpointDir()
