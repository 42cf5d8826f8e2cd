"""Spark session setup and execution helpers."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

logger = logging.getLogger("metrikeep")

T = TypeVar("T")

# These settings only tune execution; they do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even when doing so adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # There are no session-specific JARs, so streaming and batch jobs can share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
}
LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    # Parquet has built-in checksums; Hadoop's .crc files would double the local file count.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    # Listing local files on the driver is faster than a job with one task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    # Use every core for small inputs, and avoid zeroing a 64 MB memory page for each sort.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.buffer.pageSize": "2m",
}

MAX_CONCURRENT_JOBS = 8


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on `local_cores` threads, or on the master set by `spark-submit`."""
    builder = SparkSession.builder.appName("metrikeep").config(map=SETTINGS)
    if local_cores is not None:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config(map=LOCAL_SETTINGS)
            .config("spark.sql.shuffle.partitions", local_cores)
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`; it is far too high after a filter or join."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_plain_scan(rows: DataFrame) -> bool:
    """Return whether the plan for `rows` is a single scan with only filters and projections."""
    node = rows._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    return node.children().isEmpty()


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum estimated size, in bytes, for an automatic broadcast join."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few tuples (e.g. one per table) without using a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
