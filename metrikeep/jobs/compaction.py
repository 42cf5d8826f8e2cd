"""Small-file compaction for stored tables. No rows are added, modified or removed."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.functions.calendar import partition_end
from metrikeep.operators.partitions import (
    COLD_AFTER,
    PARTITION_KEY,
    PartitionScheme,
    partition_contents,
)
from metrikeep.session import (
    run_in_parallel,
    logger,
    shuffle_partitions,
    create_small_dataframe,
)
from metrikeep.sources.database import Database
from metrikeep.sources.table import DataFile, Partition, Table

TARGET_FILE_BYTES = 512 * 2**20

# Approximate batch size. A rebuild commits after each batch, so an interruption loses at most one.
WAVE_BYTES = 2**40


class CompactionResult(NamedTuple):
    table_name: str
    position: int
    files_before: int
    files_after: int


class RebuildResult(NamedTuple):
    series: str
    partition_name: str
    files_before: int


def compact_tables(
    database: Database,
    names: Sequence[str] = codes.CONFIG_TABLES,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> list[CompactionResult]:
    """Compact stored tables sequentially, in descending order of excess file count.

    Partitions already at their target file count are skipped.
    """
    listing_tasks = [database.table(name).files for name in names]
    files = dict(
        zip(names, run_in_parallel(database.spark, listing_tasks), strict=True)
    )
    excess_counts = {
        name: Counter(file.partition for file in table_files)
        - _target_file_counts(table_files, target_file_bytes)
        for name, table_files in files.items()
    }
    results = []
    for position, name in enumerate(
        sorted(names, key=lambda n: (-excess_counts[n].total(), n)), 1
    ):
        table = database.table(name)
        for batch in _batch_by_partition(
            file for file in files[name] if file.partition in excess_counts[name]
        ):
            _rewrite_partitions(table, batch, target_file_bytes)
        files_after = table.files() if excess_counts[name] else files[name]
        results.append(
            CompactionResult(name, position, len(files[name]), len(files_after))
        )
        logger.info("compacted %s", results[-1])
    return results


def rebuild_cold_partitions(
    samples: Table,
    now: int,
    cold_after: int = COLD_AFTER,
    scheme: PartitionScheme = PartitionScheme(),
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> list[RebuildResult]:
    """Compact and return the partitions whose period ended more than `cold_after` seconds ago.

    Previously compacted partitions with no new rows are neither listed nor read, so a daily run
    processes about one day of data.
    """
    cold_partitions = {
        (series, name)
        for series, name in samples.uncompacted_partitions()
        if partition_end(name, scheme.zone) < now - cold_after
    }
    files_before = samples.files(cold_partitions)
    for batch in _batch_by_partition(files_before):
        _rewrite_partitions(samples, batch, target_file_bytes)
    logger.info("rebuilt %d partitions of %s", len(cold_partitions), samples.location)
    n_files_before = Counter(file.partition for file in files_before)
    return [
        RebuildResult(*partition, n_files_before[partition])
        for partition in sorted(cold_partitions)
    ]


def rebuild_report(
    samples: Table,
    results: Sequence[RebuildResult],
    scheme: PartitionScheme = PartitionScheme(),
) -> DataFrame:
    """Report row, item and before/after file counts per partition. Requires a full table scan."""
    n_files_before = {result[:2]: result.files_before for result in results}
    n_files_after = Counter(file.partition for file in samples.files())
    file_counts = create_small_dataframe(
        samples.spark,
        (
            (*key, key in n_files_before, n_files_before.get(key, n), n)
            for key, n in n_files_after.items()
        ),
        """series STRING, partition_name STRING, rebuilt BOOLEAN,
           files_before BIGINT, files_after BIGINT""",
    )
    return (
        partition_contents(samples.read(), scheme)
        .join(file_counts, PARTITION_KEY)
        .select(
            *PARTITION_KEY,
            "upper_bound",
            "rebuilt",
            "n_rows",
            "n_items",
            "files_before",
            "files_after",
        )
    )


def _batch_by_partition(files: Iterable[DataFile]) -> Iterator[list[DataFile]]:
    """Yield files in batches of about `WAVE_BYTES`, never splitting a partition across batches."""
    batch: list[DataFile] = []
    batch_bytes = 0
    for file in sorted(files):
        if batch_bytes >= WAVE_BYTES and file.partition != batch[-1].partition:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(file)
        batch_bytes += file.n_bytes
    if batch:
        yield batch


def _target_file_counts(
    files: Sequence[DataFile], target_file_bytes: int
) -> Counter[Partition]:
    """Compute each partition's target file count from its size, capped at its current count."""
    partition_bytes: Counter[Partition] = Counter()
    for file in files:
        partition_bytes[file.partition] += file.n_bytes
    ideal_counts = Counter(
        {
            key: math.ceil(size / target_file_bytes)
            for key, size in partition_bytes.items()
        }
    )
    return ideal_counts & Counter(file.partition for file in files)


def _rewrite_partitions(
    table: Table, files: Sequence[DataFile], target_file_bytes: int
) -> None:
    """Compact the partitions containing `files` and replace them in one atomic commit."""
    target_counts = _target_file_counts(files, target_file_bytes)
    df = table.read(target_counts)
    if not table.partition_by:
        table.replace_compacted(df.coalesce(target_counts.total()), target_counts)
        return
    partition_schema = ", ".join(f"{name} STRING" for name in table.partition_by)
    plan_rows = ((*partition, n_files) for partition, n_files in target_counts.items())
    compaction_plan = create_small_dataframe(
        table.spark, plan_rows, f"{partition_schema}, _n_files INT"
    )
    n_tasks = max(
        shuffle_partitions(table.spark),
        sum(f.n_bytes for f in files) // target_file_bytes,
    )
    # Repartition by source file hash to keep output files balanced regardless of key skew.
    repartitioned = (
        df.withColumn("_old_file", F.xxhash64("_metadata.file_path"))
        .join(compaction_plan, list(table.partition_by))
        .repartition(n_tasks, *table.partition_by, F.pmod("_old_file", "_n_files"))
    )
    table.replace_compacted(repartitioned.select(*df.columns), target_counts)
