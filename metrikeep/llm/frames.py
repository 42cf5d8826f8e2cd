"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import metrikeep
from metrikeep.llm.arrays import slices_by_size, text_sizes
from metrikeep.session import estimated_bytes

# Bytes of text a task processes at a time. Working arrays use roughly a dozen times as much memory.
BLOCK_BYTES = 4 * 2**20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Default Parquet row group size. A row group is the smallest unit that a task reads.
ROW_GROUP_BYTES = 128 * 2**20

ROW_KEY_TYPE = "STRUCT<doc_id: BIGINT, text_hash: BIGINT>"


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size for Python workers, unless the session already sets it.

    Also adds this library's location to the workers' `PYTHONPATH`, so that a source checkout runs
    on a single machine without being installed.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, BLOCK_BYTES)
    import_root = str(Path(metrikeep.__file__).resolve().parent.parent)
    environment = spark.sparkContext.environment
    paths = [
        *filter(None, environment.get("PYTHONPATH", "").split(os.pathsep)),
        import_root,
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(paths))


def repartition_if_needed(table: DataFrame) -> DataFrame:
    """Repartition a small table whose few files would leave at least half the cores idle.

    Processing text costs far more than shuffling it. Other tables are returned unchanged, so at
    most one row group per core is ever shuffled.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    max_splits = cores // 2
    if (
        estimated_bytes(table) <= max_splits * ROW_GROUP_BYTES
        and len(table.inputFiles()) <= max_splits
    ):
        return table.repartition(cores)
    return table


def text_or_empty(column: Column | str = "text") -> Column:
    """Cast a column to string, treating nulls as empty. An all-null column may have any type."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string"), F.lit(""))


def utf8_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating nulls as empty."""
    return text_or_empty(column).cast("binary")


def valid_text(column: str = "text") -> Column:
    """Return text that Python can decode: nulls become empty and malformed bytes become U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column))


def row_key() -> Column:
    """Build a document join key that handles null or non-unique ids. Duplicate rows share a key."""
    return F.struct(F.col("doc_id"), F.xxhash64("text")).cast(ROW_KEY_TYPE).alias("key")


def in_fold(fold: int, n_folds: int = 5) -> Column:
    """Test if the CRC-32 of the `doc_id` string modulo `n_folds` is `fold`. Nulls never match."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to blocks of texts and any additional columns."""

    def apply_in_blocks(*columns: pa.Array) -> pa.Array:
        blocks = slices_by_size(text_sizes(columns[0]), BLOCK_BYTES)
        return pa.concat_arrays(
            [func(*(column[block] for column in columns)) for block in blocks]
        )

    return F.arrow_udf(apply_in_blocks, return_type)


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any existing columns of the same names."""
    # The optimizer does not inline expressions through a generator, so the struct is computed once.
    return unpack_row(
        rows.select(F.struct("*").alias("row"), F.inline(F.array(struct_col)))
    )


def join_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results` on `row_key`, replacing any existing columns of the same names."""
    keyed = documents.select(row_key(), F.struct("*").alias("row"))
    return unpack_row(keyed.join(results, "key", "left").drop("key"))


def unpack_row(rows: DataFrame) -> DataFrame:
    """Expand the `row` struct into columns, skipping fields replaced by a top-level column.

    Nesting the caller's columns in this struct avoids name collisions with intermediate columns.
    """
    added = [name for name in rows.columns if name != "row"]
    retained = [
        name for name in rows.schema["row"].dataType.names if name.lower() not in added
    ]
    return rows.select(*(F.col("row")[name].alias(name) for name in retained), *added)
