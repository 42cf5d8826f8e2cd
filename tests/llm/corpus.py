"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrikeep.session import create_small_dataframe

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wé xa yö zi ch".split()

# Null, empty and blank texts, a duplicate row, a duplicate id and null ids.
EDGE_CASE_ROWS = [
    (-5, None),
    (-4, ""),
    (-3, " \t\r\n"),
    (-2, "the same row twice"),
    (-2, "the same row twice"),
    (-1, "one text under a shared id"),
    (-1, "Ünïcode 字 🙂 \x00 under it too"),
    (None, "no id at all"),
    (None, None),
]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = [
    "key",
    "row",
    "digest",
    "start",
    "original",
    "found",
    "scans",
    "n",
    "odd.name",
]


def words(rng: Random, n_words: int) -> list[str]:
    """Generate random words of one to three syllables, weighted towards shorter words."""
    sizes = rng.choices([1, 2, 3], [4, 4, 1], k=n_words)
    return ["".join(rng.choices(SYLLABLES, k=size)) for size in sizes]


def generate_text(rng: Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def documents(rows: Iterable[tuple], n_partitions: int = 3) -> DataFrame:
    df = create_small_dataframe(
        SparkSession.active(), rows, "doc_id BIGINT, text STRING"
    )
    return df.coalesce(n_partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a column for each internal name and each of `names`, with its name as its value."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in [*INTERNAL_COLUMN_NAMES, *names])
    )


def assert_columns_preserved(rows: list, *names: str) -> None:
    """Assert that the columns added by `with_conflicting_columns` are unchanged."""
    assert rows and all(
        row[name] == name for row in rows for name in [*INTERNAL_COLUMN_NAMES, *names]
    )


def read_input_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir) / f"{table}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def vocabulary_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
