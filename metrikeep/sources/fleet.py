"""Read a fleet: monitoring databases across many servers and several schema versions."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from metrikeep import codes
from metrikeep.session import run_in_parallel, create_small_dataframe
from metrikeep.sources.location import Location
from metrikeep.sources.schemas import TABLE_COLUMNS, schema_of

# Permanent databases are named after their schema version, as in z44. All others are temporary.
PERMANENT_NAME = "z[0-9]{2}"

TABLE_KEY = ["server", "db", "tbl"]

# The `fleet_rows` columns present in each kind of table.
COLUMNS_BY_TABLE_KIND = {
    "items": ("itemid", "name", "status"),
    "triggers": ("triggerid", "name", "status"),
    "events": ("eventid", "source", "object", "objectid", "clock"),
    **dict.fromkeys(codes.SERIES, ("itemid", "clock", "ns", "value")),
    **dict.fromkeys(codes.TREND_SERIES, ("itemid", "clock", "value")),
}

_SCHEMAS_DDL = (
    "server STRING, db STRING, tbl STRING, schema STRING, stored_as ARRAY<STRING>"
)


class Fleet(NamedTuple):
    """The union of many source tables, held in `rows`.

    `schemas` has one row per source table: `schema` is its original schema, and `stored_as` lists
    the corresponding column names in `rows`.
    """

    rows: DataFrame
    schemas: DataFrame

    def table(self, server: str, db: str, tbl: str) -> DataFrame:
        """Return one source table with its original column names and types."""
        table_filter = (
            (F.col("server") == server) & (F.col("db") == db) & (F.col("tbl") == tbl)
        )
        entry = self.schemas.where(table_filter).first()
        if entry is None:
            raise KeyError(f"{server} has no table {tbl} in {db}")
        columns = zip(entry.stored_as, StructType.fromDDL(entry.schema), strict=True)
        return self.rows.where(table_filter).select(
            *(
                F.col(name).cast(field.dataType).alias(field.name)
                for name, field in columns
            )
        )


def is_permanent() -> Column:
    return F.col("db").rlike(rf"\A{PERMANENT_NAME}\z")


def scan_table(fleet_df: DataFrame, table: str) -> DataFrame:
    """Return the rows of `table` across all permanent databases."""
    return fleet_df.where((F.col("tbl") == table) & is_permanent())


def scan_unsigned_series(fleet_df: DataFrame, table: str) -> DataFrame:
    """Return an unsigned series across all permanent databases. Malformed values become null."""
    value = F.when(F.col("value").rlike(r"\A[0-9]{1,20}\z"), F.col("value")).cast(
        "decimal(20, 0)"
    )
    df = scan_table(fleet_df, table)
    return df.select("server", "db", "itemid", "clock", "ns", value.alias("value"))


def union_tables(
    spark: SparkSession, tables: Mapping[tuple[str, ...], DataFrame]
) -> Fleet:
    """Union tables keyed by (server, db, table) into the `fleet_rows` schema plus extra columns.

    Missing columns are filled with null. A column whose name conflicts with a column of an
    incompatible type is stored with a type suffix, such as `source_string`.
    """
    types = {field.name: field.dataType for field in schema_of("fleet_rows")}

    def register_column(field: StructField) -> str:
        name = re.sub(r"\W", "_", field.name.lower())
        dtype = field.dataType
        while name in TABLE_KEY or not _can_store_losslessly(
            name, types.setdefault(name, dtype), dtype
        ):
            name += "_" + re.sub(r"\W+", "_", dtype.simpleString()).strip("_")
        return name

    fleet_df = create_small_dataframe(spark, [], TABLE_COLUMNS["fleet_rows"])
    schemas = []
    for key, df in sorted(tables.items()):
        names = list(map(register_column, df.schema))
        key_cols = (
            F.lit(value).alias(name) for name, value in zip(TABLE_KEY, key, strict=True)
        )
        aligned_df = df.toDF(*names).select(
            *key_cols, *(F.col(n).cast(types[n]) for n in names)
        )
        fleet_df = fleet_df.unionByName(aligned_df, allowMissingColumns=True)
        schemas.append((*key, df.schema.toDDL(), names))
    return Fleet(fleet_df, create_small_dataframe(spark, schemas, _SCHEMAS_DDL))


def read_fleet_folder(
    spark: SparkSession, root: str, tables: Sequence[str] | None = None
) -> Fleet:
    """Union `<root>/<server>/<db>/<table>.parquet` of permanent databases (all, or `tables`)."""
    root_dir = Location(spark, root)
    paths = {
        tuple(path.removesuffix(".parquet").split("/")): (root_dir / path).literal
        for path in root_dir.glob("*/*/*.parquet")
    }
    permanent_keys = [key for key in paths if re.fullmatch(PERMANENT_NAME, key[1])]
    selected_keys = [
        key for key in permanent_keys if tables is None or key[2] in tables
    ]
    dfs = run_in_parallel(
        spark, [partial(spark.read.parquet, paths[key]) for key in selected_keys]
    )
    return union_tables(spark, dict(zip(selected_keys, dfs, strict=True)))


def get_declared_schemas(tables_df: DataFrame) -> DataFrame:
    """Build `Fleet.schemas` from the (server, db, tbl) keys of data that is already unioned.

    Every database gets each known table kind, even if empty. Unknown tables get all data columns.
    """
    declared = schema_of("fleet_rows")

    def build_entry(columns: Sequence[str]) -> Column:
        ddl = ", ".join(
            f"{n} {declared[n].dataType.simpleString().upper()}" for n in columns
        )
        return F.struct(
            F.lit(ddl).alias("schema"), F.lit(list(columns)).alias("stored_as")
        )

    known_entries = (
        F.when(F.col("tbl") == kind, build_entry(names))
        for kind, names in COLUMNS_BY_TABLE_KIND.items()
    )
    default_entry = build_entry(
        [name for name in declared.names if name not in TABLE_KEY]
    )
    return (
        tables_df.withColumn(
            "tbl", F.explode(F.array("tbl", *map(F.lit, COLUMNS_BY_TABLE_KIND)))
        )
        .select(*TABLE_KEY)
        .distinct()
        .select("*", F.inline(F.array(F.coalesce(*known_entries, default_entry))))
    )


def _can_store_losslessly(
    name: str, target_type: DataType, source_type: DataType
) -> bool:
    """Return whether column `name` of `target_type` can hold `source_type` values without loss."""
    if target_type == source_type:
        return True
    if name not in schema_of("fleet_rows").names:
        return False
    # Jobs reference declared columns by name, so integer overflow in one is treated as an error.
    is_integral = (
        isinstance(source_type, IntegralType)
        or getattr(source_type, "scale", None) == 0
    )
    return (
        isinstance(source_type, NumericType)
        if target_type == StringType()
        else is_integral
    )
