"""Read tables from a monitoring server's SQL database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONNECTIONS = 16
FETCH_SIZE = 10_000


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_col: str,
    connections: int = DEFAULT_CONNECTIONS,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read `table` over parallel connections, range-partitioned on the integer `partition_col`.

    Filters and projections on the result are pushed down to the database. `properties` holds the
    credentials, and the JDBC driver jar must be on Spark's classpath.
    """
    for name in (*table.split("."), partition_col):
        if not name.isidentifier():
            raise ValueError(f"{name!r} is not a plain SQL name")
    options = {"fetchsize": str(FETCH_SIZE), **(properties or {})}
    bounds_query = f"(SELECT MIN({partition_col}) AS low, MAX({partition_col}) AS high FROM {table}) extent"
    min_value, max_value = spark.read.jdbc(
        url, bounds_query, properties=options
    ).first()
    if min_value is None:
        return spark.read.jdbc(url, table, properties=options)
    return spark.read.jdbc(
        url,
        table,
        column=partition_col,
        lowerBound=int(min_value),
        upperBound=int(max_value) + 1,
        numPartitions=connections,
        properties=options,
    )
