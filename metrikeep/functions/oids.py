"""Column expressions for OIDs: sequences of dot-prefixed numbers (arcs), such as `.1.3.6.1`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_leading_dot(oid: Column) -> Column:
    return F.when(oid.startswith("."), oid).otherwise(F.concat(F.lit("."), oid))


def level(oid: Column) -> Column:
    """Return the number of arcs in the OID."""
    return F.octet_length(oid) - F.octet_length(F.replace(oid, F.lit("."), F.lit("")))


def prefix(oid: Column, n_arcs: Column) -> Column:
    """Truncate the OID to its first `n_arcs` arcs."""
    return F.call_function("substring_index", oid, F.lit("."), n_arcs + 1)


def arcs(oid: Column) -> Column:
    """Parse the OID into a numeric array that sorts in tree order: `.1.20` before `.1.100`."""
    return F.split(F.substr(oid, F.lit(2)), r"\.").try_cast("array<decimal(38, 0)>")
