"""Derive monitoring item settings from a catalog node's type, units, description and enums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.functions.text import (
    ascii_lower,
    decode_utf8,
    concat_parts,
    map_lookup,
    null_to_empty,
)

# SNMP types grouped by item value type. Some parsers spell NETADDR with three Ds.
SNMP_TYPES = {
    codes.VALUE_UNSIGNED: (
        "COUNTER",
        "COUNTER32",
        "COUNTER64",
        "GAUGE",
        "GAUGE32",
        "TICKS",
        "UNSIGNED32",
    ),
    codes.VALUE_FLOAT: ("INTEGER", "INTEGER32"),
    codes.VALUE_TEXT: (
        "BITS",
        "IPADDR",
        "NETADDR",
        "NETADDDR",
        "OBJECTID",
        "OCTETSTR",
        "OPAQUE",
    ),
}
COUNTER_TYPES = ("COUNTER", "COUNTER32", "COUNTER64")

# Existing templates divide kilobytes and kilobits by 1000 where they should multiply.
LEGACY_KILO_FACTOR = ".001"
TRUE_KILO_FACTOR = "1000"
NO_FACTOR = "1"

# Counter rate units that override the default `<unit>/sec` format.
RATE_UNITS = {"s": "/sec", "b": "bps", "B": "Bps"}

MAX_VALUE_MAP_NAME = 64


def build_unit_mapping(kilo_factor: str) -> dict[str, tuple[str, str]]:
    """Map lowercase unit names from MIB modules to (base unit, conversion factor)."""
    return {
        "hundreds of seconds": ("s", "100"),
        "milliseconds": ("s", ".001"),
        "milli-seconds": ("s", ".001"),
        "microseconds": ("s", ".000001"),
        "octets": ("B", NO_FACTOR),
        "bytes": ("B", NO_FACTOR),
        "k-octets": ("B", kilo_factor),
        "kbytes": ("B", kilo_factor),
        "kb": ("B", kilo_factor),
        "bits per second": ("b", NO_FACTOR),
        "kbps": ("b", kilo_factor),
        "kilobits per second": ("b", kilo_factor),
        "percent": ("%", NO_FACTOR),
    }


def value_type() -> Column:
    """Return the item value type for a node's SNMP type, or null if it has no mapping."""
    code_by_snmp_type = {
        name: code for code, names in SNMP_TYPES.items() for name in names
    }
    return map_lookup(code_by_snmp_type, F.col("type"))


def unit_columns(kilo_factor: str = LEGACY_KILO_FACTOR) -> list[Column]:
    """Build a node's `units`, `formula`, `multiplier` and `delta`. Counters are stored as rates."""
    unit_mapping = build_unit_mapping(kilo_factor)
    raw_unit = null_to_empty(F.col("units"))
    lookup_key = ascii_lower(raw_unit)
    unit = F.coalesce(
        F.when(raw_unit == "seconds", "s"),
        map_lookup(
            {name: base for name, (base, _) in unit_mapping.items()}, lookup_key
        ),
        F.regexp_replace(raw_unit, r"/[sS]\z", "/sec"),
    )
    factor = map_lookup(
        {name: factor for name, (_, factor) in unit_mapping.items()}, lookup_key
    )

    is_counter = F.col("type").isin(*COUNTER_TYPES)
    is_uptime = F.col("type") == "TICKS"
    rate_unit = F.coalesce(map_lookup(RATE_UNITS, unit), concat_parts(unit, "/sec"))
    formula = F.when(is_uptime, ".01").otherwise(F.coalesce(factor, F.lit(NO_FACTOR)))
    return [
        F.when(is_uptime, "uptime")
        .when(is_counter, rate_unit)
        .otherwise(unit)
        .alias("units"),
        formula.alias("formula"),
        (formula != NO_FACTOR).cast("int").alias("multiplier"),
        F.when(is_counter, codes.DELTA_PER_SECOND)
        .otherwise(codes.DELTA_AS_IS)
        .alias("delta"),
    ]


def qualified_label() -> Column:
    return concat_parts(F.col("module"), "::", F.col("label"))


def value_map_name() -> Column:
    """Return a node's value map name, truncated to the length limit, or null if it has no enums."""
    name = qualified_label()
    truncated_name = concat_parts(
        F.substring(name, 1, MAX_VALUE_MAP_NAME - len("...")), "..."
    )
    map_name = F.when(F.length(name) > MAX_VALUE_MAP_NAME, truncated_name).otherwise(
        name
    )
    return F.when(F.size("enums") > 0, map_name)


def one_line_description() -> Column:
    """Trim a node's description, remove newlines and collapse repeated whitespace."""
    trimmed = F.btrim(decode_utf8(F.col("description")), F.lit(" \t\n\v\f\r"))
    return null_to_empty(
        F.regexp_replace(F.translate(trimmed, "\n", ""), r"\s{2,}", " ")
    )
