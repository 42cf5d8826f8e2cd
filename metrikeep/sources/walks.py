"""Parse SNMP walk dumps: one file per device, with lines like `.1.3.6.1.2.1.1.3.0 = Gauge32: 7`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrikeep.functions.text import IPV4_PATTERN

SEPARATOR = " = "
TYPE_PATTERN = r"\A([A-Za-z0-9_-]+): "

# Matches an IPv6 address printed as an unquoted string, which walk replay tools cannot parse.
BARE_IPV6_PATTERN = r" = STRING: [0-9a-f]+:[0-9a-f]{4}"


def walk_records(files: DataFrame) -> DataFrame:
    """Parse valid lines into (path, line_no, ip, oid, type, value), without trimming or unquoting.

    Continuation lines, NULL responses and unquoted IPv6 strings are skipped.
    """
    return _records(files.withColumn("ip", _extract_device_address()))


def get_latest_records(files: DataFrame) -> DataFrame:
    """Return the `walk_records` of each device's latest dump with at least one valid line."""
    latest_first = Window.partitionBy("ip").orderBy(
        F.desc("modified_at"), F.desc("path")
    )
    latest_dumps = (
        files.withColumn("ip", _extract_device_address())
        .where(
            F.col("ip").isNotNull() & F.exists(F.split("content", "\n"), _is_valid_line)
        )
        .withColumn("rank", F.row_number().over(latest_first))
        .where(F.col("rank") == 1)
    )
    return _records(latest_dumps)


def _records(files: DataFrame) -> DataFrame:
    line = F.col("line")
    oid = F.substring_index(line, SEPARATOR, 1)
    value_type = F.nullif(F.regexp_extract("answer", TYPE_PATTERN, 1), F.lit(""))
    value_after_type = F.substr(F.col("answer"), F.length("type") + len(": ") + 1)
    return (
        files.select(
            "path", "ip", F.posexplode(F.split("content", "\n")).alias("index", "line")
        )
        .where(_is_valid_line(line))
        .withColumns(
            {"oid": oid, "answer": F.substr(line, F.length(oid) + len(SEPARATOR) + 1)}
        )
        .withColumn("type", value_type)
        .select(
            "path",
            (F.col("index").cast("bigint") + 1).alias("line_no"),
            "ip",
            "oid",
            "type",
            F.coalesce(value_after_type, "answer").alias("value"),
        )
    )


def _extract_device_address() -> Column:
    file_name = F.substring_index("path", "/", -1)
    return F.nullif(F.regexp_extract(file_name, IPV4_PATTERN, 0), F.lit(""))


def _is_valid_line(line: Column) -> Column:
    return (
        F.substring(line, 1, 2).between(".0", ".9")
        & line.contains(SEPARATOR)
        & ~line.endswith("NULL")
        # Check for the substring first to avoid evaluating the regex on most lines.
        & ~(line.contains(" = STRING: ") & line.rlike(BARE_IPV6_PATTERN))
    )
