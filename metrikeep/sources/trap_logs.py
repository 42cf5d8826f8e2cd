"""Read and append to trap logs. See `functions.traps` for the log layouts."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.functions.text import concat_parts
from metrikeep.functions.traps import RECORD_MARKER, VARBINDS_HEADING
from metrikeep.sources.location import Location
from metrikeep.sources.spool import read_folder

LAYOUTS = ("full", "varbind", "shell")

SHELL_HEADER = f"{RECORD_MARKER} "
TIMESTAMPED_HEADER_PATTERN = r"\d\d:\d\d:\d\d \d{4}/\d\d/\d\d " + SHELL_HEADER
TIMESTAMP_LENGTH = len("14:05:09 2024/01/31 ")

# Matches a varbind and its continuation lines. The capture groups are OID, type and value.
VARBIND_PATTERNS = {
    "full": r"(?s)\A  ([^ \n]+) +type=([0-9]{1,3}) +value=(.*)",
    "varbind": r"(?s)\A  ([^ \n]+) +()(.*)",
}


def get_spooled_logs(spool_files: DataFrame) -> DataFrame:
    """Return (path, layout, content) for the trap logs in the spool table."""
    logs = spool_files.where(
        F.col("kind").isin(*(f"trap_{layout}" for layout in LAYOUTS))
    )
    return logs.select(
        "path", F.substring_index("kind", "_", -1).alias("layout"), "content"
    )


def read_log_folder(spark: SparkSession, folder: str, layout: str) -> DataFrame:
    """Read the files under `folder` as (path, layout, content) rows."""
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")
    return read_folder(spark, folder).select(
        "path", F.lit(layout).alias("layout"), "content"
    )


def parse_log_records(logs: DataFrame, zone: str = codes.LOCAL_ZONE) -> DataFrame:
    """Split logs at their header lines into (path, record_no, layout, clock, host, body)."""

    def split_at_header(header_pattern: str) -> Column:
        # Prepend a newline so that element 0 is always the text before the first header.
        return F.split(
            concat_parts("\n", F.col("content")), rf"(?md)^(?={header_pattern})"
        )

    is_shell = F.col("layout") == "shell"
    records = F.when(is_shell, split_at_header(SHELL_HEADER)).otherwise(
        split_at_header(TIMESTAMPED_HEADER_PATTERN)
    )
    host_start = F.when(is_shell, 0).otherwise(TIMESTAMP_LENGTH) + len(SHELL_HEADER) + 1
    return (
        logs.select(
            "path", "layout", F.posexplode(records).alias("record_no", "record")
        )
        .where(F.col("record_no") > 0)
        .withColumn("header", F.substring_index("record", "\n", 1))
        .select(
            "path",
            F.col("record_no").cast("bigint"),
            "layout",
            F.when(~is_shell, _parse_header_timestamp(F.col("header"), zone)).alias(
                "clock"
            ),
            F.substr(F.col("header"), host_start).alias("host"),
            F.substr(F.col("record"), F.length("header") + 2).alias("body"),
        )
    )


def find_logs_with_leading_text(logs: DataFrame) -> DataFrame:
    """Return the paths of logs that do not start with a header, e.g. after mid-record rotation."""
    content = F.col("content")
    starts_with_header = F.when(
        F.col("layout") == "shell", content.startswith(SHELL_HEADER)
    ).otherwise(content.rlike(rf"\A{TIMESTAMPED_HEADER_PATTERN}"))
    return logs.where((content != "") & ~starts_with_header).select("path")


def parse_varbinds(records: DataFrame) -> DataFrame:
    """Extract varbinds from `parse_log_records` as (path, record_no, pos, oid, type, value)."""
    pattern = F.when(F.col("layout") == "full", VARBIND_PATTERNS["full"]).otherwise(
        VARBIND_PATTERNS["varbind"]
    )
    # Keep the leading newline so that unexpected text at the block's start cannot match a varbind.
    block = F.regexp_extract("body", rf"(?smd)^{VARBINDS_HEADING}(\n.*)", 1)
    entries = F.split(F.regexp_replace(block, r"\n\z", ""), r"\n(?=  )")
    varbinds = F.filter(entries, lambda entry: F.regexp_like(entry, pattern))

    def extract_group(index: int) -> Column:
        return F.call_function("regexp_extract", F.col("entry"), pattern, F.lit(index))

    return (
        records.where(F.col("layout").isin(*VARBIND_PATTERNS))
        .select(
            "path", "record_no", "layout", F.posexplode(varbinds).alias("pos", "entry")
        )
        .select(
            "path",
            "record_no",
            "pos",
            extract_group(1).alias("oid"),
            F.when(F.col("layout") == "full", extract_group(2))
            .cast("int")
            .alias("type"),
            extract_group(3).alias("value"),
        )
    )


def append_to_log(records: DataFrame, log: Location, batch_name: str) -> None:
    """Write the `record` column as text files to the log's `batch=<batch_name>` subdirectory.

    The write is atomic and idempotent: all files are published together, and a batch that already
    exists is skipped.
    """
    batch_dir = log / f"batch={batch_name}"
    if batch_dir.exists():
        return
    staging_dir = log / f".draft-{uuid.uuid4().hex}"
    # Strip the trailing newline because the text writer adds one to every row.
    stripped_record = F.substr(F.col("record"), F.lit(1), F.length("record") - 1)
    records.select(stripped_record).write.text(staging_dir.path)
    staging_dir.publish_as(batch_dir)


def _parse_header_timestamp(header: Column, zone: str) -> Column:
    """Return epoch seconds, or null if invalid. Ambiguous DST times use the earlier instant."""
    fields = {"year": (10, 4), "month": (15, 2), "day": (18, 2)}
    fields |= {"hour": (1, 2), "minute": (4, 2), "second": (7, 2)}
    parts = {
        name: F.substring(header, *span).try_cast("int")
        for name, span in fields.items()
    }
    timestamp = F.try_make_timestamp(*parts.values(), F.lit(zone))
    return F.when(
        (parts["year"] > 0) & (parts["second"] < 60), F.unix_seconds(timestamp)
    )
