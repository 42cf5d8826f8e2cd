"""Column expressions for parsing SNMP traps and formatting trap log records.

A `full` record is shown below. A `varbind` record omits the PDU block and the types, and a `shell`
record is only `ZBXTRAP <host>` followed by the raw trap.

    14:05:09 2024/01/31 ZBXTRAP 192.0.2.7
    PDU INFO:
      community                      lab
    VARBINDS:
      .1.3.6.1.2.1.2.2.1.8.3         type=2  value=INTEGER: 2
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from metrikeep.functions.calendar import utc_date, to_local_epoch
from metrikeep.functions.text import (
    IPV4_PATTERN,
    concat_parts,
    null_to_empty,
    pad_right,
)

# Literals and field widths that trap log consumers depend on.
RECORD_MARKER = "ZBXTRAP"
PDU_HEADING = "PDU INFO:"
VARBINDS_HEADING = "VARBINDS:"
UNKNOWN_ADDRESS = "unknown"
FULL_NAME_WIDTH = 30
FULL_TYPE_WIDTH = 2
VARBIND_NAME_WIDTH = 50


def sender_address() -> Column:
    """Extract the first bracketed value in the PDU's `receivedfrom`, e.g. `UDP: [192.0.2.7]:41006`."""
    received_from = F.col("pdu")["receivedfrom"].cast("string")
    address = F.regexp_extract(received_from, r"\[([^\]]*)\]", 1)
    return F.coalesce(F.nullif(address, F.lit("")), F.lit(UNKNOWN_ADDRESS))


def is_unprintable(raw_bytes: Column) -> Column:
    """Check for bytes outside printable ASCII, ignoring a single trailing newline."""
    return raw_bytes.isNotNull() & ~raw_bytes.cast("string").rlike(r"\A[ -~]*\n?\z")


def to_printable(raw_bytes: Column) -> Column:
    """Format bytes as text if printable, otherwise as lowercase hex with a `0x` prefix."""
    hex_string = concat_parts("0x", F.lower(F.hex(raw_bytes)))
    return F.when(is_unprintable(raw_bytes), hex_string).otherwise(
        raw_bytes.cast("string")
    )


def full_record(zone: str) -> Column:
    """Format a decoded trap in the `full` layout. Requires a `host` column."""

    def format_pdu_line(entry: Column) -> Column:
        name = pad_right(entry["key"], FULL_NAME_WIDTH)
        return concat_parts(name, " ", null_to_empty(to_printable(entry["value"])))

    def format_varbind_line(varbind: Column) -> Column:
        oid = pad_right(null_to_empty(varbind["oid"]), FULL_NAME_WIDTH)
        type_code = pad_right(
            null_to_empty(varbind["type"].cast("string")), FULL_TYPE_WIDTH
        )
        return concat_parts(
            oid, " type=", type_code, " value=", null_to_empty(varbind["value"])
        )

    return F.concat(
        _format_header(zone),
        _block(PDU_HEADING, F.sort_array(F.map_entries("pdu")), format_pdu_line),
        _block(VARBINDS_HEADING, F.col("varbinds"), format_varbind_line),
    )


def varbind_record(zone: str) -> Column:
    """Format a decoded trap in the `varbind` layout. Requires a `host` column."""

    def format_line(varbind: Column) -> Column:
        oid = pad_right(null_to_empty(varbind["oid"]), VARBIND_NAME_WIDTH)
        return concat_parts(oid, " ", null_to_empty(varbind["value"]))

    return F.concat(
        _format_header(zone), _block(VARBINDS_HEADING, F.col("varbinds"), format_line)
    )


def raw_sender(content: Column) -> Column:
    """Extract a raw trap's first IPv4 address on a line starting with `UDP`, or an empty string."""
    return F.regexp_extract(content, rf"(?md)^UDP.*?({IPV4_PATTERN})", 1)


def format_raw_record(content: Column) -> Column:
    """Format a raw trap with exactly one trailing newline."""
    return concat_parts(F.rtrim(content, F.lit("\n")), "\n")


def format_shell_record(host: Column, content: Column) -> Column:
    return concat_parts(f"{RECORD_MARKER} ", host, "\n", format_raw_record(content))


def _format_header(zone: str) -> Column:
    # Use arithmetic because timestamp formatting depends on the session time zone.
    local_epoch = to_local_epoch(F.unix_seconds("received_at"), zone)
    hour_minute_second = (
        F.lpad(
            F.pmod(F.floor(local_epoch / unit), F.lit(modulus)).cast("string"), 2, "0"
        )
        for unit, modulus in ((3_600, 24), (60, 60), (1, 60))
    )
    date_str = F.date_format(utc_date(local_epoch), "yyyy/MM/dd")
    timestamp_str = concat_parts(F.concat_ws(":", *hour_minute_second), " ", date_str)
    return concat_parts(timestamp_str, f" {RECORD_MARKER} ", F.col("host"), "\n")


def _block(
    heading: str, entries: Column, format_line: Callable[[Column], Column]
) -> Column:
    lines = F.transform(
        entries, lambda entry: concat_parts("  ", format_line(entry), "\n")
    )
    return concat_parts(f"{heading}\n", F.concat_ws("", lines))
