"""Builders for small input tables. Each row specifies only the columns relevant to its test."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from metrikeep.sources.schemas import TABLE_COLUMNS, schema_of

NOW = 1_707_134_400


def epoch_to_datetime(epoch_seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=epoch_seconds)


COLUMN_DEFAULTS = {
    "mon_hosts": {"host": "web", "status": 0, "available": 1, "lastaccess": 0},
    "mon_items": {
        "hostid": 1,
        "name": "item",
        "item_key": "key",
        "type": 0,
        "value_type": 4,
        "status": 0,
        "flags": 0,
        "history": "90d",
        "trends": "365d",
        "delay": 60,
        "delta": 0,
        "formula": "1",
    },
    "mon_triggers": {"hostid": 1, "description": "trigger", "priority": 3},
    "mon_events": {
        "source": 0,
        "object": 0,
        "objectid": 1,
        "clock": 0,
        "value": 1,
        "acknowledged": 0,
    },
    "mon_samples": {"itemid": 1, "clock": NOW, "series": "history_text"},
    "admin_requests": {"clock": 0},
    "fleet_rows": {"server": "north", "db": "z40"},
    "snmp_traps": {"received_at": epoch_to_datetime(NOW)},
    "spool_files": {"modified_at": epoch_to_datetime(NOW)},
    "mib_nodes": {"label": "node", "module": "M"},
}

# Columns that default to the 1-based row number unless a row sets its own value.
AUTO_INCREMENT_COLUMNS = {
    "mon_hosts": "hostid",
    "mon_items": "itemid",
    "mon_triggers": "triggerid",
    "mon_events": "eventid",
    "mon_samples": "seq",
    "bookkeeping": "row_id",
    "global_macros": "globalmacroid",
    "admin_requests": "requestid",
    "snmp_traps": "trap_id",
}


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    rows_with_defaults = [
        {AUTO_INCREMENT_COLUMNS.get(name, "row_number"): row_number}
        | COLUMN_DEFAULTS.get(name, {})
        | row
        for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(rows_with_defaults, to_arrow_schema(schema_of(name)))


def make_dataframe(name: str, *rows: dict) -> DataFrame:
    return SparkSession.active().createDataFrame(
        make_arrow_table(name, rows), schema_of(name)
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write the given tables to `folder` as Parquet, creating any missing tables as empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_COLUMNS:
        path = folder / f"{name}.parquet"
        if name in tables or not path.exists():
            pq.write_table(make_arrow_table(name, tables.get(name, [])), path)
    return str(folder)


def node(oid: str, label: str = "node", **columns) -> dict:
    """Build a MIB branch node, deriving its parent from its OID."""
    return {
        "oid": oid,
        "parent_oid": oid.rpartition(".")[0] or None,
        "label": label,
    } | columns


def scalar(oid: str, label: str = "value", **columns) -> dict:
    return (
        node(oid, label, type="INTEGER", access="ReadOnly", status="Current") | columns
    )


def make_table_nodes(oid: str, name: str = "x") -> list[dict]:
    """Build a MIB table node and its entry node. Column nodes belong under `<oid>.1`."""
    no_access_attrs = {"access": "NoAccess", "status": "Current"}
    entry = node(f"{oid}.1", f"{name}Entry", indexes=["i"], **no_access_attrs)
    return [node(oid, f"{name}Table", **no_access_attrs), entry]


def trap(address: str, *varbinds: tuple[str | None, str | None], **columns) -> dict:
    return {
        "pdu": {"receivedfrom": f"UDP: [{address}]:4000->[192.0.2.250]:162".encode()},
        "varbinds": [
            {"oid": oid, "value": value, "type": 2} for oid, value in varbinds
        ],
    } | columns


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(df, column)]


def collect_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset that ignores row and column order and treats NaNs as equal."""
    return Counter(map(repr, df.select(sorted(df.columns)).collect()))
