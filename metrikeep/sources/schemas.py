"""Declared schemas of the input tables. BIGINT timestamps are epoch seconds."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TABLE_COLUMNS = {
    "mon_hosts": """
        hostid BIGINT, host STRING, status INT, available INT, lastaccess BIGINT, ip STRING""",
    "mon_items": """
        itemid BIGINT, hostid BIGINT, name STRING, item_key STRING, type INT, value_type INT,
        status INT, flags INT, history STRING, trends STRING, delay INT, delta INT,
        formula STRING, units STRING, snmp_oid STRING, valuemap STRING,
        applications ARRAY<STRING>""",
    "mon_triggers": """
        triggerid BIGINT, hostid BIGINT, description STRING, priority INT, serviceid BIGINT""",
    "mon_events": """
        eventid BIGINT, source INT, object INT, objectid BIGINT, clock BIGINT, value INT,
        r_clock BIGINT, acknowledged INT""",
    "mon_samples": """
        itemid BIGINT, clock BIGINT, seq BIGINT, series STRING, value_float DOUBLE,
        value_uint DECIMAL(20, 0), value_text STRING""",
    "bookkeeping": """
        row_id BIGINT, tbl STRING, auditid BIGINT, userid BIGINT, lastaccess BIGINT,
        note STRING""",
    "global_macros": """
        globalmacroid BIGINT, macro STRING, value STRING""",
    "admin_requests": """
        requestid BIGINT, clock BIGINT, action STRING, host STRING, triggerid BIGINT,
        time_till BIGINT, max_problems INT, confirmed BOOLEAN, macro STRING, value STRING,
        from_s BIGINT, to_s BIGINT, root_oid STRING, template_name STRING, snmp_version INT,
        sec_level STRING, auth_protocol STRING, priv_protocol STRING""",
    "fleet_rows": """
        server STRING, db STRING, tbl STRING, itemid BIGINT, triggerid BIGINT, eventid BIGINT,
        name STRING, status INT, source INT, object INT, objectid BIGINT, clock BIGINT, ns INT,
        value STRING""",
    "snmp_traps": """
        trap_id BIGINT, received_at TIMESTAMP, pdu MAP<STRING, BINARY>,
        varbinds ARRAY<STRUCT<oid: STRING, value: STRING, type: INT>>""",
    "spool_files": """
        path STRING, kind STRING, modified_at TIMESTAMP, content STRING""",
    "mib_nodes": """
        oid STRING, parent_oid STRING, label STRING, module STRING, type STRING, access STRING,
        status STRING, units STRING, description BINARY, enums MAP<STRING, BIGINT>,
        indexes ARRAY<STRING>, varbinds ARRAY<STRING>""",
}


class MissingColumnsError(ValueError):
    """A source is missing columns that a job requires."""


@cache
def schema_of(table: str) -> StructType:
    """Return the declared schema of an input table."""
    return StructType.fromDDL(TABLE_COLUMNS[table])


def conform_to_schema(
    df: DataFrame, table: str, required: Iterable[str] | None = None
) -> DataFrame:
    """Cast `df` to the declared types of `table`; extra columns pass through unchanged.

    Raises `MissingColumnsError` if any `required` column (default: all declared ones) is missing.
    Filling it with null instead could, for example, make every sample look like an orphan.
    """
    schema = schema_of(table)
    dtypes = dict(df.dtypes)
    missing = [
        name
        for name in (schema.names if required is None else required)
        if name not in dtypes
    ]
    if missing:
        raise MissingColumnsError(f"{table} lacks the columns {missing}")
    casts = {
        field.name: F.col(field.name).cast(field.dataType)
        for field in schema
        if field.name in dtypes and dtypes[field.name] != field.dataType.simpleString()
    }
    return df.withColumns(casts) if casts else df
