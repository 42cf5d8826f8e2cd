"""Operators over a fleet of databases. Ids are scoped to their (server, db)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.operators.purges import (
    ORPHAN_ITEM,
    ORPHAN_TRIGGER,
    mark_orphans,
    orphan_kind,
)
from metrikeep.operators.skew import join_lookup
from metrikeep.operators.split import Split, remove_with_reason
from metrikeep.sources.fleet import is_permanent, scan_table

DATABASE_KEY = ["server", "db"]


def purge_fleet_orphans(fleet_rows: DataFrame) -> Split:
    """Remove the orphan events and samples of all permanent databases, in a single join."""
    is_event = F.col("tbl") == "events"
    is_sample = F.col("tbl").isin(*codes.SERIES)
    kind = F.when(is_event, orphan_kind()).when(is_sample, ORPHAN_ITEM)

    def get_ids(table: str, id_column: str) -> DataFrame:
        return scan_table(fleet_rows, table).select(*DATABASE_KEY, id_column).distinct()

    marked = mark_orphans(
        fleet_rows,
        kind=F.when(is_permanent(), kind),
        parent_id=F.when(is_event, F.col("objectid")).otherwise(F.col("itemid")),
        parents={
            ORPHAN_ITEM: get_ids("items", "itemid"),
            ORPHAN_TRIGGER: get_ids("triggers", "triggerid"),
        },
        scope=DATABASE_KEY,
    )
    return remove_with_reason(marked)


def detect_item_drift(fleet_rows: DataFrame) -> DataFrame:
    """Return items that are missing or differ between same-named databases across servers."""
    mirrored_dbs = (
        fleet_rows.where(is_permanent())
        .select(*DATABASE_KEY)
        .distinct()
        .groupBy("db")
        .agg(F.collect_list("server").alias("servers"), F.count("*").alias("n_servers"))
        .where(F.col("n_servers") > 1)
    )
    return (
        scan_table(fleet_rows, "items")
        .dropna(subset="itemid")
        .groupBy("db", "itemid")
        .agg(
            F.collect_set("server").alias("present_on"),
            F.count_distinct(F.struct("name", "status")).alias("n_variants"),
        )
        .transform(join_lookup, mirrored_dbs, "db")
        .select(
            "db",
            "itemid",
            "n_servers",
            F.size("present_on").cast("bigint").alias("n_present"),
            "n_variants",
            F.sort_array(F.array_except("servers", "present_on")).alias("missing_on"),
        )
        .where((F.col("n_present") < F.col("n_servers")) | (F.col("n_variants") > 1))
    )
