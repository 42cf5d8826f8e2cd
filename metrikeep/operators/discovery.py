"""Low-level discovery: matching devices' SNMP walk results against the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.functions.oids import level, with_leading_dot
from metrikeep.functions.samples import is_polled_by_snmp
from metrikeep.functions.text import is_non_empty, null_to_empty
from metrikeep.operators.catalog.definitions import INDEX_MACRO, VALUE_MACRO
from metrikeep.operators.catalog.tree import match_longest_prefix, explode_prefixes
from metrikeep.operators.skew import join_lookup
from metrikeep.sources.scratch import materialize


def discover_instances(records: DataFrame, prototypes: DataFrame) -> DataFrame:
    """Return one item per device and OID in the walk `records` under a prototype's column OID.

    Duplicate OIDs are resolved by keeping the last line. Devices share most OIDs, so each distinct
    OID is looked up only once.
    """
    prototype_columns = prototypes.select(
        F.col("oid").alias("prefix"),
        F.col("source_oid").alias("table_oid"),
        (F.col("oid") == F.col("descr_oid")).alias("is_description"),
        F.when(F.col("descr_oid").isNull(), INDEX_MACRO)
        .otherwise(VALUE_MACRO)
        .alias("macro"),
        "name",
        "item_key",
    )
    min_column_level = prototype_columns.agg(F.min(level(F.col("prefix")))).scalar()
    cells = (
        explode_prefixes(records, proper=True, from_level=min_column_level)
        .transform(join_lookup, prototype_columns, "prefix")
        .withColumn("snmp_index", F.substr(F.col("oid"), F.length("prefix") + 2))
        .drop("prefix", "level")
    )
    # OIDs sort slowly because of their long common prefixes. Sorting by the hash first avoids
    # most OID comparisons.
    row_key = ["ip", "table_oid", "snmp_index"]
    row_window = Window.partitionBy("row_hash", *row_key).orderBy("oid", "line_no")
    unbounded_window = row_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    description_line = F.when(F.col("is_description"), F.col("line_no"))
    row_name = F.coalesce(
        F.max_by("value", description_line).over(unbounded_window), "snmp_index"
    )
    is_overridden = F.lead("oid").over(row_window).eqNullSafe(F.col("oid"))
    return (
        join_lookup(records, materialize(cells, "table-cells"), "oid")
        .withColumn("row_hash", F.xxhash64(*row_key))
        .withColumns({"row_name": row_name, "is_overridden": is_overridden})
        .where(~F.col("is_overridden"))
        .select(
            "ip",
            F.col("oid").alias("snmp_oid"),
            "table_oid",
            "snmp_index",
            F.replace("name", "macro", "row_name").alias("name"),
            F.replace("item_key", "macro", "row_name").alias("item_key"),
            "value",
        )
    )


def reconcile_items(
    instances: DataFrame, hosts: DataFrame, items: DataFrame
) -> DataFrame:
    """Classify the discovered items of monitored hosts as `create`, `keep` or `lost`.

    No items are marked lost for a host without any instances, since its walk may have failed.
    """
    monitored = hosts.where(F.col("status") == codes.HOST_MONITORED).select(
        "hostid", "ip"
    )
    discovered = instances.join(monitored, "ip").select(
        "hostid", "snmp_oid", F.col("item_key").alias("discovered_key")
    )
    discovered = materialize(discovered, "discovered-items")
    existing = (
        items.where((F.col("flags") == codes.ITEM_DISCOVERED) & is_polled_by_snmp())
        .dropna(subset="snmp_oid")
        .join(discovered.select("hostid").distinct(), "hostid", "left_semi")
        .groupBy("hostid", with_leading_dot(F.col("snmp_oid")).alias("snmp_oid"))
        .agg(
            F.min("itemid").alias("itemid"),
            F.min_by("item_key", "itemid").alias("item_key"),
        )
    )
    action = (
        F.when(F.col("itemid").isNull(), "create")
        .when(F.col("discovered_key").isNull(), "lost")
        .otherwise("keep")
    )
    return discovered.join(existing, ["hostid", "snmp_oid"], "full").select(
        "hostid",
        "snmp_oid",
        action.alias("action"),
        "itemid",
        F.coalesce("discovered_key", "item_key").alias("item_key"),
    )


def catalog_coverage(records: DataFrame, nodes: DataFrame) -> DataFrame:
    """Count each module's walk records that resolve to typed (known) or untyped (unknown) nodes.

    Records that match no node are counted under an empty module name.
    """
    responses = materialize(records.select("oid", "ip"), "walk-answers")
    objects = nodes.select(F.col("oid").alias("node_oid"), "module", "type")
    resolved = join_lookup(match_longest_prefix(responses, nodes), objects, "node_oid")
    is_known = is_non_empty(F.col("type"))
    return (
        join_lookup(responses, materialize(resolved, "walk-nodes"), "oid", "left")
        .groupBy(null_to_empty(F.col("module")).alias("module"))
        .agg(
            F.count_if(is_known).alias("n_known"),
            F.count_if(~is_known).alias("n_unknown"),
            F.count_distinct(F.when(is_known, F.col("node_oid"))).alias("n_objects"),
            F.count_distinct("ip").alias("n_devices"),
        )
    )
