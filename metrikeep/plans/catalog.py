"""Queries for the OID catalog tree and the definitions and templates derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrikeep.jobs import catalog as catalog_jobs
from metrikeep.operators.catalog import definitions, templates, tree
from metrikeep.operators.catalog.definitions import ItemOptions
from metrikeep.plans.defaults import AS_OF, create_temp_target
from metrikeep.sources.database import Database


def oid_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node with its dot-separated label path from the root."""
    return tree.oid_paths(_read_nodes(spark, data_dir))


def classify_oids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each node as trap, scalar, table or other, and flag whether it is current."""
    classified = tree.classify(_read_nodes(spark, data_dir))
    return classified.select("oid", "is_current", "node_class", "n_children")


def catalog_subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each subtree to help choose a template root."""
    return tree.subtree_sizes(_read_nodes(spark, data_dir))


def select_subtree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes selected by the template traversal under each requested root."""
    selected = catalog_jobs.select_subtrees(
        Database(spark, data_dir), create_temp_target(spark)
    )
    return selected.select("root_oid", "oid", "node_class", "application")


def item_definitions(
    spark: SparkSession, data_dir: str, options: ItemOptions = ItemOptions()
) -> DataFrame:
    """Build a polled item for each scalar selected by a full catalog traversal."""
    items = catalog_jobs.define_items(
        Database(spark, data_dir), create_temp_target(spark), options
    )
    identity_columns = (
        "snmp_oid",
        "name",
        "item_key",
        "application",
        "value_type",
        "description",
    )
    return items.select(
        *identity_columns, "type", "status", "delay", "history", "trends"
    )


def item_units(
    spark: SparkSession, data_dir: str, options: ItemOptions = ItemOptions()
) -> DataFrame:
    """Return the unit, multiplier and delta mode of each typed node."""
    return definitions.item_units(_read_nodes(spark, data_dir), options)


def value_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's lookup table of enum labels."""
    return definitions.value_maps(_read_nodes(spark, data_dir))


def trap_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build trap items with documented varbinds for selected notifications and their children."""
    nodes = _read_nodes(spark, data_dir)
    items = definitions.trap_items(tree.walk_catalog(nodes), nodes)
    return items.select(
        "oid", "name", "item_key", "description", "type", "value_type", "delay"
    )


def discovery_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a discovery rule for each selected table."""
    rules = catalog_jobs.define_discovery_rules(
        Database(spark, data_dir), create_temp_target(spark)
    )
    return rules.withColumnRenamed("source_oid", "table_oid").drop("status")


def item_prototypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an item prototype for each readable column of the selected tables."""
    nodes = _read_nodes(spark, data_dir)
    columns = definitions.table_columns(tree.walk_catalog(nodes), nodes)
    return definitions.item_prototypes(columns).select(
        F.col("oid").alias("column_oid"),
        F.col("source_oid").alias("table_oid"),
        *("name", "item_key", "snmp_oid", "application"),
        *("value_type", "units", "formula", "delta", "valuemap"),
    )


def validate_template_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each template request's validation result and encoded SNMP settings."""
    requests, nodes = Database(spark, data_dir).read_all("admin_requests", "mib_nodes")
    return templates.validate_requests(requests, nodes).select(
        "requestid",
        "root_oid",
        "verdict",
        "item_type",
        "level_code",
        "auth_code",
        "priv_code",
    )


def assemble_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one nested row of applications, keys and macros per valid request."""
    requests, nodes = Database(spark, data_dir).read_all("admin_requests", "mib_nodes")
    return templates.assemble_templates(requests, nodes)


def export_templates(spark: SparkSession, data_dir: str, now: int = AS_OF) -> DataFrame:
    """Write each valid request's template as XML and return the documents' element counts."""
    return catalog_jobs.export_templates(
        Database(spark, data_dir), create_temp_target(spark), now
    )


def _read_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Database(spark, data_dir).read("mib_nodes")
