"""Metric definitions for the nodes selected by a tree walk.

`selected` is always the result of a walk from `catalog.tree`, with one row per node. Each
definition references the selected node it was derived from in `source_oid`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.functions import catalog, oids
from metrikeep.functions.text import (
    ascii_upper,
    concat_in_order,
    decode_utf8,
    is_non_empty,
    concat_parts,
    null_to_empty,
)
from metrikeep.operators.catalog.tree import is_readable, is_trap
from metrikeep.operators.skew import join_lookup
from metrikeep.sources.scratch import materialize

# Macros that discovery expands for each table row: its index and its description column's value.
INDEX_MACRO = "{#SNMPINDEX}"
VALUE_MACRO = "{#SNMPVALUE}"

MAX_EXPRESSION_LENGTH = 255
MIN_EXPRESSION_ENTRY_LENGTH = len("{#},.1.1.1,")


@dataclass(frozen=True)
class ItemOptions:
    """Settings for generated items. Delays are in seconds, retention and lifetime in days."""

    snmp_version: int = 2
    enabled: bool = False
    delay: int = 60
    discovery_delay: int = 3_600
    history: int = 7
    trends: int = 365
    lost_item_lifetime: int = 30
    kilo_factor: str = catalog.LEGACY_KILO_FACTOR

    @property
    def status(self) -> int:
        return codes.ITEM_ENABLED if self.enabled else codes.ITEM_DISABLED


def item_units(nodes: DataFrame, options: ItemOptions = ItemOptions()) -> DataFrame:
    """Return the unit, multiplier and delta mode of every node that has a type."""
    typed_nodes = nodes.where(is_non_empty(F.col("type")))
    return typed_nodes.select("oid", *catalog.unit_columns(options.kilo_factor))


def value_maps(nodes: DataFrame) -> DataFrame:
    """Return the enum labels of all readable nodes, one row per map name and label."""
    named_nodes = nodes.where(is_readable()).withColumn(
        "valuemap", catalog.value_map_name()
    )
    return deduplicate_value_maps(named_nodes).select(
        F.col("valuemap").alias("name"),
        F.explode("enums").alias("newvalue", "value"),
        "oid",
    )


def deduplicate_value_maps(df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Keep the node with the highest OID for each `valuemap` name within `scope`."""
    window = Window.partitionBy(*scope, "valuemap").orderBy(
        oids.arcs(F.col("oid")).desc()
    )
    return (
        df.where(F.col("valuemap").isNotNull())
        .withColumn("rank", F.row_number().over(window))
        .where(F.col("rank") == 1)
        .select(*scope, "valuemap", "oid", "enums")
    )


def scalar_items(
    selected: DataFrame, options: ItemOptions = ItemOptions()
) -> DataFrame:
    """Build a polled item for each selected scalar."""
    return selected.where(F.col("node_class") == "scalar").select(
        F.col("oid").alias("source_oid"),
        concat_parts(F.col("oid"), ".0").alias("snmp_oid"),
        F.col("label").alias("name"),
        concat_parts(F.col("module"), ".", F.col("label")).alias("item_key"),
        *_polled_item_columns(options),
    )


def trap_items(
    selected: DataFrame, nodes: DataFrame, options: ItemOptions = ItemOptions()
) -> DataFrame:
    """Build a trap item for each selected trap and each of its children, documenting varbinds."""
    traps = selected.where(F.col("node_class") == "trap").withColumn(
        "source_oid", F.col("oid")
    )
    parents = traps.select(
        F.col("oid").alias("parent_oid"), "source_oid", "application"
    )
    children = nodes.join(parents, "parent_oid")

    description = catalog.one_line_description()
    varbind_text = concat_parts("Varbinds:\n", F.col("varbind_notes"))
    oid_regex = F.replace("oid", F.lit("."), F.lit(r"\."))
    return (
        children.unionByName(traps.select(*children.columns))
        .join(_varbind_notes(nodes), "oid", "left")
        .select(
            "source_oid",
            "oid",
            "application",
            concat_parts("SNMP Trap: ", catalog.qualified_label()).alias("name"),
            concat_parts(r'snmptrap["\s', oid_regex, r'\s"]').alias("item_key"),
            F.concat_ws("\n\n", F.nullif(description, F.lit("")), varbind_text).alias(
                "description"
            ),
            F.lit(codes.ITEM_TYPE_TRAP).alias("type"),
            F.lit(codes.VALUE_LOG).alias("value_type"),
            F.lit(0).alias("delay"),
            *_status_and_retention_columns(options),
        )
    )


def table_columns(selected: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the children of each selected table's row node, plus a null-`oid` row for the table.

    Each record has its table's `table_oid`, `table_label`, `row_label`, `row_module` and
    `application`. The `is_column` flag indicates whether it can be polled.
    """
    tables = selected.where(F.col("node_class") == "table").select(
        F.col("oid").alias("table_oid"),
        F.col("label").alias("table_label"),
        "application",
    )
    row_nodes = nodes.select(
        F.col("parent_oid").alias("table_oid"),
        F.col("oid").alias("parent_oid"),
        F.col("label").alias("row_label"),
        F.col("module").alias("row_module"),
    )
    tables = materialize(tables.join(row_nodes, "table_oid"), "table-rows")
    children = nodes.join(tables, "parent_oid").unionByName(
        tables, allowMissingColumns=True
    )
    return materialize(
        children.withColumn("is_column", is_readable() | is_trap()), "table-columns"
    )


def item_prototypes(
    columns: DataFrame, options: ItemOptions = ItemOptions()
) -> DataFrame:
    """Build an item prototype for each readable column from `table_columns`.

    Rows are named by the table's first `*Descr` column, `descr_oid`, falling back to their index.
    """
    description_oids = (
        columns.where(_is_description())
        .groupBy("table_oid")
        .agg(F.min_by("oid", oids.arcs(F.col("oid"))).alias("descr_oid"))
    )
    macro = F.when(F.col("descr_oid").isNull(), INDEX_MACRO).otherwise(VALUE_MACRO)
    return (
        columns.where("is_column")
        .transform(join_lookup, description_oids, "table_oid", "left")
        .select(
            F.col("table_oid").alias("source_oid"),
            "descr_oid",
            concat_parts(F.col("oid"), f".{INDEX_MACRO}").alias("snmp_oid"),
            concat_parts(F.col("label"), " for ", macro).alias("name"),
            concat_parts(F.col("label"), "[", macro, "]").alias("item_key"),
            *_polled_item_columns(options),
        )
    )


def discovery_rules(
    columns: DataFrame, options: ItemOptions = ItemOptions()
) -> DataFrame:
    """Build a discovery rule for each table in `table_columns` whose row node has children.

    The expression lists the description columns, then greedily appends columns up to
    `MAX_EXPRESSION_LENGTH`. A column that does not fit is skipped, but later, shorter ones are
    still tried.
    """
    description_entry = F.when(
        _is_description(), concat_parts(f"{VALUE_MACRO},", F.col("oid"), ",")
    )
    tables = (
        columns.where(F.col("oid").isNotNull())
        .groupBy("table_oid", "table_label", "row_label", "row_module")
        .agg(
            F.count_if("is_column").alias("n_columns"),
            concat_in_order(description_entry, oids.arcs(F.col("oid"))).alias(
                "descriptions"
            ),
        )
    )

    def make_state(text: Column, n_packed: Column) -> Column:
        return F.struct(text.alias("text"), n_packed.alias("n_packed"))

    def append_if_fits(acc: Column, entry: Column) -> Column:
        candidate = F.concat(acc["text"], entry)
        fits = F.length(candidate) <= MAX_EXPRESSION_LENGTH
        return F.when(fits, make_state(candidate, acc["n_packed"] + 1)).otherwise(acc)

    initial = make_state(concat_parts("discovery[", F.col("descriptions")), F.lit(0))
    text = F.col("packed.text")
    return (
        tables.join(_candidate_expression_entries(columns), "table_oid", "left")
        .withColumn(
            "packed",
            F.coalesce(F.aggregate("entries", initial, append_if_fits), initial),
        )
        .select(
            F.col("table_oid").alias("source_oid"),
            concat_parts(F.col("row_label"), " Discovery").alias("name"),
            concat_parts(F.col("row_module"), ".", F.col("row_label")).alias(
                "item_key"
            ),
            F.overlay(text, F.lit("]"), F.length(text)).alias("expression"),
            (F.col("n_columns") - F.col("packed.n_packed")).alias("n_skipped"),
            _has_bad_names().alias("bad_names"),
            F.lit(options.discovery_delay).alias("delay"),
            F.lit(options.lost_item_lifetime).alias("lifetime"),
            F.lit(options.status).alias("status"),
        )
    )


def table_warnings(columns: DataFrame) -> DataFrame:
    """Return (oid, warning) for empty or unconventionally named tables in `table_columns`."""
    warnings = F.array(
        F.when(F.count("oid") == 0, "table has no columns").when(
            F.count_if("is_column") == 0, "table has no readable columns"
        ),
        F.when(
            F.bool_or(_has_bad_names()),
            "table is not named *Table or its row not *Entry",
        ),
    )
    tables = columns.groupBy("table_oid").agg(
        F.array_compact(warnings).alias("warnings")
    )
    return tables.select(
        F.col("table_oid").alias("oid"), F.explode("warnings").alias("warning")
    )


def type_warnings(definitions: DataFrame) -> DataFrame:
    """Return (oid, warning) for items and prototypes whose SNMP type has no value type mapping."""
    unmapped = definitions.where(
        F.col("value_type").isNull() & F.col("snmp_type").isNotNull()
    )
    return unmapped.select(
        "oid", concat_parts("unknown type ", F.col("snmp_type")).alias("warning")
    )


def _polled_item_columns(options: ItemOptions) -> list[Column | str]:
    """Return the column expressions shared by scalar items and prototypes."""
    return [
        "oid",
        "application",
        F.col("type").alias("snmp_type"),
        catalog.value_type().alias("value_type"),
        *catalog.unit_columns(options.kilo_factor),
        catalog.one_line_description().alias("description"),
        catalog.value_map_name().alias("valuemap"),
        "enums",
        F.lit(codes.ITEM_TYPE_BY_SNMP_VERSION[options.snmp_version]).alias("type"),
        F.lit(options.delay).alias("delay"),
        *_status_and_retention_columns(options),
    ]


def _status_and_retention_columns(options: ItemOptions) -> list[Column]:
    return [
        F.lit(options.status).alias("status"),
        F.lit(options.history).alias("history"),
        F.lit(options.trends).alias("trends"),
    ]


def _is_description() -> Column:
    return F.col("is_column") & F.col("label").endswith("Descr")


def _has_bad_names() -> Column:
    return ~(
        F.col("table_label").contains("Table") & F.col("row_label").contains("Entry")
    )


def _candidate_expression_entries(columns: DataFrame) -> DataFrame:
    """Collect each table's expression entries in column order, pruning those that cannot fit.

    Once an entry is skipped, so is every later entry of the same length. Only the first few of each
    length can therefore be used, which bounds the array size regardless of table width.
    """
    entry = concat_parts("{#", ascii_upper(F.col("label")), "},", F.col("oid"), ",")
    length_window = Window.partitionBy("table_oid", F.length("entry")).orderBy("arcs")
    return (
        columns.where("is_column")
        .select(
            "table_oid", oids.arcs(F.col("oid")).alias("arcs"), entry.alias("entry")
        )
        .where(F.length("entry") <= MAX_EXPRESSION_LENGTH)
        .withColumn("rank", F.row_number().over(length_window))
        .where(F.col("rank") <= MAX_EXPRESSION_LENGTH // MIN_EXPRESSION_ENTRY_LENGTH)
        .groupBy("table_oid")
        .agg(
            F.sort_array(F.collect_list(F.struct("arcs", "entry")))["entry"].alias(
                "entries"
            )
        )
    )


def _varbind_notes(nodes: DataFrame) -> DataFrame:
    """Return (oid, varbind_notes): each node's numbered varbinds, as described in its module."""
    window = Window.partitionBy("module", "label").orderBy(oids.arcs(F.col("oid")))
    varbinds = nodes.select(
        "oid", "module", F.posexplode("varbinds").alias("pos", "label")
    )

    single_spaced = F.regexp_replace(decode_utf8(F.col("description")), "[ \t]+", " ")
    indented = F.regexp_replace(single_spaced, "(?md)^ ?", " " * 6)
    details = F.concat_ws(
        "",
        F.when(is_non_empty(F.col("type")), concat_parts(" (", F.col("type"), ")\n")),
        F.when(F.octet_length("description") > 0, concat_parts(indented, "\n\n")),
    )
    details_lookup = (
        nodes.join(
            varbinds.select("module", "label").distinct(),
            ["module", "label"],
            "left_semi",
        )
        .withColumn("rank", F.row_number().over(window))
        .where(F.col("rank") == 1)
        .select("module", "label", details.alias("about"))
    )
    note = concat_parts(
        F.col("pos").cast("string"),
        ". ",
        null_to_empty(F.col("label")),
        F.coalesce("about", F.lit("\n")),
    )
    return (
        varbinds.join(details_lookup, ["module", "label"], "left")
        .groupBy("oid")
        .agg(concat_in_order(note, "pos").alias("varbind_notes"))
    )
