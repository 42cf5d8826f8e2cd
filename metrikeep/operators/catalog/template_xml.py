"""Render templates as XML documents in export format 3.0.

A document is built from ordered parts, one per item, rule, prototype or value map. It is never held
in a single value, because a root near the top of the tree selects most of the catalog. Each of
these elements is written on its own line, so that documents can also be read back in splits.
"""

from __future__ import annotations

from datetime import UTC, datetime
from enum import IntEnum
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.functions import oids
from metrikeep.functions.catalog import NO_FACTOR
from metrikeep.functions.text import concat_parts
from metrikeep.functions.xml import (
    element,
    elements,
    escape_xml,
    number_to_text,
    unescape_xml,
)
from metrikeep.operators.catalog.definitions import deduplicate_value_maps
from metrikeep.operators.catalog.templates import TemplateContent, TemplateOptions
from metrikeep.operators.skew import join_lookup
from metrikeep.session import shuffle_partitions

FORMAT_VERSION = "3.0"
DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'

# Elements required by the format whose values are the same for every SNMP item.
UNUSED_ACCESS_FIELDS = {
    "allowed_hosts": "",
    "authtype": "0",
    "delay_flex": "",
    "ipmi_sensor": "",
    "params": "",
    "password": "",
    "privatekey": "",
    "publickey": "",
    "username": "",
}
UNUSED_STORAGE_FIELDS = {"data_type": "0", "inventory_link": "0"}
UNUSED_PROTOTYPE_FIELDS = {
    "trigger_prototypes": "",
    "graph_prototypes": "",
    "host_prototypes": "",
}
NO_FILTER = {"evaltype": "0", "formula": "", "conditions": ""}

# Trap items are not polled. Their timestamp is parsed from the start of the log record.
TRAP_CONNECTION = {
    "type": str(codes.ITEM_TYPE_TRAP),
    "port": "",
    "snmp_community": "",
    "snmpv3_securityname": "",
    "snmpv3_contextname": "",
    "snmpv3_securitylevel": "0",
    "snmpv3_authprotocol": "0",
    "snmpv3_authpassphrase": "",
    "snmpv3_privprotocol": "0",
    "snmpv3_privpassphrase": "",
}
TRAP_TIME_FORMAT = "hh:mm:ss dd/MM/yyyy"

# Maps each count column of `count_elements` to the tag it matches at the start of a line.
COUNTED_TAGS = {
    "n_items": "item",
    "n_rules": "discovery_rule",
    "n_prototypes": "item_prototype",
    "n_applications": "application",
    "n_value_maps": "value_map",
    "n_macros": "macro",
}

PART_ORDER = ["section", "name", "source_arcs", "step", "arcs"]


class _Section(IntEnum):
    HEAD = 0
    APPLICATIONS = 1
    BEFORE_ITEMS = 2
    ITEMS = 3
    BEFORE_RULES = 4
    RULES = 5
    BEFORE_VALUE_MAPS = 6
    VALUE_MAPS = 7
    TAIL = 8


def render_document_parts(
    headers: DataFrame, content: TemplateContent, options: TemplateOptions, now: int
) -> DataFrame:
    """Render each request's document as `text` parts, to be sorted by `PART_ORDER`.

    Parts are rendered once per node or root. Requests for the same root differ only in their
    connection settings, which are inserted between a part's `opening` and `closing`.
    """
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    parts_by_root = reduce(
        union,
        [
            _render_application_parts(content),
            content.selection.join(
                _render_definition_parts(content.definitions), "source_oid"
            ),
            _render_value_map_parts(content),
        ],
    )
    # Salt the join to avoid skew when many requests share a root. Parts are distributed across the
    # root's salts first, and only then fan out to the requests with each salt.
    salt = F.pmod(F.hash("requestid"), F.lit(shuffle_partitions(headers.sparkSession)))
    connections = headers.select(
        "requestid",
        "root_oid",
        salt.alias("salt"),
        _render_polling_settings().alias("connection"),
    )
    salts = connections.groupBy("root_oid").agg(F.collect_set("salt").alias("salts"))
    text = F.concat_ws(
        "", "opening", F.when(F.col("is_polled"), F.col("connection")), "closing"
    )
    content_parts = (
        join_lookup(parts_by_root, salts, "root_oid")
        .withColumn("salt", F.explode("salts"))
        .join(connections, ["root_oid", "salt"])
        .select("requestid", *PART_ORDER, text.alias("text"))
    )
    parts = union(_render_skeleton_parts(headers, options, now), content_parts)
    return parts.withColumn("text", concat_parts(F.col("text"), "\n"))


def count_elements(lines: DataFrame) -> DataFrame:
    """Return each document's template name and element counts from its (requestid, value) lines."""
    line = F.col("value")
    name = F.when(
        line.startswith("<name>"), unescape_xml(F.regexp_extract(line, ">([^<]*)", 1))
    )
    counts = (
        F.count_if(line.startswith(f"<{tag}>")).alias(n)
        for n, tag in COUNTED_TAGS.items()
    )
    # Group by name first so that the pass over all lines can use a hash aggregation.
    return (
        lines.groupBy("requestid", name.alias("name"))
        .agg(*counts)
        .groupBy("requestid")
        .agg(
            F.max("name").alias("template_name"),
            *(F.sum(n).alias(n) for n in COUNTED_TAGS),
        )
    )


def _render_skeleton_parts(
    headers: DataFrame, options: TemplateOptions, now: int
) -> DataFrame:
    """Render each document's header, footer and the markup between its element lists."""
    name = escape_xml(F.col("template_name"))
    groups = element(
        "groups", element("group", element("name", escape_xml(options.group)))
    )
    date = datetime.fromtimestamp(now, UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    macros = F.transform(
        "macros",
        lambda m: element(
            "macro", elements({"macro": m["macro"], "value": escape_xml(m["value"])})
        ),
    )
    lines_by_section = {
        _Section.HEAD: [
            DECLARATION,
            f"<{options.root_tag}>",
            elements({"version": FORMAT_VERSION, "date": date}),
            groups,
            "<templates><template>",
            element("template", name),
            element("name", name),
            element("description", "Generated from ", escape_xml(F.col("root_oid"))),
            groups,
            "<applications>",
        ],
        _Section.BEFORE_ITEMS: ["</applications>", "<items>"],
        _Section.BEFORE_RULES: ["</items>", "<discovery_rules>"],
        _Section.BEFORE_VALUE_MAPS: [
            "</discovery_rules>",
            "<macros>",
            macros,
            "</macros>",
            "</template></templates>",
            "<triggers/><graphs/>",
            "<value_maps>",
        ],
        _Section.TAIL: ["</value_maps>", f"</{options.root_tag}>"],
    }
    parts = (
        F.struct(
            F.lit(section.value).alias("section"),
            F.concat_ws("\n", *map(F.lit, lines)).alias("text"),
        )
        for section, lines in lines_by_section.items()
    )
    return headers.select("requestid", F.inline(F.array(*parts)))


def _render_application_parts(content: TemplateContent) -> DataFrame:
    names = content.by_root().select("root_oid", F.col("application").alias("name"))
    return (
        names.dropna()
        .distinct()
        .withColumn("section", F.lit(_Section.APPLICATIONS.value))
        .withColumn("opening", _render_application(F.col("name")))
    )


def _render_value_map_parts(content: TemplateContent) -> DataFrame:
    def render_mapping(entry: Column) -> Column:
        fields = {
            "value": number_to_text(entry["value"]),
            "newvalue": escape_xml(entry["key"]),
        }
        return element("mapping", elements(fields))

    mappings = F.array_join(
        F.transform(F.sort_array(F.map_entries("enums")), render_mapping), ""
    )
    value_map = elements({"name": escape_xml(F.col("valuemap")), "mappings": mappings})
    return deduplicate_value_maps(content.by_root(), scope=["root_oid"]).select(
        "root_oid",
        F.col("valuemap").alias("name"),
        F.lit(_Section.VALUE_MAPS.value).alias("section"),
        element("value_map", value_map).alias("opening"),
    )


def _render_definition_parts(definitions: DataFrame) -> DataFrame:
    """Render one part per definition, plus a closing part after each rule's prototypes."""

    def make_part(
        step: int, opening: str, *closing: Column | str, is_polled: bool = True
    ) -> Column:
        return F.struct(
            F.lit(step).alias("step"),
            F.lit(opening).alias("opening"),
            F.lit(is_polled).alias("is_polled"),
            concat_parts(*closing).alias("closing"),
        )

    kind, fields = F.col("kind"), F.col("fields")
    item = make_part(0, "<item>", fields, "</item>")
    trap = make_part(
        0, "<item>", elements(TRAP_CONNECTION), fields, "</item>", is_polled=False
    )
    rule = make_part(0, "<discovery_rule>", fields, "<item_prototypes>")
    prototype = make_part(
        1, "<item_prototype>", fields, "<application_prototypes/></item_prototype>"
    )
    rule_end = make_part(2, "</item_prototypes>", "</discovery_rule>", is_polled=False)
    parts = (
        F.when(kind == "item", F.array(item))
        .when(kind == "trap", F.array(trap))
        .when(kind == "rule", F.array(rule, rule_end))
        .otherwise(F.array(prototype))
    )
    is_item = kind.isin("item", "trap")
    return definitions.withColumn("fields", _fields()).select(
        "source_oid",
        F.when(is_item, _Section.ITEMS.value)
        .otherwise(_Section.RULES.value)
        .alias("section"),
        oids.arcs(F.col("source_oid")).alias("source_arcs"),
        oids.arcs(F.col("oid")).alias("arcs"),
        F.inline(parts),
    )


def _fields() -> Column:
    """Render the elements of a definition that are the same in every template."""
    kind, value_map = F.col("kind"), F.col("valuemap")
    common = {
        "name": escape_xml(F.col("name")),
        "key": escape_xml(F.col("item_key")),
        "snmp_oid": escape_xml(F.coalesce("snmp_oid", "expression")),
        "delay": number_to_text(F.col("delay")),
        "status": number_to_text(F.col("status")),
        "description": escape_xml(F.col("description")),
    }
    storage = {
        **{
            name: number_to_text(F.col(name))
            for name in ("history", "trends", "value_type")
        },
        **{
            name: number_to_text(F.zeroifnull(name)) for name in ("delta", "multiplier")
        },
        "formula": F.coalesce("formula", F.lit(NO_FACTOR)),
        "units": escape_xml(F.col("units")),
        "valuemap": F.when(value_map.isNull(), "").otherwise(
            element("name", escape_xml(value_map))
        ),
        "logtimefmt": F.when(kind == "trap", TRAP_TIME_FORMAT).otherwise(""),
        "applications": _render_application(F.col("application")),
    }
    discovery = {
        "lifetime": number_to_text(F.col("lifetime")),
        "filter": elements(NO_FILTER),
    }
    rule_xml = elements(discovery | UNUSED_PROTOTYPE_FIELDS)
    item_xml = elements(storage | UNUSED_STORAGE_FIELDS)
    kind_specific_xml = F.when(kind == "rule", rule_xml).otherwise(item_xml)
    return F.concat(elements(common | UNUSED_ACCESS_FIELDS), kind_specific_xml)


def _render_application(name: Column) -> Column:
    return element("application", element("name", escape_xml(name)))


def _render_polling_settings() -> Column:
    """Render a request's SNMP connection settings. Credentials appear only as macro references."""
    is_v3 = F.col("snmp_version") == 3

    def macro_or_empty(condition: Column, macro: str) -> Column:
        return F.when(condition, macro).otherwise("")

    return elements(
        {
            "type": number_to_text(F.col("item_type")),
            "port": "{$SNMP_PORT}",
            "snmp_community": macro_or_empty(~is_v3, "{$SNMP_COMMUNITY}"),
            "snmpv3_securityname": macro_or_empty(is_v3, "{$SNMP_USER}"),
            "snmpv3_contextname": macro_or_empty(is_v3, "{$SNMP_CONTEXT}"),
            "snmpv3_securitylevel": number_to_text(F.col("level_code")),
            "snmpv3_authprotocol": number_to_text(F.col("auth_code")),
            "snmpv3_authpassphrase": macro_or_empty(is_v3, "{$SNMP_AUTHPASS}"),
            "snmpv3_privprotocol": number_to_text(F.col("priv_code")),
            "snmpv3_privpassphrase": macro_or_empty(is_v3, "{$SNMP_PRIVPASS}"),
        }
    )
