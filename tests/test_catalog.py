"""Tests for definitions generated from the MIB catalog and for XML template export."""

from __future__ import annotations

from collections import Counter
from xml.etree import ElementTree

from metrikeep.functions.catalog import TRUE_KILO_FACTOR
from metrikeep.jobs import catalog
from metrikeep.operators.catalog import definitions, templates, tree
from metrikeep.operators.catalog.definitions import ItemOptions
from metrikeep.operators.catalog.templates import TemplateOptions, assemble_templates
from metrikeep.plans.catalog import select_subtree
from metrikeep.sources.database import Database
from metrikeep.sources.scratch import materialize
from tests.building import (
    NOW,
    make_dataframe,
    node,
    collect_sorted_rows,
    scalar,
    make_table_nodes,
    collect_sorted_values,
)


def test_traversal_descends_into_obsolete_but_not_current_branches(
    spark, database, caplog
):
    branches = [
        node(".1"),
        node(".1.2", status="Current"),
        node(".1.20", status="Obsolete"),
    ]
    requests = [
        {"action": "template", "root_oid": oid}
        for oid in ("1", ".1.2", ".1.2.1", ".1.9")
    ]
    nodes = [*branches, scalar(".1.2.1"), scalar(".1.20.1")]
    source = database(mib_nodes=nodes, admin_requests=requests)
    assert collect_sorted_values(
        tree.walk_catalog(source.read("mib_nodes")), "oid"
    ) == [".1.20.1"]
    subtree_df = select_subtree(spark, source.location.path)
    assert collect_sorted_rows(subtree_df, "root_oid", "oid") == [
        (".1", ".1.20.1"),
        (".1.2.1", ".1.2.1"),
    ]
    assert "not in the catalog" in caplog.text and ".1.9" in caplog.text


def test_derives_units_for_counters_gauges_and_ticks():
    cases = {
        ("COUNTER64", "octets"): ("Bps", "1"),
        ("COUNTER", "pkts/s"): ("pkts/sec/sec", "1"),
        ("COUNTER", None): ("/sec", "1"),
        ("GAUGE", "Seconds"): ("Seconds", "1"),
        ("GAUGE", "KB"): ("B", ".001"),
        ("TICKS", "percent"): ("uptime", ".01"),
    }
    nodes_df = make_dataframe(
        "mib_nodes", *(node(f".{n}", type=t, units=u) for n, (t, u) in enumerate(cases))
    )
    assert [
        row[1:3] for row in collect_sorted_rows(definitions.item_units(nodes_df))
    ] == list(cases.values())
    corrected_df = definitions.item_units(
        nodes_df, ItemOptions(kilo_factor=TRUE_KILO_FACTOR)
    )
    assert collect_sorted_rows(corrected_df)[4] == (".4", "B", "1000", 1, 0)


def test_define_items_applies_options_and_logs_unknown_types(database, caplog):
    db = database(
        mib_nodes=[scalar(".1", type="WHAT", description=b" a\nb\n   c\xff ")]
    )
    options = ItemOptions(snmp_version=3, enabled=True, delay=5, history=1, trends=2)
    columns = (
        "value_type",
        "description",
        "type",
        "status",
        "delay",
        "history",
        "trends",
    )
    assert collect_sorted_rows(catalog.define_items(db, db, options), *columns) == [
        (None, "ab c\N{REPLACEMENT CHARACTER}", 6, 0, 5, 1, 2)
    ]
    assert "unknown type WHAT" in caplog.text


def test_discovery_rule_skips_column_over_length_limit_and_includes_later_columns(
    database,
):
    columns = [
        scalar(".1.1.1", "xId"),
        scalar(".1.1.2", "x" * 230),
        scalar(".1.1.10", "xDescr"),
    ]
    nodes = [
        *make_table_nodes(".1"),
        *columns,
        *make_table_nodes(".2"),
        node(".2.1.1"),
        *make_table_nodes(".3"),
    ]
    rules_df = catalog.define_discovery_rules(database(mib_nodes=nodes), database())
    assert collect_sorted_rows(rules_df, "source_oid", "expression", "n_skipped") == [
        (".1", "discovery[{#SNMPVALUE},.1.1.10,{#XID},.1.1.1,{#XDESCR},.1.1.10]", 1),
        (".2", "discovery]", 0),
    ]


def fields(element: ElementTree.Element, *paths: str) -> tuple:
    return tuple(element.findtext(path) for path in paths)


def test_exports_complete_template_xml(database, tmp_path):
    nodes = [
        node(".1", "top"),
        scalar(".1.1", "state", enums={"up": 1, "a<b": 2}, description=b"x & y\x01"),
        node(".1.2", "alarm", type="NOTIF", varbinds=["state"]),
        *make_table_nodes(".1.3"),
        scalar(".1.3.1.1", "octets", type="COUNTER64", units="kb"),
        *make_table_nodes(".1.4"),
        scalar(".1.5", type="WHAT"),
    ]
    request = {
        "action": "template",
        "root_oid": ".1",
        "snmp_version": 3,
        "sec_level": "authPriv",
    }
    db = database(
        mib_nodes=nodes, admin_requests=[request, request | {"priv_protocol": "3des"}]
    )
    catalog.export_templates(db, db, NOW - 60)
    catalog.export_templates(
        db, db, NOW, TemplateOptions(group="A&B", root_tag="bundle")
    )

    assert [path.name for path in (tmp_path / "db/templates").iterdir()] == ["1.xml"]
    document = ElementTree.parse(tmp_path / "db/templates/1.xml").getroot()
    assert document.tag == "bundle" and not any(
        element.attrib for element in document.iter()
    )
    assert fields(document, "version", "date") == ("3.0", "2024-02-05T12:00:00Z")
    assert document.findtext("groups/group/name") == "A&B"
    mappings = document.findall(
        "value_maps/value_map[name='M::state']/mappings/mapping"
    )
    assert [fields(mapping, "value", "newvalue") for mapping in mappings] == [
        ("2", "a<b"),
        ("1", "up"),
    ]

    template = document.find("templates/template")
    assert template.findtext("name") == "Template SNMP M - top v3"
    assert template.findtext("macros/macro[macro='{$SNMP_PRIVPASS}']/value") == ""
    item, trap, _ = template.findall("items/item")
    assert fields(item, "key", "snmp_oid") == ("M.state", ".1.1.0")
    assert fields(item, "type", "snmpv3_securitylevel") == ("6", "2")
    assert fields(item, "valuemap/name", "applications/application/name") == (
        "M::state",
        "M::top",
    )
    assert item.findtext("description") == "x & y\N{REPLACEMENT CHARACTER}"
    assert trap.findtext("key") == r'snmptrap["\s\.1\.2\s"]'
    assert fields(trap, "type", "value_type", "port") == ("17", "2", "")
    assert trap.findtext("description").startswith(
        "Varbinds:\n0. state (INTEGER)\n      x & y"
    )

    (rule,) = template.findall("discovery_rules/discovery_rule")
    assert rule.findtext("snmp_oid") == "discovery[{#OCTETS},.1.3.1.1]"
    assert fields(rule, "delay", "lifetime") == ("3600", "30")
    (prototype,) = rule.findall("item_prototypes/item_prototype")
    assert prototype.findtext("key") == "octets[{#SNMPINDEX}]"
    assert fields(prototype, "units", "formula", "multiplier", "delta") == (
        "Bps",
        ".001",
        "1",
        "1",
    )

    assert collect_sorted_rows(db.read("rejected_template_requests")) == [
        (2, ".1", "bad_privacy")
    ]
    assert collect_sorted_rows(db.read("template_warnings")) == [
        (".1.4", "table has no columns"),
        (".1.5", "unknown type WHAT"),
    ]


def test_rerun_reports_stale_template_file_and_excludes_it_from_result(
    database, caplog
):
    request = {"action": "template", "root_oid": ".1"}
    for requests in ([request, request], [request]):
        db = database(mib_nodes=[scalar(".1")], admin_requests=requests)
        exported_df = catalog.export_templates(db, db, NOW)
    assert collect_sorted_values(exported_df, "requestid") == [1]
    assert "2.xml" in caplog.text and "1.xml" not in caplog.text
    assert collect_sorted_rows(db.read("template_files")) == [
        (1, "1.xml", True),
        (2, "2.xml", False),
    ]


def test_catalog_scans_are_shared_across_definition_kinds(unaided, database):
    nodes = [node(".1"), scalar(".1.1"), node(".1.2", type="NOTIF", varbinds=["value"])]
    nodes += [*make_table_nodes(".1.3"), scalar(".1.3.1.1")]
    nodes_df = Database(unaided, database(mib_nodes=nodes).location).read("mib_nodes")
    unaided.conf.set("spark.sql.shuffle.partitions", 2)
    rows_read = unaided.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    content = templates.build_template_content(
        unaided.sql("SELECT '.1' AS root_oid"),
        nodes_df.mapInArrow(count_rows, nodes_df.schema),
        tree.ancestry(nodes_df, nodes_df),
        TemplateOptions(),
        materialize,
    )
    assert collect_sorted_values(content.by_root(), "kind") == [
        "item",
        "prototype",
        "rule",
        "trap",
    ]
    assert rows_read.value / len(nodes) <= 9


def test_duplicate_and_incomplete_nodes_are_exported_as_is(database):
    duplicates = [
        scalar(".1.1", enums={"up": 1}),
        node(".1.2", type="NOTIF", varbinds=["value", None]),
        scalar(".1.3.1.1", "xDescr"),
    ]
    table_node, row_node = make_table_nodes(".1.4")
    incomplete = [
        table_node,
        row_node | {"oid": None},
        scalar(".1.5", None, module=None),
    ]
    nodes = [
        node(".1"),
        node(".1.2.1"),
        *make_table_nodes(".1.3"),
        node(".2"),
        *duplicates * 2,
        *incomplete,
    ]
    requests = [
        {"action": "template", "root_oid": oid} for oid in (".1", ".1.3", ".2", None)
    ]
    db = database(mib_nodes=nodes, admin_requests=requests)
    assert collect_sorted_rows(
        catalog.export_templates(db, db, NOW).drop("template_name")
    ) == [
        (1, 13, 1, 2, 1, 1, 5),
        (2, 0, 1, 2, 1, 0, 5),
        (3, 0, 0, 0, 0, 0, 5),
    ]
    assert collect_sorted_rows(db.read("template_warnings")) == [
        (".1.4", "table has no columns")
    ]
    assert collect_sorted_rows(db.read("rejected_template_requests")) == [
        (4, None, "unknown_root")
    ]


def test_all_catalog_warnings_are_stored(database):
    scalars = [scalar(f".1.{n}", type=f"ODD{n}") for n in range(7)]
    tables = [
        table_node for n in range(7) for table_node in make_table_nodes(f".2.{n}")
    ]
    requests = [{"action": "template", "root_oid": f"9.{n}"} for n in range(7)]
    db = database(mib_nodes=scalars + tables, admin_requests=requests)
    for job in (
        catalog.select_subtrees,
        catalog.define_items,
        catalog.define_discovery_rules,
    ):
        job(db, db)
    assert collect_sorted_values(db.read("unknown_roots"), "root_oid") == [
        f".9.{n}" for n in range(7)
    ]
    assert collect_sorted_values(db.read("type_warnings"), "oid") == [
        f".1.{n}" for n in range(7)
    ]
    assert collect_sorted_values(db.read("table_warnings"), "oid") == [
        f".2.{n}" for n in range(7)
    ]


def test_edge_case_xml_parses_and_matches_assembled_templates(
    spark, awkward_dir, tmp_path
):
    source = Database(spark, awkward_dir)
    catalog.export_templates(source, Database(spark, tmp_path), NOW)
    template_rows = assemble_templates(
        *source.read_all("admin_requests", "mib_nodes")
    ).collect()
    assert any(row.prototype_keys for row in template_rows)
    xpath_by_column = {
        "applications": "applications/application/name",
        "item_keys": "items/item/key",
        "rule_keys": "discovery_rules/discovery_rule/key",
        "prototype_keys": "discovery_rules/discovery_rule/item_prototypes/item_prototype/key",
    }
    for row in template_rows:
        document = ElementTree.parse(tmp_path / f"templates/{row.requestid}.xml")
        for column, path in xpath_by_column.items():
            elements = document.findall(f"templates/template/{path}")
            assert Counter(element.text for element in elements) == Counter(row[column])
