"""Jobs that generate stored definitions and template documents from the OID catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrikeep.functions.oids import with_leading_dot
from metrikeep.functions.text import concat_parts
from metrikeep.operators.catalog import definitions, template_xml, templates
from metrikeep.operators.catalog.definitions import ItemOptions
from metrikeep.operators.catalog.templates import TemplateOptions
from metrikeep.operators.catalog.tree import ancestry, walk_catalog, walk_from
from metrikeep.operators.requests import filter_requests_by_action
from metrikeep.session import run_in_parallel, logger, create_small_dataframe
from metrikeep.sources.database import Database
from metrikeep.sources.documents import update_document_manifest, write_documents
from metrikeep.sources.location import Location
from metrikeep.sources.scratch import materialize


def select_subtrees(source: Database, target: Database) -> DataFrame:
    """Return the nodes walked from each requested root. Write missing roots to `unknown_roots`."""
    requests, nodes = source.read_all("admin_requests", "mib_nodes")
    root_oid = with_leading_dot(F.col("root_oid")).alias("root_oid")
    roots = (
        filter_requests_by_action(requests, "template")
        .select(root_oid)
        .dropna()
        .distinct()
    )
    unknown_roots = roots.join(nodes, F.col("root_oid") == F.col("oid"), "left_anti")
    target.store_findings(
        "unknown_roots", unknown_roots, "some requested roots are not in the catalog"
    )
    return walk_from(nodes, roots)


def define_items(
    source: Database, target: Database, options: ItemOptions = ItemOptions()
) -> DataFrame:
    """Write one item per catalog scalar to `item_definitions` and return the stored rows.

    Items with an unmapped type are reported in `type_warnings`.
    """
    items = definitions.scalar_items(walk_catalog(source.read("mib_nodes")), options)
    stored_items = target.store("item_definitions", items)
    warnings = definitions.type_warnings(stored_items)
    target.store_findings("type_warnings", warnings, "some items have no value type")
    return stored_items


def define_discovery_rules(
    source: Database, target: Database, options: ItemOptions = ItemOptions()
) -> DataFrame:
    """Return one discovery rule per catalog table.

    Empty or unusually named tables are reported in `table_warnings`.
    """
    nodes = source.read("mib_nodes")
    columns = definitions.table_columns(walk_catalog(nodes), nodes)
    warnings = definitions.table_warnings(columns)
    target.store_findings(
        "table_warnings", warnings, "some tables are empty or unusually named"
    )
    return definitions.discovery_rules(columns, options)


def export_templates(
    source: Database,
    target: Database,
    now: int,
    options: TemplateOptions = TemplateOptions(),
) -> DataFrame:
    """Write or overwrite `<target>/templates/<requestid>.xml` for each valid request.

    The `template_files` manifest tracks current and superseded documents. Invalid requests are
    written to `rejected_template_requests` and catalog warnings to `template_warnings`. Returns
    each current document's name and element counts, read back from the written files.
    """
    requests, nodes = source.read_all("admin_requests", "mib_nodes")
    validated, ancestors = run_in_parallel(
        source.spark,
        [
            lambda: materialize(
                templates.validate_requests(requests, nodes, options), "requests"
            ),
            lambda: ancestry(nodes, nodes),
        ],
    )
    valid = validated.where(F.col("verdict") == "ok")
    rejected = validated.where(F.col("verdict") != "ok").select(
        "requestid", "root_oid", "verdict"
    )
    template_dir = target.location / "templates"
    path_col = concat_parts(F.col("requestid").cast("string"), ".xml").alias("path")
    content, headers, *_ = run_in_parallel(
        source.spark,
        [
            lambda: templates.build_template_content(
                valid, nodes, ancestors, options, materialize
            ),
            lambda: materialize(
                templates.build_template_headers(valid, nodes, ancestors, options),
                "heads",
            ),
            lambda: update_document_manifest(
                target, "template_files", valid.select("requestid", path_col)
            ),
            lambda: target.store_findings(
                "rejected_template_requests", rejected, "some requests were rejected"
            ),
        ],
    )

    def write_templates() -> int:
        parts = template_xml.render_document_parts(headers, content, options, now)
        return write_documents(
            parts.select("*", path_col), template_dir, template_xml.PART_ORDER
        )

    def write_warnings() -> None:
        target.store_findings(
            "template_warnings", content.warnings(), "some nodes are doubtful"
        )

    n_documents, _ = run_in_parallel(source.spark, [write_templates, write_warnings])
    logger.info("wrote %d templates to %s", n_documents, template_dir)
    return template_xml.count_elements(_read_template_lines(template_dir)).join(
        valid, "requestid", "left_semi"
    )


def _read_template_lines(template_dir: Location) -> DataFrame:
    """Read all templates as one row per line, with `requestid` parsed from the file name."""
    if not template_dir.exists():
        return create_small_dataframe(
            template_dir.spark, [], "requestid BIGINT, value STRING"
        )
    lines = template_dir.spark.read.text(
        template_dir.literal, lineSep="\n", pathGlobFilter="*.xml"
    )
    requestid = F.substring_index("_metadata.file_name", ".", 1).try_cast("bigint")
    return lines.withColumn("requestid", requestid)
