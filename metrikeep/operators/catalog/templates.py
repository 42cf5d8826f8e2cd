"""Build monitoring templates by walking the catalog from each requested root."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.functions.oids import with_leading_dot
from metrikeep.functions.text import ascii_lower, concat_parts, map_lookup
from metrikeep.operators.catalog import definitions
from metrikeep.operators.catalog.definitions import ItemOptions
from metrikeep.operators.catalog.tree import ancestry, oid_paths, walk_from
from metrikeep.operators.requests import filter_requests_by_action
from metrikeep.sources.scratch import SaveFn, materialize

# Lowercase SNMPv3 settings mapped to their codes. The first entry of each mapping is the default.
SECURITY_LEVELS = {"noauthnopriv": 0, "authnopriv": 1, "authpriv": 2}
AUTH_PROTOCOLS = {"md5": 0, "sha": 1}
PRIVACY_PROTOCOLS = {"des": 0, "aes": 1}


@dataclass(frozen=True)
class TemplateOptions:
    """Defaults for all templates. Passphrases are omitted because templates never contain them."""

    items: ItemOptions = ItemOptions()
    group: str = "Templates"
    port: int = 161
    community: str = "public"
    user: str = ""
    context: str = ""
    root_tag: str = "export"


class TemplateContent(NamedTuple):
    """The content of the templates. Each node is defined once, even if several roots select it."""

    selection: DataFrame
    definitions: DataFrame
    columns: DataFrame

    def by_root(self) -> DataFrame:
        return self.selection.join(self.definitions, "source_oid")

    def warnings(self) -> DataFrame:
        """Return (oid, warning) for unknown types and empty or unconventionally named tables."""
        type_warnings = definitions.type_warnings(self.definitions)
        return type_warnings.unionByName(definitions.table_warnings(self.columns))


def validate_requests(
    requests: DataFrame, nodes: DataFrame, options: TemplateOptions = TemplateOptions()
) -> DataFrame:
    """Add a `verdict` to each template request and, if it is `ok`, the codes for its settings."""
    version = F.col("snmp_version")

    def encode_setting(col_name: str, mapping: dict[str, int]) -> Column:
        value = F.coalesce(ascii_lower(F.col(col_name)), F.lit(next(iter(mapping))))
        return F.when(version == 3, map_lookup(mapping, value)).otherwise(0)

    checks = [
        (
            "item_type",
            map_lookup(codes.ITEM_TYPE_BY_SNMP_VERSION, version),
            "bad_version",
        ),
        ("level_code", encode_setting("sec_level", SECURITY_LEVELS), "bad_level"),
        ("auth_code", encode_setting("auth_protocol", AUTH_PROTOCOLS), "bad_auth"),
        (
            "priv_code",
            encode_setting("priv_protocol", PRIVACY_PROTOCOLS),
            "bad_privacy",
        ),
    ]
    verdict = F.coalesce(
        *(F.when(code.isNull(), error) for _, code, error in checks),
        F.when(F.col("root_label").isNull(), "unknown_root"),
        F.lit("ok"),
    )
    roots = nodes.select("oid", "label", "module").toDF(
        "root_oid", "root_label", "root_module"
    )
    return (
        filter_requests_by_action(requests, "template")
        .withColumn("root_oid", with_leading_dot(F.col("root_oid")))
        .fillna(options.items.snmp_version, "snmp_version")
        .join(roots, "root_oid", "left")
        .withColumn("verdict", verdict)
        .withColumns(
            {name: F.when(F.col("verdict") == "ok", code) for name, code, _ in checks}
        )
    )


def build_template_headers(
    valid_requests: DataFrame,
    nodes: DataFrame,
    ancestors: DataFrame,
    options: TemplateOptions,
) -> DataFrame:
    """Add the final `template_name` and `macros` to requests. `ancestors` comes from `ancestry`."""
    is_v3 = F.col("snmp_version") == 3

    def build_macros(macros: dict[str, Column | str]) -> Column:
        names = F.array(*map(F.lit, macros))
        values = F.array(*map(F.lit, macros.values()))
        return F.arrays_zip(names.alias("macro"), values.alias("value"))

    common_macros = {
        "{$OID}": F.col("root_oid"),
        "{$OID_PATH}": F.col("root_path"),
        "{$OID_MOD}": F.col("root_module"),
        "{$SNMP_PORT}": str(options.port),
    }
    v3_macros = {
        "{$SNMP_USER}": options.user,
        "{$SNMP_CONTEXT}": options.context,
        "{$SNMP_AUTHPASS}": "",
        "{$SNMP_PRIVPASS}": "",
    }
    community_macros = {"{$SNMP_COMMUNITY}": options.community}
    default_name = concat_parts(
        "Template SNMP ",
        F.col("root_module"),
        " - ",
        F.col("root_label"),
        F.when(is_v3, " v3").otherwise(""),
    )
    paths = oid_paths(nodes, ancestors)
    return valid_requests.join(
        paths.select("oid", "path").toDF("root_oid", "root_path"), "root_oid"
    ).withColumns(
        {
            "template_name": F.coalesce(
                F.nullif("template_name", F.lit("")), default_name
            ),
            "macros": F.when(is_v3, build_macros(common_macros | v3_macros)).otherwise(
                build_macros(common_macros | community_macros)
            ),
        }
    )


def build_template_content(
    valid_requests: DataFrame,
    nodes: DataFrame,
    ancestors: DataFrame,
    options: TemplateOptions,
    save: SaveFn = lambda df, _: df,
) -> TemplateContent:
    """Walk from the requested roots and define each item, trap, rule and prototype (`kind`).

    The selected nodes are materialized because every kind is derived from them. If the definitions
    will be read more than once, pass `save` to persist all kinds in a single table.
    """
    visited = walk_from(nodes, valid_requests, ancestors)
    visited = materialize(
        visited.select("root_oid", "oid", "node_class", "application"), "walk"
    )
    selected = materialize(
        nodes.join(visited.drop("root_oid").distinct(), "oid"), "selected"
    )
    columns = definitions.table_columns(selected, nodes)
    definitions_by_kind = {
        "item": definitions.scalar_items(selected, options.items),
        "trap": definitions.trap_items(selected, nodes, options.items),
        "rule": definitions.discovery_rules(columns, options.items),
        "prototype": definitions.item_prototypes(columns, options.items),
    }
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    tagged_dfs = (
        df.withColumn("kind", F.lit(kind)) for kind, df in definitions_by_kind.items()
    )
    all_definitions = save(reduce(union, tagged_dfs), "definitions")
    selection = visited.select("root_oid", F.col("oid").alias("source_oid"))
    return TemplateContent(selection, all_definitions, columns)


def assemble_templates(
    requests: DataFrame, nodes: DataFrame, options: TemplateOptions = TemplateOptions()
) -> DataFrame:
    """Return one row per valid request with the template's applications, keys and macros."""
    valid_requests = validate_requests(requests, nodes, options).where(
        F.col("verdict") == "ok"
    )
    ancestors = ancestry(nodes, nodes)

    def collect_keys(*kinds: str) -> Column:
        return F.collect_list(F.when(F.col("kind").isin(*kinds), F.col("item_key")))

    aggregations = {
        "applications": F.collect_set("application"),
        "item_keys": collect_keys("item", "trap"),
        "rule_keys": collect_keys("rule"),
        "prototype_keys": collect_keys("prototype"),
    }
    root_summaries = (
        build_template_content(valid_requests, nodes, ancestors, options)
        .by_root()
        .groupBy("root_oid")
        .agg(
            *(
                F.sort_array(agg_expr).alias(name)
                for name, agg_expr in aggregations.items()
            )
        )
    )
    return (
        build_template_headers(valid_requests, nodes, ancestors, options)
        .join(root_summaries, "root_oid", "left")
        .select(
            "requestid",
            F.lit(options.group).alias("group_name"),
            *(F.coalesce(name, F.array()).alias(name) for name in aggregations),
            F.transform(
                "macros", lambda m: concat_parts(m["macro"], "=", m["value"])
            ).alias("macros"),
        )
    )
