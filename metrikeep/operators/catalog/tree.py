"""Tree operations on the OID catalog.

An OID contains the OIDs of all its ancestors as prefixes, so no recursion or iteration is needed:
each node is joined to its prefixes once, regardless of depth. Prefixes near the root are shared by
nearly every OID, which makes them skewed join keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrikeep.functions import oids
from metrikeep.functions.text import is_non_empty, concat_parts, null_to_empty
from metrikeep.operators.skew import join_lookup
from metrikeep.session import shuffle_partitions
from metrikeep.sources.scratch import materialize

TRAP_TYPES = ("NOTIF", "TRAP")
READABLE_ACCESS = ("ReadOnly", "ReadWrite")
NO_ACCESS = "NoAccess"
OBSOLETE = "Obsolete"


def is_trap() -> Column:
    return null_to_empty(F.col("type")).isin(*TRAP_TYPES)


def has_current_status() -> Column:
    return F.col("status").isNotNull() & (F.col("status") != OBSOLETE)


def is_current() -> Column:
    """Whether a node is a trap or a non-obsolete object. Excludes branches, which have no status."""
    return is_trap() | has_current_status()


def is_readable() -> Column:
    """Whether a node has a current, typed value that can be polled."""
    has_read_access = null_to_empty(F.col("access")).isin(*READABLE_ACCESS)
    return has_current_status() & is_non_empty(F.col("type")) & has_read_access


def match_longest_prefix(
    df: DataFrame, nodes: DataFrame, proper: bool = False
) -> DataFrame:
    """Return (oid, node_oid), matching each distinct `oid` in `df` to its longest prefix in `nodes`.

    Prefixes match on whole arcs only. With `proper`, the prefix must be shorter than the OID.
    Unmatched OIDs are dropped.
    """
    return (
        explode_prefixes(df, proper)
        .transform(
            join_lookup,
            nodes.select(F.col("oid").alias("prefix")),
            "prefix",
            "left_semi",
        )
        .groupBy("oid")
        .agg(oids.prefix(F.col("oid"), F.max("level")).alias("node_oid"))
    )


def explode_prefixes(
    df: DataFrame, proper: bool = False, from_level: Column | int = 1
) -> DataFrame:
    """Return one (oid, level, prefix) row per prefix of each distinct `oid` in `df`."""
    max_level = oids.level(F.col("oid")) - int(proper)
    levels = F.when(max_level >= from_level, F.sequence(F.lit(from_level), max_level))
    # OIDs compress so well that Spark would otherwise run the explode in very few tasks. Spark
    # also optimizes away a repartition whose partition count matches that of the previous step.
    num_partitions = 2 * shuffle_partitions(df.sparkSession)
    return (
        df.select("oid")
        .distinct()
        .repartition(num_partitions, "oid")
        .withColumn("levels", levels)
        .select("oid", F.explode("levels").alias("level"))
        .withColumn("prefix", oids.prefix(F.col("oid"), F.col("level")))
    )


def ancestry(children: DataFrame, nodes: DataFrame) -> DataFrame:
    """Summarize the ancestor chain starting at each distinct `parent_oid` in `children`.

    This is computed per parent because siblings share ancestors and most nodes are leaves.
    `top_level` is where the chain ends: at a root node, or just below a missing node, which may be
    the parent itself. `labels` lists the chain's labels top-down. The result is materialized for
    reuse.
    """
    level, label = F.col("level"), F.col("label")
    node_lookup = nodes.select(
        F.col("oid").alias("prefix"),
        label,
        F.col("parent_oid").isNull().alias("is_top"),
        is_current().alias("is_current"),
    )
    chain_end = F.when(label.isNull(), level + 1).when(F.col("is_top"), level)
    chain_labels = F.filter(
        "labels", lambda ancestor: ancestor["level"] >= F.col("top_level")
    )
    ancestors = (
        explode_prefixes(children.select(F.col("parent_oid").alias("oid")))
        .transform(join_lookup, node_lookup, "prefix", "left")
        .groupBy(F.col("oid").alias("parent_oid"))
        .agg(
            F.max(chain_end.otherwise(1)).alias("top_level"),
            F.max(F.when(F.col("is_current"), level)).alias("last_current_level"),
            F.collect_list(F.struct(level, label)).alias("labels"),
        )
        .withColumn("labels", F.sort_array(chain_labels)["label"])
    )
    return materialize(ancestors, "ancestry")


def oid_paths(nodes: DataFrame, ancestors: DataFrame | None = None) -> DataFrame:
    """Return each node's dotted label path from the root of its tree.

    If `nodes` is a subset of the catalog, pass its `ancestry` as `ancestors`.
    """
    ancestors = ancestry(nodes, nodes) if ancestors is None else ancestors
    node_level = oids.level(F.col("oid"))
    top_level = F.coalesce("top_level", node_level)
    return join_lookup(nodes, ancestors, "parent_oid", "left").select(
        "oid",
        F.concat_ws(".", "labels", "label").alias("path"),
        (node_level - top_level + 1).alias("depth"),
        oids.prefix(F.col("oid"), top_level).alias("top_oid"),
    )


def classify(nodes: DataFrame) -> DataFrame:
    """Add `is_current`, `n_children` and a `node_class` of trap, scalar, table or other.

    The parser does not mark tables, so they are inferred: a table is an inaccessible node whose
    only child, its row, is also inaccessible and has an index.
    """
    is_inaccessible = F.col("access") == NO_ACCESS
    child_stats = nodes.groupBy(F.col("parent_oid").alias("oid")).agg(
        F.count("*").alias("n_children"),
        F.bool_or(is_inaccessible & (F.array_size("indexes") > 0)).alias("has_row"),
    )
    is_table = (
        is_current() & is_inaccessible & (F.col("n_children") == 1) & F.col("has_row")
    )
    node_class = (
        F.when(is_trap(), "trap")
        .when(is_readable(), "scalar")
        .when(is_table, "table")
        .otherwise("other")
    )
    return nodes.join(child_stats, "oid", "left").select(
        *nodes.columns,
        is_current().alias("is_current"),
        node_class.alias("node_class"),
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
    )


def walk_catalog(nodes: DataFrame) -> DataFrame:
    """Return the traps, scalars and tables reached by a top-down walk, with their `application`.

    The walk stops at current nodes, so their descendants are excluded.
    """
    candidates = _get_walk_candidates(nodes, ancestry(nodes, nodes))
    return candidates.where(F.col("entry_level") == F.col("top_level"))


def walk_from(
    nodes: DataFrame, roots: DataFrame, ancestors: DataFrame | None = None
) -> DataFrame:
    """Like `walk_catalog`, but walk from each `root_oid` in `roots` and tag the rows with it.

    Pass `ancestors` to reuse a precomputed `ancestry` of all nodes.
    """
    root_levels = F.sequence("entry_level", oids.level(F.col("oid")))
    return (
        _get_walk_candidates(
            nodes, ancestry(nodes, nodes) if ancestors is None else ancestors
        )
        .withColumn("root_level", F.explode(root_levels))
        .withColumn("root_oid", oids.prefix(F.col("oid"), F.col("root_level")))
        .join(roots, "root_oid", "left_semi")
        .drop("root_level")
    )


def subtree_sizes(nodes: DataFrame) -> DataFrame:
    """Return descendant counts and subtree height for each non-leaf node."""
    # Pre-aggregate siblings so that only internal nodes are exploded to their ancestors.
    child_counts = nodes.groupBy("parent_oid", "module").agg(
        F.count("*").alias("n_descendants"),
        F.count_if(is_trap()).alias("n_traps"),
        F.count_if(F.col("status") == OBSOLETE).alias("n_obsolete"),
    )
    parent_level = oids.level(F.col("parent_oid"))
    return (
        child_counts.join(ancestry(nodes, nodes), "parent_oid")
        .where(F.col("top_level") <= parent_level)
        .withColumn("level", F.explode(F.sequence("top_level", parent_level)))
        .withColumn("height", parent_level + 1 - F.col("level"))
        .groupBy(oids.prefix(F.col("parent_oid"), F.col("level")).alias("oid"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_descendants", "n_traps", "n_obsolete")
            ),
            F.count_distinct("module").alias("n_modules"),
            F.max("height").alias("height"),
        )
    )


def _get_walk_candidates(nodes: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Return traps, scalars and tables with the shallowest level from which a walk reaches them."""
    parents = ancestors.withColumn(
        "parent_label", F.try_element_at("labels", F.lit(-1))
    ).drop("labels")
    top_level = F.coalesce("top_level", oids.level(F.col("oid")))
    return (
        classify(nodes)
        .where(F.col("node_class") != "other")
        .transform(join_lookup, parents, "parent_oid", "left")
        .select(
            *nodes.columns,
            "node_class",
            concat_parts(
                F.col("module"), "::", null_to_empty(F.col("parent_label"))
            ).alias("application"),
            top_level.alias("top_level"),
            F.greatest(top_level, F.col("last_current_level") + 1).alias("entry_level"),
        )
    )
