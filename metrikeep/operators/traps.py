"""Decode, translate and route SNMP traps. Rows with the same `trap_id` are duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.functions.text import is_non_empty, concat_parts
from metrikeep.functions.traps import is_unprintable, to_printable, sender_address
from metrikeep.operators.catalog.tree import match_longest_prefix
from metrikeep.operators.intervals import TrailingWindow
from metrikeep.operators.problems import problems_with_triggers
from metrikeep.operators.skew import join_lookup
from metrikeep.operators.timeline import PrecedingMax, RunningSum, Timeline
from metrikeep.sources.scratch import materialize

# The item that receives a host's traps when no other item matches.
FALLBACK_ITEM_KEY = "snmptrap.fallback"

# Matches a varbind value such as `INTEGER: 2`.
CODED_VALUE_PATTERN = r"\A[A-Za-z0-9_-]+: (-?[0-9]+)\z"

MICROS_PER_SECOND = 1_000_000


def select_arrivals(traps: DataFrame) -> DataFrame:
    """Select (trap_id, address, received_at, varbinds) for every row, including duplicates."""
    return traps.select(
        "trap_id", sender_address().alias("address"), "received_at", "varbinds"
    )


def normalize_traps(traps: DataFrame) -> DataFrame:
    """Return one row per trap and header field, with the value as text and the sender's address."""
    return (
        traps.select("trap_id", "pdu")
        .dropDuplicates(["trap_id"])
        .withColumn("address", sender_address())
        .select("trap_id", "address", F.explode("pdu").alias("pdu_key", "raw"))
        .select(
            "trap_id",
            "pdu_key",
            "address",
            to_printable(F.col("raw")).alias("pdu_value"),
            is_unprintable(F.col("raw")).alias("is_hex"),
        )
    )


def translate_varbinds(traps: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one row per trap and varbind, with its catalog node.

    Coded values have their enum label appended, e.g. `INTEGER: 2 (down)`.
    """
    varbinds = _explode_varbinds(traps)
    resolved = _resolve_varbinds(
        varbinds, materialize(match_longest_prefix(varbinds, nodes), "oid-nodes"), nodes
    )
    value = _with_label(F.col("value"), F.col("label")).alias("value")
    return resolved.select(
        "trap_id", "pos", "oid", "node_oid", "label", value
    ).distinct()


def with_translated_varbinds(traps: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return `traps` with enum labels appended to the values in `varbinds`.

    Only coded values are extracted and looked up, which avoids reassembling the traps.
    """
    coded = _explode_varbinds(traps).where(F.col("value").rlike(CODED_VALUE_PATTERN))
    labels = (
        _resolve_varbinds(coded, match_longest_prefix(coded, nodes), nodes)
        .where(F.col("label").isNotNull())
        .groupBy("trap_id")
        .agg(
            F.map_from_entries(F.collect_set(F.struct("pos", "label"))).alias("labels")
        )
    )

    def add_enum_label(varbind: Column, pos: Column) -> Column:
        label = F.try_element_at("labels", pos)
        return varbind.withField("value", _with_label(varbind["value"], label))

    # Rebalance so that a heavily duplicated trap can be split across tasks, which is not possible
    # when joining directly to an aggregate.
    labelled = traps.join(labels.hint("rebalance"), "trap_id", "left")
    return labelled.withColumn(
        "varbinds", F.transform("varbinds", add_enum_label)
    ).drop("labels")


def route_traps(arrivals: DataFrame, hosts: DataFrame, items: DataFrame) -> DataFrame:
    """Route each trap from `select_arrivals` to the hosts at its address and their matching items.

    A trap item matches if its OID equals a varbind's OID or a token in a varbind's value. A host
    with no match gets the trap on its fallback item; a trap with no host is kept with a null host.
    Matching uses an equi-join on (address, token) instead of a pattern test per item and trap.
    """
    host_addresses = _host_addresses(hosts)
    trap_items = (
        items.where(
            (F.col("type") == codes.ITEM_TYPE_TRAP) & is_non_empty(F.col("snmp_oid"))
        )
        .join(host_addresses, "hostid")
        .select(
            "address", F.col("snmp_oid").alias("token"), "hostid", "itemid", "item_key"
        )
    )
    value_tokens = F.split(F.array_join("varbinds.value", " "), r"\s+")
    matches = (
        arrivals.withColumn(
            "token", F.explode(F.array_union("varbinds.oid", value_tokens))
        )
        .transform(join_lookup, trap_items, ["address", "token"])
        .select("trap_id", "hostid", "itemid", "item_key")
        .distinct()
    )
    fallback = F.when(F.col("hostid").isNotNull(), FALLBACK_ITEM_KEY)
    return (
        arrivals.select("trap_id", "received_at", "address")
        .distinct()
        .transform(join_lookup, host_addresses, "address", "left")
        .join(matches, ["trap_id", "hostid"], "left")
        .withColumn("item_key", F.coalesce("item_key", fallback))
        .select("trap_id", "received_at", "address", "hostid", "itemid", "item_key")
    )


def traps_before_problems(
    events: DataFrame,
    triggers: DataFrame,
    hosts: DataFrame,
    traps: DataFrame,
    lookback: int = 300,
) -> DataFrame:
    """Count the host's traps in the `lookback` seconds up to each problem, and identify the latest.

    Traps and problems are pre-aggregated by address and second, then combined in a sliding window.
    This avoids a many-to-many join when both spike at the same time.
    """
    problems = (
        problems_with_triggers(events, triggers)
        .transform(join_lookup, _host_addresses(hosts), "hostid", "left")
        .select("eventid", "hostid", "address", "clock")
    )
    arrivals = (
        select_arrivals(traps)
        .drop("varbinds")
        .distinct()
        .withColumn("clock", F.unix_seconds("received_at"))
    )
    per_second = (
        arrivals.unionByName(
            problems.dropna(subset="address"), allowMissingColumns=True
        )
        .groupBy("address", "clock")
        .agg(
            F.count("trap_id").alias("n_sent"),
            F.max(F.struct("received_at", "trap_id"))["trap_id"].alias("trap_id"),
            F.count("eventid").alias("n_raised"),
        )
    )
    window = TrailingWindow(["address"], lookback + 1)
    rolling = window.over(
        per_second, n_traps=window.sum("n_sent"), last=window.latest("trap_id")
    )
    return problems.join(
        rolling.where(F.col("n_raised") > 0), ["address", "clock"], "left"
    ).select(
        "eventid",
        "hostid",
        F.coalesce("n_traps", F.lit(0)).alias("n_traps"),
        F.col("last.trap_id").alias("last_trap_id"),
        (F.col("clock") - F.col("last.clock")).alias("lead_s"),
    )


def init_bursts(distinct_arrivals: DataFrame) -> DataFrame:
    """Create one burst per trap, as input for `merge_bursts`."""
    return distinct_arrivals.select(
        F.col("trap_id").alias("first_trap_id"),
        "address",
        F.col("received_at").alias("first_at"),
        F.col("received_at").alias("last_at"),
        F.lit(1).cast("bigint").alias("n_traps"),
    )


def merge_bursts(bursts: DataFrame, max_gap: int) -> DataFrame:
    """Merge bursts from the same address that are at most `max_gap` seconds apart."""
    with_start = bursts.withColumn("start", F.unix_micros("first_at"))
    same_burst = F.col("start") - F.col("busy_until") <= max_gap * MICROS_PER_SECOND
    return (
        Timeline.of(with_start, ["address"], ["start", "first_trap_id"])
        .measure(busy_until=PrecedingMax(F.unix_micros("last_at")))
        .measure(burst=RunningSum(F.when(same_burst, 0).otherwise(1)))
        .rows()
        .groupBy("address", "burst")
        .agg(
            F.max(F.when(same_burst, None).otherwise(F.col("first_trap_id"))).alias(
                "first_trap_id"
            ),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_traps").alias("n_traps"),
        )
        .select(*bursts.columns)
    )


def _host_addresses(hosts: DataFrame) -> DataFrame:
    return hosts.select("hostid", F.col("ip").alias("address"))


def _explode_varbinds(traps: DataFrame) -> DataFrame:
    exploded = traps.select("trap_id", F.posexplode("varbinds").alias("pos", "varbind"))
    return exploded.select("trap_id", "pos", "varbind.oid", "varbind.value")


def _resolve_varbinds(
    varbinds: DataFrame, node_oids: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Add each varbind's `node_oid` and the enum `label` of its value, or null if unmatched."""
    labels = (
        nodes.select(
            F.col("oid").alias("node_oid"), F.explode("enums").alias("label", "number")
        )
        .groupBy("node_oid", F.col("number").cast("string").alias("code"))
        .agg(F.min("label").alias("label"))
    )
    return (
        join_lookup(varbinds, node_oids, "oid", "left")
        .withColumn("code", F.regexp_extract("value", CODED_VALUE_PATTERN, 1))
        .transform(join_lookup, labels, ["node_oid", "code"], "left")
    )


def _with_label(value: Column, label: Column) -> Column:
    return F.coalesce(concat_parts(value, " (", label, ")"), value)
