"""Disaster recovery from monitoring data.

Items in the application `DR` collect a host's configuration as text. Concatenating the latest
text of each item produces the host's restore script.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.functions.samples import is_data_item
from metrikeep.functions.text import (
    concat_in_order,
    is_non_empty,
    concat_parts,
    null_to_empty,
)
from metrikeep.operators.problems import problems_with_triggers
from metrikeep.operators.series import get_latest_values
from metrikeep.operators.skew import join_lookup
from metrikeep.operators.timeline import (
    PrecedingMax,
    Lead,
    Lag,
    RunningSum,
    Timeline,
    Total,
)

RECOVERY_TAG = "DR"
SCRIPT_HEADER = "#!/bin/bash\n\n"
STALE_AFTER = 7 * codes.DAY


def tagged_items(
    hosts: DataFrame, items: DataFrame, tag: str = RECOVERY_TAG
) -> DataFrame:
    """Return the enabled items in application `tag` on monitored hosts, with the host name."""
    monitored_hosts = hosts.where(F.col("status") == codes.HOST_MONITORED).select(
        "hostid", "host"
    )
    is_enabled = F.col("status") == codes.ITEM_ENABLED
    return (
        items.where(is_enabled & is_data_item() & F.array_contains("applications", tag))
        .join(monitored_hosts, "hostid")
        .select("itemid", "hostid", "host", "name")
    )


def tagged_texts(dr_items: DataFrame, samples: DataFrame) -> DataFrame:
    """Return all text samples of the tagged items."""
    return (
        samples.where(F.col("series") == "history_text")
        .transform(join_lookup, dr_items, "itemid", "left_semi")
        .select("itemid", "clock", "seq", "value_text")
    )


def get_latest_texts(dr_items: DataFrame, samples: DataFrame) -> DataFrame:
    """Return each tagged item with its latest text sample, or with nulls if it has none."""
    return dr_items.join(
        get_latest_values(tagged_texts(dr_items, samples), ["itemid"]), "itemid", "left"
    )


def build_script_sections(dr_items: DataFrame, samples: DataFrame) -> DataFrame:
    """Return (host, itemid, text) with each tagged item's section of its host's restore script."""
    body = null_to_empty(concat_parts(F.col("value_text"), "\n"))
    section = concat_parts("# ", F.col("name"), "\n", body, "\n")
    return get_latest_texts(dr_items, samples).select(
        "host", "itemid", section.alias("text")
    )


def build_restore_scripts(sections: DataFrame) -> DataFrame:
    """Build one restore script per host name, with sections in ascending item id order."""
    return sections.groupBy("host").agg(
        F.count("*").alias("n_items"),
        concat_parts(SCRIPT_HEADER, concat_in_order(F.col("text"), "itemid")).alias(
            "script"
        ),
    )


def assess_recovery_coverage(
    hosts: DataFrame,
    dr_items: DataFrame,
    samples: DataFrame,
    now: int,
    stale_after: int = STALE_AFTER,
) -> DataFrame:
    """Classify each monitored host as `untagged`, `incomplete`, `stale` or `ready` for recovery."""
    has_text = is_non_empty(F.col("value_text"))
    counts = (
        get_latest_texts(dr_items, samples)
        .groupBy("hostid")
        .agg(
            F.count("*").alias("n_tagged"),
            F.count_if(~has_text).alias("n_missing"),
            F.count_if(has_text & (F.col("clock") < now - stale_after)).alias(
                "n_stale"
            ),
        )
    )
    state = (
        F.when(F.col("n_tagged") == 0, "untagged")
        .when(F.col("n_missing") > 0, "incomplete")
        .when(F.col("n_stale") > 0, "stale")
        .otherwise("ready")
    )
    return (
        hosts.where(F.col("status") == codes.HOST_MONITORED)
        .select("hostid", "host")
        .join(counts, "hostid", "left")
        .fillna(0)
        .withColumn("state", state)
    )


def version_history(dr_items: DataFrame, samples: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each tagged item's text.

    Consecutive samples with identical text form one numbered version with a validity interval.
    """
    text_samples = tagged_texts(dr_items, samples).dropna(subset="value_text")
    one = F.lit(1)
    versions = (
        Timeline.of(text_samples, ["itemid"], ["clock", "seq"], fold_copies=True)
        .measure(before=Lag("value_text"), rank=RunningSum(one), n_all=Total(one))
        .where(~F.col("before.value_text").eqNullSafe(F.col("value_text")))
        .measure(version=RunningSum(one), next=Lead("clock", "rank"))
        .rows()
    )
    return versions.select(
        "itemid",
        "version",
        F.col("clock").alias("valid_from"),
        F.col("next.clock").alias("valid_to"),
        (F.coalesce("next.rank", F.col("n_all") + 1) - F.col("rank")).alias(
            "n_samples"
        ),
        "value_text",
    )


def config_at_problem_time(
    events: DataFrame, triggers: DataFrame, dr_items: DataFrame, samples: DataFrame
) -> DataFrame:
    """Return the text of each tagged item on a problem's host as of the problem's start.

    This is an as-of join: problems are unioned with the samples and sorted by time, with samples
    first on ties. Each problem matches at most one sample per item, the latest one preceding it.
    """
    problems = (
        problems_with_triggers(events, triggers)
        .transform(join_lookup, dr_items.select("hostid", "itemid"), "hostid")
        .select(
            "itemid",
            "clock",
            F.lit(True).alias("is_problem"),
            F.col("eventid").alias("seq"),
        )
    )
    text_samples = tagged_texts(dr_items, samples).dropna(subset="value_text")
    combined = text_samples.withColumn("is_problem", F.lit(False)).unionByName(
        problems, allowMissingColumns=True
    )
    sample = F.when(~F.col("is_problem"), F.struct("clock", "seq", "value_text"))
    timeline = Timeline.of(
        combined, ["itemid"], ["clock", "is_problem", "seq"], fold_copies=True
    )
    return (
        timeline.measure(sample=PrecedingMax(sample))
        .rows()
        .where("is_problem")
        .select(
            F.col("seq").alias("eventid"),
            "itemid",
            F.col("sample.clock").alias("sample_clock"),
            (F.col("clock") - F.col("sample.clock")).alias("age_s"),
            "sample.value_text",
        )
    )
