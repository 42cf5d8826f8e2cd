"""Updating global macros by exact name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrikeep.operators.requests import filter_requests_by_action


def apply_updates(macros: DataFrame, requests: DataFrame) -> DataFrame:
    """Update each macro from its latest request, and add `old_value`, `n_updates` and `requestid`.

    Requests with a null value are ignored, and new macros are never inserted.
    """
    updates = (
        filter_requests_by_action(requests, "macro")
        .dropna(subset="value")
        .groupBy("macro")
        .agg(
            F.count("*").alias("n_updates"),
            F.max("requestid").alias("requestid"),
            F.max_by("value", "requestid").alias("new_value"),
        )
    )
    return (
        macros.join(updates, "macro", "left")
        .withColumns(
            {"old_value": F.col("value"), "value": F.coalesce("new_value", "value")}
        )
        .fillna(0, "n_updates")
        .drop("new_value")
    )


def unmatched_updates(macros: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the update requests that match no existing macro."""
    return filter_requests_by_action(requests, "macro").join(
        macros, "macro", "left_anti"
    )
