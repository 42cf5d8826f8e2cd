"""Finding and deleting unreachable hosts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.operators.skew import split_by_match
from metrikeep.operators.split import Split, remove_where


class HostDeletion(NamedTuple):
    hosts: Split
    items: Split


def is_unreachable() -> Column:
    """Whether a host is monitored but not responding."""
    is_monitored = F.col("status") == codes.HOST_MONITORED
    return is_monitored & (F.col("available") == codes.HOST_UNREACHABLE)


def delete_unreachable(hosts: DataFrame, items: DataFrame) -> HostDeletion:
    """Remove unreachable hosts and all their items. Items without a host are retained."""
    host_split = remove_where(hosts, is_unreachable())
    removed_items, retained_items = split_by_match(
        items, host_split.removed, ["hostid"]
    )
    return HostDeletion(host_split, Split(kept=retained_items, removed=removed_items))
