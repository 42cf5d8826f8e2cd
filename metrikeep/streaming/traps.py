"""Streaming aggregations over traps. Each trap is counted once, however late it arrives.

A watermark would drop late traps, and without one Spark's state store would grow without bound.
Seen trap IDs and aggregates are therefore stored in tables partitioned by day, and each
micro-batch reads only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metrikeep.functions.calendar import Period, floor_to, utc_date
from metrikeep.operators.traps import (
    select_arrivals,
    init_bursts,
    merge_bursts,
    route_traps,
)
from metrikeep.session import cached
from metrikeep.sources.database import Database
from metrikeep.sources.merging import get_new_rows, get_affected_partitions
from metrikeep.sources.table import ProgressMarker
from metrikeep.streaming.feed import Feed
from metrikeep.streaming.state import BatchState

STORM_WINDOW_SECONDS = 300
STORM_TRAP_THRESHOLD = 10
BURST_GAP_SECONDS = 300

DAILY_PARTITION_COLUMNS = ["partition_name"]


def route(
    feed: Feed, hosts: DataFrame, items: DataFrame, target: str
) -> StreamingQuery:
    """Append traps to `routed_traps` or `unrouted_traps`, and keep `host_totals` up to date."""

    def route_batch(
        database: Database, new_traps: DataFrame, mark: ProgressMarker
    ) -> None:
        with cached(route_traps(new_traps, hosts, items)) as routes:
            routed = routes.where(F.col("hostid").isNotNull())
            unrouted = routes.where(F.col("hostid").isNull()).drop(
                "hostid", "itemid", "item_key"
            )
            database.table("routed_traps").append(routed, mark).merge_appends()
            database.table("unrouted_traps").append(unrouted, mark).merge_appends()
            totals = BatchState(database, "host_totals", "hostid", routed)
            totals.replace(_accumulate_host_totals(routed, totals.read()), mark)

    return _process_new_traps(
        feed, select_arrivals(feed.rows("snmp_traps")), route_batch, target, "routing"
    )


def detect_storms(
    feed: Feed,
    target: str,
    window: int = STORM_WINDOW_SECONDS,
    min_traps: int = STORM_TRAP_THRESHOLD,
) -> StreamingQuery:
    """Maintain `storms`: the tumbling windows where an address sent at least `min_traps` traps."""

    def update_storms(
        database: Database, new_traps: DataFrame, mark: ProgressMarker
    ) -> None:
        windows_table = database.table("trap_windows", DAILY_PARTITION_COLUMNS)
        window_start = floor_to(F.unix_seconds("received_at"), window)
        counts = new_traps.select(
            "address",
            window_start.alias("window_start"),
            _day_partition_name(window_start).alias("partition_name"),
            F.lit(1).alias("n_traps"),
            "n_varbinds",
        )
        partitions = get_affected_partitions(windows_table, counts)
        if windows_table.exists():
            counts = counts.unionByName(windows_table.read(partitions))
        window_totals = counts.groupBy(
            "address", "window_start", *DAILY_PARTITION_COLUMNS
        ).agg(
            F.sum("n_traps").alias("n_traps"), F.sum("n_varbinds").alias("n_varbinds")
        )
        storms = window_totals.where(F.col("n_traps") >= min_traps)
        # Commit the window totals last so that a replayed batch is not double-counted.
        database.table("storms", DAILY_PARTITION_COLUMNS).replace(
            storms, partitions, mark
        )
        windows_table.replace(window_totals, partitions, mark)

    n_varbinds = F.zeroifnull(F.array_size("varbinds"))
    arrivals = select_arrivals(feed.rows("snmp_traps")).withColumn(
        "n_varbinds", n_varbinds
    )
    return _process_new_traps(
        feed, arrivals.drop("varbinds"), update_storms, target, "storms"
    )


def group_bursts(
    feed: Feed, target: str, quiet: int = BURST_GAP_SECONDS
) -> StreamingQuery:
    """Sessionize each address's traps into `bursts`, allowing gaps of up to `quiet` seconds.

    A late trap can extend a burst or merge two. Bursts are partitioned by end date, so partitions
    too old to be affected by the batch's earliest trap are pruned.
    """

    def update_bursts(
        database: Database, new_traps: DataFrame, mark: ProgressMarker
    ) -> None:
        bursts_table = database.table("bursts", DAILY_PARTITION_COLUMNS)
        bursts, partitions = init_bursts(new_traps), set()
        if bursts_table.exists():
            first_day = new_traps.agg(
                _day_partition_name(F.min(F.unix_seconds("received_at")) - quiet)
            ).first()[0]
            partitions = {
                day
                for day in bursts_table.partitions()
                if first_day and day >= (first_day,)
            }
            bursts = bursts.unionByName(
                bursts_table.read(partitions).drop(*DAILY_PARTITION_COLUMNS)
            )
        end_day = _day_partition_name(F.unix_seconds("last_at"))
        merged_bursts = merge_bursts(bursts, quiet).withColumn(
            "partition_name", end_day
        )
        bursts_table.replace(merged_bursts, partitions, mark)

    arrivals = select_arrivals(feed.rows("snmp_traps")).drop("varbinds")
    return _process_new_traps(feed, arrivals, update_bursts, target, "bursts")


def _process_new_traps(
    feed: Feed,
    traps: DataFrame,
    handler: Callable[[Database, DataFrame, ProgressMarker], None],
    target: str,
    job_name: str,
) -> StreamingQuery:
    """Deduplicate each batch against the traps `job_name` has seen, then pass it to `handler`."""

    def process_batch(batch_df: DataFrame, mark: ProgressMarker) -> None:
        database = Database(feed.spark, target)
        seen_table = database.table(
            f"{job_name}_seen_traps", DAILY_PARTITION_COLUMNS, sort_by=["trap_id"]
        )
        if seen_table.has_reached(mark):
            return
        with cached(get_new_rows(seen_table, batch_df, ["trap_id"])) as new_traps:
            handler(database, new_traps, mark)
            # Commit the seen IDs last so that a replayed batch finds the same new traps.
            seen_table.append(
                new_traps.select("trap_id", *DAILY_PARTITION_COLUMNS), mark
            ).merge_appends()

    day = _day_partition_name(F.unix_seconds("received_at"))
    return feed.start(traps.withColumn("partition_name", day), process_batch)


def _day_partition_name(epoch_seconds: Column) -> Column:
    return Period.DAY.partition_name(utc_date(epoch_seconds))


def _accumulate_host_totals(
    routed: DataFrame, previous_totals: DataFrame | None
) -> DataFrame:
    is_matched = F.col("itemid").isNotNull()
    counts = routed.select(
        "hostid",
        is_matched.cast("bigint").alias("n_matched"),
        (~is_matched).cast("bigint").alias("n_fallback"),
        F.col("received_at").alias("last_received_at"),
        F.col("trap_id").alias("last_trap_id"),
    ).distinct()
    latest_trap = F.max(F.struct("last_received_at", "last_trap_id"))
    return (
        (counts if previous_totals is None else counts.unionByName(previous_totals))
        .groupBy("hostid")
        .agg(
            F.sum("n_matched").alias("n_matched"),
            F.sum("n_fallback").alias("n_fallback"),
            latest_trap["last_received_at"].alias("last_received_at"),
            latest_trap["last_trap_id"].alias("last_trap_id"),
        )
    )
