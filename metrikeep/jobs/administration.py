"""Jobs that apply bulk changes from the admin request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrikeep.operators import availability, closures, macros, maintenance
from metrikeep.operators.requests import filter_requests_by_action
from metrikeep.session import cached
from metrikeep.sources.database import Database
from metrikeep.sources.merging import insert_new, get_affected_partitions
from metrikeep.sources.table import ProgressMarker

CLOSE_PROBLEMS_JOB = "close_problems"


def close_problems(source: Database, target: Database, now: int) -> DataFrame:
    """Close the problems matched by confirmed requests and return all stored events.

    The last applied request ID is saved with the events to make reruns idempotent. Otherwise,
    each request with a limit would close additional problems on a rerun. In-place runs rewrite
    only the affected partitions.
    """
    events, requests = source.read_all("mon_events", "admin_requests")
    events_table = source.table("mon_events")
    if (last_applied_id := events_table.position(CLOSE_PROBLEMS_JOB)) is not None:
        requests = requests.where(F.col("requestid") > last_applied_id)
    max_request_id = (
        filter_requests_by_action(requests, "close")
        .where("confirmed")
        .agg(F.max("requestid"))
        .first()[0]
    )
    if max_request_id is None and target.is_same_as(source):
        return events

    with cached(closures.first_request_per_problem(events, requests)) as matched_df:
        updated_df = closures.close_selected(events, matched_df, now)
        if not target.is_same_as(source):
            progress_markers = (
                {} if max_request_id is None else {CLOSE_PROBLEMS_JOB: max_request_id}
            )
            return target.store(
                "mon_events", updated_df, events_table.marks() | progress_markers
            )
        affected_partitions = get_affected_partitions(
            events_table, events.join(matched_df, "eventid", "left_semi")
        )
        target.change(
            "mon_events",
            updated_df,
            affected_partitions,
            ProgressMarker(CLOSE_PROBLEMS_JOB, max_request_id),
        )
    return target.read("mon_events")


def update_global_macros(source: Database, target: Database) -> DataFrame:
    """Apply the requested macro updates and return the stored macros with change details.

    Requests that match no macro are written to `unmatched_macro_requests`.
    """
    current_df, requests = source.read_all("global_macros", "admin_requests")
    updated_df = macros.apply_updates(current_df, requests)
    stored_df = target.store("global_macros", updated_df.select(*current_df.columns))
    target.store_findings(
        "unmatched_macro_requests",
        macros.unmatched_updates(current_df, requests),
        "some requests match no macro",
    )
    return stored_df.join(updated_df.drop("macro", "value"), "globalmacroid").select(
        "globalmacroid", "macro", "old_value", "value", "n_updates", "requestid"
    )


def create_maintenance(source: Database, target: Database) -> DataFrame:
    """Insert requested windows that are not yet in `maintenance` and return the full table.

    Requests that match no host are written to `unmatched_maintenance_requests`.
    """
    hosts, requests = source.read_all("mon_hosts", "admin_requests")
    windows = maintenance.maintenance_windows(hosts, requests)
    maintenance_table = insert_new(
        target.table("maintenance"), windows, ["requestid", "hostid"]
    )
    target.store_findings(
        "unmatched_maintenance_requests",
        maintenance.unknown_host_requests(hosts, requests),
        "some maintenance requests name no known host",
    )
    return maintenance_table.read()


def requested_intervals(source: Database, target: Database) -> DataFrame:
    """Return valid availability request intervals and write the rest to `invalid_sla_requests`."""
    requests = source.read("admin_requests")
    invalid_df = availability.invalid_interval_requests(requests)
    target.store_findings(
        "invalid_sla_requests", invalid_df, "some intervals are invalid"
    )
    return availability.requested_intervals(requests)
