"""Command-line interface: `python -m metrikeep COMMAND --source FOLDER ...`.

Each subcommand is a function in this module whose parameters define its CLI options.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import time
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from metrikeep import codes, plans
from metrikeep.functions.calendar import Period
from metrikeep.jobs import (
    administration,
    backups,
    catalog,
    compaction,
    fleet,
    imports,
    nightly,
    partitions,
    purges,
    recovery,
    space,
)
from metrikeep.jobs.backups import BackupRoot
from metrikeep.operators.catalog.definitions import ItemOptions
from metrikeep.operators.catalog.templates import TemplateOptions
from metrikeep.operators.partitions import PartitionScheme, Retention
from metrikeep.operators.recovery import RECOVERY_TAG
from metrikeep.session import build_session, logger, create_small_dataframe
from metrikeep.sources.database import Database
from metrikeep.sources.location import Location
from metrikeep.sources.scratch import scratch_scope
from metrikeep.sources.snapshots import Snapshot
from metrikeep.sources.spool import read_folder
from metrikeep.sources.trap_logs import read_log_folder, parse_varbinds
from metrikeep.streaming import samples, trap_logs
from metrikeep.streaming.feed import MAX_BYTES_PER_BATCH, Feed

PURGES = {
    "orphan-events": purges.purge_orphan_events,
    "orphan-samples": purges.purge_orphan_samples,
    "unkept-samples": purges.purge_unkept_samples,
    "unchanged-texts": purges.discard_unchanged,
}

OPTIONS = {
    "source": {"required": True, "help": "folder of input tables"},
    "target": {
        "required": True,
        "help": "folder of output tables; the source, to work in place",
    },
    "backup_root": {"required": True, "help": "folder of dated backups"},
    "now": {
        "type": int,
        "help": "run time in epoch seconds; repeat it to resume a stopped run",
    },
    "zone": {"default": codes.LOCAL_ZONE, "help": "time zone of the calendar"},
    "name": {"required": True, "help": "name of a ready-made query"},
    "output": {"help": "new folder to write the whole result to, as Parquet"},
    "scripts": {"required": True, "help": "folder of dated recovery scripts"},
    "tag": {"default": RECOVERY_TAG, "help": "application that marks recovery items"},
    "backup": {"help": "backup as YYYY/MM/DD/HHMM; by default the newest complete one"},
    "history_days": {"type": int, "default": 90, "help": "days of history to keep"},
    "trend_months": {"type": int, "default": 12, "help": "months of trends to keep"},
    "rows": {"required": True, "choices": list(PURGES), "help": "what to remove"},
    "root_tag": {
        "default": TemplateOptions.root_tag,
        "help": "root element of the documents",
    },
    "enable_items": {"action": "store_true", "help": "generate the items enabled"},
    "files": {"required": True, "help": "folder of input files"},
    "progress": {"required": True, "help": "checkpoint folder of the stream"},
    "interval": {
        "help": "keep running and look for files this often, as in '30 seconds'"
    },
    "batch_bytes": {
        "type": int,
        "default": MAX_BYTES_PER_BATCH,
        "help": "most input for one batch",
    },
    "dated": {
        "action": "store_true",
        "help": "work off each dated subfolder of the files in turn",
    },
    "table": {"required": True, "help": "name of a table"},
    "keep": {
        "required": True,
        "choices": ["delivered", "stored"],
        "help": "which version counts",
    },
    "log": {"required": True, "help": "folder of the trap log"},
    "layout": {"choices": ["full", "varbind", "shell", "raw"], "default": "full"},
    "nodes": {"help": "folder with the table mib_nodes, for the varbind layout"},
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Find the public DataFrame functions in `metrikeep.plans` modules that take a `data_dir`."""
    modules = (
        importlib.import_module(module.name)
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in function.__annotations__
        and function.__annotations__["return"] == "DataFrame"
    }


def query(
    source: Database, name: str, now: int, output: str | None
) -> DataFrame | None:
    """Run a predefined query without modifying the source."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(
            f"unknown query {name}; choose from {', '.join(sorted(queries))}"
        )
    query_kwargs = {"now": now} if "now" in queries[name].__annotations__ else {}
    result_df = queries[name](source.spark, source.location.path, **query_kwargs)
    return result_df.write.parquet(output) if output else result_df


def recovery_scripts(
    source: Database, scripts: str, now: int, tag: str, zone: str
) -> DataFrame:
    """Write each host's disaster-recovery script."""
    return recovery.write_recovery_scripts(source, scripts, now, tag, zone).drop(
        "script"
    )


def config_backup(
    source: Database, target: Database, backup_root: str, now: int, zone: str
) -> DataFrame:
    """Clean up events and text samples, then back up all tables except samples."""
    return nightly.config_backup(
        source, target, BackupRoot(source.spark, backup_root, zone), now
    )


def housekeeping(
    source: Database, target: Database, backup_root: str, now: int, zone: str
) -> DataFrame:
    """Write recovery scripts, purge, archive all data except raw numeric history, and compact."""
    root = BackupRoot(source.spark, backup_root, zone)
    return nightly.housekeeping_backup(source, target, root, now)


def fleet_backup(
    source: Database, target: Database, backup_root: str, now: int, zone: str
) -> DataFrame:
    """Purge, back up and export every permanent database of a fleet."""
    return fleet.fleet_backup(
        source, target, BackupRoot(source.spark, backup_root, zone), now
    )


def snapshot(source: Database, backup_root: str, now: int, zone: str) -> None:
    """Take a quick-restore snapshot of all tables except samples."""
    root = BackupRoot(source.spark, backup_root, zone)
    print(backups.snapshot_config(source, root, now).location)


def restore(target: Database, backup_root: str, backup: str | None) -> None:
    """Restore all tables except samples from a quick-restore snapshot."""
    root = BackupRoot(target.spark, backup_root)
    requested_snapshot = backup and Snapshot(
        root.location / backup / backups.QUICK_RESTORE_PROFILE
    )
    backups.restore_config(requested_snapshot or root.latest_snapshot(), target)


def maintain_partitions(
    source: Database,
    target: Database,
    now: int,
    zone: str,
    history_days: int,
    trend_months: int,
) -> None:
    """Partition the samples, drop expired partitions, and clean up the bookkeeping table."""
    trend_retention = {"trends": Retention(Period.MONTH, trend_months)}
    scheme = PartitionScheme(Retention(Period.DAY, history_days), trend_retention, zone)
    partitions.maintain_partitions(source, target, now, scheme)


def rebuild_partitions(target: Database, now: int, zone: str) -> DataFrame:
    """Compact partitions whose period ended more than ten days ago."""
    scheme = PartitionScheme(zone=zone)
    samples_table = partitions.partitioned_samples(target, scheme)
    rebuilt = compaction.rebuild_cold_partitions(samples_table, now, scheme=scheme)
    return create_small_dataframe(
        target.spark, rebuilt, "series STRING, partition_name STRING, files BIGINT"
    )


def compact(target: Database) -> None:
    """Compact the files of all stored tables except samples."""
    compaction.compact_tables(
        target, [n for n in target.stored_tables() if n != "mon_samples"]
    )


def purge(source: Database, target: Database, rows: str) -> DataFrame:
    """Run a single purge job."""
    return PURGES[rows](source, target)


def delete_unreachable_hosts(source: Database, target: Database) -> DataFrame:
    """Delete unreachable monitored hosts and their items."""
    return purges.delete_unreachable_hosts(source, target)


def apply_requests(source: Database, target: Database, now: int) -> None:
    """Apply admin requests to close problems, update macros and create maintenance windows."""
    administration.close_problems(source, target, now)
    administration.update_global_macros(source, target)
    administration.create_maintenance(source, target)


def export_templates(
    source: Database, target: Database, now: int, root_tag: str, enable_items: bool
) -> DataFrame:
    """Write an XML template for each valid template request."""
    options = TemplateOptions(ItemOptions(enabled=enable_items), root_tag=root_tag)
    return catalog.export_templates(source, target, now, options)


def import_walks(files: str, target: Database) -> DataFrame:
    """Import a folder of SNMP walk dumps into the walk_records table."""
    return imports.import_walks(read_folder(target.spark, files), target)


def import_trap_logs(files: str, target: Database, layout: str, zone: str) -> None:
    """Import a folder of trap logs into the trap_records and trap_record_varbinds tables."""
    records = imports.read_trap_logs(
        read_log_folder(target.spark, files, layout), target, zone
    )
    target.store(
        "trap_record_varbinds", parse_varbinds(target.store("trap_records", records))
    )


def import_responses(files: str, target: Database) -> None:
    """Import a folder of JSON-RPC responses into the api_results table."""
    target.store(
        "api_results",
        imports.read_api_results(read_folder(target.spark, files), target),
    )


def import_fleet(files: str, target: Database) -> None:
    """Import a folder of <server>/<db>/<table>.parquet into fleet_rows and fleet_schemas."""
    fleet.import_fleet(files, target)


def receive_traps(
    files: str,
    log: str,
    progress: str,
    layout: str,
    nodes: str | None,
    interval: str | None,
    batch_bytes: int,
    dated: bool,
) -> None:
    """Append incoming SNMP traps to a trap log."""
    spark = SparkSession.active()
    receivers = {
        "full": trap_logs.receive_full,
        "shell": trap_logs.receive_shell,
        "raw": trap_logs.dump_raw,
    }
    if layout in receivers:
        receive = receivers[layout]
    elif nodes is None:
        raise SystemExit("the varbind layout needs --nodes")
    else:
        receive = partial(
            trap_logs.receive_varbind, nodes=Database(spark, nodes).read("mib_nodes")
        )
    source = Feed(
        spark, files, progress, interval=interval, bytes_per_batch=batch_bytes
    )
    _run_stream(
        partial(receive, log=trap_logs.TrapLog(Location(spark, log))), source, dated
    )


def ingest_samples(
    files: str,
    target: Database,
    progress: str,
    zone: str,
    interval: str | None,
    batch_bytes: int,
    dated: bool,
) -> None:
    """Ingest incoming samples into their partitions with exactly-once semantics."""
    source = Feed(
        target.spark, files, progress, interval=interval, bytes_per_batch=batch_bytes
    )
    ingest = partial(
        samples.ingest, target=target.location.path, scheme=PartitionScheme(zone=zone)
    )
    _run_stream(ingest, source, dated)


def _run_stream(
    start_query: Callable[[Feed], StreamingQuery], source: Feed, dated: bool
) -> None:
    if not dated:
        start_query(source).awaitTermination()
    elif source.interval:
        raise SystemExit(
            "--dated ends when all is worked off; schedule it instead of --interval"
        )
    else:
        source.work_off_by_folder(start_query)


def settle_delivery(target: Database, table: str, keep: str) -> None:
    """Resolve a conflict between a redelivered table and the version stored by jobs."""
    target.settle_delivery(table, keep_stored=keep == "stored")


def unused_folders(target: Database) -> None:
    """List obsolete data folders and their sizes in bytes. Safe to delete while no job is running."""
    for folder, n_bytes in space.reclaimable_space(target).items():
        print(n_bytes, folder, sep="\t")


def expired_backups(backup_root: str) -> None:
    """List expired backups that can be deleted."""
    root = BackupRoot(SparkSession.active(), backup_root)
    for name in root.expired():
        print(root.location / name)


COMMANDS = (
    query,
    recovery_scripts,
    config_backup,
    housekeeping,
    fleet_backup,
    snapshot,
    restore,
    maintain_partitions,
    rebuild_partitions,
    compact,
    purge,
    delete_unreachable_hosts,
    apply_requests,
    export_templates,
    import_walks,
    import_trap_logs,
    import_responses,
    import_fleet,
    receive_traps,
    ingest_samples,
    settle_delivery,
    unused_folders,
    expired_backups,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="metrikeep", description="Monitoring data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for option in inspect.signature(command).parameters:
            subparser.add_argument(f"--{option.replace('_', '-')}", **OPTIONS[option])
        subparser.add_argument(
            "--cores", type=int, help="run on this machine, on so many cores"
        )
        subparser.set_defaults(command=command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    command = args.pop("command")
    spark = build_session(args.pop("cores"))

    # Share one Database instance when source and target have the same path, so jobs run in place.
    databases: dict[str, Database] = {}
    for arg_name in args.keys() & {"source", "target"}:
        database = Database(spark, args[arg_name])
        args[arg_name] = databases.setdefault(database.location.qualified, database)
    if "now" in args and args["now"] is None:
        args["now"] = int(time.time())
        logger.info("running with --now %d", args["now"])

    with scratch_scope(spark):
        report = command(**args)
        if report is not None:
            report.show(n=50, truncate=60)
    if "target" in args and command is not unused_folders:
        space.record_reclaimable_space(args["target"])
