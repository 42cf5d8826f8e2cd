"""Append incoming traps to text logs, one record per input row, without deduplication.

<log>/batch=<query_id>-<batch_id>/part-*.txt    record text only
<log>/_records                                  optional table of records with source metadata
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metrikeep import codes
from metrikeep.functions import traps
from metrikeep.operators.traps import with_translated_varbinds
from metrikeep.session import cached
from metrikeep.sources.location import Location
from metrikeep.sources.spool import filter_spool_files
from metrikeep.sources.table import ProgressMarker, Table
from metrikeep.sources.trap_logs import append_to_log
from metrikeep.streaming.feed import Feed


class TrapLog(NamedTuple):
    """A trap log directory. `with_origins` also stores records in a table, doubling the writes."""

    folder: Location
    with_origins: bool = False

    def origins(self) -> Table:
        return Table(self.folder.spark, self.folder / "_records")

    def append(self, records: DataFrame, mark: ProgressMarker) -> None:
        batch_name = f"{mark.writer}-{mark.position:010d}"
        if not self.with_origins:
            append_to_log(records, self.folder, batch_name)
            return
        with cached(records):
            append_to_log(records, self.folder, batch_name)
            self.origins().append(records, mark).merge_appends()


def receive_full(
    feed: Feed, log: TrapLog, zone: str = codes.LOCAL_ZONE
) -> StreamingQuery:
    """Log decoded traps with their sender, header fields and typed varbinds."""
    record = traps.full_record(zone).alias("record")
    return _start_log_stream(
        feed, _read_decoded_traps(feed).select("trap_id", "host", record), log
    )


def receive_varbind(
    feed: Feed, nodes: DataFrame, log: TrapLog, zone: str = codes.LOCAL_ZONE
) -> StreamingQuery:
    """Log decoded traps with their sender and varbinds, adding catalog labels to coded values."""

    def build_records(batch_df: DataFrame, _: ProgressMarker) -> DataFrame:
        record = traps.varbind_record(zone).alias("record")
        return with_translated_varbinds(batch_df, nodes).select(
            "trap_id", "host", record
        )

    return _start_log_stream(
        feed, _read_decoded_traps(feed).drop("pdu"), log, build_records
    )


def receive_shell(feed: Feed, log: TrapLog, from_spool: bool = False) -> StreamingQuery:
    """Log raw traps, each with a header identifying its sender.

    `feed` supplies text files with one trap each, or spool table files if `from_spool` is set.
    """
    host = traps.raw_sender(F.col("content"))
    record = traps.format_shell_record(host, F.col("content"))
    return _start_raw_log_stream(
        feed, log, from_spool, host.alias("host"), record.alias("record")
    )


def dump_raw(feed: Feed, log: TrapLog, from_spool: bool = False) -> StreamingQuery:
    """Like `receive_shell`, but log traps verbatim, without a header."""
    return _start_raw_log_stream(
        feed, log, from_spool, traps.format_raw_record(F.col("content")).alias("record")
    )


def _read_decoded_traps(feed: Feed) -> DataFrame:
    return feed.rows("snmp_traps").withColumn("host", traps.sender_address())


def _start_raw_log_stream(
    feed: Feed, log: TrapLog, from_spool: bool, *columns: Column
) -> StreamingQuery:
    if from_spool:
        files = filter_spool_files(feed.rows("spool_files"), "trap_raw")
        return _start_log_stream(feed, files.select("path", *columns), log)

    def build_records(batch_df: DataFrame, mark: ProgressMarker) -> DataFrame:
        return batch_df.union(feed.empty_files(batch_df, mark)).select("path", *columns)

    return _start_log_stream(
        feed, feed.text_files().select("path", "content"), log, build_records
    )


def _start_log_stream(
    feed: Feed,
    stream_df: DataFrame,
    log: TrapLog,
    build_records: Callable[
        [DataFrame, ProgressMarker], DataFrame
    ] = lambda records, _: records,
) -> StreamingQuery:
    return feed.start(
        stream_df,
        lambda batch_df, mark: log.append(build_records(batch_df, mark), mark),
    )
