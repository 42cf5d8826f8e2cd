"""Indexed storage of web pages in WARC archives.

    <folder>/archives/<digest>.warc.gz
    <folder>/index/*.parquet

The index stores the archive, offset, length, URL and payload digest of every record. Readers filter
the index first, then fetch only the matching byte ranges, coalescing nearby ranges into one read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from metrikeep.llm.files import StagedFile, Folder
from metrikeep.llm.frames import prepare_workers, utf8_bytes
from metrikeep.llm.warc_records import (
    RESPONSE,
    REVISIT,
    Capture,
    build_warcinfo_record,
    build_page_record,
    parse_record,
)
from metrikeep.operators.skew import join_lookup
from metrikeep.session import shuffle_partitions
from metrikeep.sources.location import Location
from metrikeep.sources.scratch import workspace

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 128 * 2**20

# Records separated by at most MAX_GAP_BYTES are coalesced into one read, up to MAX_READ_BYTES.
MAX_GAP_BYTES = 64 * 2**10
MAX_READ_BYTES = 4 * 2**20

_INDEX = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "archive": pa.string(),
    }
)
_RECORDS = pa.schema(
    {
        "page_id": pa.int64(),
        "target_uri": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


class ByteRange(NamedTuple):
    archive: str
    offset: int
    length: int

    @property
    def end(self) -> int:
        return self.offset + self.length


class WarcCollection:
    """WARC archives and their index under `path`, which must be accessible from all executors."""

    def __init__(self, spark: SparkSession, path: str | Location):
        prepare_workers(spark)
        self.spark = spark
        self._archives = Location(spark, str(path)) / "archives"
        self._index = Location(spark, str(path)) / "index"

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        archive_bytes: int = ARCHIVE_BYTES,
    ) -> WarcCollection:
        """Write a record for each row of `pages` (page_id, url, html). The collection must be new.

        Payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest page id
        is written as a response and the others as revisits of it. Null ids sort lowest, and rows
        tied for the largest id, including duplicate rows, are all written as responses.

        Null html becomes an empty payload, and long payloads are not truncated. A null or empty URL
        is written to the record as `about:blank`. Other columns are ignored, and empty input
        produces an empty index.
        """
        if self._index.exists():
            raise FileExistsError(self._index.path)
        captures = pages.select(
            F.col("page_id").cast("bigint"),
            F.make_valid_utf8("url").alias("url"),
            F.sha1(utf8_bytes("html")).alias("payload_digest"),
            utf8_bytes("html").alias("payload"),
        )
        originals = (
            captures.where(F.octet_length("payload") >= min_revisit_bytes)
            .groupBy("payload_digest")
            .agg(
                F.max(F.struct("page_id", "url")).alias("original"),
                F.count("*").alias("n"),
            )
            .where(F.col("n") > 1)
            .drop("n")
        )
        write = partial(
            _write_archives,
            uri=self._archives.uri,
            date=f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
            archive_bytes=archive_bytes,
        )
        with workspace(self.spark, "warc") as save:
            records = join_lookup(
                captures, save(originals, "originals"), "payload_digest", "left"
            )
            records.mapInArrow(write, from_arrow_schema(_INDEX)).write.parquet(
                self._index.path
            )
        return self

    def index(self) -> DataFrame:
        """Read the index: (page_id, url, payload_digest, record_type, offset, length, archive)."""
        return self.spark.read.schema(from_arrow_schema(_INDEX)).parquet(
            self._index.literal
        )

    def records(self, index_df: DataFrame) -> DataFrame:
        """Read the `warc_records.Record` fields for each index row in `index_df`."""
        offset_bucket = F.floor(F.col("offset") / MAX_READ_BYTES)
        return (
            index_df.select(*ByteRange._fields)
            # Set the partition count explicitly: index size is a poor estimate of the read volume.
            .repartition(shuffle_partitions(self.spark), "archive", offset_bucket)
            .sortWithinPartitions("archive", "offset")
            .mapInArrow(
                partial(_read_records, uri=self._archives.uri),
                from_arrow_schema(_RECORDS),
            )
        )

    def pages(self, index_df: DataFrame) -> DataFrame:
        """Like `records`, but resolve revisit payloads, even from responses not in `index_df`."""
        is_response = F.col("record_type") == RESPONSE
        revisits = index_df.where(~is_response)
        originals = (
            self.index()
            .where(is_response)
            .join(revisits.select("payload_digest").distinct(), "payload_digest")
            .dropDuplicates(["payload_digest"])
        )
        payloads = self.records(originals).select("payload_digest", "payload")
        resolved = join_lookup(
            self.records(revisits).drop("payload"), payloads, "payload_digest"
        )
        return self.records(index_df.where(is_response)).unionByName(resolved)


def coalesce_ranges(ranges: Iterable[ByteRange]) -> Iterator[list[ByteRange]]:
    """Group sorted byte ranges so that each group can be fetched in a single read."""
    group: list[ByteRange] = []
    requested_bytes = 0
    for byte_range in ranges:
        if group and (
            byte_range.archive != group[0].archive
            or byte_range.offset - group[-1].end > MAX_GAP_BYTES
            or max(
                byte_range.end - group[0].offset, requested_bytes + byte_range.length
            )
            > MAX_READ_BYTES
        ):
            yield group
            group, requested_bytes = [], 0
        group.append(byte_range)
        requested_bytes += byte_range.length
    if group:
        yield group


def _write_archives(
    batches: Iterator[pa.RecordBatch], uri: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages to archives, yielding each archive's index rows once published."""
    pages = (page for batch in batches for page in batch.to_pylist())
    for first_page in pages:
        staged_file = StagedFile(Folder(uri))
        index_rows = []
        staged_file.write(build_warcinfo_record(_page_to_capture(first_page), date))
        for page in chain([first_page], pages):
            capture, original = _page_to_capture(page), None
            if page["original"] and page["original"]["page_id"] != capture.page_id:
                original = capture._replace(**page["original"])
            record = build_page_record(capture, page["payload"], date, original)
            record_type = REVISIT if original else RESPONSE
            index_rows.append(
                (*capture, record_type, staged_file.write(record), len(record))
            )
            if staged_file.size >= archive_bytes:
                break
        archive_names = [staged_file.publish(".warc.gz")] * len(index_rows)
        yield pa.record_batch(
            [*zip(*index_rows, strict=True), archive_names], schema=_INDEX
        )


def _page_to_capture(page: dict) -> Capture:
    return Capture(*(page[name] for name in Capture._fields))


def _read_records(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    folder = Folder(uri)
    ranges = (ByteRange(**row) for batch in batches for row in batch.to_pylist())
    for group in coalesce_ranges(ranges):
        start = group[0].offset
        with folder.open(group[0].archive) as archive:
            data = memoryview(archive.read_at(group[-1].end - start, start))
        records = [
            parse_record(data[span.offset - start : span.end - start]) for span in group
        ]
        yield pa.record_batch(list(zip(*records, strict=True)), schema=_RECORDS)
