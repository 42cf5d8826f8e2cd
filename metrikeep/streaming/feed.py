"""A streaming file source that processes incoming files in micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from metrikeep.sources.location import Location
from metrikeep.sources.schemas import schema_of
from metrikeep.sources.scratch import scratch_scope
from metrikeep.sources.spool import WHOLE_FILE_OPTIONS, to_spool_rows, list_files
from metrikeep.sources.table import ProgressMarker, Table

# By default, Spark silently skips files more than a week older than the latest one it has seen.
MAX_FILE_AGE = "36500d"

MAX_BYTES_PER_BATCH = 16 * 2**30


@dataclass(frozen=True)
class Feed:
    """A stream of files from `source`, a directory or glob pattern, processed oldest first.

    `progress` is the checkpoint location and must be on storage that outlives the cluster. Batch
    size is limited by `files_per_batch` if set, otherwise by `bytes_per_batch`. Without a trigger
    `interval` such as "30 seconds", the query processes all available files and then stops.
    """

    spark: SparkSession
    source: str
    progress: str
    files_per_batch: int | None = None
    interval: str | None = None
    bytes_per_batch: int | None = MAX_BYTES_PER_BATCH

    def rows(self, table_name: str) -> DataFrame:
        """Stream the files as Parquet, using the declared schema of `table_name`."""
        return self._reader().schema(schema_of(table_name)).parquet(self.source)

    def text_files(self) -> DataFrame:
        """Stream the non-empty files as (path, modified_at, content) rows."""
        root = Location(self.spark, self.source)
        reader = self._reader().format("text").options(**WHOLE_FILE_OPTIONS)
        return to_spool_rows(reader.load(root.path), root)

    def empty_files(self, batch_df: DataFrame, mark: ProgressMarker) -> DataFrame:
        """Return (path, content) for the empty files assigned to a batch of `text_files`.

        An empty file triggers a batch but produces no row. Such files are found by listing the
        source and recorded with their batch ID, so a replayed batch gets the same files.
        """
        tracking_table = Table(
            self.spark, Location(self.spark, self.progress) / "empty-files"
        )
        files = list_files(Location(self.spark, self.source))
        new_files = files.where((F.col("n_bytes") == 0) & ~F.col("is_hidden"))
        if tracking_table.exists():
            new_files = new_files.join(tracking_table.read(), "path", "left_anti")
        if self.files_per_batch:
            new_files = new_files.orderBy("modified_at", "path").limit(
                self.files_per_batch - batch_df.count()
            )
        tracking_table.append(
            new_files.select(
                "path", F.lit(mark.position).cast("bigint").alias("batch")
            ),
            mark,
        )
        batch_files = (
            tracking_table.merge_appends().read().where(F.col("batch") == mark.position)
        )
        return batch_files.select("path", F.lit("").alias("content"))

    def start(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, ProgressMarker], None]
    ) -> StreamingQuery:
        """Start a query that calls `handler` with each micro-batch and its progress marker.

        The last batch may be replayed after a restart. Tables written with the marker ignore the
        replay, which gives exactly-once semantics.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Like batch IDs, the query ID persists for the lifetime of the checkpoint.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with scratch_scope(batch_df.sparkSession):
                handler(batch_df, ProgressMarker(query_id, batch_id))

        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
            **trigger_options
        )
        return writer.start(checkpointLocation=self.progress)

    def work_off_by_folder(
        self, start_query: Callable[[Feed], StreamingQuery]
    ) -> list[str]:
        """Run a query to completion for each subdirectory with new files, and return their names.

        A query tracks every file it has processed. With daily directories such as `2024-02-05`,
        this limits that state to one day per query. Late-arriving files in older directories are
        still processed.
        """
        root = Location(self.spark, self.source)
        processed = []
        for name in sorted(root.glob("[!._]*")):
            folder = root / name
            checkpoint = Location(self.spark, self.progress) / name
            success_file = checkpoint / f"worked-off/{folder.fingerprint()}.json"
            if not success_file.exists():
                folder_source = replace(
                    self, source=folder.path, progress=checkpoint.path, interval=None
                )
                start_query(folder_source).awaitTermination()
                success_file.create_json({})
                processed.append(name)
        return processed

    def _reader(self) -> DataStreamReader:
        reader = self.spark.readStream.option("maxFileAge", MAX_FILE_AGE)
        if self.files_per_batch:
            return reader.option("maxFilesPerTrigger", self.files_per_batch)
        if self.bytes_per_batch:
            return reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        return reader
