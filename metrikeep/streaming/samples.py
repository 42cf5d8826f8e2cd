"""Streaming jobs for incoming samples.

State is kept in tables in the target database rather than in Spark's state store. Each micro-batch
is then a regular join and sort that can spread a skewed item across tasks, whereas keyed state
would send it to a single task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metrikeep import codes
from metrikeep.jobs.partitions import merge_samples, partitioned_samples
from metrikeep.operators.partitions import PartitionScheme
from metrikeep.operators.recovery import tagged_texts
from metrikeep.operators.series import drop_out_of_order, get_latest_values
from metrikeep.operators.skew import join_lookup
from metrikeep.operators.unchanged import COMPACTED_SERIES
from metrikeep.session import cached
from metrikeep.sources.database import Database
from metrikeep.sources.table import ProgressMarker
from metrikeep.streaming.feed import Feed
from metrikeep.streaming.state import BatchState


def ingest(
    feed: Feed, target: str, scheme: PartitionScheme = PartitionScheme()
) -> StreamingQuery:
    """Load samples into the partitioned `mon_samples` table exactly once, including late data."""

    def merge_batch(batch_df: DataFrame, _: ProgressMarker) -> None:
        samples_table = partitioned_samples(Database(feed.spark, target), scheme)
        merge_samples(samples_table, batch_df, scheme).merge_appends()

    return feed.start(feed.rows("mon_samples"), merge_batch)


def track_latest_texts(feed: Feed, tagged: DataFrame, target: str) -> StreamingQuery:
    """Upsert the latest text of each item in `recovery.tagged_items` into `latest_texts`."""

    def upsert_latest(batch_df: DataFrame, mark: ProgressMarker) -> None:
        texts = tagged_texts(tagged, batch_df)
        state = BatchState(
            Database(feed.spark, target), "latest_texts", "itemid", texts
        )
        if (previous_texts := state.read()) is not None:
            texts = texts.unionByName(previous_texts.drop("host"))
        latest_texts = get_latest_values(texts, ["itemid"])
        state.replace(
            tagged.select("itemid", "host").join(latest_texts, "itemid"), mark
        )

    samples = feed.rows("mon_samples").where(F.col("series") == "history_text")
    return feed.start(samples, upsert_latest)


def store_changes(feed: Feed, target: str) -> StreamingQuery:
    """Append text and string samples that differ from the previous value to `text_changes`.

    Files must arrive in ascending `seq` order. A sample no newer than its item's latest is dropped.
    """

    def select_changes(samples: DataFrame) -> DataFrame:
        is_unchanged = F.col("before").isNotNull() & F.equal_null(
            "before.value_text", "value_text"
        )
        previous_clock = F.col("before.clock").alias("previous_clock")
        return samples.where(~is_unchanged).select(
            "seq", "series", "itemid", "clock", "value_text", previous_clock
        )

    texts = feed.rows("mon_samples").where(F.col("series").isin(*COMPACTED_SERIES))
    return _start_item_stream(
        feed, texts, "value_text", select_changes, target, "text_changes"
    )


def store_counter_rates(feed: Feed, items: DataFrame, target: str) -> StreamingQuery:
    """Append each counter's per-second rate to `counter_rates`. The rate is null on a reset.

    Files must arrive in ascending `seq` order. A sample no newer than its item's latest is dropped.
    """

    def compute_rates(samples: DataFrame) -> DataFrame:
        elapsed = F.col("clock") - F.col("before.clock")
        increase = F.col("value_uint") - F.col("before.value_uint")
        return samples.where(F.col("before").isNotNull()).select(
            "seq",
            "itemid",
            "clock",
            elapsed.alias("elapsed_s"),
            (increase < 0).alias("is_reset"),
            F.when(increase >= 0, increase.cast("double") / elapsed).alias("rate"),
        )

    is_reading = (F.col("series") == "history_uint") & F.col("value_uint").isNotNull()
    readings = feed.rows("mon_samples").where(is_reading)
    counters = items.where(F.col("delta") == codes.DELTA_PER_SECOND)
    return _start_item_stream(
        feed, readings, "value_uint", compute_rates, target, "counter_rates", counters
    )


def _start_item_stream(
    feed: Feed,
    samples: DataFrame,
    value_column: str,
    transform: Callable[[DataFrame], DataFrame],
    target: str,
    table_name: str,
    included_items: DataFrame | None = None,
) -> StreamingQuery:
    """Transform in-order samples and append them to `table_name`, tracking each item's latest."""
    columns = ["series", "itemid", "clock", "seq", value_column]

    def process_batch(batch_df: DataFrame, mark: ProgressMarker) -> None:
        database = Database(feed.spark, target)
        if database.table(f"{table_name}_state").has_reached(mark):
            return
        if included_items is not None:
            batch_df = join_lookup(batch_df, included_items, "itemid", "left_semi")
        state = BatchState(database, f"{table_name}_state", "itemid", batch_df)
        with cached(
            drop_out_of_order(batch_df, state.read(), value_column)
        ) as in_order_df:
            # Commit the state last so that a replayed batch starts from the same state.
            database.table(table_name).append(
                transform(in_order_df.where("is_new")), mark
            ).merge_appends()
            state.replace(get_latest_values(in_order_df).select(*columns), mark)

    return feed.start(samples.select(*columns), process_batch)
