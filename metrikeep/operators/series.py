"""Read, validate and aggregate time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.functions.calendar import floor_to
from metrikeep.functions.samples import is_finite, is_history, number
from metrikeep.functions.text import map_lookup
from metrikeep.operators.copies import repeat_rows
from metrikeep.operators.skew import SkewSampler, join_lookup
from metrikeep.operators.split import Split
from metrikeep.operators.spread import Partitioning
from metrikeep.operators.timeline import COPIES, PrecedingMax, Lag, Timeline

VALUE_COLUMNS = {codes.VALUE_FLOAT: "value_float", codes.VALUE_UNSIGNED: "value_uint"}


def value_column(series: str) -> str:
    """Return the name of the column that stores the values of `series`."""
    return VALUE_COLUMNS.get(codes.SERIES_VALUE_TYPES[series], "value_text")


def extract_range(
    samples: DataFrame, series: str, start: int, end: int, columns: Sequence[str]
) -> DataFrame:
    """Select `columns` for one series in [start, end); `value` aliases its value column."""
    clock = F.col("clock")
    projection = [
        F.col(value_column(series)).alias(c) if c == "value" else c for c in columns
    ]
    in_range = (F.col("series") == series) & (clock >= start) & (clock < end)
    return samples.where(in_range).select(*projection)


def numeric_samples(
    samples: DataFrame, series: Sequence[str] = codes.RAW_NUMERIC_SERIES
) -> DataFrame:
    """Return the samples of numeric series that have a finite value, including duplicates."""
    return samples.where(F.col("series").isin(*series) & is_finite(number())).select(
        "series", "itemid", "clock", "seq", "value_float", "value_uint"
    )


def numbers(
    samples: DataFrame, series: Sequence[str] = codes.RAW_NUMERIC_SERIES
) -> DataFrame:
    """Return deduplicated numeric samples, with the finite value as the double column `number`."""
    return (
        numeric_samples(samples, series)
        .select("series", "itemid", "clock", "seq", number().alias("number"))
        .distinct()
    )


def join_by_series(
    samples: DataFrame, lookup: DataFrame, probes: SkewSampler | None = None
) -> DataFrame:
    """Left join `samples` to `lookup` on series and item, appending the lookup columns."""
    lookup_columns = lookup.drop(*codes.SERIES_KEY).columns
    joined = join_lookup(samples, lookup, codes.SERIES_KEY, "left", probes)
    return joined.select(*samples.columns, *lookup_columns)


def get_latest_values(
    samples: DataFrame, keys: Sequence[str] = codes.SERIES_KEY
) -> DataFrame:
    """Return the latest sample per key, breaking ties on `clock` by the latest arrival.

    Spark keeps one row per key in every task before the shuffle, so key skew adds no cost.
    """
    newest_first = Window.partitionBy(*keys).orderBy(F.desc("clock"), F.desc("seq"))
    ranked = samples.withColumn("_rank", F.row_number().over(newest_first))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def drop_out_of_order(
    batch: DataFrame, last_accepted: DataFrame | None, value: str
) -> DataFrame:
    """Keep the samples whose clock exceeds that of every earlier arrival for the same item.

    Late samples, further samples in the same second and duplicates are dropped. `before` holds the
    `clock` and `value` of the previous accepted sample. The rows of `last_accepted`, one per item
    from earlier batches, sort first and are also returned, with `is_new` set to false.
    """
    samples = batch.withColumn("is_new", F.lit(True))
    if last_accepted is not None:
        samples = samples.unionByName(last_accepted.withColumn("is_new", F.lit(False)))
    # The maximum of this struct is the earliest arrival with the highest clock.
    ranking_key = F.struct("clock", ~F.col("is_new"), F.bitwise_not("seq"), value)
    return (
        Timeline.of(samples, codes.SERIES_KEY, ["is_new", "seq"], fold_copies=True)
        .measure(before=PrecedingMax(ranking_key))
        .rows()
        .where(F.col("before").isNull() | (F.col("clock") > F.col("before.clock")))
        .drop(COPIES)
    )


def with_validation_status(
    samples: DataFrame,
    items: DataFrame,
    now: int,
    partitioning: Partitioning | None = None,
) -> DataFrame:
    """Return distinct samples with their row count in `copies` and the first matching `verdict`.

    Pass `partitioning` to reuse one already computed for `samples` by `seq`.
    """
    value_type = F.col("value_type")
    has_value = (
        F.when(
            value_type == codes.VALUE_FLOAT,
            is_finite(F.col("value_float")).eqNullSafe(True),
        )
        .when(value_type == codes.VALUE_UNSIGNED, F.col("value_uint").isNotNull())
        .otherwise(F.col("value_text").isNotNull())
    )
    type_matches = map_lookup(codes.SERIES_VALUE_TYPES, F.col("series")).eqNullSafe(
        value_type
    )
    status = (
        F.when(value_type.isNull(), "unknown_item")
        .when(~type_matches, "wrong_series")
        .when(~has_value, "no_value")
        .when(F.col("clock") > now, "future")
        .otherwise("ok")
    )
    partitioning = partitioning or Partitioning.of(samples, ["seq"])
    value_types = items.select("itemid", "value_type")
    joined = join_lookup(
        samples, value_types, "itemid", "left", n_tasks=partitioning.n_tasks
    )
    group_cols = [*samples.columns, status.alias("verdict")]
    return partitioning.group(
        joined, lambda df: df.groupBy(*group_cols).agg(F.count("*").alias(COPIES))
    )


def split_by_validation_status(
    validated: DataFrame, may_be_heavy: bool = True
) -> Split:
    """Split into deduplicated valid samples and rejected rows with their `verdict`.

    Duplicates get the verdict `copy`. Each output takes one pass over `validated`. `may_be_heavy`
    indicates whether a sample can have too many duplicates for one task.
    """
    is_valid = F.col("verdict") == "ok"
    copies = F.col(COPIES)
    reasons = F.array(F.when(~is_valid, F.col("verdict")), F.when(copies > 1, "copy"))
    rejected = validated.where(~is_valid | (copies > 1))
    by_reason = rejected.withColumn("verdict", F.explode(reasons)).dropna(
        subset="verdict"
    )
    n_repeats = F.when(F.col("verdict") == "copy", copies - 1).otherwise(1)
    return Split(
        kept=validated.where(is_valid).drop("verdict", COPIES),
        removed=repeat_rows(by_reason, n_repeats, may_be_heavy).drop(COPIES),
    )


def hourly_rollup(samples: DataFrame) -> DataFrame:
    """Compute the count, min, mean and max of raw numeric values per item and hour."""
    hour = floor_to(F.col("clock"), codes.HOUR).alias("hour_clock")
    return (
        numbers(samples)
        .groupBy("series", "itemid", hour)
        .agg(
            F.count("*").alias("num"),
            F.min("number").alias("value_min"),
            F.avg("number").alias("value_avg"),
            F.max("number").alias("value_max"),
        )
    )


def top_storage_items(
    samples: DataFrame, items: DataFrame, hosts: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the `top_n` items of each series by row count, with their share of the series."""
    usage = samples.groupBy("series", "itemid").agg(
        F.count("*").alias("n_rows"),
        F.coalesce(F.sum(F.octet_length("value_text")), F.lit(0)).alias("text_bytes"),
    )
    totals = samples.groupBy("series").agg(F.count("*").alias("series_rows"))
    largest_first = Window.partitionBy("series").orderBy(F.desc("n_rows"), "itemid")
    return (
        usage.withColumn("position", F.row_number().over(largest_first))
        .where(F.col("position") <= top_n)
        .join(totals, "series")
        .join(
            items.select("itemid", "hostid", F.col("name").alias("item_name")),
            "itemid",
            "left",
        )
        .join(hosts.select("hostid", "host"), "hostid", "left")
        .withColumn("share", F.col("n_rows") / F.col("series_rows"))
        .select(
            "series",
            "position",
            "itemid",
            "item_name",
            "host",
            "n_rows",
            "text_bytes",
            "share",
        )
    )


def polling_gaps(
    samples: DataFrame, items: DataFrame, max_intervals: int = 3
) -> DataFrame:
    """Find gaps longer than `max_intervals` polling intervals in each enabled item's samples."""
    polled = items.where((F.col("status") == codes.ITEM_ENABLED) & (F.col("delay") > 0))
    sample_times = (
        samples.where(is_history())
        .select("itemid", "clock")
        .transform(join_lookup, polled.select("itemid", "hostid", "delay"), "itemid")
    )
    gap_seconds = F.col("clock") - F.col("before.clock")
    return (
        Timeline.of(sample_times, ["itemid"], ["clock"], fold_copies=True)
        .measure(before=Lag("clock"))
        .rows()
        .where(gap_seconds > F.col("delay").cast("bigint") * max_intervals)
        .select(
            "itemid",
            F.col("before.clock").alias("gap_start"),
            F.col("clock").alias("gap_end"),
            "hostid",
            (F.floor(gap_seconds / F.col("delay")) - 1).alias("missed_polls"),
        )
    )
