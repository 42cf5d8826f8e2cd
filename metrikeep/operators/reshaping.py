"""Convert tables from a server's SQL database to the library's schemas."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrikeep.operators.series import value_column
from metrikeep.operators.skew import join_lookup
from metrikeep.operators.timeline import COPIES, RunningSum, Timeline
from metrikeep.session import create_small_dataframe
from metrikeep.sources.schemas import TABLE_COLUMNS, MissingColumnsError, schema_of
from metrikeep.sources.scratch import materialize

# Maps each source value column to the suffix appended to the sample's value column name.
VALUE_SUFFIXES = {
    "value": "",
    "value_avg": "",
    "value_min": "_min",
    "value_max": "_max",
}


def union_series_tables(
    tables: Mapping[str, DataFrame], last_seq: int = 0
) -> DataFrame:
    """Union per-series tables (itemid, clock, value and optionally ns) into `mon_samples`.

    The source tables have no arrival order, so `seq` is assigned in time order, starting after
    `last_seq`. Identical rows are deduplicated. For trend tables, `value_avg` is used as the value,
    `num` is preserved, and the minimum and maximum go to columns such as `value_float_min` and
    `value_uint_max`.
    """

    def to_samples(series: str, df: DataFrame) -> DataFrame:
        value_field = schema_of("mon_samples")[value_column(series)]
        value_cols = {
            value_field.name + suffix: F.col(name).cast(value_field.dataType)
            for name, suffix in VALUE_SUFFIXES.items()
            if name in df.columns
        }
        if value_field.name not in value_cols:
            raise MissingColumnsError(f"{series} has neither value nor value_avg")
        if "num" in df.columns:
            value_cols["num"] = F.col("num").cast("int")
        return df.select(
            F.col("itemid").cast("bigint"),
            F.col("clock").cast("bigint"),
            F.lit(series).alias("series"),
            *(column.alias(name) for name, column in value_cols.items()),
            (F.zeroifnull("ns") if "ns" in df.columns else F.lit(0))
            .cast("int")
            .alias("ns"),
            F.xxhash64(*value_cols.values(), *map(F.isnull, value_cols.values())).alias(
                "tie_break"
            ),
        )

    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    # Materialize the rows: they are read more than once, and a live database may change in between.
    combined = materialize(
        reduce(union, map(to_samples, tables, tables.values())), "series"
    )
    # All rows share one hot key, so the numbering is distributed across all tasks.
    order_by = ["clock", "ns", "itemid", "series", "tie_break"]
    timeline = Timeline.of(
        combined.withColumn("all", F.lit(0)), ["all"], order_by, fold_copies=True
    )
    ranked = timeline.measure(rank=RunningSum(F.lit(1))).rows()
    sequenced = ranked.withColumn("seq", F.col("rank") + last_seq)
    empty_samples = create_small_dataframe(
        combined.sparkSession, [], TABLE_COLUMNS["mon_samples"]
    )
    return union(
        empty_samples, sequenced.drop("all", "rank", "ns", "tie_break", COPIES)
    )


def with_applications(
    items: DataFrame, items_applications: DataFrame, applications: DataFrame
) -> DataFrame:
    """Add the sorted names of each item's `applications`, looked up through the junction table."""
    application_names = applications.select("applicationid", "name")
    names_by_item = (
        join_lookup(items_applications, application_names, "applicationid")
        .groupBy("itemid")
        .agg(F.sort_array(F.collect_set("name")).alias("applications"))
    )
    return items.join(names_by_item, "itemid", "left")
