"""Queries for reading, converting and modelling time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from metrikeep import codes
from metrikeep.jobs import models
from metrikeep.operators import conversions, estimates
from metrikeep.operators import series as time_series
from metrikeep.operators.catalog.definitions import item_units, value_maps
from metrikeep.operators.models import log_patterns, trend_lines
from metrikeep.plans.defaults import AS_OF, create_temp_target
from metrikeep.sources.database import Database

SCORED_DAYS = 14


def extract_series_range(
    spark: SparkSession,
    data_dir: str,
    series: str = "history_uint",
    start: int = AS_OF - 7 * codes.DAY,
    end: int = AS_OF,
    columns: Sequence[str] = ("itemid", "clock", "seq", "value"),
) -> DataFrame:
    """Select `columns` from one series over a time range. Unused source columns may be missing."""
    source_columns = [
        time_series.value_column(series) if name == "value" else name
        for name in columns
    ]
    samples = Database(spark, data_dir).read(
        "mon_samples", needed=["series", "clock", *source_columns]
    )
    return time_series.extract_range(samples, series, start, end, columns)


def latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sample for each series and item."""
    latest = time_series.get_latest_values(
        Database(spark, data_dir).read("mon_samples")
    )
    value_columns = ("value_float", "value_uint", "value_text")
    return latest.select("series", "itemid", "clock", "seq", *value_columns)


def scale_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw numeric samples to base units using each item's multiplier."""
    return conversions.scale_samples(
        *_read_samples_and_tables(spark, data_dir, "mon_items")
    )


def label_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples of enum items with the catalog label for each value."""
    samples, items, nodes = _read_samples_and_tables(
        spark, data_dir, "mon_items", "mib_nodes"
    )
    return conversions.label_samples(samples, items, value_maps(nodes))


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw values, per-second rates or deltas, depending on each item's delta mode."""
    return conversions.counter_rates(
        *_read_samples_and_tables(spark, data_dir, "mon_items")
    )


def catalog_driven_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate SNMP items by day, applying each OID's catalog rate conversion and scaling."""
    samples, items, nodes = _read_samples_and_tables(
        spark, data_dir, "mon_items", "mib_nodes"
    )
    return conversions.catalog_driven_values(samples, items, item_units(nodes))


def top_storage_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 items by storage usage per series to help prioritize housekeeping."""
    return time_series.top_storage_items(
        *_read_samples_and_tables(spark, data_dir, "mon_items", "mon_hosts")
    )


def polling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which a polled item reported no samples."""
    return time_series.polling_gaps(
        *_read_samples_and_tables(spark, data_dir, "mon_items")
    )


def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentiles for each numeric item."""
    return estimates.value_percentiles(Database(spark, data_dir).read("mon_samples"))


def approx_active_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing-week active item counts for each history series."""
    return estimates.estimate_active_items(
        Database(spark, data_dir).read("mon_samples")
    )


def forecast_trends(spark: SparkSession, data_dir: str, now: int = AS_OF) -> DataFrame:
    """Fit a long-term linear trend per item and evaluate it at `now` and 30 days ahead."""
    return trend_lines.forecast_trends(
        Database(spark, data_dir).read("mon_samples"), now
    )


def flag_sample_anomalies(
    spark: SparkSession, data_dir: str, now: int = AS_OF
) -> DataFrame:
    """Return outliers from the last two weeks, relative to each gauge's historical baseline."""
    source = Database(spark, data_dir)
    model_store = create_temp_target(spark)
    lookback_start = now - SCORED_DAYS * codes.DAY
    cutoff = lookback_start - lookback_start % codes.DAY
    models.train_gauge_baselines(source, model_store, until=cutoff)
    return models.flag_anomalies(source, model_store, since=cutoff)


def cluster_daily_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group float gauges into four clusters by daily profile."""
    return models.cluster_daily_profiles(
        Database(spark, data_dir), create_temp_target(spark)
    )


def mine_log_patterns(
    spark: SparkSession, data_dir: str, now: int = AS_OF
) -> DataFrame:
    """Extract patterns from log and trap messages to identify high-volume and new patterns."""
    messages = log_patterns.extract_messages(
        *_read_samples_and_tables(spark, data_dir, "snmp_traps")
    )
    return log_patterns.mine_patterns(messages, now)


def _read_samples_and_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> list[DataFrame]:
    return Database(spark, data_dir).read_all("mon_samples", *tables)
