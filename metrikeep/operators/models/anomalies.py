"""Anomaly detection for gauge samples, using statistics that are robust to outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.codes import SERIES_KEY
from metrikeep.operators.medians import exact_median
from metrikeep.operators.series import numbers
from metrikeep.operators.skew import join_lookup
from metrikeep.sources.scratch import materialize

MIN_TRAINING_SAMPLES = 10
MAX_NORMAL_SCORE = 6


def select_gauge_samples(samples: DataFrame, items: DataFrame) -> DataFrame:
    """Return the raw numeric samples of gauge items, excluding counters and value-mapped items."""
    gauges = items.where(
        (F.col("delta") == codes.DELTA_AS_IS) & F.col("valuemap").isNull()
    )
    return numbers(join_lookup(samples, gauges, "itemid", "left_semi"))


def fit_baselines(training: DataFrame) -> DataFrame:
    """Compute each gauge's median (`center`) and median absolute deviation (`spread`).

    Gauges with too few samples or zero spread get no baseline.
    """
    training = materialize(training.select(*SERIES_KEY, "number"), "training-numbers")
    centers = exact_median(training, SERIES_KEY, "number", "center")
    centers = materialize(
        centers.where(F.col("n") >= MIN_TRAINING_SAMPLES).drop("n"), "centers"
    )
    abs_deviation = F.abs(F.col("number") - F.col("center"))
    deviations = join_lookup(training, centers, SERIES_KEY).withColumn(
        "distance", abs_deviation
    )
    spreads = exact_median(deviations, SERIES_KEY, "distance", "spread")
    return centers.join(spreads.where(F.col("spread") > 0), SERIES_KEY)


def flag_anomalies(
    recent_samples: DataFrame, baselines: DataFrame, max_score: float = MAX_NORMAL_SCORE
) -> DataFrame:
    """Return samples more than `max_score` median absolute deviations from their gauge's median."""
    score = (F.col("number") - F.col("center")) / F.col("spread")
    return (
        join_lookup(recent_samples, baselines, SERIES_KEY)
        .withColumns({"value": F.col("number"), "score": score})
        .where(F.round(F.abs("score"), 6) > max_score)
        .select("seq", "itemid", "clock", "value", "center", "spread", "score")
    )
