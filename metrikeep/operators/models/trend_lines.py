"""Linear regression forecasts of long-term trends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.operators.series import numbers

MIN_DISTINCT_CLOCKS = 10
FORECAST_DAYS = 30


def forecast_trends(samples: DataFrame, now: int) -> DataFrame:
    """Fit a least-squares line to each item's trend and evaluate it now and 30 days ahead."""
    # Counting days from now keeps the fit well conditioned and makes the intercept today's value.
    days_from_now = (F.col("clock") - now) / codes.DAY
    fitted_now = F.regr_intercept("number", days_from_now)
    return (
        numbers(samples, codes.TREND_SERIES)
        .groupBy("series", "itemid")
        .agg(
            F.count("*").alias("n"),
            fitted_now.alias("fitted_now"),
            (fitted_now + FORECAST_DAYS * F.regr_slope("number", days_from_now)).alias(
                "forecast_30d"
            ),
            F.count_distinct("clock").alias("n_clocks"),
        )
        .where(F.col("n_clocks") >= MIN_DISTINCT_CLOCKS)
        .drop("n_clocks")
    )
