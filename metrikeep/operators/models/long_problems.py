"""Predict the probability that a new problem lasts more than an hour.

The model starts from the base rate of long problems for the trigger's priority, then adjusts the
log-odds for the time of day and for the trigger itself. Adjustments use empirical Bayes shrinkage:
they go to zero when the historical variation is no greater than expected by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.operators.problems import problems_with_triggers
from metrikeep.operators.skew import join_lookup

LONG_PROBLEM_SECONDS = codes.HOUR
DAYPART_SECONDS = 3 * codes.HOUR

# Adjustment factors, in the order they are fitted.
FACTORS = ("daypart", "triggerid")

MIN_PROBABILITY = 1e-6


def labelled_problems(events: DataFrame, triggers: DataFrame) -> DataFrame:
    """Return features and the `is_long` label for the problems of existing triggers.

    Open problems are labelled as long.
    """
    is_long = F.col("r_clock").isNull() | (
        F.col("r_clock") - F.col("clock") > LONG_PROBLEM_SECONDS
    )
    return problems_with_triggers(events, triggers).select(
        "eventid",
        "clock",
        "triggerid",
        "priority",
        F.floor(F.pmod("clock", F.lit(codes.DAY)) / DAYPART_SECONDS).alias("daypart"),
        is_long.alias("is_long"),
    )


def outcome_counts(training_data: DataFrame) -> DataFrame:
    """Aggregate labelled problems into the counts that `train` needs.

    The result is read several times and should be cached.
    """
    return training_data.groupBy("priority", *FACTORS).agg(
        F.count("*").alias("n"), F.count_if("is_long").alias("n_long")
    )


def train(counts: DataFrame) -> DataFrame:
    """Fit the model and return it as (factor, level, value) rows.

    `value` is a base rate for `all` and `priority`, and a log-odds adjustment for other factors.
    """
    base_rate = (F.sum("n_long") / F.sum("n")).alias("value")
    priority_rates = counts.groupBy("priority").agg(base_rate)
    model = _as_model_rows(counts.agg(base_rate).withColumn("all", F.lit(0)), "all")
    model = model.unionByName(_as_model_rows(priority_rates, "priority"))

    group_stats = join_lookup(counts, priority_rates, "priority")
    group_stats = group_stats.withColumn("log_odds", _log_odds(F.col("value")))
    for factor in FACTORS:
        adjustments = _newton_updates(group_stats, factor)
        model = model.unionByName(_as_model_rows(adjustments, factor))
        group_stats = join_lookup(group_stats.drop("value"), adjustments, factor)
        group_stats = group_stats.withColumn(
            "log_odds", F.col("log_odds") + F.col("value")
        )
    return model


def score(problems: DataFrame, model: DataFrame) -> DataFrame:
    """Add the predicted `probability` and a priority-only `baseline`."""
    overall_rate = model.where(F.col("factor") == "all").first().value
    scored = problems
    for factor in ("priority", *FACTORS):
        factor_values = model.where(F.col("factor") == factor).select("level", "value")
        scored = join_lookup(
            scored, factor_values.toDF(factor, f"by_{factor}"), factor, "left"
        )
    baseline = F.coalesce(
        "by_priority", F.lit(0.5 if overall_rate is None else overall_rate)
    )
    log_odds = sum(
        (F.zeroifnull(f"by_{factor}") for factor in FACTORS), _log_odds(baseline)
    )
    return scored.select(
        *problems.columns,
        _sigmoid(log_odds).alias("probability"),
        baseline.alias("baseline"),
    )


def brier_scores(scored: DataFrame) -> DataFrame:
    """Return one row with the mean squared errors of the model and the baseline."""
    label = F.col("is_long").cast("double")
    return scored.agg(
        F.count("*").alias("n_problems"),
        F.avg((F.col("probability") - label) ** 2).alias("model_error"),
        F.avg((F.col("baseline") - label) ** 2).alias("baseline_error"),
    )


def _newton_updates(group_stats: DataFrame, factor: str) -> DataFrame:
    """Compute one penalised Newton step per level, using a method-of-moments prior variance."""
    probability = _sigmoid(F.col("log_odds"))
    level_stats = group_stats.groupBy(factor).agg(
        F.sum(F.col("n_long") - F.col("n") * probability).alias("surplus"),
        F.sum(F.col("n") * probability * (1 - probability)).alias("weight"),
    )
    residual = F.col("surplus")
    weight = F.col("weight")
    # Divide by the weight so that a single flapping trigger cannot dominate the variance estimate.
    damping = (1 + weight) ** 2
    excess_variance = F.sum((residual**2 - weight) / damping)
    variance = level_stats.agg(
        F.try_divide(excess_variance, F.sum(weight**2 / damping))
    ).first()[0]
    variance = max(variance or 0.0, 0.0)
    return level_stats.select(
        factor, (variance * residual / (1 + variance * weight)).alias("value")
    )


def _as_model_rows(factor_values: DataFrame, factor: str) -> DataFrame:
    level = F.col(factor).cast("bigint").alias("level")
    return factor_values.select(F.lit(factor).alias("factor"), level, "value")


def _log_odds(probability: Column) -> Column:
    clipped = F.least(
        F.greatest(probability, F.lit(MIN_PROBABILITY)), F.lit(1 - MIN_PROBABILITY)
    )
    return F.log(clipped / (1 - clipped))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
