"""Jobs that train and persist models, and score data with the persisted models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrikeep.operators.models import anomalies, daily_profiles, long_problems
from metrikeep.session import cached, logger, create_small_dataframe
from metrikeep.sources.database import Database
from metrikeep.sources.scratch import materialize


def train_gauge_baselines(source: Database, model_db: Database, until: int) -> None:
    """Fit each gauge's level and spread on samples before `until` and write `gauge_baselines`."""
    gauge_samples = anomalies.select_gauge_samples(
        *source.read_all("mon_samples", "mon_items")
    )
    training_samples = gauge_samples.where(F.col("clock") < until)
    model_db.store("gauge_baselines", anomalies.fit_baselines(training_samples))


def flag_anomalies(source: Database, model_db: Database, since: int) -> DataFrame:
    """Return samples at or after `since` that are outliers against their gauge's baseline."""
    gauge_samples = anomalies.select_gauge_samples(
        *source.read_all("mon_samples", "mon_items")
    )
    recent_samples = gauge_samples.where(F.col("clock") >= since)
    return anomalies.flag_anomalies(recent_samples, model_db.read("gauge_baselines"))


def cluster_daily_profiles(source: Database, model_db: Database) -> DataFrame:
    """Return each float gauge's daily profile and cluster. Write centroids to `profile_centres`."""
    samples, items = source.read_all("mon_samples", "mon_items")
    gauge_samples = anomalies.select_gauge_samples(
        samples.where(F.col("series") == "history"), items
    )
    profiles = materialize(
        daily_profiles.daily_profiles(gauge_samples), "daily-profiles"
    )
    clustered, centroids = daily_profiles.cluster_profiles(profiles)
    schema = "cluster INT, centre ARRAY<DOUBLE>"
    model_db.store(
        "profile_centres",
        create_small_dataframe(source.spark, centroids.items(), schema),
    )
    return clustered


def train_long_problem_model(source: Database, model_db: Database, as_of: int) -> None:
    """Train on problems whose outcome is known at `as_of` and write `long_problem_model`."""
    problems = long_problems.labelled_problems(
        *source.read_all("mon_events", "mon_triggers")
    )
    training_problems = problems.where(
        F.col("clock") < as_of - long_problems.LONG_PROBLEM_SECONDS
    )
    with cached(long_problems.outcome_counts(training_problems)) as counts:
        model_db.store("long_problem_model", long_problems.train(counts))


def predict_long_problems(
    source: Database, model_db: Database, since: int, until: int
) -> DataFrame:
    """Score problems in [since, until) and report Brier scores for the model and the baseline."""
    problems = long_problems.labelled_problems(
        *source.read_all("mon_events", "mon_triggers")
    )
    problems_in_period = problems.where(
        (F.col("clock") >= since) & (F.col("clock") < until)
    )
    predictions = long_problems.score(
        problems_in_period, model_db.read("long_problem_model")
    )
    predictions = model_db.store("long_problem_scores", predictions)
    metrics = model_db.store(
        "long_problem_errors", long_problems.brier_scores(predictions)
    )
    logger.info("long problems: %s", metrics.first().asDict())
    return predictions
