"""Tests for the ML models, using synthetic patterns and held-out data."""

from __future__ import annotations

import logging
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from metrikeep.codes import DAY, HOUR
from metrikeep.jobs import models
from metrikeep.operators.models import (
    daily_profiles,
    log_patterns,
    long_problems,
    trend_lines,
)
from metrikeep.plans.problems import START_OF_2024
from metrikeep.session import create_small_dataframe
from metrikeep.sources.database import Database
from tests.building import NOW, make_dataframe, collect_sorted_rows, trap


def test_trend_forecast_is_exact_for_linear_and_constant_series():
    rising = [
        {"series": "trends", "clock": NOW - n * DAY, "value_float": 5.0 - 2 * n}
        for n in range(10)
    ]
    constant = [
        row | {"series": "trends_uint", "value_uint": 2**64 - 1} for row in rising
    ]
    too_few_timestamps = [row | {"itemid": 2} for row in rising[:9] * 2]
    samples = make_dataframe("mon_samples", *rising, *constant, *too_few_timestamps)
    forecasts = trend_lines.forecast_trends(samples, NOW)
    assert collect_sorted_rows(forecasts) == [
        ("trends", 1, 10, pytest.approx(5.0), pytest.approx(65.0)),
        ("trends_uint", 1, 10, 2.0**64, 2.0**64),
    ]


def test_anomalies_are_scored_against_stored_baseline(database):
    def make_gauge_samples(clock: int, *values: float) -> list[dict]:
        return [
            {"series": "history", "clock": clock, "value_float": value}
            for value in values
        ]

    training = make_gauge_samples(0, *[9.0, 11.0] * 5)
    after_cutoff = make_gauge_samples(NOW, *[99.0] * 20)
    db = database(mon_items=[{}], mon_samples=training + after_cutoff)
    models.train_gauge_baselines(db, db, until=NOW)
    db = database(mon_items=[{}], mon_samples=make_gauge_samples(NOW, 16.0, 16.5, 3.0))
    flagged = models.flag_anomalies(db, db, NOW)
    assert collect_sorted_rows(flagged, "value", "center", "spread", "score") == [
        (3.0, 10.0, 1.0, -7.0),
        (16.5, 10.0, 1.0, 6.5),
    ]


def test_clustering_converges_and_beats_peak_bin_baseline(spark, data_dir, database):
    clustered = models.cluster_daily_profiles(
        Database(spark, data_dir), database()
    ).collect()
    profiles = np.array([row.profile for row in clustered])
    labels = np.array([row.cluster for row in clustered])
    centroids = np.array(
        [
            centroid
            for _, centroid in collect_sorted_rows(database().read("profile_centres"))
        ]
    )

    def compute_inertia(assignments: np.ndarray) -> float:
        clusters = (profiles[assignments == label] for label in set(assignments))
        return sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)

    assert profiles.mean(axis=1) == pytest.approx(1)
    assert np.allclose(
        centroids, [profiles[labels == n].mean(axis=0) for n in range(4)], rtol=1e-6
    )
    nearest = ((profiles[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.95
    assert compute_inertia(labels) <= compute_inertia(
        profiles.argmax(axis=1).clip(max=3)
    )


@pytest.mark.parametrize("n_distinct", [1, 3, 4])
def test_cluster_count_matches_distinct_profiles_up_to_four(spark, n_distinct):
    rows = [([2.0 + n, 1.0, 1.0, 1.0, 0.5, 0.5],) for n in range(n_distinct)]
    profiles = create_small_dataframe(
        spark, rows + rows[:1] * 200, "profile ARRAY<DOUBLE>"
    )
    clustered, centroids = daily_profiles.cluster_profiles(profiles)
    assert (
        clustered.select("cluster").distinct().count() == len(centroids) == n_distinct
    )


def test_clustering_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(daily_profiles, "MAX_PASSES", 1)
    rows = [([2.0 + n, 1.0, 1.0, 1.0, 0.5, 0.5],) for n in range(9)]
    with pytest.raises(RuntimeError, match="not settled"):
        daily_profiles.cluster_profiles(
            create_small_dataframe(spark, rows, "profile ARRAY<DOUBLE>")
        )


def test_long_problem_model_beats_baseline_on_holdout(
    spark, data_dir, database, caplog
):
    source = Database(spark, data_dir)
    models.train_long_problem_model(source, database(), START_OF_2024)
    with caplog.at_level(logging.INFO, "metrikeep"):
        scored = models.predict_long_problems(
            source, database(), START_OF_2024, NOW - HOUR
        )
    metrics = long_problems.brier_scores(scored).first()
    assert (
        metrics.n_problems >= 500
        and metrics.model_error < 0.95 * metrics.baseline_error
    )
    assert scored.where(~F.col("probability").between(0, 1)).isEmpty()
    assert "baseline_error" in caplog.text


def test_future_outcomes_do_not_leak_and_unseen_priorities_use_base_rate(database):
    training = [{"clock": 0, "r_clock": end} for end in (1, HOUR, HOUR, None)]
    holdout = [{"objectid": 2, "clock": NOW + n} for n in range(-HOUR, 3 * HOUR, HOUR)]
    db = database(mon_triggers=[{}, {"priority": 5}], mon_events=training + holdout)
    models.train_long_problem_model(db, db, NOW)
    scored = models.predict_long_problems(db, db, NOW, NOW + DAY)
    assert (
        collect_sorted_rows(scored, "is_long", "probability")
        == [(True, pytest.approx(0.25))] * 3
    )


def test_mining_finds_known_patterns_and_counts_each_message_once():
    # The log lines and usernames are synthetic.
    rng = Random(1)

    def make_log_samples(count: int, template: str, age: int = 30 * DAY) -> list[dict]:
        names = ("".join(rng.choices("ghjklmnpq", k=6)) for _ in range(count))
        texts = (template.format(name=name, n=rng.randrange(256)) for name in names)
        return [
            {"series": "history_log", "clock": NOW - age, "value_text": text}
            for text in texts
        ]

    samples = make_log_samples(
        60, "sshd[{n}]: Accepted password for {name} from 192.0.2.{n} port {n}"
    )
    samples += make_log_samples(20, "sshd[{n}]: Connection closed by {name} {name}")
    samples += make_log_samples(8, "kernel: disk {name} is full", age=DAY)
    samples += [{"series": "history_log", "seq": 999, "value_text": "once only"}] * 2
    traps = [
        trap("a", (".1", f'STRING: "fan {n} stopped"'), (".2", "INTEGER: 2"))
        for n in range(9)
    ]
    messages = log_patterns.extract_messages(
        make_dataframe("mon_samples", *samples), make_dataframe("snmp_traps", *traps)
    )
    patterns = log_patterns.mine_patterns(messages, NOW)
    assert collect_sorted_rows(
        patterns, "origin", "pattern", "n_messages", "is_new"
    ) == [
        ("log", "<*>", 1, True),
        ("log", "kernel: disk <*> is full", 8, True),
        (
            "log",
            "sshd[<num>]: Accepted password for <*> from <ip> port <num>",
            60,
            False,
        ),
        ("log", "sshd[<num>]: Connection closed by <*>", 20, False),
        ("trap", "fan <num> stopped", 9, True),
    ]
