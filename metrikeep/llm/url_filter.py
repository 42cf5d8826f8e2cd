"""URL filtering with explicit allow/block rules and a trained model as the fallback.

The model is a logistic regression on hashed character n-grams of the host and path. Features,
gradients and scores all use built-in Spark SQL functions, and the pages are never shuffled.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrikeep.llm.frames import text_or_empty
from metrikeep.session import cached

ALLOW, BLOCK = "allow", "block"

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_CASE = "abcdefghijklmnopqrstuvwxyz"

NGRAM_SIZES = (3, 4, 5)
N_FEATURES = 2**15
# Maximum number of labelled URLs used for training.
MAX_EXAMPLES = 20_000
PENALTY = 1e-5

MIN_CURVATURE = 1e-4
GRADIENT_TOLERANCE = 0.03
LBFGS_HISTORY_SIZE = 10


class Rule(NamedTuple):
    """Matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights: one per n-gram hash bucket, followed by the intercept."""

    weights: np.ndarray

    def features(self, host: Column, path: Column) -> Column:
        """Build an array of (index, value) features, normalizing host and path to unit length."""
        n_features = len(self.weights) - 1

        def make_feature(index: Column, value: Column) -> Column:
            return F.struct(index.alias("index"), value.alias("value"))

        def hash_ngrams(field: str, text: Column) -> Column:
            padded = F.concat(F.lit("^"), F.lower(text), F.lit("$"))
            ngrams = (
                F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))"))
                for n in NGRAM_SIZES
            )
            indices = F.transform(
                F.concat(*ngrams),
                lambda ngram: F.pmod(F.hash(F.lit(field), ngram), n_features),
            )
            return F.transform(F.array(indices), normalize)[0]

        def normalize(indices: Column) -> Column:
            return F.transform(
                indices, lambda index: make_feature(index, 1 / F.sqrt(F.size(indices)))
            )

        intercept = F.array(make_feature(F.lit(n_features), F.lit(1.0)))
        return F.concat(hash_ngrams("host", host), hash_ngrams("path", path), intercept)

    def log_odds(self, features: Column) -> Column:
        weights_csv = ",".join(f"{weight:.9g}" for weight in self.weights)
        weights = F.split(F.lit(weights_csv), ",").cast("array<double>")
        return F.aggregate(
            features, F.lit(0.0), lambda acc, x: acc + weights[x["index"]] * x["value"]
        )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host from the first `://` to `/`, `?` or `#`; empty if none."""
    return F.translate(_extract_url_part(url, 1), UPPER_CASE, LOWER_CASE)


def extract_path(url: Column) -> Column:
    """Extract the path up to `?` or `#`; empty if the URL is null or has no `://`."""
    return _extract_url_part(url, 2)


def train_url_model(
    labelled: DataFrame, n_features: int = N_FEATURES, max_examples: int = MAX_EXAMPLES
) -> UrlModel:
    """Fit a model to `labelled` (url, blocked), deterministically sampled to `max_examples` rows.

    Rows with a null label are ignored, and rows are not deduplicated. If no labelled rows remain,
    all weights are zero, so the model allows every URL.
    """
    untrained = UrlModel(np.zeros(n_features + 1))
    url = F.col("url")
    examples = (
        labelled.select("url", F.col("blocked").cast("int").alias("target"))
        .dropna(subset="target")
        .orderBy(F.xxhash64("url", "target"))
        .limit(max_examples)
        .select(
            "target",
            untrained.features(extract_host(url), extract_path(url)).alias("features"),
        )
    )

    def loss_and_gradient(scaled_weights: np.ndarray) -> tuple[float, np.ndarray]:
        weights = scaled_weights * scales
        log_odds = F.col("log_odds")
        target = F.col("target")
        loss = (
            F.greatest(log_odds, F.lit(0))
            + F.log1p(F.exp(-F.abs(log_odds)))
            - target * log_odds
        )
        predicted = F.explode(F.array(UrlModel(weights).log_odds(F.col("features"))))
        sums = (
            examples.withColumn("log_odds", predicted)
            .select("target", "log_odds", F.inline("features"))
            .groupBy("index")
            .agg(F.sum((_logistic(log_odds) - target) * F.col("value")), F.sum(loss))
        )
        indices, gradient_sums, losses = zip(*sorted(sums.collect()), strict=True)
        gradient = np.bincount(indices, gradient_sums) / n_examples + PENALTY * weights
        # The intercept appears exactly once per example, so its loss sum is the total loss.
        return (
            losses[-1] / n_examples + PENALTY / 2 * weights @ weights,
            gradient * scales,
        )

    with cached(examples):
        if not (n_examples := examples.count()):
            return untrained
        # Precondition by curvature so that rare n-grams converge as quickly as common ones.
        features = examples.select(F.inline("features"))
        sum_squares = features.groupBy("index").agg(F.sum(F.pow("value", 2)))
        curvatures = np.bincount(*zip(*sum_squares.collect(), strict=True)) / (
            4 * n_examples
        )
        scales = 1 / np.sqrt(curvatures + MIN_CURVATURE)
        return UrlModel(_minimize(loss_and_gradient, untrained.weights) * scales)


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add or replace the `host`, `path`, `rule`, `block_score` and `verdict` columns.

    The longest matching rule sets the verdict, with ties going to the first. If no rule matches,
    `rule` is null and the page is blocked when the model's probability `block_score` exceeds 0.5.

    A null URL, or one without `://`, has an empty host and path. Long URLs are not truncated.
    Duplicate rows get the same verdict, and empty input produces empty output.
    """
    if invalid_rules := [rule for rule in rules if rule.verdict not in (ALLOW, BLOCK)]:
        raise ValueError(f"rules must {ALLOW} or {BLOCK}: {invalid_rules}")
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    rule_matches = (
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    no_rule = F.lit(None).cast("struct<name: string, verdict: string>")
    score = _logistic(model.log_odds(model.features(host, path)))
    model_verdict = F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    # `explode` acts as an optimizer barrier, so the score is computed only once.
    return (
        pages.withColumns({"host": extract_host(url), "path": extract_path(url)})
        .withColumn("rule", F.coalesce(*rule_matches, no_rule))
        .withColumn("block_score", F.explode(F.array(score)))
        .withColumns(
            {
                "rule": F.col("rule.name"),
                "verdict": F.coalesce("rule.verdict", model_verdict),
            }
        )
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(text_or_empty(url), HOST_AND_PATH_PATTERN, group)


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex function with L-BFGS, which needs few objective evaluations."""
    loss, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    while np.linalg.norm(gradient) > GRADIENT_TOLERANCE:
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step -= alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            step *= delta_x @ delta_grad / (delta_grad @ delta_grad)
        for delta_x, delta_grad in history:
            step += (
                alphas.pop() - delta_grad @ step / (delta_x @ delta_grad)
            ) * delta_x

        while (trial := objective(x + step))[0] > loss:
            step /= 2
        history.append((step, trial[1] - gradient))
        x, (loss, gradient) = x + step, trial
    return x
