"""Tests for URL rules on handwritten cases and for the trained model on unseen sites."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest

from metrikeep.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, train_url_model
from metrikeep.session import create_small_dataframe
from tests.llm import corpus

RULES = [
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "a.example.com", "/d"),
]


def generate_labelled_urls(spark, seed: int, count: int):
    """Generate synthetic labelled URLs. Blocked URLs have a spam keyword in the host or path."""
    rng, rows = Random(seed), []
    for i in range(count):
        parts = corpus.words(rng, 4)
        if i % 3 == 0:
            parts[rng.randrange(4)] = rng.choice(["casino", "pills", "jackpot"])
        rows.append(("https://{}-{}.example.org/{}/{}".format(*parts), i % 3 == 0))
    return create_small_dataframe(
        spark, [*rows, (None, False), ("x", None)], "url STRING, blocked BOOLEAN"
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(
        generate_labelled_urls(spark, 1, 600), n_features=4096, max_examples=500
    )


@pytest.fixture(scope="module")
def untrained(spark):
    return train_url_model(generate_labelled_urls(spark, 0, 0).limit(0), n_features=8)


def test_classifies_unseen_urls(spark, model):
    predictions = classify_urls(generate_labelled_urls(spark, 2, 300), model).collect()
    assert sum((row.verdict == BLOCK) == row.blocked for row in predictions) >= 290
    assert all(0 <= row.block_score <= 1 and row.rule is None for row in predictions)


def test_rule_overrides_model(spark, model):
    pages_df = create_small_dataframe(
        spark, [("http://casino.example.net/en/casino-pills",)], "url STRING"
    )
    (prediction,) = classify_urls(pages_df, model, RULES).collect()
    assert prediction.block_score > 0.5 and prediction.verdict == ALLOW


def test_parses_urls_and_applies_longest_matching_rule(spark, untrained):
    long_path = "/de/" + "é" * 200_000
    cases = [
        (
            "http://WWW.Example.NET/en/a?b#c",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("http://example.net", "example.net", "", None, ALLOW),
        ("http://example.net?to=/en/", "example.net", "", None, ALLOW),
        ("http://example.net:80/", "example.net:80", "/", None, ALLOW),
        ("http://magnet/", "magnet", "/", None, ALLOW),
        ("://net/", "net", "/", "net/", BLOCK),
        ("a://É\n.org/b://x.net/#", "É\n.org", "/b://x.net/", None, ALLOW),
        ("http://a.example.com/de/", "a.example.com", "/de/", "example.com/de/", BLOCK),
        (
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/de/",
            BLOCK,
        ),
        ("example.net/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages_df = create_small_dataframe(spark, [case[:1] for case in cases], "url STRING")
    input_df = corpus.with_conflicting_columns(pages_df, "host", "Verdict")
    actual = classify_urls(input_df, untrained, RULES).collect()
    assert Counter(
        (r.url, r.host, r.path, r.rule, r.verdict) for r in actual
    ) == Counter(cases)
    corpus.assert_columns_preserved(actual)


def test_classifies_pages_without_python_udfs_or_shuffle(spark, small_data_dir, model):
    classified_df = classify_urls(
        spark.read.parquet(f"{small_data_dir}/pages.parquet"), model, RULES
    )
    plan = corpus.get_executed_plan(classified_df.select("page_id", "verdict"))
    assert not re.search("Python|Arrow|Pandas|Exchange|html", plan)


def test_handles_empty_input_and_rejects_invalid_rule(spark, untrained):
    pages_df = create_small_dataframe(spark, [], "url STRING")
    assert classify_urls(pages_df, untrained, RULES).collect() == []
    with pytest.raises(ValueError):
        classify_urls(pages_df, untrained, [Rule("deny", "net", "/")])
