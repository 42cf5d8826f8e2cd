"""Tests for quality metrics against a brute-force reference, and policies on handwritten cases."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

from metrikeep.llm import quality, queries
from metrikeep.llm.quality import BASE_POLICY, PROSE_POLICY, RULE_BITS, Policy
from metrikeep.plans import sql
from metrikeep.session import create_small_dataframe
from tests.building import collect_sorted_rows
from tests.comparing import assert_matches_sql
from tests.llm import corpus

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force_metrics(text: str) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_brute_force_on_edge_case_random_and_long_texts():
    rng = Random(1)
    fragments = [
        "a",
        "b",
        "ab",
        "🙂",
        "#",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "\x1c",
    ]
    texts = ["a a a", "a a a a", "a b c a b c", "ab c d a bc d", "x\n \nx\n \nx\r\nx"]
    texts += ["".join(rng.choices(fragments, k=n)) for n in range(200)]
    # Use enough trigrams to cause hash collisions.
    texts.append(" ".join(map(str, range(200_000))) + " 7 8 9")
    rows = [*enumerate(texts), *corpus.EDGE_CASE_ROWS]
    metrics_df = quality.compute_quality_metrics(
        corpus.with_conflicting_columns(corpus.documents(rows), *METRIC_COLUMNS)
    )
    expected = Counter(
        (doc_id, *brute_force_metrics(text or "")) for doc_id, text in rows
    )
    assert (
        Counter(collect_sorted_rows(metrics_df, "doc_id", *METRIC_COLUMNS)) == expected
    )


def test_each_rule_sets_its_own_failure_bit():
    words = [f"word{n}" for n in range(100)]
    text_by_rule = {
        None: " ".join(words[:50]),
        "too_short": " ".join(words[:49]),
        "repeated_phrases": " ".join(words[:74] + words[:26]),
        "too_long": " ".join(f"w{n}" for n in range(100_001)),
        "odd_word_length": " ".join(word * 2 for word in words),
        "many_symbols": " ".join(words) + "#" * 11,
        "repeated_lines": " ".join(words) + "\nagain" * 3,
        "few_real_words": " ".join(words + [str(n) for n in range(100, 126)]),
        "shouting": " ".join(words).upper(),
        "mostly_bullets": "\n".join(
            "- " + " ".join(words[n : n + 10]) for n in range(0, 100, 10)
        ),
        "many_ellipses": " ".join(words) + "… ",
    }
    metrics_df = quality.compute_quality_metrics(
        corpus.documents(enumerate(text_by_rule.values()))
    )
    assert collect_sorted_rows(
        quality.apply_policy(metrics_df), "doc_id", "failures", "kept"
    ) == [
        (doc_id, RULE_BITS.get(rule, 0), rule in (None, "too_long"))
        for doc_id, rule in enumerate(text_by_rule)
    ]


def test_policies_and_ablations_are_computed_from_failure_bitmask(spark):
    short, symbols, shouting = (
        RULE_BITS[n] for n in ("too_short", "many_symbols", "shouting")
    )
    rows = [
        (0, 1),
        (short, 2),
        (short, 4),
        (short | symbols, 8),
        (symbols, 16),
        (shouting, 32),
    ]
    metrics_df = create_small_dataframe(spark, rows, "failures BIGINT, n_words BIGINT")
    policy = Policy(7, ("too_short", "many_symbols"))
    accepted_df = quality.apply_policy(metrics_df, policy).where("kept")
    assert collect_sorted_rows(accepted_df, "n_words", "policy_version") == [
        (1, 7),
        (32, 7),
    ]
    assert collect_sorted_rows(
        quality.compute_rule_ablations(metrics_df, policy).where("n_failing > 0")
    ) == [
        ("many_symbols", True, 2, 1, 16),
        ("shouting", False, 1, 1, 32),
        ("too_short", True, 3, 2, 6),
    ]
    assert collect_sorted_rows(
        quality.compare_policies(metrics_df, BASE_POLICY, PROSE_POLICY)
    ) == [
        (False, False, 3, short | symbols),
        (True, False, 2, symbols | shouting),
        (True, True, 1, 0),
    ]


def test_plan_splits_text_once_without_python_udfs_or_shuffle(spark, small_data_dir):
    docs_df = spark.read.parquet(f"{small_data_dir}/documents.parquet")
    plan = corpus.get_executed_plan(
        quality.apply_policy(quality.compute_quality_metrics(docs_df)).where("kept")
    )
    assert plan.count("array_remove(split(") == 1
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_handles_empty_input():
    metrics_df = quality.compute_quality_metrics(corpus.documents([]))
    assert (
        metrics_df.collect()
        == quality.compute_rule_ablations(metrics_df).collect()
        == []
    )


def test_query_matches_reference_sql_and_labels(spark, data_dir):
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    assert_matches_sql(
        verdicts_df,
        sql.load_statements(queries.SQL_FOLDER)["quality_verdicts"],
        data_dir,
    )
    labels = dict(corpus.read_input_rows(data_dir, "labels", "doc_id", "quality"))
    eval_rows = [
        row
        for row in verdicts_df.collect()
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(row.kept == labels[row.doc_id] for row in eval_rows) > 0.95 * len(
        eval_rows
    )
