"""Rule-based quality filtering that scans the texts once and evaluates policies as bitmasks.

The metrics table holds each document's metrics and one bit per failed rule. A policy is a mask over
those bits. Only built-in Spark SQL functions are used, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrikeep.llm.frames import text_or_empty

SPACES = r"\x20\x09-\x0D"
SYMBOLS = r"[#*$%&|<>]"
BULLET_LINE = r"^\s*[-*•‣◦]\s"
WINDOW_WORDS = 3

# Failure condition for each rule. A rule's position sets its bit, so add new rules at the end. Most
# thresholds come from Rae et al., "Scaling Language Models" (2021), appendix A.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "too_long": "n_words > 100000",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "few_real_words": "100 * n_letterless_words > 20 * n_words",
    "shouting": "100 * n_capital_words > 40 * n_words",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "many_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


class Policy(NamedTuple):
    """Keeps documents that pass all `rules`. A version must not be modified once it is in use."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def broken_rules(self) -> Column:
        return F.col("failures").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        return self.broken_rules() == 0


BASE_POLICY = Policy(1, ("too_short", "repeated_phrases"))
PROSE_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "odd_word_length",
        "many_symbols",
        "repeated_lines",
        "few_real_words",
        "shouting",
        "mostly_bullets",
        "many_ellipses",
    ),
)


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, metrics and a `failures` bitmask per row. Persist the result for reuse.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored.
    `n_dup_lines` counts lines that duplicate an earlier line, and `n_repeat_words` counts words
    covered by any trigram that occurs more than once in the text.

    A null or empty text has all-zero metrics and fails `too_short`. Long texts are not truncated.
    Duplicate rows get identical results, IDs may be null or non-unique, other columns are ignored,
    and empty input returns no rows.
    """
    text = F.col("text")
    words = F.array_remove(F.split(text, f"[{SPACES}]"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    failures = (
        F.when(F.expr(RULES[name]), bit).otherwise(0) for name, bit in RULE_BITS.items()
    )
    # The optimizer does not collapse projections across a generator, so metrics are computed once.
    return (
        documents.select("doc_id", text_or_empty().alias("text"))
        .select("*", F.inline(F.transform(F.array(words), _word_metrics)))
        .select("*", F.inline(F.transform(F.array(lines), _line_metrics)))
        .select("*", F.inline(F.array(_pattern_counts(text))))
        .drop("text")
        .withColumn("failures", sum(failures).cast("bigint"))
    )


def apply_policy(metrics: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add the `kept` and `policy_version` columns, overwriting any previous policy result."""
    return metrics.withColumns(
        {"kept": policy.keeps(), "policy_version": F.lit(policy.version)}
    )


def compute_rule_ablations(
    metrics: DataFrame, policy: Policy = PROSE_POLICY
) -> DataFrame:
    """Measure the effect of adding each rule to a policy or removing it.

    `n_failing` counts the documents that fail the rule. `n_decided` counts those whose outcome
    depends on that rule alone: they are kept without it and dropped with it. `decided_words` is
    their total word count. Empty input returns no rows.
    """
    rules = F.create_map(*(F.lit(item) for rule in RULE_BITS.items() for item in rule))
    bit = F.col("bit")
    fails_rule = F.col("failures").bitwiseAND(bit) != 0
    is_sole_failure = fails_rule & (
        policy.broken_rules().bitwiseAND(F.bitwise_not(bit)) == 0
    )
    return (
        metrics.groupBy("failures")
        .agg(F.count("*").alias("n_documents"), F.sum("n_words").alias("n_words"))
        .select("*", F.explode(rules).alias("rule", "bit"))
        .groupBy("rule", (bit.bitwiseAND(policy.mask) != 0).alias("in_policy"))
        .agg(
            F.sum(fails_rule.cast("int") * F.col("n_documents")).alias("n_failing"),
            F.sum(is_sole_failure.cast("int") * F.col("n_documents")).alias(
                "n_decided"
            ),
            F.sum(is_sole_failure.cast("int") * F.col("n_words")).alias(
                "decided_words"
            ),
        )
    )


def compare_policies(metrics: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Count documents by old and new policy outcome, with the bitwise OR of their failures."""
    return metrics.groupBy(
        old.keeps().alias("kept_before"), new.keeps().alias("kept_after")
    ).agg(F.count("*").alias("n_documents"), F.bit_or("failures").alias("failures"))


def _counts(**counts: Column) -> Column:
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _word_metrics(words: Column) -> Column:
    return _counts(
        n_words=F.size(words),
        word_chars=F.length(F.concat_ws("", words)),
        n_repeat_words=F.when(
            F.size(words) > WINDOW_WORDS, _count_repeated_words(words)
        ).otherwise(0),
    )


def _line_metrics(lines: Column) -> Column:
    def ends_with_ellipsis(line: Column) -> Column:
        trimmed = F.rtrim(line, F.lit(" \t\r"))
        return trimmed.endswith("...") | trimmed.endswith("…")

    return _counts(
        n_lines=F.size(lines),
        n_dup_lines=F.size(lines) - F.size(F.array_distinct(lines)),
        n_bullet_lines=F.size(F.filter(lines, lambda line: line.rlike(BULLET_LINE))),
        n_ellipsis_lines=F.size(F.filter(lines, ends_with_ellipsis)),
    )


def _pattern_counts(text: Column) -> Column:
    padded = F.concat(F.lit(" "), text)
    letterless_word = rf"[{SPACES}][^\p{{L}}{SPACES}]++(?!\p{{L}})"
    return _counts(
        n_symbols=F.regexp_count(text, F.lit(SYMBOLS)),
        n_letterless_words=F.regexp_count(padded, F.lit(letterless_word)),
        n_capital_words=F.regexp_count(padded, F.lit(rf"[{SPACES}]\p{{Lu}}\p{{Lu}}")),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to make duplicates adjacent.

    Sorting strings is slow, so n-grams are first sorted as packed integers (hash in the high bits,
    position in the low bits). Only those that share a hash are then sorted and compared as text.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def pack_ngram(start: Column) -> Column:
        return F.shiftleft(F.hash(*ngram_at(start)).cast("bigint"), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("text"), start.alias("start")
        )

    def word_positions(ngram: Column) -> Column:
        return F.sequence(ngram["start"], ngram["start"] + (WINDOW_WORDS - 1))

    packed_ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), pack_ngram
    )
    candidates = _filter_duplicate_keys(
        packed_ngrams, lambda packed: F.shiftright(packed, 32)
    )
    repeated = _filter_duplicate_keys(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["text"]
    )
    return F.size(F.array_distinct(F.flatten(F.transform(repeated, word_positions))))


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the `values` whose `key` occurs more than once. Values must sort by `key` first."""

    def filter_sorted(sorted_values: Column) -> Column:
        def has_duplicate(value: Column, index: Column) -> Column:
            before = F.get(sorted_values, index - 1)
            after = F.get(sorted_values, index + 1)
            return (key(value) == key(before)) | (key(value) == key(after))

        return F.filter(sorted_values, has_duplicate)

    # Bind the array to a lambda argument so it is sorted once rather than once per element.
    return F.transform(F.array(F.sort_array(values)), filter_sorted)[0]
