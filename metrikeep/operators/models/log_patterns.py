"""Pattern mining for log messages and trap texts.

Numbers, addresses and OIDs are masked first. Constant tokens are then identified by co-occurrence:
in `Accepted password for <user> from <ip>`, `for` and `from` nearly always co-occur, while no
single user name often co-occurs with either. Tokens are scored among the messages that share the
same first token, and each run of variable tokens is replaced with `<*>`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrikeep import codes
from metrikeep.functions.text import IPV4_PATTERN
from metrikeep.sources.scratch import materialize

WILDCARD = "<*>"

# Applied in order, most specific first.
MASKS = {
    "<oid>": r"(?<![\w.])\.[0-9]+\.[0-9][0-9.]*",
    "<ip>": rf"\b{IPV4_PATTERN}\b",
    "<hex>": r"\b(?:0x[0-9a-fA-F]+|(?=[0-9]*[a-fA-F])(?=[a-fA-F]*[0-9])[0-9a-fA-F]{8,})\b",
    "<num>": r"[0-9]+(?:\.[0-9]+)?",
}
TRAP_TEXT_PATTERN = r'(?s)\ASTRING: "?(.*?)"?\z'

# Two tokens up to MAX_DISTANCE apart are constant if they co-occur at that distance at least
# MIN_SUPPORT times, and in at least MIN_COOCCURRENCE_RATIO of each token's occurrences.
MAX_DISTANCE = 2
MIN_SUPPORT = 5
MIN_COOCCURRENCE_RATIO = 0.5

NEW_PATTERN_SECONDS = 7 * codes.DAY

_GROUP_KEY = ["origin", "first_word"]


def extract_messages(samples: DataFrame, traps: DataFrame) -> DataFrame:
    """Return (origin, clock, text) for the deduplicated log samples and text varbinds."""
    log_messages = samples.where(F.col("series") == "history_log").select(
        F.lit("log").alias("origin"), "seq", "clock", F.col("value_text").alias("text")
    )
    varbinds = traps.select(
        "trap_id",
        F.unix_seconds("received_at").alias("clock"),
        F.posexplode("varbinds.value").alias("pos", "value"),
    )
    trap_messages = (
        varbinds.where(F.col("value").startswith("STRING: "))
        .distinct()
        .select(
            F.lit("trap").alias("origin"),
            "clock",
            F.regexp_extract("value", TRAP_TEXT_PATTERN, 1).alias("text"),
        )
    )
    return log_messages.dropna().distinct().drop("seq").unionByName(trap_messages)


def mine_patterns(messages: DataFrame, now: int) -> DataFrame:
    """Aggregate the output of `extract_messages` into one row per origin and pattern.

    Each message counts toward exactly one pattern. `is_new` flags the patterns first seen in the
    last week.
    """
    masked_messages = materialize(_count_masked_messages(messages), "message-shapes")
    return (
        masked_messages.join(_fixed_positions(masked_messages), "shape", "left")
        .groupBy("origin", _build_pattern().alias("pattern"))
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.sum("text_bytes").alias("text_bytes"),
            F.min("first_clock").alias("first_clock"),
            F.max("last_clock").alias("last_clock"),
            (F.min("first_clock") >= now - NEW_PATTERN_SECONDS).alias("is_new"),
            F.min("example").alias("example"),
        )
    )


def _build_pattern() -> Column:
    """Build a masked message's pattern by replacing each run of variable tokens with a wildcard."""
    # Append the end of the message as a sentinel position that has no token.
    boundaries = F.array_append(F.coalesce("fixed", F.array()), F.size("words"))

    def build_segment(position: Column, prev_position: Column) -> Column:
        wildcard = F.when(position > prev_position + 1, WILDCARD)
        return F.array(wildcard, F.get("words", position))

    return F.array_join(
        F.flatten(
            F.zip_with(boundaries, F.array_prepend(boundaries, -1), build_segment)
        ),
        " ",
    )


def _count_masked_messages(messages: DataFrame) -> DataFrame:
    """Count each distinct masked message. Pattern mining uses these counts as weights."""
    masked_text = F.col("text")
    for mask, pattern in MASKS.items():
        masked_text = F.regexp_replace(masked_text, pattern, mask)
    return (
        messages.groupBy("origin", masked_text.alias("masked"))
        .agg(
            F.count("*").alias("n_messages"),
            F.sum(F.octet_length("text")).alias("text_bytes"),
            F.min("clock").alias("first_clock"),
            F.max("clock").alias("last_clock"),
            F.min("text").alias("example"),
        )
        .withColumns(
            {
                "shape": F.unhex(F.md5(F.concat_ws(" ", "origin", "masked"))),
                "words": F.regexp_extract_all("masked", F.lit(r"\S+"), 0),
            }
        )
        .drop("masked")
    )


def _fixed_positions(masked_messages: DataFrame) -> DataFrame:
    """Return (shape, fixed), where `fixed` holds the sorted positions of the constant tokens.

    First tokens and labels such as `sshd[<num>]:` are paired with themselves, so they only need
    to meet the minimum support.
    """
    tokens = masked_messages.select(
        "shape",
        "origin",
        "n_messages",
        "words",
        F.get("words", 0).alias("first_word"),
        F.posexplode("words").alias("position", "word"),
    )
    is_first_or_label = (F.col("position") == 0) | F.col("word").endswith(":")
    distances = F.sequence(
        F.when(is_first_or_label, 0).otherwise(1), F.lit(MAX_DISTANCE)
    )
    pairs = (
        tokens.withColumn("distance", F.explode(distances))
        .withColumn("partner", F.get("words", F.col("position") + F.col("distance")))
        .dropna(subset="partner")
    )

    def count_frequent(df: DataFrame, *columns: str) -> DataFrame:
        counts = df.groupBy(*_GROUP_KEY, *columns).agg(F.sum("n_messages").alias("n"))
        return counts.where(F.col("n") >= MIN_SUPPORT)

    pair_key = ["word", "partner", "distance"]
    vocabulary = count_frequent(tokens, "word")
    constant_pairs = (
        count_frequent(pairs, *pair_key)
        .join(vocabulary.toDF(*_GROUP_KEY, "word", "n_word"), [*_GROUP_KEY, "word"])
        .join(
            vocabulary.toDF(*_GROUP_KEY, "partner", "n_partner"),
            [*_GROUP_KEY, "partner"],
        )
        .where(F.col("n") >= MIN_COOCCURRENCE_RATIO * F.greatest("n_word", "n_partner"))
    )
    pair_positions = F.array("position", F.col("position") + F.col("distance"))
    return (
        pairs.join(
            materialize(constant_pairs, "steady-pairs"),
            [*_GROUP_KEY, *pair_key],
            "left_semi",
        )
        .select("shape", F.explode(pair_positions).alias("position"))
        .groupBy("shape")
        .agg(F.sort_array(F.collect_set("position")).alias("fixed"))
    )
