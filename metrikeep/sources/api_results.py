"""Parsing of stored JSON-RPC responses, one JSON document per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrikeep.functions.text import concat_parts
from metrikeep.sources.spool import get_skipped_paths

# IDs may be JSON strings or numbers, so read them all as strings and validate afterwards.
ENTITY_FIELDS = ("hostid", "host", "lastaccess", "eventid", "globalmacroid")
TEXT_FIELDS = ("host",)

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_result_rows(files: DataFrame) -> DataFrame:
    """Explode each response's `result` array into typed rows. Malformed IDs become null."""
    entity_ddl = ", ".join(f"{name}: STRING" for name in ENTITY_FIELDS)
    responses = _parse_responses(files, f"result: ARRAY<STRUCT<{entity_ddl}>>")

    def cast_field(name: str) -> Column:
        text = F.col("entity")[name]
        if name in TEXT_FIELDS:
            return text.alias(name)
        return F.when(text.rlike(r"\A[0-9]+\z"), text).try_cast("bigint").alias(name)

    exploded = responses.select(
        "path", F.posexplode("response.result").alias("pos", "entity")
    )
    return exploded.select("path", "pos", *map(cast_field, ENTITY_FIELDS))


def get_rejected_responses(files: DataFrame) -> DataFrame:
    """Return (path, problem, error) for each rejected file.

    `problem` is the rejection reason: `hidden`, `unreadable`, `error` or `no_list`.
    """
    response = F.col("response")
    rejection_reason = (
        F.when(response.isNull(), "unreadable")
        .when(response["error"].isNotNull(), "error")
        .when(response["result"].try_cast("array<variant>").isNull(), "no_list")
    )
    return (
        _parse_responses(
            files.dropna(subset="content"), "result: VARIANT, error: STRING"
        )
        .select("path", rejection_reason.alias("problem"), "response.error")
        .dropna(subset="problem")
        .union(get_skipped_paths(files).select("path", F.lit("hidden"), F.lit(None)))
    )


def _parse_responses(files: DataFrame, fields_ddl: str) -> DataFrame:
    """Return (path, response), where `response` is null unless the file is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect such content,
    wrap the text in an array followed by a sentinel and check that the sentinel is the second and
    last element.
    """
    wrapped_json = concat_parts("[", F.col("content"), ',{"_end":true}]')
    values = F.from_json(
        wrapped_json, f"ARRAY<STRUCT<{fields_ddl}, _end: BOOLEAN>>", STRICT_JSON
    )
    is_single_value = (F.size("values") == 2) & F.get("values", 1)["_end"]
    # Using explode stops the optimizer from inlining from_json into each downstream expression.
    parsed = files.select("path", F.explode(F.array(values)).alias("values"))
    return parsed.select(
        "path", F.when(is_single_value, F.get("values", 0)).alias("response")
    )
