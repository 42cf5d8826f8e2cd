"""Column expressions for strings."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four dot-separated groups of digits. Octet ranges are not validated.
IPV4_PATTERN = r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"


def concat_parts(*parts: Column | str) -> Column:
    """Concatenate columns and literal strings."""
    return F.concat(*(F.lit(part) for part in parts))


def null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def is_non_empty(text: Column) -> Column:
    """Check whether `text` is neither null nor empty. Never returns null."""
    return null_to_empty(text) != ""


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only; `lower` would also convert the Kelvin sign to `k`."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def pad_right(text: Column, width: int) -> Column:
    """Right-pad with spaces to `width`. Unlike `rpad`, this never truncates longer strings."""
    return F.rpad(text, F.greatest(F.length(text), F.lit(width)), " ")


def decode_utf8(raw_bytes: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(raw_bytes.cast("string"))


def map_lookup(mapping: Mapping, key: Column) -> Column:
    """Look up `key` in a small constant mapping, returning null if it is missing."""
    map_column = F.create_map(
        *(F.lit(part) for entry in mapping.items() for part in entry)
    )
    return F.try_element_at(map_column, key)


def concat_in_order(text: Column, order: Column | str) -> Column:
    """Aggregate a group by concatenating its non-null strings, sorted by `order`."""
    parts = F.collect_list(
        F.when(text.isNotNull(), F.struct(order, text.alias("text")))
    )
    return F.array_join(F.sort_array(parts)["text"], "")
