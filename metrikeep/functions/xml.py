"""Column expressions that build single-line XML fragments.

Spark's `to_xml` requires a whole element in one row. Fragments allow a document of any size to be
assembled from multiple rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from metrikeep.functions.text import concat_parts, null_to_empty

Fragment = Column | str

# Escape line breaks so that parsers preserve them and each fragment stays on a single line.
ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\n": "&#10;", "\r": "&#13;"}
NOT_ALLOWED_IN_XML = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
REPLACEMENT = "\N{REPLACEMENT CHARACTER}"


def escape_xml(text: Column | str) -> Column:
    """Escape a column or literal as element content, replacing invalid XML characters with U+FFFD."""
    content = F.regexp_replace(
        null_to_empty(F.lit(text)), NOT_ALLOWED_IN_XML, REPLACEMENT
    )
    for character, entity in ENTITIES.items():
        content = F.replace(content, F.lit(character), F.lit(entity))
    return content


def unescape_xml(content: Column) -> Column:
    """Decode the entities produced by `escape_xml`."""
    for character, entity in reversed(ENTITIES.items()):
        content = F.replace(content, F.lit(entity), F.lit(character))
    return content


def number_to_text(number: Column) -> Column:
    """Format a number as element content, using an empty string for null."""
    return null_to_empty(number.cast("string"))


def element(tag: str, *content: Fragment) -> Column:
    """Build `<tag>content</tag>`. The content must already be escaped."""
    return _concat_fragments([f"<{tag}>", *content, f"</{tag}>"])


def elements(content_by_tag: Mapping[str, Fragment]) -> Column:
    """Build a sequence of sibling elements. The content must already be escaped."""
    fragments: list[Fragment] = []
    for tag, content in content_by_tag.items():
        fragments += [f"<{tag}>", content, f"</{tag}>"]
    return _concat_fragments(fragments)


def _concat_fragments(fragments: list[Fragment]) -> Column:
    parts: list[Fragment] = []
    for is_literal, group in groupby(
        fragments, key=lambda fragment: isinstance(fragment, str)
    ):
        parts += ["".join(group)] if is_literal else group
    return concat_parts(*parts)
