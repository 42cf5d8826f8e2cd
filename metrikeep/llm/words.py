"""Word tokenization for a block of texts."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from metrikeep.llm.arrays import binary_array, flatten_bytes

SPACE = ord(" ")


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases ASCII letters and maps `separators` to spaces."""
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


# Words are delimited by ASCII whitespace.
WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace.encode())
# Words consist of ASCII letters, digits and any non-ASCII characters.
ALPHANUMERIC_TRANSLATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


class Words(NamedTuple):
    """Tokenized texts as a flat binary array. Text `i` has `words[bounds[i]:bounds[i + 1]]`."""

    words: pa.Array
    bounds: np.ndarray

    def framed(
        self, prefix: bytes, suffix: bytes = b""
    ) -> tuple[np.ndarray, np.ndarray]:
        """Wrap each word in `prefix` and `suffix`; return the joined bytes and word offsets."""
        return flatten_bytes(
            pc.binary_join_element_wise(prefix, self.words, suffix, b"")
        )


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    data, offsets = flatten_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_word = data != SPACE
    follows_boundary = np.append(True, ~in_word)
    follows_boundary[offsets] = True
    is_word_start = in_word & follows_boundary[:-1]
    word_bytes = data[in_word]
    words = binary_array(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return Words(words, np.searchsorted(np.flatnonzero(is_word_start), offsets))
