"""Find GPT-2 pre-token boundaries in whole texts and across chunks.

The split pattern depends only on each character's class and a short lookahead, so boundary
detection is vectorized over a block of bytes without allocating an object per match.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

import numpy as np
import tiktoken

from metrikeep.llm.arrays import differs_from_previous

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The contractions and character classes in `SPLIT_PATTERN`.
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
SYMBOL, LETTER, DIGIT, SPACE = range(4)
KIND_PATTERNS = {LETTER: r"\p{L}", DIGIT: r"\p{N}", SPACE: r"\s"}

# Truncation can change a chunk's last two pre-tokens: a truncated `'ll` splits into `'` and `l`.
# A partial UTF-8 character can add a third.
UNSTABLE_PRE_TOKENS = 3


class PreTokenizer:
    """Splits UTF-8 text according to `SPLIT_PATTERN`, using tiktoken's Unicode version."""

    def __init__(self):
        self._kinds = _character_kinds()

    def boundaries(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the start offset of each pre-token, followed by the end offset of the last.

        `text_offsets` delimits the texts, which may start or end mid-character, as chunks can.
        """
        is_lead = np.append(data & 0xC0 != 0x80, True)
        is_lead[text_offsets] = True
        offsets = np.flatnonzero(is_lead)
        is_text_boundary = np.zeros(len(offsets), bool)
        is_text_boundary[np.searchsorted(offsets, text_offsets)] = True
        lead_bytes = data[is_lead[:-1]]
        kinds = self._kinds_of(data, offsets, lead_bytes)

        # Each run of one character class is a pre-token. The last whitespace character before
        # another run is split off and, if it is a plain space, becomes that run's prefix.
        is_start = np.append(differs_from_previous(kinds), True)
        precedes_run = (
            (kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~is_text_boundary[1:-1]
        )
        is_start[1:-1] &= ~(precedes_run & (lead_bytes[:-1] == ord(" ")))
        is_start[:-2] |= precedes_run
        is_start |= is_text_boundary

        apostrophes = np.flatnonzero(is_start[:-1] & (lead_bytes == ord("'")))
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(contraction[1:], 1):
                matches = matches[~is_text_boundary[matches + step]]
                matches = matches[lead_bytes[matches + step] == letter]
            is_start[matches + 1] = False
            is_start[matches + len(contraction)] = True
        return offsets[is_start]

    def sure_boundaries(self, chunk: np.ndarray) -> np.ndarray:
        """Return a chunk's stable boundaries: those that do not depend on where it ends."""
        return self._boundaries_of_one(chunk)[:-UNSTABLE_PRE_TOKENS]

    def stitch(
        self, text: np.ndarray, chunk_boundaries: Iterable[np.ndarray]
    ) -> np.ndarray:
        """Merge stable per-chunk boundaries, given as offsets into `text`, for the whole text.

        The pattern has no lookbehind, so a chunk is correct from its first true boundary onwards.
        Each chunk resumes at the last confirmed boundary, which lies in the overlap. If it has not
        resynchronised by then (e.g. after a pre-token longer than the overlap), it is rescanned.
        """
        parts, cursor = [], 0
        for offsets in chunk_boundaries:
            if len(offsets) and offsets[-1] > cursor:
                offsets = offsets[np.searchsorted(offsets, cursor) :]
                if offsets[0] != cursor:
                    offsets = cursor + self.sure_boundaries(text[cursor : offsets[-1]])
                parts.append(offsets[:-1])
                cursor = offsets.max(initial=cursor)
        return np.concatenate([*parts, cursor + self._boundaries_of_one(text[cursor:])])

    def _boundaries_of_one(self, text: np.ndarray) -> np.ndarray:
        return self.boundaries(text, np.array([0, len(text)]))

    def _kinds_of(
        self, data: np.ndarray, offsets: np.ndarray, lead_bytes: np.ndarray
    ) -> np.ndarray:
        kinds = np.frombuffer(
            bytearray(lead_bytes).translate(self._kinds[:256]), np.uint8
        )
        multibyte_idx = np.flatnonzero(lead_bytes >= 0xC0)
        lead = lead_bytes[multibyte_idx].astype(np.int32)
        start = offsets[multibyte_idx]
        n_continuation = 1 + (lead >= 0xE0) + (lead >= 0xF0)
        code_points = lead & (0x3F >> n_continuation)
        for step in (1, 2, 3):
            extended = code_points << 6 | data.take(start + step, mode="clip") & 0x3F
            code_points = np.where(n_continuation >= step, extended, code_points)
        kinds[multibyte_idx] = self._kinds.take(code_points, mode="clip")
        return kinds


@cache
def _character_kinds() -> np.ndarray:
    """Build a character class lookup table by matching every code point with tiktoken."""
    kinds = np.full(0x110000, SYMBOL, np.uint8)
    characters = (
        np.r_[:0xD800, 0xE000 : len(kinds)].astype("<u4").tobytes().decode("utf-32-le")
    )
    ranks = {bytes([byte]): byte for byte in range(256)}
    for kind, pattern in KIND_PATTERNS.items():
        matcher = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        matched = bytes(matcher.encode_ordinary(characters)).decode()
        kinds[np.frombuffer(matched.encode("utf-32-le"), "<u4")] = kind
    return kinds
