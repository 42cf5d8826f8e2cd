"""Encode full texts as token IDs with the `tokenizers` library."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from metrikeep.llm import arrays
from metrikeep.llm.pieces import PieceCache

PIECES_PER_CALL = 256

# Lookup tables for byte classes.
_IS_SEPARATOR = np.isin(np.arange(256), list(b" \n"))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,:;!?"))
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
# UTF-8 lead bytes of all non-ASCII whitespace, for two-byte and three-byte characters.
_SPACE_LEAD_OF_TWO = 0xC2
_SPACE_LEADS_OF_THREE = (0xE1, 0xE2, 0xE3)


class TextEncoder:
    """Encoder backed by a `tokenizer.json` file.

    Special tokens are never added, and any in the input are encoded as ordinary text.

    Plain byte-level BPE tokens never cross pre-token boundaries, so texts are split there and each
    distinct piece is encoded once. Other tokenizers receive the texts unsplit.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._may_cut = _is_plain_byte_level(json.loads(self._definition))
        self.highest_id = max(Tokenizer.from_str(self._definition).get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token IDs for each text. Null texts produce an empty list."""
        data, offsets = arrays.flatten_bytes(texts)
        is_boundary = (
            _ends_pre_token(data) if self._may_cut else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        return self._cache.encode(data, offsets, np.flatnonzero(is_boundary))

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_cache"}

    @cached_property
    def _cache(self) -> PieceCache:
        # Default to single-threaded tokenization, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_pieces(pieces: pa.Array) -> Iterator[list[int]]:
            for start in range(0, len(pieces), PIECES_PER_CALL):
                batch = pieces[start : start + PIECES_PER_CALL].to_numpy(False).tolist()
                for encoding in tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                ):
                    yield encoding.ids

        return PieceCache(
            lambda pieces: pa.array(encode_pieces(pieces), pa.list_(pa.int32()))
        )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and all(token["special"] for token in config.get("added_tokens", ()))
    )


def _ends_pre_token(data: np.ndarray) -> np.ndarray:
    """Mark split points: a separator after non-whitespace, or punctuation after an alphanumeric."""
    padded = np.concatenate((np.zeros(3, np.uint8), data))
    positions = np.flatnonzero((_IS_SEPARATOR | _IS_PUNCTUATION)[data])
    prev3, prev2, prev1, current = (padded[positions + offset] for offset in range(4))
    follows_space = (
        (prev1 <= ord(" "))
        | (prev2 == _SPACE_LEAD_OF_TWO)
        | np.isin(prev3, _SPACE_LEADS_OF_THREE)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = np.where(
        _IS_SEPARATOR[current], ~follows_space, _IS_ALPHANUMERIC[prev1]
    )
    return is_boundary
