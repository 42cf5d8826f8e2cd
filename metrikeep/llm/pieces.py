"""Shared tokenizer utilities: a cache of encoded text pieces and token ID serialization."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from metrikeep.llm import arrays

CACHE_BYTES = 64 * 2**20


class PieceCache:
    """Cache of the token IDs that `encode_many` returns for each piece. Cleared when full."""

    def __init__(
        self, encode_many: Callable[[pa.Array], pa.Array], max_bytes: int = CACHE_BYTES
    ):
        self._encode_many = encode_many
        self._max_bytes = max_bytes
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(
        self, data: np.ndarray, text_offsets: np.ndarray, piece_offsets: np.ndarray
    ) -> pa.Array:
        """Return the token IDs of each text. `piece_offsets` must include all `text_offsets`."""
        encoded = (
            arrays.binary_array(data, piece_offsets)
            .view(pa.string())
            .dictionary_encode()
        )
        ids, starts = arrays.flatten_bytes(
            self._ids_of(encoded.dictionary).take(encoded.indices)
        )
        return arrays.list_array(
            ids.view(np.int32),
            starts[np.searchsorted(piece_offsets, text_offsets)] // 4,
        )

    def _ids_of(self, unique_pieces: pa.Array) -> pa.Array:
        """Return each piece's 32-bit token IDs as bytes, encoding and storing any cache misses."""
        if self._pieces.nbytes + self._ids.nbytes > self._max_bytes:
            self._pieces, self._ids = self._pieces[:0], self._ids[:0]
        matches = pc.index_in(self._pieces, value_set=unique_pieces)
        cache_idx = np.full(len(unique_pieces), -1)
        cache_idx[matches.drop_null()] = pc.indices_nonzero(matches.is_valid())
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._pieces) + np.arange(len(misses))

        ids, id_offsets = arrays.flatten_lists(
            self._encode_many(unique_pieces.take(misses))
        )
        self._pieces = pa.concat_arrays([self._pieces, unique_pieces.take(misses)])
        self._ids = pa.concat_arrays(
            [self._ids, arrays.binary_array(ids.to_numpy(), id_offsets)]
        )
        return self._ids.take(cache_idx)


def ids_as_bytes(ids: Column | str) -> Column:
    """Serialize token IDs as little-endian uint32 for checksums. Null is treated as empty."""

    def serialize(id_lists: pa.Array) -> pa.Array:
        values, offsets = arrays.flatten_lists(id_lists)
        return arrays.binary_array(values.to_numpy().astype("<u4"), offsets)

    return F.arrow_udf(serialize, "BINARY")(ids)
