"""A compact hash table mapping short pre-tokens to their token counts."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from stockfeed.llm.batches import flat_bytes

# A key is two 64-bit words: the pre-token's bytes, with its length in the last byte.
MAX_KEY_BYTES = 15

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


class LengthTable:
    """Open addressing with linear probing in two flat arrays; 17 bytes per slot, load factor <= 0.5.

    Full keys are compared, so there are no false positives. Length 0 marks an empty slot.
    """

    def __init__(self, pieces: pa.Array, token_counts: np.ndarray) -> None:
        """Build the table. ``pieces`` must be distinct and 1 to ``MAX_KEY_BYTES`` bytes long."""
        self._bits = max(2 * len(pieces) - 1, 1).bit_length()
        self._keys = np.zeros((1 << self._bits, 2), np.uint64)
        self._lengths = np.zeros(1 << self._bits, np.uint8)
        keys = _pack_keys(pieces)
        pending = np.arange(len(keys))
        slots = self._first_slots(keys)
        while pending.size:
            unique_slots, first_indices = np.unique(slots, return_index=True)
            inserted = first_indices[self._lengths[unique_slots] == 0]
            self._keys[slots[inserted]] = keys[pending[inserted]]
            self._lengths[slots[inserted]] = token_counts[pending[inserted]]
            pending = np.delete(pending, inserted)
            slots = self._next(np.delete(slots, inserted))

    def __len__(self) -> int:
        return int(np.count_nonzero(self._lengths))

    @property
    def nbytes(self) -> int:
        return self._keys.nbytes + self._lengths.nbytes

    def lookup(self, pieces: pa.Array) -> np.ndarray:
        """Return the token count of each piece, or 0 if it is not in the table."""
        keys = _pack_keys(pieces)
        token_counts = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        slots = self._first_slots(keys)
        while pending.size:
            is_hit = (self._keys[slots] == keys[pending]).all(axis=1)
            token_counts[pending[is_hit]] = self._lengths[slots[is_hit]]
            is_collision = ~is_hit & (self._lengths[slots] != 0)
            pending = pending[is_collision]
            slots = self._next(slots[is_collision])
        return token_counts

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys @ _MULTIPLIERS) >> np.uint64(64 - self._bits)).astype(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) % len(self._lengths)


def _pack_keys(pieces: pa.Array) -> np.ndarray:
    width = MAX_KEY_BYTES + 1
    data, offsets = flat_bytes(pieces)
    sizes = np.minimum(np.diff(offsets), width)
    keys = sliding_window_view(np.pad(data, (0, width)), width)[offsets[:-1]]
    keys *= np.arange(width) < sizes[:, None]
    keys[:, -1] = sizes
    return keys.view(np.uint64)
