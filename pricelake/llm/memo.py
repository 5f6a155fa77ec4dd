"""A fixed-memory cache keyed by byte string, with vectorized access over Arrow arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricelake.llm.batches import RaggedArray

# Memory reserved per entry: key and value bytes, two 8-byte offsets and three 4-byte slots.
_KEY_BYTES, _VALUE_BYTES, _SLOTS = 16, 28, 3
_ENTRY_BYTES = _KEY_BYTES + _VALUE_BYTES + 2 * 8 + _SLOTS * 4

_MAX_PROBES = 8
_WEIGHTS = np.random.default_rng(0).integers(2**64, size=256, dtype=np.uint64)


class ArrayHashCache:
    """A linear-probing hash table of about `size` bytes that skips entries that don't fit.

    Unlike a dict, it needs no Python object per entry or lookup. Keys are compared in full, so
    hash collisions never return a wrong value.
    """

    def __init__(self, size: int) -> None:
        capacity = size // _ENTRY_BYTES + 1
        self._keys = _ByteStringBuffer(capacity, _KEY_BYTES)
        self._values = _ByteStringBuffer(capacity, _VALUE_BYTES)
        self._slots = np.zeros(_SLOTS * capacity + _MAX_PROBES, np.int32)

    def get(self, keys: pa.Array) -> pa.Array:
        """Return the cached value for each key, or null on a cache miss."""
        entry_ids = np.zeros(len(keys), np.int32)
        pending = np.arange(len(keys))
        slots = self._places(keys)
        for _ in range(_MAX_PROBES):
            stored_ids = self._slots[slots]
            is_match = pc.equal(
                self._keys.take(stored_ids), keys.take(pending)
            ).to_numpy(zero_copy_only=False)
            entry_ids[pending[is_match]] = stored_ids[is_match]
            is_collision = ~is_match & (stored_ids > 0)
            pending = pending[is_collision]
            slots = slots[is_collision] + 1
        return self._values.take(pa.array(entry_ids, mask=entry_ids == 0))

    def add(self, keys: pa.Array, values: pa.Array) -> None:
        """Insert as many entries as fit. Keys must be distinct and not already cached."""
        count = min(self._keys.room_for(keys), self._values.room_for(values))
        entry_ids = self._keys.count + np.arange(count)
        slots = self._places(keys[:count])
        self._keys.append(keys[:count])
        self._values.append(values[:count])
        for _ in range(_MAX_PROBES):
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = entry_ids[is_free]
            is_collision = self._slots[slots] != entry_ids
            entry_ids = entry_ids[is_collision]
            slots = slots[is_collision] + 1

    def _places(self, keys: pa.Array) -> np.ndarray:
        """Hash each key to its initial probe slot, using a position-weighted sum of its bytes."""
        data = RaggedArray.of_bytes(keys)
        positions = np.arange(len(data.values)) - np.repeat(
            data.bounds[:-1], data.lengths
        )
        sums = np.zeros(len(positions) + 1, np.uint64)
        np.cumsum(_WEIGHTS[positions & (len(_WEIGHTS) - 1)] * data.values, out=sums[1:])
        return (np.diff(sums[data.bounds]) >> 32).astype(np.int64) % (
            len(self._slots) - _MAX_PROBES
        )


class _ByteStringBuffer:
    """Byte strings stored in preallocated arrays. Row 0 is an empty sentinel meaning no entry."""

    def __init__(self, capacity: int, bytes_per_row: int) -> None:
        self._bytes = np.empty(capacity * bytes_per_row, np.uint8)
        self._bounds = np.zeros(capacity + 1, np.int64)
        self.count = 1

    def room_for(self, strings: pa.Array) -> int:
        end_offsets = (
            self._bounds[self.count] + RaggedArray.of_bytes(strings).bounds[1:]
        )
        return min(
            int((end_offsets <= len(self._bytes)).sum()),
            len(self._bounds) - 1 - self.count,
        )

    def append(self, strings: pa.Array) -> None:
        data = RaggedArray.of_bytes(strings)
        offset = self._bounds[self.count]
        self._bytes[offset : offset + len(data.values)] = data.values
        self._bounds[self.count : self.count + len(data.bounds)] = offset + data.bounds
        self.count += len(strings)

    def take(self, indices: np.ndarray | pa.Array) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._bytes)]
        strings = pa.Array.from_buffers(pa.large_binary(), self.count, buffers)
        return strings.take(indices).cast(pa.binary())
