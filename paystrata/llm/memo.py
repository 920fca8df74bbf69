"""Memoize a function of byte strings in flat arrays, using a quarter of the memory of a dict."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from paystrata.llm.arrays import from_binary

# Per-entry overhead: an 8-byte hash and a 4-byte index.
_ENTRY_BYTES = 12


class _ByteStringBuffer:
    """An append-only list of byte strings."""

    def __init__(self):
        self._content = bytearray()
        self._bounds = bytearray(4)
        self.count = 0

    def extend(self, values: pa.Array) -> None:
        content, offsets = from_binary(values)
        self._bounds += (offsets[1:] + len(self._content)).astype(np.int32).tobytes()
        self._content += content.tobytes()
        self.count += len(values)

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._content)]
        return pa.Array.from_buffers(pa.binary(), self.count, buffers).take(indices)


class MemoCache:
    """A cache that calls ``compute`` only for misses and is cleared once it exceeds ``max_bytes``."""

    def __init__(
        self, compute: Callable[[np.ndarray], pa.Array], max_bytes: int = 80 * 2**20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        self._keys, self._values, self._bytes = (
            _ByteStringBuffer(),
            _ByteStringBuffer(),
            0,
        )
        self._hashes, self._places = np.empty(0, np.uint64), np.empty(0, np.int32)

    def __call__(self, keys: pa.Array) -> pa.Array:
        """Return values for distinct ``keys``, looked up by hash and verified by comparing bytes."""
        if self._bytes > self._max_bytes:
            self._forget()
        raw_keys = keys.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, raw_keys), np.uint64, len(keys)
        )
        hash_order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[hash_order])

        indices = np.full(len(keys), -1)
        in_bounds = slots < len(self._hashes)
        candidates = self._places[slots[in_bounds]]
        probes = hash_order[in_bounds]
        indices[probes] = np.where(
            pc.equal(self._keys.take(candidates), keys.take(probes)), candidates, -1
        )

        is_miss = indices[hash_order] < 0
        misses = hash_order[is_miss]
        new_keys = keys.take(misses)
        new_values = self._compute(raw_keys[misses])
        indices[misses] = self._keys.count + np.arange(len(misses))
        self._keys.extend(new_keys)
        self._values.extend(new_values)
        self._hashes = np.insert(self._hashes, slots[is_miss], hashes[misses])
        self._places = np.insert(self._places, slots[is_miss], indices[misses])
        self._bytes += new_keys.nbytes + new_values.nbytes + _ENTRY_BYTES * len(misses)
        return self._values.take(indices)
