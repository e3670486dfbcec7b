"""Split a text column into byte segments and memoize the result for each distinct segment."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Estimated per-entry overhead beyond the key: offsets, a hash table slot and a small value.
_ENTRY_BYTES = 100


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unflatten_bytes(
    data: np.ndarray, bounds: np.ndarray, data_type: pa.DataType = pa.large_binary()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets without copying the data. Inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(data_type, len(bounds) - 1, buffers)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters."""
    return (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26


class MemoCache:
    """An LRU cache of function results for binary keys. Keys are looked up by hash, then compared byte by byte.

    ``compute`` takes an array of distinct keys and returns an array of their values. When the cache
    exceeds ``max_bytes``, it evicts the least recently used entries until it fits in half that limit.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array], max_bytes: int):
        self._compute = compute
        self._most_bytes = max_bytes
        self._keys = pa.array([], pa.large_binary())
        self._values = compute(self._keys)
        self._ages = np.zeros(0, np.int64)

    def __call__(self, keys: pa.Array) -> pa.Array:
        """Return the value for each key, computing only the cache misses."""
        num_cached = len(self._keys)
        # Cached keys go first so they keep their dictionary indices and new keys are appended.
        encoded = pa.concat_arrays([self._keys, keys]).dictionary_encode()
        entry_indices = encoded.indices[num_cached:]
        new_keys = encoded.dictionary[num_cached:]
        self._keys, self._values = encoded.dictionary, pa.concat_arrays(
            [self._values, self._compute(new_keys)]
        )
        self._ages = np.append(self._ages + 1, np.zeros(len(new_keys), np.int64))
        self._ages[entry_indices.to_numpy()] = 0
        values = self._values.take(entry_indices)
        self._forget()
        return values

    def _forget(self) -> None:
        sizes = pc.binary_length(self._keys).to_numpy() + _ENTRY_BYTES
        if sizes.sum() > self._most_bytes:
            recency_order = np.argsort(self._ages, kind="stable")
            retained = recency_order[
                2 * np.cumsum(sizes[recency_order]) <= self._most_bytes
            ]
            self._keys, self._values, self._ages = (
                self._keys.take(retained),
                self._values.take(retained),
                self._ages[retained],
            )
