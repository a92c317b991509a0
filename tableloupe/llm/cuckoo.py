"""A cuckoo filter (Fan et al., 2014) vectorized over arrays of 64-bit hashes."""

import numpy as np

from tableloupe.llm.arrays import mix64

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500
# Cap the load factor of a new filter to leave room for later insertions.
_INITIAL_LOAD_FACTOR = 0.7


class FilterFullError(Exception):
    """Raised when an insertion finds no free slot. The filter has lost entries and must be rebuilt."""


class CuckooFilter:
    """Buckets of four 16-bit fingerprints, where zero is a free slot. The false positive rate is about 1 in 10,000."""

    def __init__(self, buffer: bytes | bytearray):
        """Wrap ``buffer`` without copying. The filter is mutable only if ``buffer`` is a ``bytearray``."""
        self._table = np.frombuffer(buffer, "<u2").reshape(-1, _SLOTS_PER_BUCKET)
        self._mask = np.uint64(len(self._table) - 1)

    @classmethod
    def holding(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter containing ``hashes``, doubling its capacity until they all fit."""
        n_buckets = (
            1
            << int(
                len(hashes) / _SLOTS_PER_BUCKET / _INITIAL_LOAD_FACTOR + 1
            ).bit_length()
        )
        while True:
            cuckoo_filter = cls(bytearray(2 * _SLOTS_PER_BUCKET * n_buckets))
            try:
                cuckoo_filter.insert(hashes)
                return cuckoo_filter
            except FilterFullError:
                n_buckets *= 2

    def to_bytes(self) -> bytes:
        return self._table.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints, buckets = self._locate(hashes)
        slots = np.hstack(
            [self._table[buckets], self._table[self._other(buckets, fingerprints)]]
        )
        return (slots == fingerprints[:, None]).any(1)

    def insert(self, hashes: np.ndarray) -> None:
        """Insert ``hashes``. Each bucket accepts one fingerprint per iteration, evicting a random entry if full."""
        fingerprints, buckets = self._locate(hashes)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            targets, first_indices = np.unique(buckets, return_index=True)
            is_free = self._table[targets] == 0
            slots = np.where(
                is_free.any(1),
                is_free.argmax(1),
                rng.integers(_SLOTS_PER_BUCKET, size=len(targets)),
            )
            self._table[targets, slots], fingerprints[first_indices] = (
                fingerprints[first_indices],
                self._table[targets, slots],
            )
            fingerprints, buckets = (
                fingerprints[fingerprints != 0],
                buckets[fingerprints != 0],
            )
            if not len(fingerprints):
                return
            buckets = self._other(buckets, fingerprints)
        raise FilterFullError

    def delete(self, hashes: np.ndarray) -> None:
        """Remove one entry per hash. Every hash must have been inserted previously."""
        fingerprints, buckets = self._locate(hashes)
        while len(fingerprints):
            in_bucket = (self._table[buckets] == fingerprints[:, None]).any(1)
            buckets = np.where(in_bucket, buckets, self._other(buckets, fingerprints))
            matches = self._table[buckets] == fingerprints[:, None]
            if not matches.any(1).all():
                raise KeyError("A hash that was never inserted cannot be deleted")
            slots, first_indices = np.unique(
                buckets * _SLOTS_PER_BUCKET + matches.argmax(1), return_index=True
            )
            self._table.flat[slots] = 0
            fingerprints = np.delete(fingerprints, first_indices)
            buckets = np.delete(buckets, first_indices)

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = mix64(hashes.view(np.uint64))
        return np.maximum(mixed >> np.uint64(48), 1).astype(np.uint16), (
            mixed & self._mask
        ).astype(np.int64)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (mix64(fingerprints.astype(np.uint64)) & self._mask).astype(
            np.int64
        )
