"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) for approximate set membership with deletion."""

import random

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 500
_NUM_FINGERPRINTS = 0xFFFF
# The MurmurHash2 multiplier, used to distribute fingerprints across buckets.
_HASH_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """Stores 64-bit hashes as 16-bit fingerprints, each in one of two candidate buckets.

    There are no false negatives. The false positive rate is about 1 in 10,000.
    """

    def __init__(self, table: bytes):
        self._buckets = (
            np.frombuffer(table, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()
        )

    @classmethod
    def holding(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter from ``hashes`` with capacity for about twice as many."""
        n_buckets = 1 << (2 * len(hashes) // _SLOTS_PER_BUCKET).bit_length()
        while not (cuckoo_filter := cls(bytes(2 * _SLOTS_PER_BUCKET * n_buckets))).add(
            hashes
        ):
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._buckets.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints, primary, alternate = self._places(hashes)
        return (
            (self._buckets[primary] == fingerprints[:, None])
            | (self._buckets[alternate] == fingerprints[:, None])
        ).any(axis=1)

    def add(self, hashes: np.ndarray) -> bool:
        """Insert ``hashes``. Return False on overflow, in which case a fingerprint is lost and a rebuild is required."""
        rng = random.Random(0)
        for fingerprint, bucket, alternate in np.column_stack(
            self._places(hashes)
        ).tolist():
            if self._swap(alternate, 0, fingerprint):
                continue
            for _ in range(_MAX_EVICTIONS):
                if self._swap(bucket, 0, fingerprint):
                    break
                slot = rng.randrange(_SLOTS_PER_BUCKET)
                fingerprint, self._buckets[bucket, slot] = (
                    int(self._buckets[bucket, slot]),
                    fingerprint,
                )
                bucket = self._other(bucket, fingerprint)
            else:
                return False
        return True

    def remove(self, hashes: np.ndarray) -> None:
        """Remove previously added hashes. Removing any other hash could delete a colliding fingerprint."""
        for fingerprint, primary, alternate in np.column_stack(
            self._places(hashes)
        ).tolist():
            if not (
                self._swap(primary, fingerprint, 0)
                or self._swap(alternate, fingerprint, 0)
            ):
                raise KeyError("a hash that is not in the filter cannot be removed")

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nonzero fingerprint and the two candidate bucket indices for each hash."""
        fingerprints = (hashes >> 32) % _NUM_FINGERPRINTS + 1
        primary = hashes & (len(self._buckets) - 1)
        return fingerprints, primary, self._other(primary, fingerprints)

    def _other(self, bucket, fingerprint):
        return (bucket ^ fingerprint * _HASH_MULTIPLIER) & (len(self._buckets) - 1)

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        slots = self._buckets[bucket].tolist()
        if old in slots:
            self._buckets[bucket, slots.index(old)] = new
        return old in slots
