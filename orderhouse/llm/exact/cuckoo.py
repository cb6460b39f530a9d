"""Per-shard Cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, CoNEXT 2014)."""

from __future__ import annotations

import numpy as np

from orderhouse.llm.arrays import mix64

SLOTS_PER_BUCKET = 4
MIN_BUCKETS = 16
MAX_KICKS = 500
# Maximum load factor of a newly built filter, leaving headroom for later inserts.
INITIAL_LOAD_FACTOR = 0.5
EMPTY_SLOT = 0


class CuckooFilter:
    """Stores 16-bit fingerprints of 64-bit digests, each in one of two four-slot buckets.

    The false positive rate is about 1 in 10,000. There are no false negatives.
    """

    def __init__(self, stored: bytes = bytes(2 * SLOTS_PER_BUCKET * MIN_BUCKETS)):
        self._table = np.frombuffer(stored, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()

    @classmethod
    def of(cls, digests: np.ndarray) -> CuckooFilter:
        """Build a filter from `digests`, doubling its capacity until they all fit."""
        num_buckets = MIN_BUCKETS
        while num_buckets * SLOTS_PER_BUCKET * INITIAL_LOAD_FACTOR < len(digests):
            num_buckets *= 2
        while not (
            cuckoo_filter := cls(bytes(2 * SLOTS_PER_BUCKET * num_buckets))
        ).insert(digests):
            num_buckets *= 2
        return cuckoo_filter

    def __bytes__(self) -> bytes:
        return self._table.tobytes()

    def contains(self, digests: np.ndarray) -> np.ndarray:
        bucket, fingerprint = self._address(digests)
        slots = np.hstack(
            [self._table[bucket], self._table[self._other(bucket, fingerprint)]]
        )
        return (slots == fingerprint[:, None]).any(axis=1)

    def insert(self, digests: np.ndarray) -> bool:
        """Insert digests, returning False on overflow.

        An overflow loses fingerprints, so the filter must then be rebuilt.
        """
        if np.count_nonzero(self._table) + len(digests) > self._table.size:
            return False
        bucket, fingerprint = self._address(digests)
        for kick in range(MAX_KICKS):
            for _ in range(2):
                pending = self._exchange(
                    bucket, np.full_like(fingerprint, EMPTY_SLOT), fingerprint
                )
                bucket = self._other(bucket[pending], fingerprint[pending])
                fingerprint = fingerprint[pending]
            if len(fingerprint) == 0:
                return True
            _, evicting = np.unique(bucket, return_index=True)
            cell = (
                bucket[evicting],
                (fingerprint[evicting].astype(np.intp) + kick) % SLOTS_PER_BUCKET,
            )
            self._table[cell], fingerprint[evicting] = (
                fingerprint[evicting],
                self._table[cell],
            )
            bucket = self._other(bucket, fingerprint)
        return False

    def delete(self, digests: np.ndarray) -> None:
        """Remove one fingerprint per digest. Every digest must have been inserted before."""
        bucket, fingerprint = self._address(digests)
        for _ in range(2):
            pending = self._exchange(
                bucket, fingerprint, np.full_like(fingerprint, EMPTY_SLOT)
            )
            bucket = self._other(bucket[pending], fingerprint[pending])
            fingerprint = fingerprint[pending]

    def _address(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(digests.astype(np.uint64))
        fingerprint = np.maximum(hashes >> 48, 1).astype(np.uint16)
        return (hashes % len(self._table)).astype(np.intp), fingerprint

    def _other(self, bucket: np.ndarray, fingerprint: np.ndarray) -> np.ndarray:
        return bucket ^ (
            mix64(fingerprint.astype(np.uint64)) % len(self._table)
        ).astype(np.intp)

    def _exchange(
        self, bucket: np.ndarray, old: np.ndarray, new: np.ndarray
    ) -> np.ndarray:
        """Set one `old` slot in each item's bucket to `new`. Return indices of unmatched items."""
        pending = np.arange(len(bucket))
        for slot in range(SLOTS_PER_BUCKET):
            matches = np.flatnonzero(self._table[bucket[pending], slot] == old[pending])
            selected = matches[
                np.unique(bucket[pending[matches]], return_index=True)[1]
            ]
            self._table[bucket[pending[selected]], slot] = new[pending[selected]]
            pending = np.delete(pending, selected)
        return pending


def flag_probable_duplicates(digests: np.ndarray, batch_size: int = 1024) -> np.ndarray:
    """Flag digests that probably duplicate an earlier one, using a temporary filter.

    Misses are inserted. On overflow, the filter is rebuilt from all digests seen so far.
    """
    seen = CuckooFilter()
    is_hit = np.ones(len(digests), bool)
    for start in range(0, len(digests), batch_size):
        misses = start + np.flatnonzero(
            ~seen.contains(digests[start : start + batch_size])
        )
        misses = misses[np.unique(digests[misses], return_index=True)[1]]
        is_hit[misses] = False
        if not seen.insert(digests[misses]):
            seen = CuckooFilter.of(np.unique(digests[: start + batch_size]))
    return is_hit
