"""A cuckoo filter over 64-bit keys that stores the keys separately to support resizing."""

import random
from array import array
from collections.abc import Iterable

SLOTS_PER_BUCKET = 4
INITIAL_BUCKETS = 16
MAX_KICKS = 500
_EMPTY = 0
_HASH_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """Stores each key's 16-bit fingerprint in one of two buckets. The false positive rate is about 1 in 8,000.

    Lookups read only ``slots``. ``keys`` lists the live keys, each of which must be added exactly once.
    """

    def __init__(self, slots: bytes = b"", keys: Iterable[int] = ()):
        self.slots = array(
            "H", slots or [_EMPTY] * (INITIAL_BUCKETS * SLOTS_PER_BUCKET)
        )
        self.keys = array("q", keys)

    def __contains__(self, key: int) -> bool:
        fingerprint, bucket = self._locate(key)
        return (
            self._slot_with(fingerprint, bucket, self._other_nest(bucket, fingerprint))
            is not None
        )

    def add(self, key: int) -> None:
        """Insert a key. Fingerprints cannot be rehashed, so an overflow rebuilds a larger table from the keys."""
        self.keys.append(key)
        inserted = self._place(key)
        while not inserted:
            self.slots = array("H", [_EMPTY]) * (2 * len(self.slots))
            inserted = all(map(self._place, self.keys))

    def remove(self, keys: Iterable[int]) -> None:
        """Remove the given keys. Absent keys are skipped, as deleting one could clear a live key's fingerprint."""
        keys_to_remove = set(keys).intersection(self.keys)
        for fingerprint, bucket in map(self._locate, keys_to_remove):
            self.slots[
                self._slot_with(
                    fingerprint, bucket, self._other_nest(bucket, fingerprint)
                )
            ] = _EMPTY
        self.keys = array("q", (key for key in self.keys if key not in keys_to_remove))

    def _place(self, key: int) -> bool:
        """Insert a fingerprint, evicting others to their alternate buckets. Return False if one is left unplaced."""
        fingerprint, bucket = self._locate(key)
        rng = None
        for _ in range(MAX_KICKS):
            free_slot = self._slot_with(
                _EMPTY, bucket, self._other_nest(bucket, fingerprint)
            )
            if free_slot is not None:
                self.slots[free_slot] = fingerprint
                return True
            rng = rng or random.Random(key)
            victim_slot = bucket * SLOTS_PER_BUCKET + rng.randrange(SLOTS_PER_BUCKET)
            fingerprint, self.slots[victim_slot] = self.slots[victim_slot], fingerprint
            bucket = self._other_nest(bucket, fingerprint)
        return False

    def _locate(self, key: int) -> tuple[int, int]:
        return (key >> 40) % 0xFFFF + 1, key % (len(self.slots) // SLOTS_PER_BUCKET)

    def _other_nest(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ fingerprint * _HASH_MULTIPLIER) % (
            len(self.slots) // SLOTS_PER_BUCKET
        )

    def _slot_with(self, value: int, *buckets: int) -> int | None:
        for bucket in buckets:
            entries = self.slots[
                bucket * SLOTS_PER_BUCKET : (bucket + 1) * SLOTS_PER_BUCKET
            ]
            if value in entries:
                return bucket * SLOTS_PER_BUCKET + entries.index(value)
        return None
