"""A cuckoo filter: which 64-bit keys are present, in 16 bits each, with deletion.

Every key has two buckets of four slots and leaves a 16-bit mark in one of them.
A newcomer to a full bucket takes the place of another mark, which moves to its
other bucket.  Absent keys are taken for present once in about 10,000 times,
present keys are always found.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
_TURNS = 500  # moves after which the filter counts as full


def _jump(marks: np.ndarray) -> np.ndarray:
    return marks.astype(np.int64) * 0x5BD1E995


class CuckooFilter:
    def __init__(self, slots: np.ndarray):
        self.slots = slots.reshape(-1, SLOTS)  # the number of buckets is a power of two

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        """An empty filter that has room for this many keys, and at least a quarter more."""
        buckets = 1 << max(4, (keys * 5 // (4 * SLOTS)).bit_length())
        return cls(np.zeros(buckets * SLOTS, np.uint16))

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marks = (keys & np.uint64(0xFFFF)).astype(np.uint16)
        marks[marks == 0] = 1
        first = (keys >> np.uint64(16)).astype(np.int64) & len(self.slots) - 1
        return marks, first, (first ^ _jump(marks)) & len(self.slots) - 1

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, first, other = self._places(keys)
        return ((self.slots[first] == marks[:, None]) | (self.slots[other] == marks[:, None])).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys that are not present.  False if they don't fit: the filter has then lost keys and must be built anew."""
        marks, at, _ = self._places(keys)
        for turn in range(_TURNS):
            if not len(marks):
                return True
            # One newcomer per bucket at a time.
            bucket, chosen = np.unique(at, return_index=True)
            held = self.slots[bucket]
            free = held == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), (turn + bucket) % SLOTS)
            out = held[np.arange(len(bucket)), slot]
            self.slots[bucket, slot] = marks[chosen]
            waiting = np.ones(len(marks), bool)
            waiting[chosen] = False
            moved = out != 0
            marks, at = (np.concatenate(x) for x in (
                (marks[waiting], out[moved]), (at[waiting], (bucket[moved] ^ _jump(out[moved])) & len(self.slots) - 1)))
        return not len(marks)

    def delete(self, keys: np.ndarray) -> None:
        """Remove keys that are present, each inserted once."""
        marks, first, other = self._places(keys)
        while len(marks):
            # Keys with the same mark and buckets are removed one after the other.
            _, chosen = np.unique(np.minimum(first, other) << 16 | marks, return_index=True)
            own = self.slots[first[chosen]] == marks[chosen, None]
            at = np.where(own.any(axis=1), first[chosen], other[chosen])
            found = self.slots[at] == marks[chosen, None]
            if not found.any(axis=1).all():
                raise KeyError("a key to delete is not in the filter")
            self.slots[at, found.argmax(axis=1)] = 0
            left = np.ones(len(marks), bool)
            left[chosen] = False
            marks, first, other = marks[left], first[left], other[left]
