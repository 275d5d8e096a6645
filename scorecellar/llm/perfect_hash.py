"""A count table for 128-bit keys that stores a minimal perfect hash instead of the keys."""

from dataclasses import dataclass
from itertools import count, pairwise
from typing import ClassVar, Self

import numpy as np

from scorecellar.llm.arrays import offsets, splitmix64

# Bits allocated in a level per key that reaches it. All levels together use about 3.3 bits per key.
_BITS_PER_KEY = 2


@dataclass(frozen=True)
class CountTable:
    """Maps n keys one-to-one onto n slots, each holding the key's fingerprint and count.

    The hash is a cascade of bit arrays (Limasset et al., 2017). A key sets the bit it hashes to if
    there is no collision, and otherwise falls through to the next level. Its slot is the rank of
    its bit (the number of set bits before it). Keys are passed as two unsigned 64-bit halves, with
    ``low`` serving as the fingerprint.
    """

    level_starts: np.ndarray
    bits: np.ndarray
    ranks: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray

    DTYPES: ClassVar = {
        "level_starts": "<i8",
        "bits": "<u8",
        "ranks": "<u4",
        "fingerprints": "<u8",
        "counts": "<u4",
    }

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray, counts: np.ndarray) -> Self:
        """Build a table from one or more distinct keys. Counts saturate at the uint32 maximum."""
        levels = []
        bit_positions = np.empty(len(high), np.int64)
        pending, start = np.arange(len(high)), 0
        for level in count():
            if not len(pending):
                break
            size = 64 * (_BITS_PER_KEY * len(pending) // 64 + 1)
            positions = _bit_position(high[pending], low[pending], level, size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            bit_positions[pending] = start + positions
            pending = pending[~levels[-1][positions]]
            start = start + size

        bits = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        slot_order = np.argsort(bit_positions)
        return cls(
            level_starts=offsets([len(level) for level in levels]),
            bits=bits,
            ranks=offsets(np.bitwise_count(bits))[:-1],
            fingerprints=low[slot_order],
            counts=np.minimum(counts[slot_order], 2**32 - 1),
        )

    @classmethod
    def from_bytes(cls, buffers: dict[str, bytes]) -> Self:
        return cls(
            **{
                name: np.frombuffer(buffers[name], dtype)
                for name, dtype in cls.DTYPES.items()
            }
        )

    def to_bytes(self) -> dict[str, bytes]:
        return {
            name: getattr(self, name).astype(dtype).tobytes()
            for name, dtype in self.DTYPES.items()
        }

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return each key's slot. Keys that were not indexed map to an arbitrary slot."""
        slots = np.zeros(len(high), np.int64)
        pending = np.arange(len(high))
        for level, (start, end) in enumerate(pairwise(self.level_starts.tolist())):
            positions = start + _bit_position(
                high[pending], low[pending], level, end - start
            )
            word = self.bits[positions >> 6]
            bit_mask = np.uint64(1) << (positions & 63).astype(np.uint64)
            found = word & bit_mask != 0
            rank = self.ranks[positions >> 6] + np.bitwise_count(word & (bit_mask - 1))
            slots[pending[found]] = rank[found]
            pending = pending[~found]
        return slots

    def lookup(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return each key's count, or 0 if it was not indexed."""
        slots = self.slots(high, low)
        return np.where(self.fingerprints[slots] == low, self.counts[slots], 0)


def _bit_position(
    high: np.ndarray, low: np.ndarray, level: int, size: int
) -> np.ndarray:
    return (splitmix64(high ^ splitmix64(low + level)) % size).astype(np.int64)
