"""A minimal perfect hash function using about 3.3 bits per key.

The construction is from Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key
Sets" (2017). Each level is a bit array. Keys that hash to a cell without a collision set its bit,
and colliding keys move to the next level. A key's slot is its rank: the number of set bits before
its own.
"""

from dataclasses import dataclass

import numpy as np

from duebook.llm.batches import splitmix64, start_offsets

_CELLS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps ``n`` distinct keys, each a row of two unsigned integers, onto 0 to ``n - 1``."""

    level_sizes: list[int]
    bits: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels = []
        while len(keys) or not levels:
            size = 64 * (_CELLS_PER_KEY * len(keys) // 64 + 1)
            cells = _hash_to_cells(keys, len(levels), size)
            levels.append(np.bincount(cells, minlength=size) == 1)
            keys = keys[~levels[-1][cells]]
        bits = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        return cls([len(level) for level in levels], bits)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Keys outside the original key set get -1 or an arbitrary slot."""
        word_ranks = start_offsets(np.bitwise_count(self.bits).astype(np.int64))
        slots = np.full(len(keys), -1)
        unresolved, level_start = np.arange(len(keys)), 0
        for level, size in enumerate(self.level_sizes):
            word, bit = np.divmod(
                level_start + _hash_to_cells(keys[unresolved], level, size), 64
            )
            prefix_bits = self.bits[word] << (63 - bit).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[unresolved[is_set]] = (
                word_ranks[word] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            unresolved = unresolved[~is_set]
            level_start = level_start + size
        return slots


def _hash_to_cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (splitmix64(splitmix64(keys[:, 0] + level) ^ keys[:, 1]) % size).astype(
        np.int64
    )
