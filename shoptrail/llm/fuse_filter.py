"""A static approximate-membership filter for 64-bit keys that uses just over one byte per key.

Based on Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor Filters" (2022). Each key hashes to three
cells in consecutive segments, whose bytes are assigned so that they XOR to the key's fingerprint. There are no
false negatives, and the false positive rate is 1/256.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from shoptrail.llm.arrays import splitmix64, sorted_distinct


@dataclass(frozen=True)
class FuseFilter:
    """A binary fuse filter whose fields are primitive values, so it can be stored as a table row."""

    seed: int
    segment_length: int
    fingerprints: bytes

    @classmethod
    def of(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from ``keys``, ignoring duplicates. On failure, retry with a new seed and a larger table."""
        keys = sorted_distinct(keys)
        size = max(len(keys), 2)
        # Sizing formulas from the paper for a 3-wise filter.
        segment_length = 1 << min(int(math.log(size, 3.33) + 2.25), 18)
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        for seed in count():
            table_length = (
                max(math.ceil(capacity / segment_length), 3) + seed
            ) * segment_length
            cells, fingerprints = _hash_to_cells(
                keys, seed, segment_length, table_length
            )
            rounds = _peel(cells, table_length)
            if sum(len(peeled) for peeled, _ in rounds) == len(keys):
                table = np.zeros(table_length, np.uint8)
                for peeled, singleton_cells in reversed(rounds):
                    table[singleton_cells] = fingerprints[
                        peeled
                    ] ^ np.bitwise_xor.reduce(table[cells[peeled]], axis=1)
                return cls(seed, segment_length, table.tobytes())

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        table = np.frombuffer(self.fingerprints, np.uint8)
        cells, fingerprints = _hash_to_cells(
            keys, self.seed, self.segment_length, len(table)
        )
        return np.bitwise_xor.reduce(table[cells], axis=1) == fingerprints


def _hash_to_cells(
    keys: np.ndarray, seed: int, segment_length: int, table_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the three cell indices and the fingerprint of each key."""
    hashes = splitmix64(keys.view(np.uint64) ^ splitmix64(np.array([seed], np.uint64)))
    bits = splitmix64(hashes).view(np.int64)
    first = (hashes % np.uint64(table_length - 2 * segment_length)).view(np.int64)
    segment_mask = segment_length - 1
    second = (first + segment_length) ^ (bits >> 8 & segment_mask)
    third = (first + 2 * segment_length) ^ (bits >> 32 & segment_mask)
    return np.stack([first, second, third], axis=1), bits.astype(np.uint8)


def _peel(cells: np.ndarray, table_length: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly remove the keys that have a singleton cell. Return each round's key indices and those cells."""
    key_counts = np.bincount(cells.ravel(), minlength=table_length)
    key_index_sums = np.zeros(table_length, np.int64)
    np.add.at(key_index_sums, cells.ravel(), np.repeat(np.arange(len(cells)), 3))
    rounds = []
    singleton_cells = np.flatnonzero(key_counts == 1)
    while len(singleton_cells):
        peeled, first_indices = np.unique(
            key_index_sums[singleton_cells], return_index=True
        )
        rounds.append((peeled, singleton_cells[first_indices]))
        affected_cells = cells[peeled].ravel()
        np.subtract.at(key_counts, affected_cells, 1)
        np.subtract.at(key_index_sums, affected_cells, np.repeat(peeled, 3))
        singleton_cells = affected_cells[key_counts[affected_cells] == 1]
    return rounds
