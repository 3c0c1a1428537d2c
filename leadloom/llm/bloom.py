"""A log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom Filter Language Models", 2007).

A key with count c is inserted once for each level from 1 to 1 + floor(log c). Probing successive levels until the
first miss recovers the quantised count. False positives can overestimate the level, but it is never underestimated.
"""

import math
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from leadloom.llm.arrays import GOLDEN_GAMMA, find_run_starts, mix64

KEYS_PER_BATCH = 4096


class LogFrequencyCode(NamedTuple):
    """A count encoding with logarithm `base` and `probes` bits per level, for a false positive rate of 2**-probes."""

    base: float = 2.0
    probes: int = 7

    def encode(self, keys: np.ndarray, counts: np.ndarray) -> bytes:
        """Build a filter for distinct unsigned 64-bit keys, sized so that half of its bits are set."""
        levels = 1 + np.floor(np.log(counts) / math.log(self.base) + 1e-12).astype(
            np.int32
        )
        bits = np.zeros(
            8 * math.ceil(max(64, levels.sum() * self.probes / math.log(2)) / 8), bool
        )
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            for start in range(0, len(keys), KEYS_PER_BATCH):
                bits[
                    self._places(keys[start : start + KEYS_PER_BATCH], level, len(bits))
                ] = True
        return np.packbits(bits, bitorder="little").tobytes()

    def estimate(self, encoded: bytes, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's count as the midpoint of its level's count range, or 0 if the key is absent."""
        return self.estimate_among([encoded], np.zeros(len(keys), np.int64), keys)

    def estimate_among(
        self, encoded: Sequence[bytes], filter_ids: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Estimate each key's count in the filter indexed by `filter_ids`. Keys should be grouped by filter.

        Hashing is vectorised across filters, so many filters with a few keys each cost little more than one.
        """
        filters = [np.frombuffer(bits, np.uint8) for bits in encoded]
        counts = np.zeros(len(keys))
        sizes = np.array([8 * len(bits) for bits in filters], np.uint64)

        def probe_level(batch: np.ndarray, level: int) -> np.ndarray:
            batch_filter_ids = filter_ids[batch]
            positions = self._places(keys[batch], level, sizes[batch_filter_ids])
            offsets = positions >> 3
            runs = pairwise(
                [*find_run_starts(batch_filter_ids).tolist(), len(batch_filter_ids)]
            )
            probed = np.hstack(
                [
                    filters[batch_filter_ids[start]].take(offsets[:, start:stop])
                    for start, stop in runs
                ]
            )
            return batch[
                np.bitwise_and.reduce(probed >> (positions.astype(np.uint8) & 7)) & 1
                == 1
            ]

        present, level = np.arange(len(keys)), 1
        while len(present) and self.base ** (level - 1) < 2**63:
            batches = (
                present[start : start + KEYS_PER_BATCH]
                for start in range(0, len(present), KEYS_PER_BATCH)
            )
            present = np.concatenate([probe_level(batch, level) for batch in batches])
            counts[present] = (
                math.ceil(self.base ** (level - 1)) + math.ceil(self.base**level) - 1
            ) / 2
            level += 1
        return counts

    def _places(
        self, keys: np.ndarray, level: int, num_bits: int | np.ndarray
    ) -> np.ndarray:
        """Return one row of bit positions per probe, using multiply-shift hashing of the keys at this level."""
        multipliers = (
            mix64(np.arange(1, self.probes + 1, dtype=np.uint64) * GOLDEN_GAMMA)[
                :, None
            ]
            | 1
        )
        positions = multipliers * mix64(keys + level)
        positions >>= 32
        positions *= num_bits
        positions >>= 32
        return positions.view(np.int64)
