"""A log-frequency Bloom filter (Talbot and Osborne, 2007), sharded by key range.

A count is quantised to a level, 1 + floor(log2(count)), and its key is inserted once for every
level up to that. A lookup probes successive levels until one is absent, so a count's level is never
underestimated, and the probability of overestimating it decays geometrically with the error.
"""

from typing import NamedTuple

import numpy as np

from salesift.llm.arrays import mix64, scale

# An entry sets five bits in one 64-bit word, and a key's levels occupy consecutive words, so a
# lookup costs about one cache miss. Ten bits per entry give a false positive rate of 2%.
_BITS_PER_MASK = 5
_BITS_PER_ENTRY = 10
_MAX_LEVEL = 63


class FilterShards(NamedTuple):
    """Consecutive shards of a filter, with exact counts for the unigrams in their key range."""

    total: int
    first: int
    bounds: np.ndarray
    bits: np.ndarray
    tokens: np.ndarray
    token_counts: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's quantised count level, or 0 for keys not found in the filter."""
        shard = scale(keys, self.total) - self.first
        base_offsets = self.bounds[shard] + scale(
            mix64(keys), np.diff(self.bounds)[shard] - _MAX_LEVEL
        )
        levels = np.zeros(len(keys), np.uint8)
        active = np.arange(len(keys))
        for level in range(1, _MAX_LEVEL + 1):
            mask = _compute_bit_mask(keys[active], level)
            active = active[self.bits[base_offsets[active] + level] & mask == mask]
            if not len(active):
                break
            levels[active] = level
        return levels

    def exact_counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the exact count for each unigram key, and 0 for all other keys."""
        if not len(self.tokens):
            return np.zeros(len(keys), np.int64)
        indices = np.searchsorted(self.tokens, keys).clip(max=len(self.tokens) - 1)
        return np.where(self.tokens[indices] == keys, self.token_counts[indices], 0)


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build one shard's bit array as 64-bit words, sized for the given keys."""
    levels = np.frexp(counts)[1]
    num_slots = levels.sum() * _BITS_PER_ENTRY // 64 + 1
    bits = np.zeros(num_slots + _MAX_LEVEL, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(
            bits, scale(mix64(keys), num_slots) + level, _compute_bit_mask(keys, level)
        )
    return bits


def estimate_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate counts as the geometric mean of each level's lower and upper bounds."""
    lower_bounds = 2.0 ** np.arange(_MAX_LEVEL)
    return np.append(0, np.sqrt(lower_bounds * (2 * lower_bounds - 1)))[levels]


def _compute_bit_mask(keys: np.ndarray, level: int) -> np.ndarray:
    """Return each key's bit mask for the given level."""
    hashed = mix64(keys + np.uint64(level))
    mask = np.zeros(len(keys), np.uint64)
    for bit in range(_BITS_PER_MASK):
        mask |= np.uint64(1) << (hashed >> 6 * bit & 63)
    return mask
