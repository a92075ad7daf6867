"""NumPy hashing and grouping utilities for executor-side code."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 mixing function."""
    mixed = values + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def scale(hashes: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Map 64-bit hashes uniformly to ``0 .. size - 1`` by their high bits, preserving order."""
    return ((hashes >> 32) * np.uint64(size) >> 32).view(np.int64)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def codes(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as zero-based, collision-free integer codes."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Test membership like ``numpy.isin``, using a hash table instead of a sort."""
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)
