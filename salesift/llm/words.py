"""Vectorized word tokenization and hashing, without allocating a Python object per word."""

from collections.abc import Iterable, Iterator
from functools import cached_property
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesift.llm.arrays import (
    GOLDEN_RATIO_64,
    codes,
    sliding_uint64,
    mix64,
    find_run_starts,
)

# Words are delimited by ASCII whitespace. The Words class produces the same tokens as this pattern.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays are tens of times larger than the input text and should fit in the CPU cache.
_SLICE_BYTES = 2**18
_SHORT_WORD_BYTES = 32


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a column into slices of whole rows, each holding about 256 KiB of text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    slice_starts = find_run_starts((np.cumsum(sizes) - sizes) // _SLICE_BYTES)
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(texts)])
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`iter_text_slices` to its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the text boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Words:
    """Flattened words of a text batch. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array, *, lower_case: bool = False) -> None:
        data, self.offsets = flatten_to_bytes(texts)
        # Unsigned subtraction wraps around, so a range check needs only one comparison.
        self.data = data + (data - ord("A") < 26) * np.uint8(32) if lower_case else data
        self.in_word = (data != ord(" ")) & (data - ord("\t") > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = self.in_word[:-1] & self.in_word[1:]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def row(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def position(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self)) - np.repeat(self.bounds[:-1], self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, deterministic across tasks."""
        chunks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(lengths.view(np.uint64))
        pending = np.arange(len(self))
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
            chunk = chunks[self.starts[pending] + offset] << excess_bits
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
        for i in pending:
            digest = blake2b(
                self.data[self.starts[i] : self.ends[i]], digest_size=8
            ).digest()
            hashes[i] = int.from_bytes(digest)
        return hashes

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the ``width``-word n-gram starting at each word, truncated at the end of its text."""
        ngram_hashes = self.hashes.copy()
        for offset in range(1, width):
            ngram_hashes *= GOLDEN_RATIO_64
            ngram_hashes[:-offset] += self.hashes[offset:] * (
                self.remaining[:-offset] > offset
            )
        return mix64(ngram_hashes)

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words. Two share a code if and only if their bytes are equal."""
        offsets = np.append(np.stack([self.starts, self.ends], axis=1), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(self), buffers
        )
        return codes(words_and_gaps.take(np.arange(0, 2 * len(self), 2)))

    def passages(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> list[bytes]:
        """Return the bytes covered by each half-open range of word indices."""
        data = self.data.tobytes()
        ranges = zip(
            self.starts[start_indices].tolist(), self.ends[end_indices - 1].tolist()
        )
        return [data[start:stop] for start, stop in ranges]
