"""Executor-side steps of the Jaccard join: MinHash signatures and per-tile pair verification."""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesift.llm.arrays import GOLDEN_RATIO_64, mix64, find_run_starts
from salesift.llm.frames import ROW_KEY
from salesift.llm.words import Words, split_batches

_NGRAMS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class MinHasher:
    """Compute signatures of length ``bands * rows``. N-grams are identified by 64-bit hashes."""

    ngram: int
    threshold: float
    bands: int
    rows: int

    def _ngram_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct n-gram hashes of each text."""
        words = Words(texts, lower_case=True)
        hashes = words.window_hashes(self.ngram)
        sizes = np.maximum(words.counts - self.ngram + 1, words.counts > 0)
        sorted_hashes = (
            np.sort(hashes[start : start + size])
            for start, size in zip(words.bounds, sizes)
        )
        return [ngrams[find_run_starts(ngrams)] for ngrams in sorted_hashes]

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the digest, size and band hashes of each non-empty n-gram set."""
        n_bands, rows_per_band = self.bands, self.rows
        multipliers = mix64(np.arange(n_bands * rows_per_band, dtype=np.uint64)) | 1
        for batch in split_batches(batches):
            ngram_sets = self._ngram_sets(batch["text"])
            sizes = np.array([len(ngrams) for ngrams in ngram_sets])
            ngrams, starts = (
                np.concatenate(ngram_sets),
                (np.cumsum(sizes) - sizes)[sizes > 0],
            )
            min_hashes = np.stack(
                [
                    np.minimum.reduceat(ngrams * multiplier, starts)
                    for multiplier in multipliers
                ]
            )
            band_hashes = np.arange(n_bands, dtype=np.uint64)[:, None]
            for row in min_hashes.reshape(rows_per_band, n_bands, len(starts)):
                band_hashes = mix64(band_hashes * GOLDEN_RATIO_64 + row)
            digests = [
                blake2b(ngrams, digest_size=16).digest()
                for ngrams in ngram_sets
                if len(ngrams)
            ]
            offsets = n_bands * np.arange(len(starts) + 1, dtype=np.int32)
            columns = {name: batch[name].filter(sizes > 0) for name in ROW_KEY} | {
                "digest": pa.array(digests, pa.binary()),
                "size": sizes[sizes > 0],
                "bands": pa.ListArray.from_arrays(
                    offsets, band_hashes.T.ravel().view(np.int64)
                ),
            }
            yield pa.record_batch(columns)

    def _verify(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices and similarities of candidate pairs that meet the threshold."""
        bands = pc.list_flatten(tile["bands"]).to_numpy().reshape(len(tile), -1)
        is_candidate = np.zeros((len(tile), len(tile)), bool)
        for band in np.ascontiguousarray(bands.T):
            is_candidate |= band[:, None] == band
        if tile["low"][0] != tile["high"][0]:
            block_ids = tile["block"].to_numpy()
            is_candidate &= block_ids[:, None] != block_ids
        left, right = np.nonzero(np.triu(is_candidate, 1))

        ngram_sets = self._ngram_sets(tile["text"].combine_chunks())
        sizes = np.array([len(ngrams) for ngrams in ngram_sets])
        intersections = _intersection_sizes(ngram_sets)[left, right]
        similarity = intersections / (sizes[left] + sizes[right] - intersections)
        is_link = similarity >= self.threshold
        return left[is_link], right[is_link], similarity[is_link]

    def list_links(self, tile: pa.Table) -> pa.Table:
        left, right, similarity = self._verify(tile)
        ids = np.sort(tile["doc_key"].to_numpy()[[left, right]], axis=0)
        return pa.table(
            {"left_id": ids[0], "right_id": ids[1], "similarity": similarity}
        )

    def summarize_links(self, tile: pa.Table) -> pa.Table:
        """Return each linked node's matching document count and component root within the tile."""
        left, right, _ = self._verify(tile)
        src = np.append(left, right)
        dst = np.append(right, left)
        link_counts = np.bincount(
            src, tile["copies"].to_numpy()[dst], len(tile)
        ).astype(np.int64)
        roots = np.arange(len(tile))
        while (roots[left] != roots[right]).any():
            np.minimum.at(roots, src, roots[dst])
            roots = roots[roots]
        ids = tile["doc_key"].to_numpy()
        return pa.table(
            {"doc_key": ids, "leader": ids[roots], "links": link_counts}
        ).filter(link_counts > 0)


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose."""
    values = np.concatenate(sets)
    sort_order = np.argsort(values)
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[
        sort_order
    ]
    frequencies = np.diff(find_run_starts(values[sort_order]), append=len(values))
    set_indices = set_indices[np.repeat(frequencies > 1, frequencies)]
    frequencies = frequencies[frequencies > 1]
    column_indices = np.repeat(np.arange(len(frequencies)), frequencies)

    intersections = np.zeros((len(sets), len(sets)), np.int32)
    for start in range(0, len(frequencies), _NGRAMS_PER_PRODUCT):
        width = min(_NGRAMS_PER_PRODUCT, len(frequencies) - start)
        chunk = slice(*np.searchsorted(column_indices, [start, start + width]))
        incidence = np.zeros((len(sets), width), np.float32)
        incidence[set_indices[chunk], column_indices[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections
