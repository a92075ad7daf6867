"""Exact substring deduplication across documents, using fixed-size anchor blocks.

1. **Index.** Split each document into non-overlapping blocks of about half the minimum passage
   length. Any duplicate passage must then contain at least one full block, its *anchor*.
2. **Probe.** Look up every block-length sliding window among the anchors. Both are shuffled into
   fixed-size buckets as short fingerprints, so no text is shuffled in this step.
3. **Extend.** Group each block's hits with their surrounding context and extend them word by word
   in both directions. This compares the actual words, so hash collisions never remove text.
   Extensions of neighbouring anchors overlap and are merged into maximal duplicate spans.

A *hot* block (flagged ``_CROWDED``) has too many hits for one task. To avoid skew, its hits are
partitioned by their candidate extensions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesift.llm.arrays import codes, is_in, mix64, find_run_starts, scale
from salesift.llm.exchange import ShuffleRouter, rebatch_arrays, delivered, map_groups
from salesift.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    unnest_rows,
    nest_rows_with_key,
    estimate_partition_count,
    materialize_and_clean_shuffle,
)
from salesift.llm.spans import (
    EMPTY_SPANS,
    SPAN_SCHEMA,
    total_span_length,
    find_gaps,
    merge_spans,
)
from salesift.llm.words import WORD_PATTERN, Words, split_batches
from salesift.sources.scratch import materialize_result

_TEXT_BYTES_PER_BUCKET = 2**23
# A block is hot if it occurs more than this many times in one task's buffer.
_MAX_IN_BUFFER = 8
_MAX_REMEMBERED = 250_000
_CONTEXT_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, key long, position int, before int, known int, text binary"
)
# A mark is a 30-bit fingerprint followed by these two flag bits.
_ANCHOR, _CROWDED = np.uint32(1), np.uint32(2)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, max_group: int = 50_000
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur under a smaller ``doc_id``.

    Words are matched against the original input, without normalization. Adds ``n_words``,
    ``n_removed``, ``removed_spans`` (merged, half-open word ranges) and ``kept_text``, the remaining
    words joined by spaces. ``max_group`` is the hit count above which a block is treated as a hot
    key; it doesn't affect the result.

    Null or empty text has no words and yields an empty ``kept_text``; long texts are not truncated.
    Rows with the same id, including duplicate rows, are not deduplicated against each other. Rows
    with a null id are excluded from matching. Empty input produces empty output.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    rows = nest_rows_with_key(docs)
    has_id = F.col("row.doc_id").isNotNull()
    texts = rows.filter(has_id).select(*ROW_KEY, F.col("row.text").alias("text"))
    router = ShuffleRouter(
        estimate_partition_count(docs, _TEXT_BYTES_PER_BUCKET),
        mark=np.uint32,
        doc=np.int64,
    )
    search = _AnchorSearch(min_words, max_group, router)
    duplicate_spans = materialize_result(
        docs.sparkSession, lambda: _find_repeated_spans(texts, search), "repeats"
    )

    rows = rows.join(duplicate_spans, ROW_KEY, "left").select(
        "row",
        F.coalesce(F.when(has_id, F.col("spans")), F.expr(EMPTY_SPANS)).alias("spans"),
        F.regexp_extract_all(
            F.coalesce("row.text", F.lit("")), F.lit(WORD_PATTERN), 0
        ).alias("words"),
    )
    spans, n_words = F.col("spans"), F.size("words")
    retained_slices = F.transform(
        find_gaps(spans, n_words), lambda gap: F.slice("words", gap.first, gap.size)
    )
    return unnest_rows(
        rows,
        n_words=n_words.cast("long"),
        n_removed=total_span_length(spans),
        removed_spans=spans,
        kept_text=F.array_join(F.flatten(retained_slices), " "),
    )


def _find_repeated_spans(texts: DataFrame, search: "_AnchorSearch") -> DataFrame:
    # Sort within partitions so a retried task fills the same buffers and salts the same rows.
    packed_marks = texts.sortWithinPartitions(*ROW_KEY).mapInArrow(
        search.marks, search.route.schema
    )
    hits = (
        delivered(packed_marks, search.route)
        .groupBy("bucket")
        .applyInArrow(lambda bucket: search.probe(bucket), "doc_key long, mark int")
    )
    hits = materialize_and_clean_shuffle(
        hits.groupBy("doc_key").agg(F.collect_set("mark").alias("hits")), "hits"
    )
    contexts = (
        texts.join(hits, "doc_key")
        .sortWithinPartitions(*ROW_KEY)
        .mapInArrow(search.contexts, _CONTEXT_SCHEMA)
    )
    spans = map_groups(
        contexts, ["doc_key"], search.extend, SPAN_SCHEMA, search.max_group
    )
    return materialize_and_clean_shuffle(merge_spans(spans), "spans")


@dataclass(frozen=True)
class _AnchorSearch:
    """Executor-side implementation of the index, probe and extend steps."""

    min_words: int
    max_group: int
    route: ShuffleRouter

    @property
    def block(self) -> int:
        return (self.min_words + 1) // 2

    @property
    def reach(self) -> int:
        """Number of words a hit must extend by, left and right combined, to be a duplicate."""
        return self.min_words - self.block

    def marks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each window's mark and route it to its hash bucket.

        Windows that are hot within a buffer always count as hits and are salted by document. One
        occurrence goes to the unsalted bucket to propagate the flag to windows from other tasks.
        """
        for hashes, doc_keys, is_anchor in rebatch_arrays(
            map(self._windows, split_batches(batches))
        ):
            sorted_hashes = np.sort(hashes)
            shifted = sorted_hashes[_MAX_IN_BUFFER:]
            hot_idx = np.flatnonzero(
                is_in(hashes, shifted[shifted == sorted_hashes[:-_MAX_IN_BUFFER]])
            )
            marks = _compute_fingerprints(hashes) | is_anchor * _ANCHOR
            marks[hot_idx] |= _CROWDED
            salted_idx = np.delete(
                hot_idx, np.unique(hashes[hot_idx], return_index=True)[1]
            )
            hashes[salted_idx] = mix64(
                hashes[salted_idx] + doc_keys[salted_idx].view(np.uint64)
            )
            emit_mask = np.ones(len(hashes), bool)
            emit_mask[
                np.delete(
                    salted_idx, np.unique(hashes[salted_idx], return_index=True)[1]
                )
            ] = False
            yield self.route.pack(
                scale(hashes[emit_mask], self.route.buckets),
                marks[emit_mask],
                doc_keys[emit_mask],
            )

    def _windows(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = Words(batch["text"])
        is_full_window = words.remaining >= self.block
        return (
            words.window_hashes(self.block)[is_full_window],
            batch["doc_key"].to_numpy()[words.row[is_full_window]],
            words.position[is_full_window] % self.block == 0,
        )

    def probe(self, bucket: pa.Table) -> pa.Table:
        """Return windows matching an earlier document's anchor, those anchors, and hot windows."""
        marks, doc_keys = self.route.unpack(bucket)
        order = np.argsort(marks)
        marks, doc_keys = marks[order], doc_keys[order]
        starts = find_run_starts(marks >> 2)
        sizes = np.diff(starts, append=len(marks))

        def reduce_per_block(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
            return np.repeat(ufunc.reduceat(values, starts), sizes)

        is_anchor = marks & _ANCHOR > 0
        first_anchor_doc = reduce_per_block(
            np.minimum, np.where(is_anchor, doc_keys, np.iinfo(np.int64).max)
        )
        is_hit = (doc_keys > first_anchor_doc) | (
            is_anchor & (doc_keys < reduce_per_block(np.maximum, doc_keys))
        )
        is_hot = reduce_per_block(np.bitwise_or, marks) & _CROWDED > 0
        is_hot |= np.repeat(sizes > self.max_group, sizes)
        result_marks = marks >> 2 << 2 | is_hot * _CROWDED
        is_hit |= is_hot
        return pa.table(
            {"doc_key": doc_keys[is_hit], "mark": result_marks[is_hit].view(np.int32)}
        )

    def contexts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each hit with its surrounding words, keyed to co-locate candidate matches."""
        first_doc_by_passage: dict[bytes, int] = {}
        for batch in split_batches(batches):
            words = Words(batch["text"])
            block_hashes = words.window_hashes(self.block)
            hit_marks = pc.list_flatten(batch["hits"]).to_numpy().view(np.uint32)
            hit_keys = (
                pc.list_parent_indices(batch["hits"]).to_numpy() << 32 | hit_marks
            )
            window_keys = np.where(
                words.remaining >= self.block,
                words.row << 32 | _compute_fingerprints(block_hashes),
                -1,
            )
            hit_idx = np.flatnonzero(is_in(window_keys, hit_keys))
            yield self._context_rows(
                batch, words, hit_idx, block_hashes[hit_idx], back=self.reach
            )
            if len(hit_idx := np.flatnonzero(is_in(window_keys | _CROWDED, hit_keys))):
                yield from self._split_crowd(
                    batch, words, hit_idx, first_doc_by_passage
                )
            if len(first_doc_by_passage) > _MAX_REMEMBERED:
                first_doc_by_passage.clear()

    def _split_crowd(
        self,
        batch: pa.RecordBatch,
        words: Words,
        hit_idx: np.ndarray,
        first_doc_by_passage: dict[bytes, int],
    ) -> Iterator[pa.RecordBatch]:
        """Expand hot hits into all their ``min_words`` extensions, each keyed by its own hash.

        Extensions this task recently saw in an earlier document are already confirmed duplicates.
        Each consecutive run of them is collapsed into one row with its length in ``known``, so a
        task emits a common passage for matching only once.
        """
        is_start = np.zeros(len(words), bool)
        is_start[np.maximum(hit_idx[:, None] - np.arange(self.reach + 1), 0)] = True
        starts = np.flatnonzero(is_start & (words.remaining >= self.min_words))
        doc_keys = batch["doc_key"].to_numpy()[words.row[starts]]
        extensions = words.passages(starts, starts + self.min_words)
        first_doc_keys = map(
            first_doc_by_passage.setdefault, extensions, doc_keys.tolist()
        )
        is_new = doc_keys <= np.fromiter(first_doc_keys, np.int64)
        new_starts = starts[is_new]
        seen_starts = starts[~is_new]
        yield self._context_rows(
            batch, words, new_starts, words.window_hashes(self.min_words)[new_starts]
        )

        run_starts = find_run_starts(
            seen_starts - np.arange(len(seen_starts)) + words.row[seen_starts]
        )
        lengths = np.diff(run_starts, append=len(seen_starts)) + self.min_words - 1
        keys = mix64(doc_keys[~is_new][run_starts].view(np.uint64))
        yield self._context_rows(
            batch, words, seen_starts[run_starts], keys, known=lengths
        )

    def _context_rows(
        self,
        batch: pa.RecordBatch,
        words: Words,
        starts: np.ndarray,
        keys: np.ndarray,
        back: int = 0,
        known: np.ndarray | int = 0,
    ) -> pa.RecordBatch:
        n_before = np.minimum(words.position[starts], back)
        texts = words.passages(
            starts - n_before,
            starts + np.minimum(words.remaining[starts], self.min_words),
        )
        columns = {name: batch[name].take(words.row[starts]) for name in ROW_KEY} | {
            "key": keys.view(np.int64),
            "position": words.position[starts].astype(np.int32),
            "before": n_before.astype(np.int32),
            "known": np.full(len(starts), known, np.int32),
            "text": pa.array(texts, pa.binary()),
        }
        return pa.record_batch(columns)

    def extend(self, hits: pa.RecordBatch) -> pa.RecordBatch:
        """Extend hits into spans of at least ``min_words`` that duplicate an earlier document.

        All hits are compared at once by partition refinement: each equivalence class holds the hits
        that match so far, and each additional word splits the classes further.
        """
        words = Words(hits["text"])
        word_codes = words.codes()
        doc_keys = hits["doc_key"].to_numpy()
        n_before = hits["before"].to_numpy()
        sentinels = len(words) + np.arange(len(hits))

        def refine_classes(classes: np.ndarray, offsets: range) -> list[np.ndarray]:
            steps = [classes]
            for offset in offsets:
                word_idx = n_before + offset
                word = word_codes.take(words.bounds[:-1] + word_idx, mode="clip")
                word = np.where(
                    (word_idx >= 0) & (word_idx < words.counts), word, sentinels
                )
                steps.append(codes(steps[-1] << 32 | word))
            return steps

        block_classes = refine_classes(
            np.zeros(len(hits), np.int64), range(self.block)
        )[-1]
        left_classes = refine_classes(block_classes, range(-1, -self.reach - 1, -1))
        right_classes = refine_classes(block_classes, range(self.block, self.min_words))
        max_left, max_right = np.full((2, len(hits)), -1, np.int32)
        for left in range(self.reach + 1):
            classes = codes(left_classes[left] << 32 | right_classes[self.reach - left])
            min_doc_keys = np.full(len(hits), np.iinfo(np.int64).max)
            np.minimum.at(min_doc_keys, classes, doc_keys)
            is_duplicate = doc_keys > min_doc_keys[classes]
            max_left[is_duplicate] = left
            max_right[is_duplicate & (max_right < 0)] = self.reach - left
        position = hits["position"].to_numpy()
        known_length = hits["known"].to_numpy()
        end_offset = np.maximum(
            known_length, (self.block + max_right) * (max_right >= 0)
        )
        spans = {"start": position - max_left.clip(0), "end": position + end_offset}
        span_batch = pa.record_batch({name: hits[name] for name in ROW_KEY} | spans)
        return span_batch.filter(end_offset > 0)


def _compute_fingerprints(hashes: np.ndarray) -> np.ndarray:
    """Return the low 30 bits, shifted to make room for the flags. High bits select the bucket."""
    return hashes.astype(np.uint32) << 2
