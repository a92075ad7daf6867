"""Exact substring deduplication using a sparse suffix array.

Each window of the minimum length selects one position inside it as its *anchor* (a minimizer): the
position where the hash of the following bytes is smallest. Identical windows select the same
anchor, so only suffixes that start at anchors need sorting, about one in 170 for 400-byte windows.

Spark buckets those suffixes by prefix hash and drops singleton buckets. Each task sorts the
remaining suffixes with deep-shallow sorting and extracts duplicates from the LCP intervals. If a
bucket is too large for one task (a hot key), its surrounding passages are searched again with
longer anchors, which splits the bucket without changing the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesift.functions.records import alias_columns, make_struct
from salesift.llm.arrays import GOLDEN_RATIO_64, sliding_uint64, mix64, find_run_starts
from salesift.llm.exchange import map_groups
from salesift.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    unnest_rows,
    nest_rows_with_key,
    materialize_and_clean_shuffle,
)
from salesift.llm.spans import (
    EMPTY_SPANS,
    SPAN_SCHEMA,
    total_span_length,
    find_gaps,
    merge_spans,
)
from salesift.llm.suffix_sorting import (
    common_prefix_length,
    lcp_intervals,
    sort_suffixes,
)
from salesift.llm.words import flatten_to_bytes, split_batches
from salesift.operators.joins import filter_bloom_matches
from salesift.operators.skew import with_group_aggregates
from salesift.sources.scratch import materialize_result

_FIRST_ANCHOR_BYTES = 64
# A passage is a full text or a substring of one. All windows from start to end share the anchor.
_PASSAGE_KEY = [*ROW_KEY, "offset"]
_ANCHOR_SCHEMA = f"{ROW_KEY_SCHEMA}, offset int, key long, start int, anchor int, end int, periodic_end int"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, max_group: int = 50_000
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries. Adds ``n_bytes``, ``n_removed``, ``removed_spans``
    (maximal runs, as half-open UTF-8 offsets), ``kept_bytes``, and ``kept_text``, in which
    partially removed characters become U+FFFD. Buckets larger than ``max_group`` are split, which
    does not affect the result.

    Null texts are treated as empty, and long texts are not truncated. Each row is a separate
    document even if its id is null or duplicated, so duplicate rows match each other. Empty input
    returns an empty result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    nested_df = nest_rows_with_key(docs)
    text = F.coalesce("row.text", F.lit("")).cast("binary")
    passages = nested_df.select(*ROW_KEY, *alias_columns(offset=F.lit(0), text=text))
    search = _SuffixSearch(
        min_bytes, min(_FIRST_ANCHOR_BYTES, (min_bytes + 1) // 2), max_group
    )

    def find_repeats() -> DataFrame:
        return materialize_and_clean_shuffle(
            merge_spans(_find_repeated_spans(passages, search)), "spans"
        )

    repeated_spans = materialize_result(docs.sparkSession, find_repeats, "repeats")
    nested_df = nested_df.join(repeated_spans, ROW_KEY, "left").select(
        "row",
        *alias_columns(bytes=text, spans=F.coalesce("spans", F.expr(EMPTY_SPANS))),
    )
    spans, n_bytes = F.col("spans"), F.length("bytes")
    # array_join doesn't support binary elements, so concatenate them as hex strings.
    hex_parts = F.transform(
        find_gaps(spans, n_bytes),
        lambda gap: F.hex(F.substring("bytes", gap.first, gap.size)),
    )
    kept_bytes = F.when(F.size(spans) == 0, F.col("bytes")).otherwise(
        F.unhex(F.array_join(hex_parts, ""))
    )
    return unnest_rows(
        nested_df.withColumn("kept_bytes", kept_bytes),
        n_bytes=n_bytes.cast("long"),
        n_removed=total_span_length(spans),
        removed_spans=spans,
        kept_bytes=F.col("kept_bytes"),
        kept_text=F.make_valid_utf8(F.col("kept_bytes").cast("string")),
    )


def _find_repeated_spans(passages: DataFrame, search: "_SuffixSearch") -> DataFrame:
    """Return spans that cover exactly the repeated substrings in the passages."""
    anchors = materialize_and_clean_shuffle(
        passages.mapInArrow(search.anchors, _ANCHOR_SCHEMA), "anchors"
    )
    periodic_spans = anchors.filter("periodic_end > end").select(
        *ROW_KEY, "start", "periodic_end"
    )
    candidates = with_group_aggregates(
        anchors.drop("periodic_end"), ["key"], size=F.count("*")
    )
    candidates = materialize_and_clean_shuffle(
        candidates.filter("size > 1"), "suffixes"
    )

    # Once the anchor spans the window, a bucket holds only duplicates and can be sorted in chunks.
    can_split = search.anchor_bytes < search.min_bytes
    is_hot_key = (F.col("size") > search.max_group) & F.lit(can_split)
    suffixes = _add_anchor_context(candidates.filter(~is_hot_key), passages)
    spans = map_groups(
        suffixes, [], search.repeats, SPAN_SCHEMA, search.max_group
    ).union(periodic_spans)
    if (hot_anchors := candidates.filter(is_hot_key)).isEmpty():
        return spans
    return spans.union(
        _find_hot_key_spans(_add_anchor_context(hot_anchors, passages), search)
    )


def _find_hot_key_spans(suffixes: DataFrame, search: "_SuffixSearch") -> DataFrame:
    """Mark identical passages as repeats, then deduplicate and search them with longer anchors."""
    text = F.concat("before", "suffix")
    offset = F.col("anchor") - F.length("before")
    passages = materialize_and_clean_shuffle(
        suffixes.select(*ROW_KEY, *alias_columns(offset=offset, text=text)), "crowded"
    )
    with_counts = with_group_aggregates(passages, ["text"], copies=F.count("*"))
    end = F.col("offset") + F.length("text")
    duplicate_spans = with_counts.filter("copies > 1").select(*ROW_KEY, "offset", end)
    distinct_passages = passages.groupBy("text").agg(
        F.min(F.struct(*_PASSAGE_KEY)).alias("first")
    )
    next_search = replace(
        search, anchor_bytes=(search.anchor_bytes + search.min_bytes + 1) // 2
    )
    return duplicate_spans.union(
        _find_repeated_spans(
            materialize_and_clean_shuffle(
                distinct_passages.select("first.*", "text"), "passages"
            ),
            next_search,
        )
    )


@dataclass(frozen=True)
class _SuffixSearch:
    """Executor-side steps of the suffix search."""

    min_bytes: int
    anchor_bytes: int
    max_group: int

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one row per run of consecutive windows that share an anchor."""
        for batch in split_batches(batches):
            data, offsets = flatten_to_bytes(batch["text"])
            if len(data) < self.min_bytes:
                continue
            hashes = _substring_hashes(data, self.anchor_bytes)
            minimizers = _sliding_argmin(hashes, self.min_bytes - self.anchor_bytes + 1)
            start = np.union1d(
                find_run_starts(minimizers), offsets[offsets < len(minimizers)]
            )
            row = np.searchsorted(offsets, start, side="right") - 1
            end = np.append(start[1:], len(minimizers)) + self.min_bytes - 1
            end = np.minimum(end, offsets[row + 1])
            runs = np.stack([row, start, minimizers[start], end])[
                :, end - start >= self.min_bytes
            ]
            row, *positions = _collapse_periodic_anchors(data, hashes[runs[2]], runs)

            base_offset = batch["offset"].to_numpy()[row] - offsets[row]
            columns = {name: batch[name].take(row) for name in _PASSAGE_KEY}
            columns["key"] = hashes[positions[1]].view(np.int64)
            for name, position in zip(
                ("start", "anchor", "end", "periodic_end"), positions
            ):
                columns[name] = (base_offset + position).astype(np.int32)
            yield pa.record_batch(columns)

    def repeats(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the repeated span around each anchor, omitting anchors that have none.

        Suffixes in an LCP interval share a prefix of ``depth`` bytes. Sorting them by reversed
        left context makes those with the longest common left context adjacent.
        """
        suffixes = batch["suffix"].to_pylist()
        reversed_contexts = [before[::-1] for before in batch["before"].to_pylist()]
        suffix_array = sort_suffixes(suffixes)
        context_rank = np.argsort(sort_suffixes(reversed_contexts)).tolist()
        lcp = [
            common_prefix_length(suffixes[a], suffixes[b])
            for a, b in pairwise(suffix_array)
        ]

        left, right = [0] * len(batch), [0] * len(batch)
        for depth, interval in lcp_intervals(lcp):
            if depth < self.anchor_bytes:
                continue
            for a, b in pairwise(
                sorted(suffix_array[interval], key=context_rank.__getitem__)
            ):
                left_lcp = common_prefix_length(
                    reversed_contexts[a], reversed_contexts[b]
                )
                if left_lcp + depth >= self.min_bytes:
                    for index in (a, b):
                        left[index], right[index] = max(left[index], left_lcp), max(
                            right[index], depth
                        )
        anchor = batch["anchor"].to_numpy()
        spans = {"start": anchor - np.int32(left), "end": anchor + np.int32(right)}
        span_batch = pa.record_batch({name: batch[name] for name in ROW_KEY} | spans)
        return span_batch.filter(spans["end"] > anchor)


def _add_anchor_context(anchors: DataFrame, passages: DataFrame) -> DataFrame:
    """Extract each anchor's ``suffix`` and left context (``before``), bounded by its windows."""
    positions = F.collect_set(F.struct("key", "start", "anchor", "end")).alias("places")
    anchors_by_passage = anchors.groupBy(*_PASSAGE_KEY).agg(positions)

    def slice_text(start: Column, end: Column) -> Column:
        return F.substring("text", start - F.col("offset") + 1, end - start)

    def extract_context(pos: Column) -> Column:
        before = slice_text(pos.start, pos.anchor)
        suffix = slice_text(pos.anchor, pos.end)
        return make_struct(key=pos.key, anchor=pos.anchor, before=before, suffix=suffix)

    joined_df = filter_bloom_matches(passages, anchors.select("text_hash")).join(
        anchors_by_passage, _PASSAGE_KEY
    )
    return joined_df.select(*ROW_KEY, F.inline(F.transform("places", extract_context)))


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes starting at each position, using prefix doubling."""
    width = min(8, length)
    hashes = mix64(sliding_uint64(data)[: len(data) - width + 1] << 8 * (8 - width))
    while step := min(width, length - width):
        prefix_hashes = hashes[:-step] * GOLDEN_RATIO_64
        prefix_hashes ^= prefix_hashes >> 32
        hashes = prefix_hashes + hashes[step:]
        width = width + step
    return hashes


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window, comparing the upper 32 bits."""
    ranks = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, window_size - width):
        ranks = np.minimum(ranks[:-step], ranks[step:])
        width = width + step
    return ranks.astype(np.uint32)


def _collapse_periodic_anchors(
    data: np.ndarray, keys: np.ndarray, runs: np.ndarray
) -> np.ndarray:
    """Deduplicate consecutive identical runs, keeping the first and appending the last one's end.

    Text with a short period has an anchor in every period, and each would otherwise emit a suffix.
    """
    row, start, _, end = runs
    is_new = np.ones(len(keys) + 1, bool)
    for i in np.flatnonzero((keys[1:] == keys[:-1]) & (row[1:] == row[:-1])).tolist():
        is_new[i + 1] = (
            data[start[i] : end[i]].data != data[start[i + 1] : end[i + 1]].data
        )
    return np.vstack([runs[:, is_new[:-1]], end[is_new[1:]]])
