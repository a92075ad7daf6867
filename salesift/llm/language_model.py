"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

All training n-grams are counted without pruning, so the filter grows with the corpus, by about two
bytes per distinct n-gram. It is built and stored as a table of shards. A filter within the size
limit is broadcast, so scoring needs no shuffle. Above the limit, lookups are shuffled to the shards
instead, which produces the same scores.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesift.llm.arrays import GOLDEN_RATIO_64, mix64, find_run_starts, scale
from salesift.llm.bloom_counts import FilterShards, build_filter, estimate_counts
from salesift.llm.exchange import ShuffleRouter, rebatch_arrays, delivered, unpack
from salesift.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    unnest_rows,
    nest_rows,
    nest_rows_with_key,
    estimate_partition_count,
    materialize_and_clean_shuffle,
)
from salesift.llm.words import Words, iter_text_slices, split_batches

_TEXT_BYTES_PER_SHARD = 2**23
_TEXT_BYTES_PER_BLOCK = 2**22
# Additive smoothing for token counts, so that unseen tokens have a nonzero probability.
_PSEUDO_COUNT = 0.1
_SCORE_TYPES = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}
_SCORES_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _SCORE_TYPES.items())
_SHARD_DTYPES = {"bits": np.uint64, "tokens": np.uint64, "token_counts": np.int64}

# Maps sorted, distinct keys to their log-frequency levels and exact counts.
_LookupFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class _Ngrams:
    """The n-grams of a batch of texts, each padded with one boundary token at both ends.

    ``keys[n][i]`` is the hash of the n + 1 tokens ending at token ``i``. Only unigram keys are odd.
    """

    def __init__(self, texts: pa.Array, order: int) -> None:
        words = Words(texts, lower_case=True)
        self.firsts = words.bounds[:-1] + 2 * np.arange(len(texts))
        tokens = np.zeros(len(words) + 2 * len(texts), np.uint64)
        tokens[np.arange(len(words)) + 2 * words.row + 1] = words.hashes
        position = np.arange(len(tokens)) - np.repeat(self.firsts, words.counts + 2)
        self.keys = [tokens | 1]
        for _ in range(1, order):
            self.keys.append(
                mix64(np.roll(self.keys[-1], 1) * GOLDEN_RATIO_64 + tokens) >> 1 << 1
            )
        self.exists = [position >= max(n, 1) for n in range(order)]

    def counted(self) -> np.ndarray:
        return np.concatenate(
            [keys[exists] for keys, exists in zip(self.keys, self.exists)]
        )

    def text_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per text, over its words and its end-of-text token."""
        return np.add.reduceat(np.where(self.exists[0], values, 0), self.firsts)


@dataclass(frozen=True)
class _Smoothing:
    order: int
    prior_strength: float
    train_tokens: int
    distinct_tokens: int

    def scores(self, texts: pa.Array, lookup_fn: _LookupFn) -> pa.StructArray:
        return pa.concat_arrays(
            [self._scores(texts[rows], lookup_fn) for rows in iter_text_slices(texts)]
        )

    def _scores(self, texts: pa.Array, lookup_fn: _LookupFn) -> pa.StructArray:
        ngrams = _Ngrams(texts, self.order)
        distinct_keys, inverse = np.unique(np.stack(ngrams.keys), return_inverse=True)
        levels, exact_counts = lookup_fn(distinct_keys)
        counts = estimate_counts(levels)[inverse]
        exact_counts = exact_counts[inverse[0]]

        clipped_counts = np.minimum(counts[0], self.train_tokens)
        probability = self._alone(clipped_counts)
        for ngram_counts, exists in zip(counts[1:], ngrams.exists[1:]):
            context_counts = np.roll(clipped_counts, 1) * exists
            # An n-gram can't outnumber its prefix or suffix, so clipping removes many false positives.
            clipped_counts = np.minimum(
                ngram_counts, np.minimum(context_counts, clipped_counts)
            )
            weight = self.prior_strength + context_counts**self._heaps_exponent
            probability = (clipped_counts + weight * probability) / (
                context_counts + weight
            )
        token_metrics = (
            1,
            exact_counts > 0,
            np.log10(self._alone(exact_counts)),
            np.log10(probability),
        )
        return pa.StructArray.from_arrays(
            list(map(ngrams.text_sums, token_metrics)), list(_SCORE_TYPES)
        )

    @property
    def _heaps_exponent(self) -> float:
        return log(self.distinct_tokens + 2) / log(self.train_tokens + 2)

    def _alone(self, counts: np.ndarray) -> np.ndarray:
        total = self.train_tokens + _PSEUDO_COUNT * (self.distinct_tokens + 1)
        return (counts + _PSEUDO_COUNT) / total


class LanguageModel:
    """An interpolated n-gram model trained on the texts of ``docs``.

    A text is tokenized into ASCII-lowercased words followed by an end-of-text token. Each order is
    interpolated with the next lower one:

        P(w | h) = (count(h w) + weight(h) * P(w | shorter h)) / (count(h) + weight(h))

    The weight is ``prior_strength`` plus the number of distinct tokens that follow h, as in
    Witten-Bell smoothing. That number isn't stored, but estimated from count(h) using Heaps' law.

    A null or empty text has only the end-of-text token, long texts are not truncated, and duplicate
    rows are all counted. A model trained on empty input gives every text a log probability of 0.
    """

    def __init__(
        self, docs: DataFrame, order: int = 2, prior_strength: float = 1000.0
    ) -> None:
        if order < 1 or prior_strength <= 0:
            raise ValueError("order and prior_strength must be positive")
        self._n_shards = estimate_partition_count(
            docs, _TEXT_BYTES_PER_SHARD // max(1, order - 1)
        )
        self._shards = _build_shards(docs, order, self._n_shards)
        totals = [F.sum(name) for name in ("n_occurrences", "n_tokens", "n_words")]
        train_tokens, vocab_size, n_filter_words = self._shards.agg(*totals).first()
        self._smoothing = _Smoothing(order, prior_strength, train_tokens, vocab_size)
        self._array_sizes = {
            "bits": n_filter_words,
            "tokens": vocab_size,
            "token_counts": vocab_size,
        }

    @property
    def size_in_bytes(self) -> int:
        return 8 * sum(self._array_sizes.values())

    def score(self, docs: DataFrame, max_broadcast_bytes: int = 2**28) -> DataFrame:
        """Add each text's log10 probability as ``score``, along with supporting metrics.

        ``base_score`` is the log10 probability under a unigram model with exact counts.
        ``n_tokens`` counts the text's tokens, ``n_known`` counts those seen in training, and
        ``train_tokens`` is the token count of the training corpus. Scores depend only on the text,
        so ids may be null or duplicated. Empty input produces empty output.
        """
        can_broadcast = self.size_in_bytes <= max_broadcast_bytes
        scored = (
            self._score_by_broadcast(docs)
            if can_broadcast
            else self._score_by_shuffle(docs)
        )
        train_tokens = F.lit(self._smoothing.train_tokens).cast("long")
        return unnest_rows(
            scored.select("row", "scores.*"), *_SCORE_TYPES, train_tokens=train_tokens
        )

    def _score_by_broadcast(self, docs: DataFrame) -> DataFrame:
        broadcast_shards = docs.sparkSession.sparkContext.broadcast(
            tuple(self._gather_shards())
        )
        smoothing = self._smoothing

        @F.arrow_udf(_SCORES_SCHEMA)
        def score_texts(texts: pa.Array) -> pa.Array:
            return smoothing.scores(
                texts, partial(_lookup_counts, FilterShards(*broadcast_shards.value))
            )

        return nest_rows(docs, scores=score_texts.asNondeterministic()("text"))

    def _gather_shards(self) -> FilterShards:
        """Collect all shards into preallocated contiguous arrays, one partition at a time."""
        sizes = (
            self._shards.select("bucket", "n_words", "n_tokens")
            .toArrow()
            .sort_by("bucket")
        )
        word_offsets, token_offsets = (
            np.append(0, np.cumsum(sizes[name])) for name in ("n_words", "n_tokens")
        )
        offsets = {
            "bits": word_offsets,
            "tokens": token_offsets,
            "token_counts": token_offsets,
        }
        arrays = {
            name: np.empty(offsets[name][-1], dtype)
            for name, dtype in _SHARD_DTYPES.items()
        }
        for shard in self._shards.toLocalIterator():
            for name, array in arrays.items():
                start, end = offsets[name][shard.bucket : shard.bucket + 2]
                array[start:end] = np.frombuffer(shard[name], array.dtype)
        return FilterShards(self._n_shards, 0, word_offsets, **arrays)

    def _score_by_shuffle(self, docs: DataFrame) -> DataFrame:
        """Score via shard lookups, deduplicating n-grams per block of texts to avoid hot keys."""
        keyed_rows = nest_rows_with_key(docs)
        shard_router = ShuffleRouter(self._n_shards, key=np.uint64, asker=np.uint32)
        n_blocks = estimate_partition_count(docs, _TEXT_BYTES_PER_BLOCK)
        smoothing = self._smoothing
        block_router = ShuffleRouter(
            n_blocks, shard=np.uint32, level=np.uint8, count=np.int64
        )
        block_id = F.pmod(F.xxhash64(*ROW_KEY), F.lit(n_blocks))
        texts = keyed_rows.select(*ROW_KEY, F.col("row.text").alias("text")).distinct()
        texts = materialize_and_clean_shuffle(
            texts.withColumn("block", block_id), "texts"
        )
        requests = texts.groupBy("block").applyInArrow(
            lambda block: _build_lookup_requests(block, smoothing.order, shard_router),
            shard_router.schema,
        )
        requests = delivered(requests, shard_router)
        responses = (
            requests.groupBy("bucket")
            .cogroup(self._shards.groupBy("bucket"))
            .applyInArrow(
                lambda shard_requests, shard: _serve_lookup_requests(
                    shard_requests, shard, shard_router, block_router
                ),
                block_router.schema,
            )
        )
        responses = delivered(
            materialize_and_clean_shuffle(responses, "answers"), block_router
        )
        scores = (
            texts.groupBy("block")
            .cogroup(responses.groupBy("bucket"))
            .applyInArrow(
                lambda block, block_responses: _score_block(
                    block, block_responses, block_router, smoothing
                ),
                f"{ROW_KEY_SCHEMA}, scores struct<{_SCORES_SCHEMA}>",
            )
        )
        return keyed_rows.join(scores, ROW_KEY)


def _build_shards(docs: DataFrame, order: int, n_shards: int) -> DataFrame:
    router = ShuffleRouter(n_shards, key=np.uint64, count=np.uint32)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_batches = (
            (_Ngrams(batch["text"], order).counted(),)
            for batch in split_batches(batches)
        )
        for (keys,) in rebatch_arrays(key_batches):
            keys, counts = np.unique(keys, return_counts=True)
            yield router.pack(scale(keys, n_shards), keys, counts)

    def build_shard(packed_counts: pa.Table) -> pa.Table:
        keys, counts = router.unpack(packed_counts)
        sort_order = np.argsort(keys)
        starts = find_run_starts(keys[sort_order])
        counts = np.add.reduceat(counts[sort_order], starts, dtype=np.int64)
        keys = keys[sort_order[starts]]
        bits = build_filter(keys, counts)
        is_unigram = keys & 1 > 0
        arrays = dict(zip(_SHARD_DTYPES, (bits, keys[is_unigram], counts[is_unigram])))
        shard = {
            "bucket": packed_counts["bucket"][0].as_py(),
            "n_occurrences": counts[is_unigram].sum(),
            "n_tokens": is_unigram.sum(),
            "n_words": len(bits),
        }
        return pa.Table.from_pylist(
            [shard | {name: a.tobytes() for name, a in arrays.items()}]
        )

    partial_counts = delivered(
        docs.select("text").mapInArrow(count_ngrams, router.schema), router
    )
    empty_shards = docs.sparkSession.range(n_shards).select(
        "id", F.lit(b""), F.lit(b"")
    )
    shards = (
        partial_counts.union(empty_shards)
        .groupBy("bucket")
        .applyInArrow(
            build_shard,
            "bucket long, n_occurrences long, n_tokens long, n_words long, "
            "bits binary, tokens binary, token_counts binary",
        )
    )
    return materialize_and_clean_shuffle(shards, "model")


def _lookup_counts(
    shards: FilterShards, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    exact_counts = np.zeros(len(keys), np.int64)
    is_unigram = keys & 1 > 0
    exact_counts[is_unigram] = shards.exact_counts(keys[is_unigram])
    return shards.levels(keys), exact_counts


def _distinct_keys(block: pa.Table, order: int) -> np.ndarray:
    batches = split_batches(block.to_batches())
    keys = np.sort(
        np.hstack([_Ngrams(batch["text"], order).keys for batch in batches]), axis=None
    )
    return keys[find_run_starts(keys)]


def _build_lookup_requests(
    block: pa.Table, order: int, shard_router: ShuffleRouter
) -> pa.Table:
    keys = _distinct_keys(block, order)
    block_ids = np.full(len(keys), block["block"][0].as_py())
    return pa.table(
        shard_router.pack(scale(keys, shard_router.buckets), keys, block_ids)
    )


def _serve_lookup_requests(
    requests: pa.Table,
    shard: pa.Table,
    shard_router: ShuffleRouter,
    block_router: ShuffleRouter,
) -> pa.Table:
    arrays = {name: unpack(shard, name, dtype) for name, dtype in _SHARD_DTYPES.items()}
    shard_id = shard["bucket"][0].as_py()
    filter_shard = FilterShards(
        shard_router.buckets, shard_id, np.array([0, len(arrays["bits"])]), **arrays
    )
    keys, block_ids = shard_router.unpack(requests)
    responses = np.full(len(keys), shard_id), *_lookup_counts(filter_shard, keys)
    return pa.table(block_router.pack(block_ids.astype(np.int64), *responses))


def _score_block(
    block: pa.Table,
    responses: pa.Table,
    block_router: ShuffleRouter,
    smoothing: _Smoothing,
) -> pa.Table:
    # Shards are range-partitioned, so sorting responses by shard aligns them with the sorted keys.
    shard_ids, levels, exact_counts = block_router.unpack(responses)
    sort_order = np.argsort(shard_ids, kind="stable")
    keys, levels, exact_counts = (
        _distinct_keys(block, smoothing.order),
        levels[sort_order],
        exact_counts[sort_order],
    )

    def lookup_keys(query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = np.searchsorted(keys, query_keys)
        return levels[indices], exact_counts[indices]

    scores = smoothing.scores(block["text"].combine_chunks(), lookup_keys)
    return block.select(ROW_KEY).append_column("scores", scores)
