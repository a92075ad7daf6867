from collections import Counter
from math import log, log10
from zlib import crc32

import numpy as np
import pytest

from salesift.llm import exchange, queries
from salesift.llm.arrays import mix64
from salesift.llm.bloom_counts import FilterShards, build_filter
from salesift.llm.language_model import LanguageModel
from tests.llm import corpora
from tests.llm.corpora import (
    make_documents_df,
    lower_ascii,
    make_random_text,
    collect_records,
    split_words,
)
from tests.support import bag

BOUNDARY = None


class ExactModel:
    """In-memory reference implementation of LanguageModel with exact n-gram counts."""

    def __init__(self, texts, order, prior_strength):
        self.order = order
        self.prior_strength = prior_strength
        self.counts = Counter(
            ngram for text in texts for ngrams in self.grams(text) for ngram in ngrams
        )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.total = sum(unigram_counts)
        self.distinct = len(unigram_counts)

    def grams(self, text):
        tokens = (BOUNDARY, *split_words(lower_ascii(text)), BOUNDARY)
        for end in range(2, len(tokens) + 1):
            yield [tokens[end - n : end] for n in range(1, min(self.order, end) + 1)]

    def scores(self, text):
        totals = Counter()
        for unigram, *higher_order_ngrams in self.grams(text):
            prob = (self.counts[unigram] + 0.1) / (
                self.total + 0.1 * (self.distinct + 1)
            )
            totals.update(
                n_tokens=1, n_known=int(unigram in self.counts), base_score=log10(prob)
            )
            for ngram in higher_order_ngrams:
                context_count = self.counts[ngram[:-1]]
                weight = self.prior_strength + context_count ** log(
                    self.distinct + 2, self.total + 2
                )
                prob = (self.counts[ngram] + weight * prob) / (context_count + weight)
            totals["score"] += log10(prob)
        return totals


def assert_close_to_exact(records, texts, exact_model):
    expected_scores = [exact_model.scores(text) for text in texts]
    for row, expected in zip(records, expected_scores):
        assert (row["n_tokens"], row["n_known"]) == (
            expected["n_tokens"],
            expected["n_known"],
        )
        assert row["train_tokens"] == exact_model.total
        assert row["base_score"] == pytest.approx(expected["base_score"])
    error = sum(
        abs(row["score"] - expected["score"])
        for row, expected in zip(records, expected_scores)
    )
    assert error / sum(expected["n_tokens"] for expected in expected_scores) < 0.04


def test_bloom_filter_never_underestimates_and_rarely_overestimates_counts():
    keys, absent_keys = mix64(np.arange(100_000, dtype=np.uint64)).reshape(2, -1)
    counts = np.append(10**6 // np.arange(1, 50_000) ** 2 + 1, 2**40)
    bits = build_filter(keys, counts)
    shards = FilterShards(1, 0, np.array([0, len(bits)]), bits, keys[:0], counts[:0])
    level_errors = shards.levels(keys) - np.array(
        [int(count).bit_length() for count in counts]
    )
    assert level_errors.min() == 0
    assert (level_errors > 0).mean() < 0.03 and (
        shards.levels(absent_keys) > 0
    ).mean() < 0.03


@pytest.mark.parametrize("order", [2, 3])
def test_scores_are_close_to_exact_and_identical_without_broadcast(cluster_like, order):
    train_rows = (
        corpora.make_overlapping_texts(1, 300, 20) + corpora.make_edge_case_rows()
    )
    rows = (
        train_rows
        + corpora.make_overlapping_texts(2, 50, 20)
        + [(1, "never seen before")]
    )
    model = LanguageModel(
        make_documents_df(cluster_like, train_rows), order, prior_strength=50
    )
    scored = model.score(make_documents_df(cluster_like, rows)).toArrow()
    exact_model = ExactModel([text for _, text in train_rows], order, 50)
    assert_close_to_exact(scored.to_pylist(), scored["text"].to_pylist(), exact_model)
    assert len(scored) == len(rows)
    assert bag(
        model.score(make_documents_df(cluster_like, rows), max_broadcast_bytes=0)
    ) == bag(scored)


def test_multi_stage_shuffle_matches_direct_shuffle(cluster_like, monkeypatch):
    docs = make_documents_df(
        cluster_like,
        corpora.make_overlapping_texts(1, 300, 20) + corpora.make_edge_case_rows(),
    )
    expected = bag(LanguageModel(docs).score(docs))
    monkeypatch.setattr(exchange, "_MAX_DIRECT_BUCKETS", 1)
    assert bag(LanguageModel(docs).score(docs, max_broadcast_bytes=0)) == expected


def test_word_order_affects_score_and_model_size_grows_with_distinct_ngrams(spark):
    sentence = make_random_text(1, 30)
    small_model = LanguageModel(
        make_documents_df(spark, [(i, sentence) for i in range(200)])
    )
    reversed_sentence = " ".join(reversed(sentence.split()))
    docs = make_documents_df(spark, [(1, sentence), (2, reversed_sentence)])
    original_row, reversed_row = collect_records(
        small_model.score(docs).orderBy("doc_id")
    )
    assert original_row["base_score"] == pytest.approx(reversed_row["base_score"])
    assert (
        original_row["score"] > original_row["base_score"] + 10 > reversed_row["score"]
    )
    large_model = LanguageModel(
        make_documents_df(spark, [(i, make_random_text(i, 30)) for i in range(200)])
    )
    assert large_model.size_in_bytes > 10 * small_model.size_in_bytes


@pytest.mark.parametrize("limit", [0, 2**20])
def test_handles_empty_tables_and_colliding_columns(spark, limit):
    model = LanguageModel(make_documents_df(spark, []))
    docs = corpora.with_colliding_columns(
        make_documents_df(spark, [(1, "a b")]), "score", "scores"
    )
    records = collect_records(model.score(docs, limit))
    corpora.assert_colliding_columns_preserved(records)
    assert [(row["n_tokens"], row["n_known"], row["score"]) for row in records] == [
        (3, 0, 0)
    ]
    assert collect_records(model.score(make_documents_df(spark, []), limit)) == []


def test_query_outperforms_baseline_on_held_out_documents(spark, data_root):
    texts = dict(corpora.read_sample_table(data_root, "documents", "doc_id", "text"))
    held_out_ids = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 10 == 0}
    records = collect_records(
        queries.language_model_scores(spark, str(data_root / "sf0.01"))
    )
    exact_model = ExactModel(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids], 2, 1000
    )
    assert_close_to_exact(
        records, [texts[row["doc_id"]] for row in records], exact_model
    )
    held_out_rows = [row for row in records if row["held_out"]]
    assert {row["doc_id"] for row in held_out_rows} == held_out_ids
    assert sum(row["score"] for row in held_out_rows) > sum(
        row["base_score"] for row in held_out_rows
    )
