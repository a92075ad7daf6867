from collections import Counter
from hashlib import sha256

import pytest

from salesift.llm import exchange, queries
from salesift.llm.substring_dedup import remove_repeated_passages
from tests.llm import corpora
from tests.llm.corpora import (
    make_documents_df,
    make_random_text,
    collect_records,
    split_words,
)
from tests.support import bag


def brute_force_dedup(rows, window_size):
    """Yield (doc_id, n_words, n_removed, kept_text) using an index of every n-gram."""

    def enumerate_ngrams(words):
        return enumerate(zip(*(words[shift:] for shift in range(window_size))))

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, ngram in enumerate_ngrams(
            split_words(text) if doc_id is not None else []
        ):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate_ngrams(words if doc_id is not None else []):
            if min_doc_ids[ngram] < doc_id:
                removed_positions.update(range(start, start + window_size))
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), kept_text


def assert_matches_brute_force(spark, rows, window_size, **options):
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), window_size, **options
    )
    actual = bag(result_df.select("doc_id", "n_words", "n_removed", "kept_text"))
    assert actual == Counter(brute_force_dedup(rows, window_size))
    assert any(n_removed for _, _, n_removed, _ in actual)


@pytest.mark.parametrize(
    "width, max_group", [(13, 50_000), (13, 2), (4, 50_000), (1, 50_000)]
)
def test_result_matches_brute_force(cluster_like, width, max_group):
    rows = (
        corpora.make_overlapping_texts(width, 200, 2 * width)
        + corpora.make_edge_case_rows()
    )
    assert_matches_brute_force(cluster_like, rows, width, max_group=max_group)


def test_multi_stage_shuffle_matches_brute_force(cluster_like, monkeypatch):
    monkeypatch.setattr(exchange, "_MAX_DIRECT_BUCKETS", 1)
    assert_matches_brute_force(
        cluster_like,
        corpora.make_overlapping_texts(13, 200, 26) + corpora.make_edge_case_rows(),
        13,
    )


def test_detects_min_length_duplicates_at_every_offset_and_ignores_shorter_ones(spark):
    rows = []
    for offset in range(14):
        passage = make_random_text(offset, 13)
        rows += [
            (3 * offset, f"{make_random_text(100 + offset, offset)} {passage} first"),
            (3 * offset + 1, f"a b {passage} second"),
            (3 * offset + 2, passage.split(" ", 1)[1]),
        ]
    records = collect_records(remove_repeated_passages(make_documents_df(spark, rows)))
    for row in records:
        assert row["removed_spans"] == (
            [{"start": 2, "end": 15}] if row["doc_id"] % 3 == 1 else []
        )


def test_handles_skew_from_frequent_phrase_and_duplicate_documents(cluster_like):
    phrase = make_random_text(1, 10)
    duplicate_text = make_random_text(2, 40)
    rows = [
        (i, f"{make_random_text(i, 5, 3)} {phrase} {make_random_text(-i, 5, 3)}")
        for i in range(600)
    ]
    assert_matches_brute_force(
        cluster_like, rows + [(1000 + i, duplicate_text) for i in range(300)], 13
    )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = corpora.with_colliding_columns(
        make_documents_df(spark, [(1, "a b"), (2, None)]), "N_WORDS"
    )
    records = collect_records(remove_repeated_passages(docs))
    corpora.assert_colliding_columns_preserved(records)
    assert sorted(row["n_words"] for row in records) == [0, 2]
    assert collect_records(remove_repeated_passages(make_documents_df(spark, []))) == []


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    rows = corpora.read_sample_table(data_root, "documents", "doc_id", "text")
    expected = [
        (*row[:3], sha256(row[3].encode()).hexdigest())
        for row in brute_force_dedup(rows, 13)
    ]
    assert bag(queries.repeated_passages(spark, str(data_root / "sf0.01"))) == Counter(
        expected
    )
