from collections import defaultdict
from itertools import combinations

import pytest

from salesift.llm import queries
from salesift.llm.jaccard_join import JaccardJoin
from tests.llm import corpora
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    lower_ascii,
    make_random_text,
    collect_records,
    split_words,
)
from tests.support import bag


def ngram_set(text):
    words = split_words(lower_ascii(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def find_similar_pairs(rows):
    doc_ngrams = sorted(
        (doc_id, ngrams) for doc_id, text in rows if (ngrams := ngram_set(text))
    )
    for (left_id, left), (right_id, right) in combinations(doc_ngrams, 2):
        if 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)):
            overlap = len(left & right)
            if (similarity := overlap / (len(left) + len(right) - overlap)) >= 0.8:
                yield left_id, right_id, similarity


def brute_force_clusters(rows):
    """Return (doc_id, class_id, n_links) tuples by comparing all document pairs."""
    adjacency = defaultdict(set)
    for left_id, right_id, _ in find_similar_pairs(rows):
        adjacency[left_id].add(right_id)
        adjacency[right_id].add(left_id)
    cluster_ids = {}
    for doc_id in sorted(doc_id for doc_id, _ in rows):
        stack = [doc_id]
        while stack:
            if (node := stack.pop()) not in cluster_ids:
                cluster_ids[node] = doc_id
                stack += adjacency[node]
    return {(doc_id, cluster_ids[doc_id], len(adjacency[doc_id])) for doc_id, _ in rows}


def make_near_duplicates():
    """Build borderline near-duplicates, a transitive chain, exact duplicates and unrelated texts."""
    texts = [
        replace_random_words(make_random_text(1, 200), seed, seed % 5)
        for seed in range(150)
    ]
    texts += [
        " ".join(make_random_text(2, 400).split()[start : start + 100])
        for start in range(0, 300, 8)
    ]
    texts += [make_random_text(seed, 60) for seed in range(10, 60)] + [
        "tiny",
        "Tiny",
        "tiny text",
        "",
        None,
    ]
    texts += texts[::9]
    return [(index * 7919 % 1000 - 300, text) for index, text in enumerate(texts)]


def test_banding_meets_target_recall_with_max_rows_per_band():
    assert JaccardJoin().banding() == (24, 5)
    for threshold in (0.5, 0.8, 0.95, 1.0):
        bands, rows_per_band = JaccardJoin(threshold=threshold, recall=0.999).banding()
        assert (
            bands * rows_per_band <= 128
            and 1 - (1 - threshold**rows_per_band) ** bands >= 0.999
        )
    with pytest.raises(ValueError, match="can't reach"):
        JaccardJoin(threshold=0.1, max_hashes=8).banding()


@pytest.mark.parametrize("block_ngrams", [250_000, 1500])
def test_clusters_and_link_counts_match_brute_force_for_any_block_size(
    cluster_like, block_ngrams
):
    rows = make_near_duplicates()
    clusters_df = JaccardJoin(block_ngrams=block_ngrams).classes(
        make_documents_df(cluster_like, rows)
    )
    assert sorted(bag(clusters_df.drop("text")).elements()) == sorted(
        brute_force_clusters(rows)
    )


def test_returns_each_similar_pair_of_distinct_ngram_sets_once(spark):
    rows = sorted(make_near_duplicates(), key=lambda row: -row[0])
    representatives = {
        frozenset(ngram_set(text)): (doc_id, text) for doc_id, text in rows
    }
    pairs_df = JaccardJoin(block_ngrams=3000).pairs(make_documents_df(spark, rows))
    assert sorted(bag(pairs_df).elements()) == sorted(
        find_similar_pairs(representatives.values())
    )


def test_clusters_and_deduplicates_edge_case_rows(spark):
    threshold_rows = [
        (1, "a b c d e f g h i"),
        (2, "a b c d e f g h"),
        (3, "a b c d e f g"),
    ]
    docs = make_documents_df(spark, corpora.make_edge_case_rows() + threshold_rows)
    docs = corpora.with_colliding_columns(docs, "n_links")
    records = collect_records(JaccardJoin().classes(docs))
    corpora.assert_colliding_columns_preserved(records)
    linked = sorted(
        (r["doc_id"], r["class_id"], r["n_links"]) for r in records if r["n_links"]
    )
    assert linked == [
        (1, 1, 1),
        (2, 1, 1),
        *[(n, 9004, 2) for n in (9004, 9004, 9005, 9006)],
    ]
    assert all(
        row["class_id"] == row["doc_id"] for row in records if not row["n_links"]
    )

    deduped_df = JaccardJoin().drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row[0] for row in (bag(docs) - bag(deduped_df)).elements()) == [
        2,
        9004,
        9005,
        9006,
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_records(JaccardJoin().classes(make_documents_df(spark, []))) == []


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    rows = corpora.read_sample_table(data_root, "documents", "doc_id", "text")
    clusters_df = queries.near_duplicate_classes(spark, str(data_root / "sf0.01"))
    assert sorted(bag(clusters_df).elements()) == sorted(brute_force_clusters(rows))
