from collections import Counter
from hashlib import sha256
from itertools import groupby, pairwise
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from salesift.llm import queries
from salesift.llm.suffix_dedup import remove_repeated_bytes
from salesift.llm.suffix_sorting import (
    common_prefix_length,
    lcp_intervals,
    sort_suffixes,
)
from tests.llm import corpora
from tests.llm.corpora import make_documents_df, make_random_text, collect_records
from tests.support import bag

# Long fragments give suffixes common prefixes that exceed the shallow sort depth.
PIECES = st.sampled_from([b"\x00", b"a", b"b", b"\xff", b"ab" * 20])
BYTES = st.lists(PIECES, max_size=8).map(b"".join)


def brute_force_dedup(rows, window_size):
    """Yield (doc_id, n_bytes, n_removed, n_spans, kept_bytes) by counting every byte window."""
    texts = [(text or "").encode() for _, text in rows]

    def hash_windows(text):
        return (
            hash(text[start : start + window_size])
            for start in range(len(text) - window_size + 1)
        )

    hash_counts = Counter(
        window_hash for text in texts for window_hash in hash_windows(text)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = bytearray(len(text))
        for start, window_hash in enumerate(hash_windows(text)):
            if hash_counts[window_hash] > 1:
                removed_mask[start : start + window_size] = b"\x01" * window_size
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        yield doc_id, len(text), sum(removed_mask), sum(
            is_removed for is_removed, _ in groupby(removed_mask)
        ), kept_bytes


def assert_matches_brute_force(spark, rows, window_size, **options):
    result_df = remove_repeated_bytes(
        make_documents_df(spark, rows), window_size, **options
    )
    columns = ["doc_id", "n_bytes", "n_removed", "size(removed_spans)", "kept_bytes"]
    actual = bag(result_df.selectExpr(*columns))
    assert actual == Counter(brute_force_dedup(rows, window_size))
    assert any(0 < n_removed < n_bytes for _, n_bytes, n_removed, _, _ in actual)


@given(BYTES, BYTES)
def test_suffixes_are_sorted_and_lcp_intervals_match_common_prefixes(first, second):
    suffixes = [
        text[start:] for text in (first, second) for start in range(len(text) + 1)
    ]
    order = sort_suffixes(suffixes)
    assert sorted(order) == list(range(len(suffixes)))
    sorted_suffixes = [suffixes[index] for index in order]
    assert sorted_suffixes == sorted(suffixes)
    for depth, interval in lcp_intervals(
        [common_prefix_length(*pair) for pair in pairwise(sorted_suffixes)]
    ):
        prefix = commonprefix(sorted_suffixes[interval])
        assert len(prefix) == depth
        assert sorted_suffixes[interval] == [
            suffix for suffix in sorted_suffixes if suffix.startswith(prefix)
        ]


@pytest.mark.parametrize("width, piece_words", [(400, 200), (30, 14), (9, 3)])
def test_result_matches_brute_force(cluster_like, width, piece_words):
    rows = (
        corpora.make_overlapping_texts(width, 120, piece_words)
        + corpora.make_edge_case_rows()
    )
    assert_matches_brute_force(cluster_like, rows, width)


def test_splitting_skewed_buckets_preserves_results(spark):
    phrase = make_random_text(1, 5)
    rows = [
        (i, f"{make_random_text(i, 6, 4)} {phrase} {make_random_text(-i, 6, 4)}")
        for i in range(150)
    ]
    assert_matches_brute_force(
        spark,
        rows + [(200 + i, make_random_text(2, 20)) for i in range(80)],
        24,
        max_group=5,
    )


def test_respects_document_boundaries_and_replaces_partial_utf8_characters(spark):
    rows = [
        (1, "abcde"),
        (2, "fghij"),
        (3, "abcdefghij"),
        (4, "0123456789é"),
        (5, "0123456789è!"),
    ]
    records = collect_records(
        remove_repeated_bytes(make_documents_df(spark, rows).coalesce(1), 10).orderBy(
            "doc_id"
        )
    )
    kept_texts = [row["kept_text"] for row in records]
    assert kept_texts == ["abcde", "fghij", "abcdefghij", "\ufffd", "\ufffd!"]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = corpora.with_colliding_columns(
        make_documents_df(spark, [(1, "é"), (2, None)]), "n_bytes"
    )
    records = collect_records(remove_repeated_bytes(docs))
    corpora.assert_colliding_columns_preserved(records)
    assert sorted(row["n_bytes"] for row in records) == [0, 2]
    assert collect_records(remove_repeated_bytes(make_documents_df(spark, []))) == []


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    rows = corpora.read_sample_table(data_root, "documents", "doc_id", "text")
    expected = [
        (*row[:4], sha256(row[4]).hexdigest()) for row in brute_force_dedup(rows, 400)
    ]
    assert bag(queries.repeated_bytes(spark, str(data_root / "sf0.01"))) == Counter(
        expected
    )
