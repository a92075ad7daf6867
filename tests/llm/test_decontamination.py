import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from salesift.llm import queries
from salesift.llm.decontamination import decontaminate, find_contamination
from salesift.llm.suffix_automaton import SuffixAutomaton
from tests.llm import corpora
from tests.llm.corpora import (
    make_documents_df,
    lower_ascii,
    make_random_text,
    collect_records,
)
from tests.support import bag, recording


def items(spark, rows):
    return make_documents_df(spark, rows, ("item_id", "text"))


def brute_force_contamination(rows, benchmark, window_size):
    """Yield (doc_id, n_words, n_hit, joined item IDs, contaminated) using an n-gram index."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index = defaultdict(set)
    for item_id, text in benchmark:
        words = tokenize(text)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            ngram_index[words[start : start + window_size]].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := words[start : start + length]) in ngram_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[ngram] - {None}
        joined_ids = ",".join(sorted(map(str, item_ids)))
        yield doc_id, len(words), len(hit_positions), joined_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@given(st.lists(st.text("abc", max_size=10), max_size=4), st.text("abcd", max_size=20))
def test_automaton_finds_longest_match_at_every_position(references, text):
    automaton = SuffixAutomaton.of(references)
    actual = {end: length for end, _, length in automaton.matches(text, 1)}
    for end in range(1, len(text) + 1):
        lengths = [
            n
            for n in range(1, end + 1)
            if any(text[end - n : end] in ref for ref in references)
        ]
        assert actual.get(end, 0) == max(lengths, default=0)
    assert len(automaton.moves) <= 1 + 2 * sum(map(len, references))


@pytest.mark.parametrize("max_bytes", [2**20, 700])
def test_matches_brute_force_with_single_or_multiple_automata(spark, max_bytes):
    texts = corpora.make_overlapping_texts(5, 240, 12)
    rows = texts[:200] + corpora.make_edge_case_rows()
    benchmark = texts[200:]
    benchmark += [
        (None, "ONE"),
        (7, None),
        (7, "?!"),
        (7, "la, la-la"),
        (8, "李明 😀"),
        (8, "李明 😀"),
    ]
    result_df = find_contamination(
        make_documents_df(spark, rows),
        items(spark, benchmark),
        window=6,
        max_automaton_bytes=max_bytes,
    )
    columns = [
        "doc_id",
        "n_words",
        "n_hit",
        "array_join(item_ids, ',')",
        "contaminated",
    ]
    assert bag(result_df.selectExpr(*columns)) == Counter(
        brute_force_contamination(rows, benchmark, 6)
    )


def test_drops_rows_at_coverage_threshold_and_strips_matches_below_it(spark):
    question = make_random_text(1, 13)
    rows = [
        (1, f"{make_random_text(2, 247)} {question}"),
        (2, f"{make_random_text(2, 248)} ({question.upper()})!"),
    ]
    rows += [(3, question.split(" ", 1)[1]), (4, None), (None, "")]
    docs = corpora.with_colliding_columns(make_documents_df(spark, rows), "n_hit")
    clean_df = decontaminate(docs, items(spark, [(1, question)]))
    assert clean_df.columns == docs.columns
    corpora.assert_colliding_columns_preserved(collect_records(clean_df))
    assert bag(clean_df.select("doc_id", "text")) == Counter(
        [(2, f"{make_random_text(2, 248)} ()!"), *rows[2:]]
    )


def test_chunked_benchmark_strips_all_matches_without_materializing_corpus(
    cluster_like,
):
    questions = [make_random_text(seed, 13) for seed in range(3)]
    text = f"{make_random_text(7, 900)} [{'] or ['.join(questions)}]"
    docs = make_documents_df(
        cluster_like, [(1, text, "a"), (2, text, "a"), (3, None, "a")]
    )
    benchmark = items(cluster_like, list(enumerate(questions)))
    with recording(lambda df: df.schema.simpleString()) as written_schemas:
        clean_df = decontaminate(docs, benchmark, max_automaton_bytes=1)
    assert not re.search("doc_id|source", "".join(written_schemas))
    assert bag(clean_df.select("text")) == {
        (f"{make_random_text(7, 900)} [] or [] or []",): 2,
        (None,): 1,
    }


def test_empty_tables(spark):
    docs = make_documents_df(spark, [(1, "a b")])
    assert collect_records(decontaminate(docs, items(spark, []))) == [
        {"doc_id": 1, "text": "a b"}
    ]
    assert (
        collect_records(
            find_contamination(make_documents_df(spark, []), items(spark, [(1, "a")]))
        )
        == []
    )


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    rows = corpora.read_sample_table(data_root, "documents", "doc_id", "text")
    benchmark = corpora.read_sample_table(data_root, "benchmark", "item_id", "text")
    expected = [
        (
            *counts,
            len(ids.split(",")) if ids else 0,
            sha256(ids.encode()).hexdigest(),
            contaminated,
        )
        for *counts, ids, contaminated in brute_force_contamination(rows, benchmark, 13)
    ]
    assert any(row[-1] for row in expected)
    assert bag(
        queries.benchmark_contamination(spark, str(data_root / "sf0.01"))
    ) == Counter(expected)
