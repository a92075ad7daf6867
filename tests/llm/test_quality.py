import random
from collections import Counter

import pytest

from salesift.llm import queries
from salesift.llm.quality import (
    SIGNALS,
    QualityRules,
    fit_beta_prior,
    add_quality_signals,
)
from salesift.llm.url_filter import url_host
from tests.llm import corpora
from tests.llm.corpora import (
    make_documents_df,
    make_random_text,
    collect_records,
    split_words,
)


def brute_force_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = list(zip(*(words[shift:] for shift in range(5))))
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(5)}
        ),
    }


def test_signals_match_brute_force(spark):
    multiline_text = "a <b>\n\na <b>\na <b> \n \n \n#$\r\n#$\r\n#$"
    rows = (
        corpora.make_overlapping_texts(3, 100, 12)
        + corpora.make_edge_case_rows()
        + [(1, multiline_text), (2, make_random_text(1, 300, 3))]
    )
    records = collect_records(add_quality_signals(make_documents_df(spark, rows)))
    assert len(records) == len(rows)
    for row in records:
        assert {name: row[name] for name in SIGNALS} == brute_force_quality_metrics(
            row["text"]
        )


def test_recovers_beta_prior_from_hosts_of_varying_size(spark):
    rng, host_stats = random.Random(1), []
    for size in [1, 3, 10, 80] * 1500:
        failure_rate = rng.betavariate(2, 8)
        host_stats.append((size, sum(rng.random() < failure_rate for _ in range(size))))
    alpha, beta = fit_beta_prior(
        spark.createDataFrame(host_stats, "docs long, failures long")
    )
    assert (alpha, beta) == pytest.approx((2, 8), rel=0.2)


def test_blocks_low_quality_hosts_only_with_sufficient_sample_size(cluster_like):
    clean_text = make_random_text(1, 40)
    spam_text = make_random_text(1, 40).replace(" ", "$ ")
    texts_by_host = {
        f"fine{n}.example": [clean_text] * (20 + n) + ["short"] * (n % 4)
        for n in range(12)
    }
    texts_by_host |= {
        "spam.example": [spam_text] * 90 + [clean_text] * 10,
        "new.example": [spam_text] * 2 + [clean_text],
    }
    rows = [
        (1, text, f"http://{host.upper()}/x")
        for host in texts_by_host
        for text in texts_by_host[host]
    ]
    rows += [(None, None, None)] * 60 + [(2, clean_text, None)]
    docs = make_documents_df(cluster_like, rows, ("doc_id", "text", "url"))
    records = collect_records(QualityRules().judge(docs, url_host(docs.url)))
    assert len(records) == len(rows)
    assert {row["url"] for row in records if row["host_blocked"]} == {
        "http://SPAM.EXAMPLE/x",
        None,
    }
    assert all(
        row["kept"] == (not row["base_failed"] and not row["host_blocked"])
        for row in records
    )
    smoothed_rate = next(
        row["host_failure_rate"] for row in records if "NEW" in (row["url"] or "")
    )
    assert 0.2 < smoothed_rate <= 0.5


def test_filter_preserves_input_columns_and_treats_null_as_a_host(spark):
    rows = [
        (1, make_random_text(1, 10), None),
        (2, make_random_text(1, 9), "a"),
        (3, "a b c d e " * 4, "a"),
    ]
    rows += [(4, make_random_text(2, 30), "a")] * 5
    docs = corpora.with_colliding_columns(
        make_documents_df(spark, rows), "kept", "n_words"
    )
    filtered_df = QualityRules().keep(docs)
    assert filtered_df.columns == docs.columns
    corpora.assert_colliding_columns_preserved(collect_records(filtered_df))
    assert sorted(row["doc_id"] for row in collect_records(filtered_df)) == [
        1,
        4,
        4,
        4,
        4,
        4,
    ]
    assert collect_records(QualityRules().judge(make_documents_df(spark, []))) == []


def test_query_matches_brute_force_and_blocks_no_source_on_sample_data(
    spark, data_root
):
    texts = dict(corpora.read_sample_table(data_root, "documents", "doc_id", "text"))
    records = collect_records(
        queries.quality_verdicts(spark, str(data_root / "sf0.01"))
    )
    assert len(records) == len(texts)
    for row in records:
        expected = brute_force_quality_metrics(texts[row["doc_id"]])
        assert all(
            row[name] == expected[name] for name in expected.keys() - {"n_lines"}
        )
        should_fail = (
            expected["n_words"] < 10
            or 100 * expected["n_repeat_words"] > 20 * expected["n_words"]
        )
        assert (row["base_failed"], row["kept"]) == (should_fail, not should_fail)
