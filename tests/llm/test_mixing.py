from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from salesift.llm import queries
from salesift.llm.mixing import SourceMix, assign_round_robin_weights
from tests.llm import corpora
from tests.llm.corpora import make_documents_df, collect_records, split_words
from tests.support import bag


def allocate_budget(sizes, budget):
    """Compute target sizes for weights 5, 2, 1, iteratively redistributing capped sources' excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets, remaining = {}, budget * sum(sizes.values())
    while weights:
        shares = {
            source: remaining * weights[source] / sum(weights.values())
            for source in weights
        }
        if not (
            capped := [
                source for source in shares if shares[source] > 3 * sizes[source]
            ]
        ):
            return targets | shares
        for source in capped:
            targets[source] = 3 * sizes[source]
            remaining -= targets[source]
            del weights[source]
    return targets


def assert_meets_targets(records, budget):
    rows_by_source = defaultdict(list)
    for row in records:
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in allocate_budget(sizes, budget).items():
        rows = rows_by_source[source]
        assert {row["source_size"] for row in rows} == {sizes[source]}
        assert rows[0]["target"] == pytest.approx(target)
        sampled_size = sum(row["size"] * row["copies"] for row in rows)
        assert abs(sampled_size - target) <= max(row["size"] for row in rows) / 2 + 0.5
        copies = [row["copies"] for row in rows]
        assert max(copies) <= 3 and max(copies) - min(copies) <= 1


def test_samples_meet_targets_and_nest_across_budgets_with_skewed_sources(cluster_like):
    doc_id = F.col("id")
    source = F.when(doc_id < 5, "a").when(doc_id < 3000, "Z").when(doc_id < 9000, "é")
    source = source.when(doc_id < 9100, "empty").when(doc_id < 55_000, "hot")
    size = F.when(source == "empty", 0).otherwise(doc_id % 37)
    docs = cluster_like.range(60_000).withColumns(
        {"doc_id": doc_id, "source": source, "n": size}
    )
    budgets = (0.2, 1.0, 4.0)
    mix = SourceMix(
        docs, assign_round_robin_weights(docs, (5, 2, 1)), budgets, size=F.col("n")
    )
    results = [
        collect_records(mix.annotate(docs, budget).orderBy("doc_id"))
        for budget in budgets
    ]
    for budget, records in zip(budgets, results):
        assert_meets_targets(records, budget)
    assert all(a["copies"] <= b["copies"] <= c["copies"] for a, b, c in zip(*results))


def test_mixing_is_deterministic_for_edge_case_rows(spark):
    rows = [
        (*row, [None, "a", ""][len(row[1] or "") % 3])
        for row in corpora.make_edge_case_rows()
    ]
    docs = corpora.with_colliding_columns(make_documents_df(spark, rows), "copies")
    mix = SourceMix(docs, assign_round_robin_weights(docs, (5, 2, 1)))
    records = collect_records(mix.annotate(docs))
    corpora.assert_colliding_columns_preserved(records, but=["size"])
    assert [row["size"] for row in records] == [
        len(split_words(row["text"])) for row in records
    ]
    assert_meets_targets(records, 1)

    sampled_df = SourceMix(
        docs.coalesce(1), assign_round_robin_weights(docs, (5, 2, 1))
    ).take(docs)
    assert sampled_df.columns == docs.columns
    expected = Counter(
        (row["doc_id"], row["text"]) for row in records for _ in range(row["copies"])
    )
    assert bag(sampled_df.select("doc_id", "text")) == expected


def test_excludes_unweighted_sources_and_handles_empty_input(spark):
    docs = make_documents_df(spark, [(1, "a b", "kept"), (2, "c d", "other")])
    weights = spark.createDataFrame(
        [("kept", 1), ("absent", 9)], "source string, weight int"
    )
    assert bag(SourceMix(docs, weights).take(docs)) == {(1, "a b", "kept"): 2}
    empty_df = make_documents_df(spark, [])
    assert (
        collect_records(
            SourceMix(empty_df, assign_round_robin_weights(empty_df, (1,))).annotate(
                empty_df
            )
        )
        == []
    )


def test_query_meets_targets_on_sample_data(spark, data_root):
    texts = dict(corpora.read_sample_table(data_root, "documents", "doc_id", "text"))
    records = collect_records(queries.source_mix(spark, str(data_root / "sf0.01")))
    sizes = {doc_id: len(split_words(text)) for doc_id, text in texts.items()}
    assert {row["doc_id"]: row["size"] for row in records} == sizes
    assert all(row["taken"] == row["size"] * row["copies"] for row in records)
    assert_meets_targets(records, 1)
