from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    make_random_text,
    collect_records,
)
from tests.support import bag

QUESTION = make_random_text(0, 20)
CLEAN_DOCS = [(n, make_random_text(n, 150), f"source {n % 4}") for n in range(1, 80)]
DEFECTIVE_DOCS = [
    (100, "too short", "source 1"),
    (101, "again and again and again " * 9, "source 1"),
    (102, make_random_text(1, 150), "source 2"),
    (103, replace_random_words(make_random_text(2, 150), 1, 2), "source 2"),
    (104, f"{make_random_text(104, 100)} {QUESTION}", "source 3"),
    (105, f"{make_random_text(105, 900)} {QUESTION}", "source 3"),
]


def write_inputs(spark, data_dir, rows):
    docs = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs = corpora.with_colliding_columns(docs, "kept", "class_id", "doc", "copies")
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = make_documents_df(spark, [(1, QUESTION)], ("item_id", "text"))
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    """Return the data directory and a list of the input DataFrame and each stage's output."""
    edge_case_rows = [
        (*row, "source 2" if row[0] == 9011 else None)
        for row in corpora.make_edge_case_rows()
    ]
    data_dir = write_inputs(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS + DEFECTIVE_DOCS + edge_case_rows,
    )
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], data_dir).write.parquet(f"{data_dir}/{name}")
        stage_dfs.append(spark.read.parquet(f"{data_dir}/{name}"))
    return data_dir, stage_dfs


def test_each_filter_drops_only_expected_documents(staged):
    ids = [
        Counter(row["doc_id"] for row in collect_records(df)) for df in staged[1][:4]
    ]
    dropped = [set(before - after) for before, after in zip(ids, ids[1:])]
    assert dropped[0] == {100, 101, 9000, 9001, 9002, 9003, 9008, 9009, 9010, None}
    assert dropped[1:] == [{102, 103, 9004, 9005, 9006}, {104}]


def test_modifies_only_documents_with_benchmark_matches(staged):
    _, stage_dfs = staged
    (changed,) = bag(stage_dfs[3]) - bag(stage_dfs[0])
    assert changed[:4] == (
        105,
        f"{make_random_text(105, 900)} ",
        "source 3",
        len(make_random_text(105, 900)) + 1,
    )
    assert all(df.schema == stage_dfs[0].schema for df in stage_dfs[:-1])


def test_mixing_upsamples_and_downsamples_and_sharding_preserves_rows(spark, staged):
    data_dir, (*_, clean_df, mixed_df, sharded_df) = staged
    assert (
        bag(mixed_df).keys() < bag(clean_df).keys() and max(bag(mixed_df).values()) == 3
    )
    assert bag(sharded_df.drop("shard", "slot")) == bag(mixed_df)
    assert set(bag(sharded_df.select("shard", "slot")).values()) == {1}
    assert bag(corpus_pipeline.run(spark, data_dir)) == bag(sharded_df)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        collect_records(corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [])))
        == []
    )
