from bisect import bisect_left
from collections import defaultdict
from zlib import crc32

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from salesift.llm import queries
from salesift.llm.sharding import HashRing, write_shards
from tests.llm import corpora
from tests.llm.corpora import make_documents_df, collect_records
from tests.support import bag


def assert_balanced_and_gapless(records, num_shards):
    slots_by_shard = defaultdict(list)
    for row in records:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(records) and max(sizes) - min(sizes) <= 1


def make_doc_ids_df(spark, count):
    return spark.range(count).select(F.col("id").alias("doc_id"))


def test_ring_assignment_skips_only_full_shards(cluster_like):
    ring = HashRing(5, virtual_nodes=4, slack=0.1)
    docs = make_doc_ids_df(cluster_like, 3000).withColumn("at", F.xxhash64("doc_id"))
    records = collect_records(ring.assign(docs))
    node_positions, node_shards = zip(*ring.nodes)
    loads = [sum(row["shard"] == shard for row in records) for shard in range(5)]
    assert max(loads) in (660, 661)
    skipped_shards = set()
    for row in records:
        probe_order = (node_shards * 2)[bisect_left(node_positions, row["at"]) :]
        skipped_shards.update(probe_order[: probe_order.index(row["shard"])])
    assert skipped_shards and all(
        loads[shard] == max(loads) for shard in skipped_shards
    )


def test_adding_a_shard_reassigns_few_rows(spark):
    docs = make_doc_ids_df(spark, 40_000)
    before, after = (
        collect_records(HashRing(n).assign(docs).orderBy("doc_id")) for n in (16, 17)
    )
    assert_balanced_and_gapless(before, 16)
    assert_balanced_and_gapless(after, 17)
    assert (
        sum(a["shard"] != b["shard"] for a, b in zip(before, after)) < 2 * 40_000 / 17
    )


def test_balances_skewed_keys_and_edge_case_rows_regardless_of_partitioning(
    cluster_like,
):
    rows = (
        corpora.make_edge_case_rows()
        + [(7, "copy")] * 200
        + [(None, f"text {n}") for n in range(100)]
    )
    docs = corpora.with_colliding_columns(
        make_documents_df(cluster_like, rows), "shard"
    )
    sharded_df = HashRing(16).assign(docs)
    corpora.assert_colliding_columns_preserved(collect_records(sharded_df))
    assert_balanced_and_gapless(collect_records(sharded_df), 16)
    assert bag(sharded_df.select("doc_id", "text")) == bag(
        docs.select("doc_id", "text")
    )
    assert bag(HashRing(16).assign(docs.repartition(7))) == bag(sharded_df)


def test_handles_fewer_rows_than_shards_and_empty_input(spark):
    assert_balanced_and_gapless(
        collect_records(HashRing(16).assign(make_doc_ids_df(spark, 3))), 16
    )
    assert collect_records(HashRing(16).assign(make_documents_df(spark, []))) == []


def test_written_shards_are_sorted_by_slot(cluster_like, tmp_path):
    write_shards(
        HashRing(3).assign(make_doc_ids_df(cluster_like, 300)), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(100))


def test_query_shards_all_sample_documents(spark, data_root):
    rows = corpora.read_sample_table(data_root, "documents", "doc_id", "text")
    records = collect_records(queries.document_shards(spark, str(data_root / "sf0.01")))
    assert_balanced_and_gapless(records, 16)
    expected = [
        (doc_id, len(text.encode()) + 1, crc32(text.encode())) for doc_id, text in rows
    ]
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in records) == sorted(
        expected
    )
