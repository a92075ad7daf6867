import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesift.llm.exchange import ShuffleRouter, map_groups, pack, unpack
from salesift.llm.words import Words, iter_text_slices
from tests.llm.corpora import lower_ascii, collect_records, split_words

PIECES = ["a", "B", "é", " ", "\n", "\x0b", "\x00", "\u00a0", "abcdefgh", "x" * 31]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(PIECES), max_size=12).map("".join)
)


@given(TEXTS)
def test_words_hashes_and_codes_match_regex_tokenization(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:], lower_case=True)
    expected = [
        word.encode() for text in texts for word in split_words(lower_ascii(text))
    ]
    indices = np.arange(len(words))
    assert words.passages(indices, indices + 1) == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    for word_ids in (words.hashes, words.codes()):
        assert (
            len(set(zip(expected, word_ids)))
            == len(set(expected))
            == len(set(word_ids))
        )


def test_slices_cover_every_row_once():
    texts = pa.array(["x" * 200_000, None, "y" * 900_000, "", "z" * 100_000] * 3)
    slices = list(iter_text_slices(texts))
    assert len(slices) > 3
    assert [row for row_slice in slices for row in range(15)[row_slice]] == list(
        range(15)
    )


def test_pack_and_unpack_round_trip_records_by_bucket():
    buckets = np.array([700, 3, 700, 0, 3])
    values = np.arange(5, dtype=np.uint32)
    cells = pa.table(pack(buckets, value=values))
    assert cells["bucket"].to_pylist() == [0, 3, 700]
    assert unpack(cells[1:], "value", np.uint32).tolist() == [1, 4, 0, 2]


def test_map_groups_splits_only_oversized_groups_and_repeats_first_row_in_each_chunk(
    spark,
):
    key = F.when(F.col("id") % 3 == 0, F.col("id") % 7).otherwise(3)
    df = spark.range(150_000).withColumn("key", key)

    def summarize(batch):
        groups = (
            pa.table(batch).group_by("key").aggregate([("id", "min"), ("id", "count")])
        )
        return groups.combine_chunks().to_batches()[0]

    schema = "key long, id_min long, id_count long"
    chunks = collect_records(map_groups(df, ["id"], summarize, schema, max_group=9000))
    hot_key_chunks = [chunk for chunk in chunks if chunk["key"] == 3]
    assert len(chunks) - len(hot_key_chunks) == 6 and len(hot_key_chunks) > 2
    assert {chunk["id_min"] for chunk in hot_key_chunks} == {1}
    assert (
        sum(chunk["id_count"] for chunk in chunks) == 150_000 + len(hot_key_chunks) - 1
    )


def test_router_keeps_cells_large_when_buckets_outnumber_buffered_records():
    router = ShuffleRouter(12_000_000, value=np.uint32)
    buckets = np.random.default_rng(1).integers(router.buckets, size=2**21)
    assert len(pack(buckets, value=buckets)) > 0.9 * len(buckets)
    assert len(router.pack(buckets, buckets)) < len(buckets) / 500
