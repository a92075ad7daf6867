"""Small synthetic corpora: random text with injected duplicates, and edge-case rows."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

# Names that operators use for their intermediate or output columns.
COLLIDING_COLUMNS = (
    "row",
    "doc_key",
    "text_hash",
    "spans",
    "key",
    "size",
    "found",
    "host",
    "rank",
    "a.b",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def make_random_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def replace_random_words(text, seed, num_replacements):
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_overlapping_texts(seed, num_docs, max_span_words):
    """Build texts from spans of one word sequence, so they share passages of varying lengths."""
    rng = random.Random(seed)
    source_words = make_random_text(seed, 20 * max_span_words, 30).split()

    def sample_span():
        start = rng.randrange(len(source_words))
        return " ".join(source_words[start : start + rng.randint(1, max_span_words)])

    def make_text():
        return rng.choice([" ", "\n", "  é "]).join(
            sample_span() for _ in range(rng.randint(1, 4))
        )

    return [
        (doc_id, make_text())
        for doc_id in rng.sample(range(-num_docs, 2 * num_docs), num_docs)
    ]


def make_edge_case_rows():
    """Return (doc_id, text) rows: null IDs and null, blank, duplicate, periodic, long or non-ASCII text."""
    shared_text = make_random_text(901, 120)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c "),
        (9003, "one"),
        (9004, shared_text),
        (9004, shared_text),
        (9005, shared_text.upper()),
        (9006, shared_text.replace(" ", "\n\t")),
        (None, shared_text),
        (None, None),
        (9007, make_random_text(902, 150)),
        (9007, make_random_text(902, 150) + " tail"),
        (9008, "la " * 3000),
        (9009, "x" * 5000),
        (9010, "Żółć\u00a0İx 李明 😀 \x00 nul\x00 " * 40),
        (9011, f"{make_random_text(903, 60_000)} {shared_text}"),
    ]


def make_documents_df(spark, rows, columns=("doc_id", "text", "source")):
    """Create a three-partition DataFrame from rows of an ID followed by string values."""
    num_columns = len(rows[0]) if rows else len(columns)
    schema = pa.schema(
        {columns[0]: pa.int64()} | dict.fromkeys(columns[1:num_columns], pa.string())
    )
    table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_colliding_columns(docs, *extra_cols):
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in (*COLLIDING_COLUMNS, *extra_cols))
    )


def collect_records(df):
    return df.toArrow().to_pylist()


def assert_colliding_columns_preserved(rows, but=()):
    assert {
        row[name] for row in rows for name in COLLIDING_COLUMNS if name not in but
    } == {"mine"}


def read_sample_table(data_root, name, *columns, scale="sf0.01"):
    table = pq.read_table(data_root / scale / f"{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]
