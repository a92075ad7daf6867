"""Queries that run each corpus operator with standard parameters on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, source), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``labels`` (doc_id, quality, toxic). Rewritten texts are returned
as digests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesift.functions.records import alias_columns
from salesift.llm import url_filter
from salesift.llm.decontamination import find_contamination
from salesift.llm.html_extraction import extract_main_text
from salesift.llm.jaccard_join import JaccardJoin
from salesift.llm.language_model import LanguageModel
from salesift.llm.mixing import SourceMix, assign_round_robin_weights, word_count
from salesift.llm.quality import SIGNALS, QualityRules, add_quality_signals
from salesift.llm.sharding import HashRing
from salesift.llm.substring_dedup import remove_repeated_passages
from salesift.llm.suffix_dedup import remove_repeated_bytes
from salesift.llm.url_filter import ListedRule
from salesift.operators.joins import lookup_join
from salesift.sources.scratch import materialize

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 16
LISTED_URL_RULES = (
    ListedRule("allow", "org", "/"),
    ListedRule("block", "example.org", "/es/"),
    ListedRule("block", "example.org", "/en/1"),
    ListedRule("allow", "com", "/fr/"),
    ListedRule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with an n-gram model trained on a 90% split of the corpus."""
    split_bucket = F.crc32(F.col("doc_id").cast("string")) % 10
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", "text", split_bucket.eqNullSafe(0).alias("held_out"))
    scored = LanguageModel(docs.filter("not held_out")).score(docs)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and its number of similar documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return JaccardJoin().classes(docs).select("doc_id", "class_id", "n_links")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count().alias("size")), "sized"
    )
    mix = SourceMix(
        doc_sizes,
        assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS),
        size=F.col("size"),
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix.annotate(doc_sizes).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    contamination = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    item_columns = alias_columns(
        n_items=F.size("item_ids").cast("long"),
        items_sha256=F.sha2(F.array_join("item_ids", ","), 256),
    )
    return contamination.select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long duplicate byte sequences and return per-document counts and digests."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    summary_columns = alias_columns(
        n_spans=F.size("removed_spans").cast("long"),
        kept_sha256=F.sha2("kept_bytes", 256),
    )
    return remove_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", *summary_columns
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages found in an earlier document and return per-document counts and digests."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", digest
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extract_main_text(pages).select("page_id", "url", "text", n_chars)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and verdict, using ``source`` as the host."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    signals_df = materialize(
        add_quality_signals(docs).select("doc_id", "source", *SIGNALS), "signals"
    )
    signal_columns = [name for name in SIGNALS if name != "n_lines"]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return (
        QualityRules()
        .judge_measured(signals_df)
        .select(
            "doc_id",
            *signal_columns,
            "base_failed",
            "kept",
            failed_rules,
            "host_failure_rate",
            "host_blocked",
        )
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by row count."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        *alias_columns(
            size=F.octet_length(text).cast("long") + 1, text_crc32=F.crc32(text)
        ),
    )
    sharded = HashRing(SHARDS).assign(materialize(docs, "sized"))
    balance_by, grown_shard = alias_columns(
        law=F.lit("rows"), grown_shard=F.lit(None).cast("int")
    )
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_by, "shard", "slot", grown_shard
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using the listed rules and rules mined from the labels."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labelled = _label_urls(pages, read_table(spark, data_dir, "labels"))
    classified = url_filter.classify_urls(
        pages, LISTED_URL_RULES, url_filter.RuleMiner().mine(labelled)
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def _label_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Label URLs by listed rule, falling back to the label of the document id in the path."""
    host = url_filter.url_host(F.col("url"))
    path = url_filter.url_path(F.col("url"))
    is_blocklisted = (
        url_filter.match_listed_rule(host, path, LISTED_URL_RULES)["verdict"] == "block"
    )
    doc_id = F.regexp_extract(path, r"/(\d+)[^/\d]*/?$", 1).try_cast("long")
    urls = pages.select("url", *alias_columns(listed=is_blocklisted, doc_id=doc_id))
    is_bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("is_bad")
    joined = lookup_join(
        urls, labels.select("doc_id", is_bad), "doc_id", spread_by="url"
    )
    return joined.select("url", F.coalesce("listed", "is_bad").alias("blocked"))
