"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns, including any extra ones, and empty input
produces empty output. See each operator's documentation for edge case handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesift.llm.decontamination import decontaminate
from salesift.llm.jaccard_join import JaccardJoin
from salesift.llm.mixing import SourceMix, assign_round_robin_weights
from salesift.llm.quality import QualityRules
from salesift.llm.queries import SHARDS, SOURCE_WEIGHTS, read_table
from salesift.llm.sharding import HashRing
from salesift.sources.scratch import materialize_result


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and all documents from mostly low-quality sources."""
    return QualityRules().keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest ID per group."""
    return JaccardJoin().drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and strip matches from the rest. Clean rows are unchanged."""
    nested_df = docs.select(F.struct("*").alias("doc"), "text")
    clean_df = decontaminate(nested_df, read_table(spark, sf_dir, "benchmark"))
    text_changed = F.col("text") != F.col("doc.text")
    n_chars = F.when(text_changed, F.length("text")).otherwise(F.col("doc.n_chars"))
    doc = F.col("doc").withField("text", F.col("text")).withField("n_chars", n_chars)
    return clean_df.select(doc.alias("doc")).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source so that its share of words matches its weight."""
    return SourceMix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)).take(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (``shard``, ``slot``) pair to every row, including duplicates."""
    return HashRing(SHARDS).assign(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each output is materialized in the shared scratch directory and freed once the next is written.
    """

    def run_stages(stage_count: int) -> DataFrame:
        if stage_count == 0:
            return read_table(spark, sf_dir, "documents")
        name, stage = STAGES[stage_count - 1]
        return materialize_result(
            spark, lambda: stage(spark, run_stages(stage_count - 1), sf_dir), name
        )

    return run_stages(len(STAGES))
