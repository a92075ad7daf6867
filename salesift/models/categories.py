"""Product category suggestions from a naive Bayes classifier on product name tokens."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesift.functions.text import is_blank
from salesift.plans.master import is_unknown_sku, join_master

_WORD_BUCKETS = 2**15
# The model holds one weight per bucket and category in memory: 256 MB at this limit.
_MAX_CATEGORIES = 1024
# Use light smoothing so that one discriminative word ("kennel") outweighs brand and size words.
_SMOOTHING = 0.01


def suggest_category(export: DataFrame, master: DataFrame) -> DataFrame:
    """Suggest a master category for each product name sold under an unknown SKU."""
    unmatched_products = (
        join_master(export, master)
        .filter(is_unknown_sku() & ~is_blank(F.col("product_name")))
        .groupBy("product_name")
        .agg(F.count("*").alias("row_count"))
    )
    return categorize(unmatched_products, master)


def categorize(products: DataFrame, master: DataFrame) -> DataFrame:
    """Add ``suggested_category`` and ``confidence``, predicted from ``product_name`` only."""
    if master.isEmpty():
        null_col = F.lit(None)
        return products.withColumns(
            {
                "suggested_category": null_col.cast("string"),
                "confidence": null_col.cast("double"),
            }
        )
    words = F.regexp_extract_all(F.lower("product_name"), F.lit(r"[\p{L}\p{N}]+"), 0)
    indexer = StringIndexer(
        inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer = indexer.fit(master)
    if len(indexer.labels) > _MAX_CATEGORIES:
        raise ValueError(f"the master has more than {_MAX_CATEGORIES} categories")
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_WORD_BUCKETS,
            binary=True,
        ),
        NaiveBayes(smoothing=_SMOOTHING),
        IndexToString(
            inputCol="prediction", outputCol="suggested_category", labels=indexer.labels
        ),
    ]
    model = Pipeline(stages=stages).fit(
        indexer.transform(master).withColumn("words", words)
    )
    confidence = F.round(F.array_max(vector_to_array(F.col("probability"))), 6)
    return model.transform(products.withColumn("words", words)).select(
        *products.columns, "suggested_category", confidence.alias("confidence")
    )
