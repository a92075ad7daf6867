"""DataFrame helpers for passing input rows through an operator without column name collisions."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesift.functions.records import alias_columns
from salesift.sizing import get_shuffle_partitions
from salesift.sources.scratch import materialize

# Key for joining per-text results back to their rows, even when IDs are null or duplicated.
ROW_KEY = ["doc_key", "text_hash"]
ROW_KEY_SCHEMA = "doc_key long, text_hash int"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def nest_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so they can't collide with working columns."""
    return rows.select(F.struct("*").alias("row"), *alias_columns(**columns))


def nest_rows_with_key(docs: DataFrame) -> DataFrame:
    """Apply :func:`nest_rows` and add the ``ROW_KEY`` columns."""
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    return nest_rows(docs, doc_key=doc_key, text_hash=F.hash("text"))


def unnest_rows(nested: DataFrame, *names: str, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append result columns, replacing any with the same name."""
    result_names = {name.lower() for name in (*names, *columns)}
    passthrough_names = [
        name
        for name in nested.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    return nested.select(
        *(F.col("row")[name].alias(name) for name in passthrough_names),
        *names,
        *alias_columns(**columns)
    )


def null_safe_key(value: str | Column) -> Column:
    """Encode each distinct value as a unique, non-null string key, so nulls match in joins."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def materialize_and_clean_shuffle(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the rows and delete their upstream shuffle files, which are no longer needed."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def estimate_partition_count(docs: DataFrame, bytes_per_partition: int) -> int:
    """Estimate the partition count from total text size, at least the shuffle partition count."""
    (text_bytes,) = docs.agg(F.sum(F.octet_length("text"))).first()
    return max(
        get_shuffle_partitions(docs.sparkSession),
        ceil((text_bytes or 0) / bytes_per_partition),
    )
