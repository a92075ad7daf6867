"""DataFrame size estimates, compared against the session's configured thresholds.

Estimates come from optimizer statistics: the size of the source files, scaled by the projected
columns. They don't account for rows removed by filters or aggregations.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
# Rows take roughly 15x more space in memory than on disk. A task that reads at most this many
# bytes can still sort them in memory.
SORTABLE_BYTES = 24 * 2**20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the broadcast join threshold."""
    return _is_within_size_limit(df, "spark.sql.autoBroadcastJoinThreshold")


def fits_single_partition(df: DataFrame) -> bool:
    """Return whether ``df`` is no larger than the AQE minimum partition size."""
    return _is_within_size_limit(df, _MIN_PARTITION_SIZE_KEY)


def in_small_file(scan: DataFrame, num_splits: int) -> Column:
    """Flag rows from files below both the minimum partition size and scan size / ``num_splits``."""
    spark = scan.sparkSession
    limit = min(
        _parse_byte_string(spark, spark.conf.get(_MIN_PARTITION_SIZE_KEY)),
        _estimate_size_bytes(scan) // num_splits,
    )
    return F.col("_metadata.file_size") < limit


@contextmanager
def sortable_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's input split size so tasks can sort without spilling."""
    original_max_bytes = spark.conf.get(_MAX_PARTITION_BYTES_KEY)
    if _parse_byte_string(spark, original_max_bytes) <= SORTABLE_BYTES:
        yield
        return
    spark.conf.set(_MAX_PARTITION_BYTES_KEY, SORTABLE_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_MAX_PARTITION_BYTES_KEY, original_max_bytes)


def _is_within_size_limit(df: DataFrame, conf_key: str) -> bool:
    spark = df.sparkSession
    limit = spark.conf.get(conf_key)
    if limit.startswith("-"):
        return False
    return _estimate_size_bytes(df) <= _parse_byte_string(spark, limit)


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _parse_byte_string(spark: SparkSession, size: str) -> int:
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(size)
