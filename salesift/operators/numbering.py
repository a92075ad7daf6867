"""Global row numbers and running totals without a single-partition window.

The table is range-partitioned and each partition is counted separately. It is materialized in
between, because range boundaries are sampled and could differ between evaluations.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesift.sources.scratch import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Prepend a 1-based row number column ordered by ``order_by``, which must have no ties."""
    partitioned = _range_partition(df, order_by)
    # The low 33 bits of a monotonically increasing ID are the row's index within its partition.
    partitioned = partitioned.withColumn(
        "_in_range", F.monotonically_increasing_id() % 2**33 + 1
    )
    partitioned = materialize(partitioned, "numbered")
    row_number = _compute_partition_offsets(partitioned, F.lit(1)) + F.col("_in_range")
    return partitioned.select(row_number.alias(output_col), *df.columns)


def running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the inclusive cumulative sum of the integer ``value_col``, ordered by ``order_by``."""
    partitioned = materialize(_range_partition(df, order_by), "ranges")
    local_total = F.sum(value_col).over(Window.partitionBy("_range").orderBy(*order_by))
    total = _compute_partition_offsets(partitioned, F.col(value_col)) + local_total
    return partitioned.select(*df.columns, total.alias(output_col))


def number_in_blocks(
    df: DataFrame, block_id: Column, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Number rows like :func:`number_rows`, ordered by ``block_id`` and then ``order_by``.

    For callers that can bound the block size. Since the boundaries are given, only the block sizes
    are materialized, not the rows. The trade-off is that ``df`` is scanned twice.
    """
    blocked = df.withColumn("_block", block_id)
    block_sizes = blocked.groupBy("_block").agg(F.count("*").alias("_size"))
    end_offsets = running_total(block_sizes, ["_block"], "_size", "_end")
    local_row_number = F.row_number().over(
        Window.partitionBy("_block").orderBy(*order_by)
    )
    row_number = F.col("_end") - F.col("_size") + local_row_number
    return blocked.join(end_offsets, "_block").select(
        row_number.alias(output_col), *df.columns
    )


def _range_partition(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return partitioned.withColumn("_range", F.spark_partition_id())


def _compute_partition_offsets(partitioned: DataFrame, value: Column) -> Column:
    """Collect one sum per shuffle partition and return their prefix sums, indexed by ``_range``."""
    partition_sums = dict(partitioned.groupBy("_range").agg(F.sum(value)).collect())
    ordered_sums = (
        partition_sums.get(index, 0) for index in range(max(partition_sums, default=0))
    )
    offsets = F.lit(list(accumulate(ordered_sums, initial=0))).cast("array<long>")
    return offsets[F.col("_range")]
