"""Exact distinct counts for all grouping sets of a cube."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cube_distinct_count(
    df: DataFrame, dimensions: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute ``cube(dimensions).agg(count_distinct(value_col))`` for columns without nulls.

    The built-in cube expands each row once per grouping set before the shuffle. This deduplicates
    to at most one row per value and cube cell and repartitions by value first, so the expanded
    rows are never shuffled.
    """
    cells = df.select(value_col, *dimensions).distinct().repartition(value_col)
    grouping_masks = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(dimensions) - 1)))
    grouping_cols = [
        F.when(F.getbit("_subset", F.lit(index)) == 1, F.col(dimension)).alias(
            dimension
        )
        for index, dimension in enumerate(dimensions)
    ]
    expanded = (
        cells.withColumn("_subset", grouping_masks)
        .select(value_col, *grouping_cols)
        .distinct()
    )
    return expanded.groupBy(*dimensions).agg(F.count("*").alias(output_col))
