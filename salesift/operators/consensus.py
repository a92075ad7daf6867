"""Aggregates that find the value shared by all rows of a group.

A group has a consensus when its minimum and maximum are equal. Unlike a distinct count, this needs
constant space per group and supports map-side aggregation. Nulls are ignored.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F


def consensus_value(value: Column, window: WindowSpec | None = None) -> Column:
    """Return the group's only distinct value, or null, as an aggregate or over ``window``."""
    min_value, max_value = F.min(value), F.max(value)
    if window is not None:
        min_value = min_value.over(window)
        max_value = max_value.over(window)
    return F.when(min_value == max_value, min_value)


def disagrees(value: Column | str) -> Column:
    """Return an aggregate that is true if the group has more than one distinct value."""
    return F.min(value) != F.max(value)


def group_consensus(
    df: DataFrame, key: str, value: Column, output_col: str
) -> DataFrame:
    """Return (key, output_col) for every non-null key with exactly one distinct ``value``."""
    non_null_df = df.select(key, value.alias(output_col)).dropna()
    return (
        non_null_df.groupBy(key)
        .agg(consensus_value(F.col(output_col)).alias(output_col))
        .dropna()
    )
