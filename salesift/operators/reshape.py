"""Helpers for combining DataFrames and adding columns."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesift.functions.records import make_struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_aggregates(*dfs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge DataFrames that have different columns and one row per ``by`` key, or a single row."""
    unioned = union_by_name(dfs)
    aggregates = [F.max(name).alias(name) for name in unioned.columns if name not in by]
    return unioned.groupBy(*by).agg(*aggregates)


def with_expensive_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once per row.

    Spark inlines a column's expression wherever a downstream filter references it, unless the
    column comes from a generator.
    """
    return rows.select("*", F.inline(F.array(make_struct(**columns))))
