"""Deduplication and numbering of duplicate rows."""

from collections.abc import Sequence

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesift.functions.records import alias_columns
from salesift.operators.skew import HotKeys, find_hot_keys
from salesift.sizing import get_shuffle_partitions
from salesift.sources.scratch import materialize

LANE = "lane"


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *, last: bool = False
) -> DataFrame:
    """Return the first (or last) row per key, ordered by ``order_by``. Null is a valid key value.

    Map-side aggregation keeps one row per key and task, so hot keys don't skew the shuffle.
    """
    agg_func = F.max_by if last else F.min_by
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*df.columns)


def number_duplicates(
    df: DataFrame,
    columns: Sequence[str],
    position_col: str,
    *,
    hot: HotKeys | None = None,
    lane: Column | None = None,
) -> DataFrame:
    """Number the rows that are equal in ``columns`` by their unique, numeric ``position_col``.

    Adds ``copy_no`` (from 1), ``first_copy`` (the group's smallest position) and ``copies`` (its
    size). Values are compared in full with null-safe equality; hashes only partition the rows.

    The rows are shuffled once, on the added partition key ``lane``. A hot group is split into
    blocks of consecutive positions that are numbered in separate tasks and then offset. A caller
    that needs a window over larger groups can avoid another shuffle by setting ``lane`` for some
    rows; null uses the default. Both ``lane`` and ``hot`` must depend on ``columns`` only.
    """
    hot = find_hot_keys(df, columns) if hot is None else hot
    blocked = _split_hot_groups(df, position_col, hot)
    default_key = F.xxhash64(*columns, "_block")
    block_window = Window.partitionBy(LANE, *columns, "_block").orderBy(position_col)
    unbounded_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = (
        blocked.withColumn(
            LANE, default_key if lane is None else F.coalesce(lane, default_key)
        )
        .repartition(LANE)
        .withColumns(
            {
                "copy_no": F.row_number().over(block_window).cast("long"),
                "first_copy": F.min(position_col).over(unbounded_window),
                "copies": F.count("*").over(unbounded_window),
            }
        )
    )
    if hot:
        offsets = _compute_block_offsets(hot.pick(blocked), columns, position_col)
        numbered = numbered.join(offsets, "first_copy", "left").withColumns(
            {
                "copy_no": F.col("copy_no") + F.coalesce("_earlier", F.lit(0)),
                "first_copy": F.coalesce("_group_first", "first_copy"),
                "copies": F.coalesce("_group_size", "copies"),
            }
        )
    return numbered.select(*df.columns, LANE, "copy_no", "first_copy", "copies")


def _split_hot_groups(df: DataFrame, position_col: str, hot: HotKeys) -> DataFrame:
    """Add ``_block``: the position's quantile bucket in hot groups, and 0 in all others."""
    if not hot:
        return df.withColumn("_block", F.lit(0))
    num_blocks = 4 * get_shuffle_partitions(df.sparkSession)
    bucketizer = QuantileDiscretizer(
        numBuckets=num_blocks,
        relativeError=0.25 / num_blocks,
        inputCol=position_col,
        outputCol="_block",
    ).fit(hot.pick(df))
    block_id = F.when(hot.has_row, F.col("_block").cast("int")).otherwise(0)
    return bucketizer.transform(df).withColumn("_block", block_id)


def _compute_block_offsets(
    hot_df: DataFrame, columns: Sequence[str], position_col: str
) -> DataFrame:
    """Return each block's row offset, along with its group's first position and size.

    Blocks are keyed by their first position.
    """
    group_window = Window.partitionBy(*columns)
    group_stats = {
        "_earlier": F.sum("_size").over(group_window.orderBy("_block"))
        - F.col("_size"),
        "_group_first": F.min("first_copy").over(group_window),
        "_group_size": F.sum("_size").over(group_window),
    }
    offsets = (
        hot_df.groupBy(*columns, "_block")
        .agg(*alias_columns(first_copy=F.min(position_col), _size=F.count("*")))
        .withColumns(group_stats)
        .filter(F.col("_group_size") > F.col("_size"))
    )
    return materialize(offsets.select("first_copy", *group_stats), "block-shifts")
