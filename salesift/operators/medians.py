"""Exact medians without collecting a group's values in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesift.functions.records import alias_columns


def lower_medians(
    df: DataFrame, key: str, value_col: str, band_width: int
) -> DataFrame:
    """Return (key, median) per non-null key, using the lower middle value for even counts.

    A histogram with buckets of ``band_width`` first locates the bucket that contains the median.
    Only the distinct values in that bucket are then sorted.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(key, value_col)
        .agg(F.count("*").alias("rows"))
        .withColumn("band", F.floor(F.col(value_col) / band_width))
    )
    window = Window.partitionBy(key)
    median_rank = F.ceil(F.sum("rows").over(window) / 2)
    bucket_offset = F.sum("rows").over(window.orderBy("band")) - F.col("rows")
    median_buckets = (
        value_counts.groupBy(key, "band")
        .agg(F.sum("rows").alias("rows"))
        .withColumn("rank_in_band", median_rank - bucket_offset)
        .filter(F.col("rank_in_band").between(1, F.col("rows")))
        .drop("rows")
    )
    return (
        value_counts.join(median_buckets, [key, "band"])
        .withColumn(
            "reached",
            F.sum("rows").over(window.orderBy(value_col)) >= F.col("rank_in_band"),
        )
        .filter("reached")
        .groupBy(key)
        .agg(*alias_columns(median=F.min(value_col)))
    )
