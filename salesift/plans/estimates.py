"""Sketch-based approximations for tables where exact aggregation is too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesift.functions.records import alias_columns, make_struct
from salesift.plans.reports import order_month
from salesift.sizing import get_shuffle_partitions

# 2^14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# A frequent-items sketch tracking k values over n rows has an error below this factor times n / k.
_FREQUENT_ITEMS_ERROR = 3.5


def approx_customer_counts(sales: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders per month, per year and for ``all``, within about 2%.

    HyperLogLog sketches are built once per month, then merged for the years and the total.
    """
    sketch_columns = {"customers": "customer_email", "orders": "order_id"}
    monthly_sketches = sales.groupBy(order_month()).agg(
        F.count("*").alias("line_count"),
        # Hash first, because the sketch would skip empty strings.
        *[
            F.hll_sketch_agg(F.xxhash64(column), _HLL_LOG_REGISTERS).alias(name)
            for name, column in sketch_columns.items()
        ],
    )
    date_str = F.col("month").cast("string")
    periods = F.array(
        F.substring_index(date_str, "-", 2),
        F.substring_index(date_str, "-", 1),
        F.lit("all"),
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("line_count").alias("line_count"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_columns
            ],
        )
    )


def approx_order_value_quantiles(
    sales: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate order value percentiles per country, with ranks accurate to ``rank_error``."""
    orders = sales.groupBy("country", "order_id").agg(
        F.sum("line_total").alias("value")
    )
    quantiles = F.percentile_approx(
        "value", [p / 100 for p in percentiles], round(1 / rank_error)
    )
    per_country = orders.groupBy("country").agg(
        *alias_columns(orders=F.count("*"), values=quantiles)
    )
    entries = [
        make_struct(
            percentile=percentile,
            orders=F.col("orders"),
            order_value=F.col("values")[index],
        )
        for index, percentile in enumerate(percentiles)
    ]
    return per_country.select("country", F.inline(F.array(*entries)))


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find each column's values with a relative frequency of at least ``min_share``.

    Less frequent values may be included, but none below ``min_share / 2``.

    A single scan builds a fixed-size sketch per column and task. The sketches are merged in two
    stages, so that no single task receives a sketch from every other task.
    """
    tolerance = min_share / 4
    max_tracked = F.lit(math.ceil(_FREQUENT_ITEMS_ERROR / tolerance))
    merge_group = F.spark_partition_id() % get_shuffle_partitions(df.sparkSession)
    sketches = [
        make_struct(
            column_name=name,
            sketch=F.call_function("approx_top_k_accumulate", name, max_tracked),
        )
        for name in columns
    ]
    partial = (
        df.withColumn("merge_group", merge_group)
        .groupBy("merge_group")
        .agg(*alias_columns(rows=F.count("*"), sketches=F.array(*sketches)))
        .select("rows", F.inline("sketches"))
    )
    combined = F.call_function("approx_top_k_combine", "sketch", max_tracked)
    merged = partial.groupBy("column_name").agg(
        *alias_columns(rows=F.sum("rows"), sketch=combined)
    )
    max_values = F.lit(math.ceil(2 / min_share))
    top_k = F.call_function("approx_top_k_estimate", "sketch", max_values)
    return (
        merged.select(
            "column_name", "rows", F.inline(top_k).alias("value", "estimated_rows")
        )
        .filter(F.col("estimated_rows") >= F.col("rows") * (min_share - tolerance))
        .dropna(subset="value")
        .drop("rows")
    )
