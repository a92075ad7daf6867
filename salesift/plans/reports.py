"""Sales reports. Revenue includes every non-cancelled line, whether paid or not.

The reports take the output of :func:`filter_valid_sales`. Window functions run only over small
aggregated results (months, categories, countries, segments), never over order lines.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesift.functions.numbers import PERCENT, percent, ratio, sum_or_zero
from salesift.functions.records import alias_columns, make_struct
from salesift.functions.times import truncate_to_month
from salesift.operators.cubes import cube_distinct_count
from salesift.operators.reshape import merge_aggregates
from salesift.schemas import MONEY
from salesift.vocabulary import CANCELLED

SHARE_TYPE = DecimalType(9, 2)
GROWTH_TYPE = DecimalType(26, 1)
MONTHLY_METRICS = ("revenue", "orders", "units", "customers")
# Published segment names and their minimum order counts, in descending order of threshold.
SEGMENT_MIN_ORDERS = {
    "3 loyal (6+ orders)": 6,
    "2 repeat (2-5 orders)": 2,
    "1 one-time": 0,
}
_MEASURES = {
    "revenue": (lambda amount: F.sum(amount).cast(MONEY), "line_total"),
    "units": (F.sum, "quantity"),
    "orders": (F.count_distinct, "order_id"),
    "customers": (F.count_distinct, "customer_email"),
}


def is_valid_sale() -> Column:
    return F.col("status") != CANCELLED


def filter_valid_sales(lines: DataFrame) -> DataFrame:
    """Return the lines that count as revenue."""
    return lines.filter(is_valid_sale())


def order_month() -> Column:
    return truncate_to_month(F.col("ordered_at")).alias("month")


def get_measures(*names: str) -> list[Column]:
    """Return the shared aggregate expressions for the named measures."""
    selected = {name: _MEASURES[name] for name in names}
    return [
        agg_func(column).alias(name) for name, (agg_func, column) in selected.items()
    ]


def aggregate_monthly_metrics(sales: DataFrame) -> DataFrame:
    """Aggregate the metrics that can be computed independently for each month."""
    return sales.groupBy(order_month()).agg(*get_measures(*MONTHLY_METRICS))


def with_monthly_ratios(metrics: DataFrame) -> DataFrame:
    """Add average order value and revenue growth relative to the previous month with sales."""
    prev_revenue = F.lag("revenue").over(Window.orderBy("month"))
    growth = percent(F.col("revenue") - prev_revenue, prev_revenue, GROWTH_TYPE)
    return metrics.select(
        "month",
        *MONTHLY_METRICS,
        *alias_columns(avg_order_value=_avg_order_value(), mom_growth_pct=growth),
    )


def monthly_kpis(sales: DataFrame) -> DataFrame:
    """Return revenue, orders, units, customers, average order value and growth per month."""
    return with_monthly_ratios(aggregate_monthly_metrics(sales))


def category_sales(sales: DataFrame) -> DataFrame:
    """Return revenue, units, orders and revenue share per category."""
    totals = sales.groupBy("category").agg(*get_measures("revenue", "units", "orders"))
    return totals.withColumn("revenue_share_pct", _share("revenue"))


def product_ranking(sales: DataFrame) -> DataFrame:
    """Rank sold products by revenue within each category; ties share a rank."""
    rank = F.dense_rank().over(
        Window.partitionBy("category").orderBy(F.desc("revenue"))
    )
    totals = sales.groupBy("category", "sku", "product_name").agg(
        *get_measures("units", "revenue")
    )
    return totals.withColumns(
        {
            "rank_in_category": rank,
            "share_of_category_pct": _share("revenue", "category"),
        }
    )


def country_sales(sales: DataFrame) -> DataFrame:
    """Return customers, orders, revenue, average order value and revenue share per country."""
    totals = sales.groupBy("country").agg(
        *get_measures("customers", "orders", "revenue")
    )
    return totals.withColumns(
        {"avg_order_value": _avg_order_value(), "revenue_share_pct": _share("revenue")}
    )


def customer_summary(sales: DataFrame) -> DataFrame:
    """Summarize sales per email, resolving conflicting names or countries with ``max``."""
    segment_cases = (
        F.when(F.col("orders") >= min_orders, name)
        for name, min_orders in SEGMENT_MIN_ORDERS.items()
    )
    order_date = F.col("ordered_at").cast("date")
    customers = sales.groupBy("customer_email").agg(
        *alias_columns(customer_name=F.max("customer_name"), country=F.max("country")),
        *get_measures("orders", "revenue"),
        *alias_columns(first_order=F.min(order_date), last_order=F.max(order_date)),
    )
    return customers.withColumn("segment", F.coalesce(*segment_cases))


def customer_segments(customers: DataFrame) -> DataFrame:
    """Aggregate :func:`customer_summary` rows by segment, with customer and revenue shares."""
    totals = customers.groupBy("segment").agg(
        *alias_columns(
            customers=F.count("*"),
            orders=F.sum("orders"),
            revenue=F.sum("revenue").cast(MONEY),
        )
    )
    return totals.withColumns(
        {
            "customers_share_pct": _share("customers").cast(PERCENT),
            "revenue_share_pct": _share("revenue"),
        }
    )


def build_standard_reports(lines: DataFrame) -> dict[str, DataFrame]:
    """Build the seven standard reports from clean lines, keyed by SQL view name."""
    sales = filter_valid_sales(lines)
    return {
        "valid_sales": sales,
        "category_sales": category_sales(sales),
        "product_ranking": product_ranking(sales),
        **build_order_reports(lines),
    }


def aggregate_order_totals(lines: DataFrame) -> DataFrame:
    """Pre-aggregate lines across products into a smaller input for all order-level reports."""
    group_keys = (
        "order_id",
        "ordered_at",
        "status",
        "customer_email",
        "customer_name",
        "country",
    )
    sums = alias_columns(quantity=F.sum("quantity"), line_total=F.sum("line_total"))
    return lines.groupBy(*group_keys).agg(*sums)


def build_order_reports(lines: DataFrame) -> dict[str, DataFrame]:
    """Build the order-level reports from lines or the output of :func:`aggregate_order_totals`."""
    sales = filter_valid_sales(lines)
    customers = customer_summary(sales)
    return {
        "monthly_kpis": monthly_kpis(sales),
        "country_sales": country_sales(sales),
        "customer_summary": customers,
        "customer_segments": customer_segments(customers),
    }


def build_kpi_summary(lines: DataFrame, reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return (position, metric, value) rows: seven KPIs, then four revenue reconciliation checks.

    ``lines`` may also be the output of :func:`aggregate_order_totals`.
    """
    reports_to_reconcile = {
        "monthly": "monthly_kpis",
        "category": "category_sales",
        "country": "country_sales",
        "segment": "customer_segments",
    }
    orders = lines.groupBy("order_id").agg(
        *alias_columns(
            valid=F.bool_or(is_valid_sale()),
            cancelled=F.bool_or(~is_valid_sale()),
            line_total=F.sum(F.when(is_valid_sale(), F.col("line_total"))),
        )
    )
    counts = alias_columns(
        all=F.count("*"), orders=F.count_if("valid"), cancelled=F.count_if("cancelled")
    )
    repeat_customers = F.when(F.col("orders") > F.col("customers"), F.col("customers"))
    extra_aggs = {
        "monthly_kpis": alias_columns(months=F.count("*")),
        "customer_segments": alias_columns(
            customers=sum_or_zero("customers"), repeat=sum_or_zero(repeat_customers)
        ),
    }
    metrics = merge_aggregates(
        orders.agg(*get_measures("revenue"), *counts),
        *[
            reports[name].agg(F.sum("revenue").alias(name), *extra_aggs.get(name, []))
            for name in reports_to_reconcile.values()
        ],
    )
    # Keys are the published metric names; their order determines ``position``.
    metric_exprs = {
        "revenue (excl. cancelled)": F.col("revenue"),
        "orders": F.col("orders"),
        "customers": F.col("customers"),
        "average order value": _avg_order_value(),
        "repeat customers, % of customers": percent(
            F.col("repeat"), F.col("customers")
        ),
        "cancelled orders, % of all orders": percent(F.col("cancelled"), F.col("all")),
        "months covered": F.col("months"),
    }
    for label, name in reports_to_reconcile.items():
        metric_exprs[f"check: {label} total - revenue (must be 0)"] = F.col(
            name
        ) - F.col("revenue")
    metric_structs = [
        make_struct(position=position, metric=metric, value=value.cast(MONEY))
        for position, (metric, value) in enumerate(metric_exprs.items(), start=1)
    ]
    return metrics.select(F.inline(F.array(*metric_structs)))


def revenue_breakdown(sales: DataFrame) -> DataFrame:
    """Cube sales by month, category and country; rolled-up dimensions are null."""
    dimensions = ("month", "category", "country")
    with_month = sales.withColumn("month", order_month())
    sums = alias_columns(revenue=F.sum("revenue").cast(MONEY), units=F.sum("units"))
    cubes = [
        with_month.groupBy(*dimensions)
        .agg(*get_measures("revenue", "units"))
        .cube(*dimensions)
        .agg(*sums),
        cube_distinct_count(with_month, dimensions, "order_id", "orders"),
        cube_distinct_count(with_month, dimensions, "customer_email", "customers"),
    ]
    return merge_aggregates(*cubes, by=dimensions)


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """Return customers, revenue and retention by first-order month and months elapsed."""
    # Pre-aggregate by customer and month to keep windows small even for high-volume customers.
    customer_months = sales.groupBy("customer_email", order_month()).agg(
        *get_measures("revenue")
    )
    cohort_month = F.min("month").over(Window.partitionBy("customer_email"))
    months_since = F.months_between("month", "cohort_month").cast("int")
    cohort_metrics = (
        customer_months.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            *alias_columns(customers=F.count("*"), revenue=F.sum("revenue").cast(MONEY))
        )
    )
    cohort_size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return cohort_metrics.withColumn(
        "retention_pct", percent(F.col("customers"), cohort_size)
    )


def find_restated_months(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Return months whose metrics differ between two monthly reports; missing months count as 0."""

    def prefix_metrics(report: DataFrame, prefix: str) -> DataFrame:
        return report.select(
            "month",
            *[F.col(name).alias(f"{prefix}_{name}") for name in MONTHLY_METRICS],
        )

    column_pairs = [(f"old_{name}", f"new_{name}") for name in MONTHLY_METRICS]
    revenue_pair, *count_pairs = column_pairs
    revenue_change = (
        (F.col("new_revenue") - F.col("old_revenue"))
        .cast(MONEY)
        .alias("revenue_change")
    )
    return (
        prefix_metrics(old_report, "old")
        .join(prefix_metrics(new_report, "new"), "month", "full")
        .fillna(0)
        .filter(
            F.greatest(
                *[F.col(old_col) != F.col(new_col) for old_col, new_col in column_pairs]
            )
        )
        .select(
            "month",
            *revenue_pair,
            revenue_change,
            *[name for pair in count_pairs for name in pair],
        )
    )


def _avg_order_value() -> Column:
    return ratio(F.col("revenue"), F.col("orders"), MONEY)


def _share(metric: str, *partition_by: str) -> Column:
    return percent(
        F.col(metric), F.sum(metric).over(Window.partitionBy(*partition_by)), SHARE_TYPE
    )
