"""Spark SQL versions of the seven reports in :mod:`salesift.plans.reports`, for catalog views."""

from decimal import Decimal

from pyspark.sql.types import DecimalType

from salesift.functions.numbers import PERCENT
from salesift.plans.reports import GROWTH_TYPE, SEGMENT_MIN_ORDERS, SHARE_TYPE
from salesift.schemas import MONEY
from salesift.vocabulary import CANCELLED

LINES_VIEW = "published_lines"


def build_report_statements(schema: str) -> dict[str, str]:
    """Return each report's SELECT, which reads ``LINES_VIEW`` or an earlier report in ``schema``."""
    sales_view = f"{schema}.valid_sales"
    revenue = "sum(line_total) AS revenue"
    units = "sum(quantity) AS units"
    orders = "count(DISTINCT order_id) AS orders"
    customers = "count(DISTINCT customer_email) AS customers"
    avg_order_value = f"{_ratio_sql('revenue', 'orders', MONEY)} AS avg_order_value"
    revenue_share = f"{_share_sql('revenue')} AS revenue_share_pct"
    prev_revenue = "lag(revenue) OVER (ORDER BY month)"
    segment_cases = " ".join(
        f"WHEN orders >= {min_orders} THEN '{name}'"
        for name, min_orders in SEGMENT_MIN_ORDERS.items()
    )
    return {
        "valid_sales": f"SELECT * FROM {schema}.{LINES_VIEW} WHERE status != '{CANCELLED}'",
        "monthly_kpis": f"""
            SELECT *, {avg_order_value},
                   {_ratio_sql(f"(revenue - {prev_revenue}) * 100", prev_revenue, GROWTH_TYPE)} AS mom_growth_pct
            FROM (SELECT trunc(CAST(ordered_at AS DATE), 'month') AS month,
                         {revenue}, {orders}, {units}, {customers}
                  FROM {sales_view} GROUP BY 1)""",
        "category_sales": f"""
            SELECT *, {revenue_share}
            FROM (SELECT category, {revenue}, {units}, {orders} FROM {sales_view} GROUP BY category)""",
        "product_ranking": f"""
            SELECT *,
                   dense_rank() OVER (PARTITION BY category ORDER BY revenue DESC)
                       AS rank_in_category,
                   {_share_sql("revenue", "PARTITION BY category")} AS share_of_category_pct
            FROM (SELECT category, sku, product_name, {units}, {revenue}
                  FROM {sales_view} GROUP BY category, sku, product_name)""",
        "country_sales": f"""
            SELECT *, {avg_order_value}, {revenue_share}
            FROM (SELECT country, {customers}, {orders}, {revenue}
                  FROM {sales_view} GROUP BY country)""",
        "customer_summary": f"""
            SELECT *, CASE {segment_cases} END AS segment
            FROM (SELECT customer_email, max(customer_name) AS customer_name,
                         max(country) AS country, {orders}, {revenue},
                         min(CAST(ordered_at AS DATE)) AS first_order,
                         max(CAST(ordered_at AS DATE)) AS last_order
                  FROM {sales_view} GROUP BY customer_email)""",
        "customer_segments": f"""
            SELECT *, {_share_sql("customers", result=PERCENT)} AS customers_share_pct, {revenue_share}
            FROM (SELECT segment, count(*) AS customers, sum(orders) AS orders,
                         CAST(sum(revenue) AS {MONEY.simpleString()}) AS revenue
                  FROM {schema}.customer_summary GROUP BY segment)""",
    }


def _ratio_sql(dividend: str, divisor: str, result: DecimalType) -> str:
    """Return the SQL equivalent of :func:`salesift.functions.numbers.ratio`."""
    step = f"{divisor} * {Decimal(10) ** -(result.scale + 1)}"
    truncated = f"try_divide({dividend} - try_mod({dividend}, {step}), {divisor})"
    return f"CAST(round({truncated}, {result.scale}) AS {result.simpleString()})"


def _share_sql(metric: str, window: str = "", result: DecimalType = SHARE_TYPE) -> str:
    return _ratio_sql(f"{metric} * 100", f"sum({metric}) OVER ({window})", result)
