"""Reporting queries over the archived order lines."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from salesift.jobs.drills import run_report_schema_drill
from salesift.jobs.reporting import register_reports
from salesift.models import cancellations, clusters, forecast
from salesift.plans import estimates, reports
from salesift.queries.inputs import (
    CUTOFF,
    load_archived_sales,
    load_export_and_master,
    open_output_store,
    table,
)

# Train/test split points: models train on earlier data and are tested on the rest of the archive.
_FIRST_SCORED_ORDER = datetime(2023, 7, 1)
_FIRST_FORECAST_MONTH = date(2023, 10, 1)


def reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the seven reports as SQL views and return the reconciled KPI summary."""
    lines = table(spark, data_dir, "archive_lines")
    return reports.build_kpi_summary(lines, register_reports(lines))


def publish_report_schema(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schema: str = "reports",
) -> DataFrame:
    """Register the reports in a schema and query totals from new sessions after two cleanups."""
    export, master = load_export_and_master(spark, data_dir)
    exports = {
        "first_cleanup": table(spark, data_dir, "archive_export"),
        "second_cleanup": export,
    }
    return run_report_schema_drill(
        exports, master, open_output_store(spark, output), CUTOFF, schema
    )


def valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-cancelled order lines, which count toward revenue."""
    return load_archived_sales(spark, data_dir)


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders, units, customers, average order value and growth per month."""
    return reports.monthly_kpis(load_archived_sales(spark, data_dir))


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units, orders and revenue share per category."""
    return reports.category_sales(load_archived_sales(spark, data_dir))


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every product sold by revenue within its category."""
    return reports.product_ranking(load_archived_sales(spark, data_dir))


def country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers, orders, revenue, average order value and revenue share per country."""
    return reports.country_sales(load_archived_sales(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, revenue, first and last order, and segment per customer."""
    return reports.customer_summary(load_archived_sales(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and revenue shares for the one-time, repeat and loyal segments."""
    return reports.customer_segments(customer_summary(spark, data_dir))


def revenue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by month, category and country, with all subtotals for drill-down."""
    return reports.revenue_breakdown(load_archived_sales(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort retention by first-order month and months since the first order."""
    return reports.customer_cohorts(load_archived_sales(spark, data_dir))


def approx_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct customer and order counts per month, per year and overall."""
    return estimates.approx_customer_counts(load_archived_sales(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles and upper percentiles of order value per country."""
    return estimates.approx_order_value_quantiles(load_archived_sales(spark, data_dir))


def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent order's cancellation probability, training on earlier orders."""
    lines = table(spark, data_dir, "archive_lines")
    return cancellations.cancellation_risk(lines, _FIRST_SCORED_ORDER)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into three segments by orders, revenue and lifetime."""
    return clusters.customer_clusters(load_archived_sales(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a three-month revenue forecast per category alongside the actuals."""
    return forecast.revenue_forecast(
        load_archived_sales(spark, data_dir), _FIRST_FORECAST_MONTH
    )
