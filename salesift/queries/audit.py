"""Read-only data quality and profiling queries over the raw export."""

from pyspark.sql import DataFrame, SparkSession

from salesift.jobs.full_run import run_audit
from salesift.plans import audit, estimates, master, profile
from salesift.queries.inputs import (
    CUTOFF,
    load_export_and_master,
    load_validated_export,
    table,
)
from salesift.schemas import TEXT_COLUMNS


def audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each of the fifteen data quality checks."""
    return run_audit(*load_export_and_master(spark, data_dir), CUTOFF)


def audit_row_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the failed checks for each row."""
    return audit.audit_row_flags(*load_export_and_master(spark, data_dir), CUTOFF)


def audit_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the audit results by order month."""
    return audit.audit_by_month(*load_export_and_master(spark, data_dir), CUTOFF)


def audit_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect months in which a check's failure rate is far above its baseline."""
    return audit.detect_audit_spikes(audit_by_month(spark, data_dir))


def audit_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which data quality issues the cleanup rejects and which remain afterwards."""
    products = table(spark, data_dir, "product_master")
    return audit.audit_before_after(
        load_validated_export(spark, data_dir), products, CUTOFF
    )


def sampled_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audit results from a 10% sample of rows."""
    return audit.sampled_audit(*load_export_and_master(spark, data_dir), CUTOFF)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each text column: missing values, padding, cardinality, length and mode."""
    return profile.profile_columns(table(spark, data_dir, "sales_export"))


def value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the format patterns of raw IDs, dates, SKUs and numbers."""
    return profile.profile_value_patterns(table(spark, data_dir, "sales_export"))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that make up about 1% or more of a column, such as placeholders and hot keys."""
    return estimates.approx_frequent_values(
        table(spark, data_dir, "sales_export"), TEXT_COLUMNS
    )


def value_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw status and country value to its standardized form."""
    return profile.get_value_mappings(table(spark, data_dir, "sales_export"))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's order date and flag unparseable and future dates."""
    return profile.parse_order_timestamps(
        table(spark, data_dir, "sales_export"), CUTOFF
    )


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's quantity and price and compute the line total."""
    return profile.read_amounts(table(spark, data_dir, "sales_export"))


def mark_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each exact duplicate row to its first occurrence."""
    return profile.find_exact_duplicates(table(spark, data_dir, "sales_export"))


def order_email_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's consensus email and the number of missing emails it can fill."""
    return profile.order_email_consensus(table(spark, data_dir, "sales_export"))


def master_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the export with the product master for each SKU."""
    return master.master_conformance(*load_export_and_master(spark, data_dir))
