"""Queries that verify stored cleanup output, either archived or newly published."""

from pyspark.sql import DataFrame, SparkSession

from salesift.jobs.cleanup import read_clean_tables, run_cleanup
from salesift.plans import verification
from salesift.plans.cleanup import check_cleanup_constraints, judge
from salesift.plans.staging import stage_export
from salesift.queries.inputs import (
    CUTOFF,
    load_archive,
    load_export_and_master,
    open_output_store,
    table,
)


def verification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eleven data quality checks on the archive."""
    export = table(spark, data_dir, "archive_export")
    master = table(spark, data_dir, "product_master")
    return verification.verification_report(
        export, load_archive(spark, data_dir), master, CUTOFF
    )


def verify_fresh_cleanup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the current export and run the eleven data quality checks on the published tables."""
    export, master = load_export_and_master(spark, data_dir)
    published = run_cleanup(export, master, open_output_store(spark, output), CUTOFF)
    return verification.verification_report(
        export, read_clean_tables(published), master, CUTOFF
    )


def verify_stored_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive's violations of the constraints required for publishing."""
    return check_cleanup_constraints(
        load_archive(spark, data_dir), table(spark, data_dir, "product_master")
    )


def verify_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archived rows that are missing, orphaned, double-counted or incorrectly logged."""
    export = table(spark, data_dir, "archive_export")
    return verification.find_unreconciled_rows(export, load_archive(spark, data_dir))


def verify_unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List groups of archived lines that are duplicates of the same sale."""
    return verification.find_duplicate_sales(table(spark, data_dir, "archive_lines"))


def verify_line_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archived cells with an invalid email, country, date, product name or category."""
    lines = table(spark, data_dir, "archive_lines")
    return verification.find_invalid_cells(
        lines, table(spark, data_dir, "product_master"), CUTOFF
    )


def verify_order_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archived orders whose lines have conflicting emails, statuses or timestamps."""
    return verification.find_inconsistent_orders(
        table(spark, data_dir, "archive_lines")
    )


def verify_revenue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archived lines whose total doesn't match the one recomputed from the raw values."""
    lines = table(spark, data_dir, "archive_lines")
    return verification.find_revenue_mismatches(
        lines, table(spark, data_dir, "archive_export")
    )


def replay_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archived cells that can't be reproduced by replaying the archived change log."""
    export = table(spark, data_dir, "archive_export")
    archive = load_archive(spark, data_dir)
    return verification.find_change_log_mismatches(
        export, archive.lines, archive.changes
    )


def compare_stored_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the cleanup on the archived export and diff it against the archived result."""
    export = table(spark, data_dir, "archive_export")
    validated = judge(
        stage_export(export, table(spark, data_dir, "product_master")), CUTOFF
    )
    return verification.diff_cleanups(load_archive(spark, data_dir), validated)
