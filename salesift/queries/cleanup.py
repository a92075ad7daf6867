"""Queries that clean the export and reconcile the results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from salesift.jobs.cleanup import read_clean_tables, run_cleanup
from salesift.jobs.drills import (
    run_validation_drill,
    run_restart_drill,
    run_retention_drill,
)
from salesift.jobs.full_run import run_all
from salesift.jobs.strict import run_strict_cleanup
from salesift.plans import cleanup, ledger
from salesift.plans.staging import stage_export
from salesift.queries.inputs import (
    CUTOFF,
    load_export_and_master,
    load_validated_export,
    resolve_output_dir,
    open_output_store,
    table,
)

_EARLIER_CUTOFF = datetime(2026, 1, 1)


def export_to_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = CUTOFF,
) -> DataFrame:
    """Run audit, cleanup, verification and reporting, and return the monthly KPI report."""
    result = run_all(
        *load_export_and_master(spark, data_dir),
        resolve_output_dir(spark, output),
        as_of
    )
    return result.reports["monthly_kpis"]


def cleanup_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Atomically publish the clean lines, rejects and change log, and return a summary."""
    export, master = load_export_and_master(spark, data_dir)
    published = run_cleanup(export, master, open_output_store(spark, output), CUTOFF)
    return ledger.summarize_cleanup(export, read_clean_tables(published))


def cleanup_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Show what readers see before, during and after an interrupted and restarted cleanup."""
    store = open_output_store(spark, output)
    return run_restart_drill(
        *load_export_and_master(spark, data_dir), store, _EARLIER_CUTOFF, CUTOFF
    )


def refuse_broken_inputs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Show that appending the feed or product updates instead of upserting blocks publishing."""
    export, master = load_export_and_master(spark, data_dir)
    feed = table(spark, data_dir, "export_feed").select(*export.columns)
    updates = table(spark, data_dir, "product_updates").select(*master.columns)
    scenarios = {
        "sound": (export, master),
        "appended_feed": (export.union(feed), master),
        "appended_updates": (export, master.union(updates)),
    }
    return run_validation_drill(scenarios, resolve_output_dir(spark, output), CUTOFF)


def retire_old_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Show that each cleanup deletes the files of earlier runs beyond the retention limit."""
    export, master = load_export_and_master(spark, data_dir)
    runs = [(table(spark, data_dir, "archive_export"), 1), (export, 2), (export, 1)]
    return run_retention_drill(runs, master, open_output_store(spark, output), CUTOFF)


def quarantine_failed_checks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a cleanup that passes every check by also rejecting lines that fail any check."""
    export, master = load_export_and_master(spark, data_dir)
    published = run_strict_cleanup(
        export, master, open_output_store(spark, output), CUTOFF
    )
    return ledger.get_row_states(read_clean_tables(published), ["line_total"])


def stage_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrected, typed values of every raw row, before any rows are rejected."""
    staged = stage_export(*load_export_and_master(spark, data_dir))
    return staged.select(*cleanup.line_columns(), "copy_no", "email_recovered")


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrected, typed order lines that pass validation."""
    return cleanup.clean_lines(load_validated_export(spark, data_dir))


def reject_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row that can't be corrected, with the first matching reject reason."""
    return cleanup.reject_rows(load_validated_export(spark, data_dir))


def change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old value, new value and rule for each corrected cell in the accepted rows."""
    return cleanup.change_log(load_validated_export(spark, data_dir))


def reject_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows by reason."""
    return ledger.reject_breakdown(load_validated_export(spark, data_dir))


def change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrected cells by column and rule."""
    return ledger.change_breakdown(load_validated_export(spark, data_dir))


def rejection_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with some or all of their lines rejected."""
    return ledger.rejection_impact(load_validated_export(spark, data_dir))


def understated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders that have a rejected line, with their accepted and rejected amounts."""
    return ledger.find_understated_orders(load_validated_export(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw export to reported revenue, broken down by row outcome."""
    return ledger.revenue_bridge(load_validated_export(spark, data_dir))
