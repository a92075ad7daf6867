"""End-to-end pipeline from a raw export to reports: audit, clean, verify and report."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from salesift.jobs.cleanup import (
    validate_inputs,
    read_clean_tables,
    publish_cleanup,
    write_clean_tables,
)
from salesift.jobs.reporting import register_reports
from salesift.operators.rules import build_flag_columns
from salesift.plans.audit import audit_checks, audit_report, summarize_check_flags
from salesift.plans.cleanup import judge, select_outcomes
from salesift.plans.ledger import summarize_cleanup
from salesift.plans.reports import (
    build_kpi_summary,
    build_order_reports,
    aggregate_order_totals,
)
from salesift.plans.staging import stage_export
from salesift.plans.verification import verification_report
from salesift.sources.scratch import materialize, scratch_scope
from salesift.sources.store import Store, Version


@dataclass(frozen=True)
class FullRunResult:
    """Versions published by a run. Each field is named after its store in the output directory.

    ``audit`` holds ``audit``; ``clean`` holds ``lines``, ``rejects`` and ``changes``; ``reports``
    holds ``verification``, ``summary``, ``headline`` and ``monthly_kpis``.
    """

    audit: Version
    clean: Version
    reports: Version


def run_audit(export: DataFrame, master: DataFrame, as_of: datetime) -> DataFrame:
    """Run only the audit. Validate inputs as in a full run, since invalid ones give wrong counts."""
    validate_inputs(export, master)
    return audit_report(export, master, as_of)


@scratch_scope()
def run_all(
    export: DataFrame,
    master: DataFrame,
    output: str,
    as_of: datetime,
    *,
    by_month: bool = False,
) -> FullRunResult:
    """Run all stages with the same cutoff and register the report views in the session.

    Each stage publishes atomically, so a run interrupted at any point is safe to retry.
    Nothing is published if input validation fails. Failed verification checks are recorded but do
    not block the reports.
    """
    validate_inputs(export, master)
    spark = export.sparkSession
    settings = {"as_of": as_of.isoformat()}

    # Compute the audit flags in the same pass as the cleanup to avoid shuffling the export twice.
    checks = audit_checks(as_of)
    classified_df = judge(stage_export(export, master), as_of)
    row_outcomes = materialize(
        select_outcomes(classified_df, extra=build_flag_columns(checks)), "outcomes"
    )

    draft = Store(spark, f"{output}/audit").draft()
    draft.write(audit=summarize_check_flags(row_outcomes, checks))
    audit_version = draft.publish(**settings)

    draft = Store(spark, f"{output}/clean").draft()
    write_clean_tables(draft, row_outcomes, master, by_month=by_month)
    clean_version = publish_cleanup(draft, as_of)

    tables = read_clean_tables(clean_version)
    orders = materialize(aggregate_order_totals(tables.lines), "orders")
    reports = register_reports(tables.lines) | build_order_reports(orders)
    draft = Store(spark, f"{output}/reports").draft()
    draft.write(
        verification=verification_report(export, tables, master, as_of),
        summary=summarize_cleanup(export, tables),
        headline=build_kpi_summary(orders, reports),
        monthly_kpis=reports["monthly_kpis"],
    )
    return FullRunResult(
        audit_version,
        clean_version,
        draft.publish(**settings, clean_version=clean_version.number),
    )
