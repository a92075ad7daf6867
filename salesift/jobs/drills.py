"""Operational drills that verify a store's read guarantees on a new cluster or file system.

Each drill runs the regular jobs and reports the state visible to readers after every step.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesift.functions.numbers import money_sum
from salesift.functions.records import alias_columns
from salesift.jobs.cleanup import read_clean_tables, compute_outcomes, run_cleanup
from salesift.jobs.full_run import run_all
from salesift.jobs.reporting import publish_report_schema
from salesift.operators.constraints import ConstraintViolation
from salesift.operators.reshape import merge_aggregates, union_by_name
from salesift.plans.cleanup import split_outcomes
from salesift.schemas import MONEY
from salesift.sources.scratch import materialize, scratch_scope
from salesift.sources.store import Store

# Maps each output column to the input constraint whose violations it counts.
_INPUT_VIOLATION_CONSTRAINTS = {
    "repeated_src_rows": "export_key",
    "repeated_skus": "master_key",
    "incomplete_products": "master_not_null",
}
_REPORTED_TABLES = {
    "clean_lines": "lines",
    "reject_rows": "rejects",
    "change_log": "changes",
}


def run_restart_drill(
    export: DataFrame,
    master: DataFrame,
    store: Store,
    first_as_of: datetime,
    as_of: datetime,
) -> DataFrame:
    """Complete one cleanup, abort a second between table writes, then retry the aborted run."""
    store = store.keeping(2)
    run_cleanup(export, master, store, first_as_of)
    results = [_count_table_rows(store, "first_run")]
    with scratch_scope():
        tables = split_outcomes(compute_outcomes(export, master, as_of))
        store.draft().write(lines=tables.lines, rejects=tables.rejects)
    results.append(_count_table_rows(store, "after_stop"))
    run_cleanup(export, master, store, as_of)
    return union_by_name([*results, _count_table_rows(store, "after_restart")])


def run_validation_drill(
    attempts: Mapping[str, tuple[DataFrame, DataFrame]], output: str, as_of: datetime
) -> DataFrame:
    """Attempt a full run on each (export, master) pair. The first pair must be valid."""
    results = []
    for attempt, (export, master) in attempts.items():
        try:
            run_all(export, master, output, as_of)
            violations = {}
        except ConstraintViolation as error:
            violations = error.violations
        audit, clean, reports = (
            Store(export.sparkSession, f"{output}/{name}").current()
            for name in ("audit", "clean", "reports")
        )
        metrics = merge_aggregates(
            audit["audit"]
            .filter("check_no = 1")
            .selectExpr("rows_affected AS audited_rows"),
            clean["lines"].agg(F.count("*").alias("clean_rows")),
            clean["rejects"].agg(F.count("*").alias("rejected_rows")),
            reports["monthly_kpis"].agg(money_sum("revenue").alias("revenue")),
        )
        violation_counts = {
            name: F.lit(violations.get(constraint, 0)).cast("long")
            for name, constraint in _INPUT_VIOLATION_CONSTRAINTS.items()
        }
        status_columns = alias_columns(
            attempt=F.lit(attempt), **violation_counts, accepted=F.lit(not violations)
        )
        results.append(materialize(metrics.select(*status_columns, "*"), "seen"))
    return union_by_name(results)


def run_retention_drill(
    runs: Sequence[tuple[DataFrame, int]],
    master: DataFrame,
    store: Store,
    as_of: datetime,
) -> DataFrame:
    """Clean each export with its version retention limit, then count visible and stored rows."""
    results = []
    for run_no, (export, keep_versions) in enumerate(runs, start=1):
        version = run_cleanup(export, master, store.keeping(keep_versions), as_of)
        counts = []
        for display_name, name in _REPORTED_TABLES.items():
            visible_df = version[name]
            path_glob = (store.data / f"{name}-*").uri
            stored_df = store.spark.read.schema(visible_df.schema).parquet(path_glob)
            metrics = merge_aggregates(
                visible_df.agg(F.count("*").alias("visible_rows")),
                stored_df.agg(F.count("*").alias("stored_rows")),
            )
            labels = alias_columns(run_no=F.lit(run_no), table_name=F.lit(display_name))
            counts.append(metrics.select(*labels, "*"))
        results.append(materialize(union_by_name(counts), "seen"))
    return union_by_name(results)


def run_report_schema_drill(
    exports: Mapping[str, DataFrame],
    master: DataFrame,
    store: Store,
    as_of: datetime,
    schema: str,
) -> DataFrame:
    """Publish the schema after the first cleanup and query it from a new session after each run."""
    results, report_names = [], []
    for step, export in exports.items():
        run_cleanup(export, master, store, as_of)
        report_names = report_names or publish_report_schema(store, schema)
        session = store.spark.newSession()
        totals = union_by_name(
            _summarize_report(session.table(f"{schema}.{name}"), name)
            for name in report_names
        )
        results.append(
            materialize(totals.select(F.lit(step).alias("moment"), "*"), "seen")
        )
    return store.spark.read.parquet(
        *(file for df in results for file in df.inputFiles())
    )


def _summarize_report(report: DataFrame, name: str) -> DataFrame:
    revenue = F.sum("revenue" if "revenue" in report.columns else "line_total").cast(
        MONEY
    )
    return report.agg(
        *alias_columns(report=F.lit(name), row_count=F.count("*"), revenue=revenue)
    )


def _count_table_rows(store: Store, step: str) -> DataFrame:
    tables = read_clean_tables(store.current())
    row_count = F.count("*")
    metrics = merge_aggregates(
        tables.lines.agg(
            *alias_columns(clean_rows=row_count, clean_total=money_sum("line_total"))
        ),
        tables.rejects.agg(row_count.alias("rejected_rows")),
        tables.changes.agg(row_count.alias("log_entries")),
    )
    metric_columns = ("clean_rows", "rejected_rows", "log_entries", "clean_total")
    return metrics.select(F.lit(step).alias("moment"), *metric_columns)
