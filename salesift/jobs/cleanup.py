"""Clean an export and atomically publish the ``lines``, ``rejects`` and ``changes`` tables."""

from datetime import datetime

from pyspark.sql import DataFrame

from salesift.jobs.reporting import redirect_report_schemas
from salesift.operators.constraints import enforce
from salesift.plans.cleanup import (
    CleanTables,
    check_cleanup_constraints,
    check_export_constraints,
    judge,
    select_outcomes,
    split_outcomes,
)
from salesift.plans.master import check_master_constraints
from salesift.plans.reports import order_month
from salesift.plans.staging import stage_export
from salesift.sources.scratch import materialize, scratch_scope
from salesift.sources.store import BlockPartitioning, Draft, Store, Version


def validate_inputs(export: DataFrame, master: DataFrame) -> None:
    """Raise on duplicate or null keys, or nulls in the master, listing the violated constraints."""
    enforce(check_export_constraints(export), check_master_constraints(master))


def read_clean_tables(version: Version) -> CleanTables:
    """Read the three cleanup tables from a single version."""
    return CleanTables(*(version[name] for name in CleanTables._fields))


def get_cutoff_time(version: Version) -> datetime:
    """Return the cutoff after which this version treats orders as future-dated."""
    return datetime.fromisoformat(version.settings["as_of"])


@scratch_scope()
def run_cleanup(
    export: DataFrame,
    master: DataFrame,
    store: Store,
    as_of: datetime,
    *,
    by_month: bool = False,
) -> Version:
    """Clean a full export and publish the result, superseding the store's current version."""
    validate_inputs(export, master)
    draft = store.draft()
    write_clean_tables(
        draft, compute_outcomes(export, master, as_of), master, by_month=by_month
    )
    return publish_cleanup(draft, as_of)


def compute_outcomes(
    export: DataFrame, master: DataFrame, as_of: datetime
) -> DataFrame:
    """Materialize the row outcomes once, so that each of the three tables only needs a scan."""
    return materialize(
        select_outcomes(judge(stage_export(export, master), as_of)), "outcomes"
    )


def write_clean_tables(
    draft: Draft,
    row_outcomes: DataFrame,
    master: DataFrame,
    *,
    by_month: bool = False,
    blocks: BlockPartitioning | None = None,
) -> None:
    """Write the three cleanup tables and raise if the written data violates their constraints.

    ``by_month`` partitions the lines by a derived ``month`` column. This costs one shuffle on
    write and enables partition pruning for queries that filter on it.
    """
    lines, rejects, changes = split_outcomes(row_outcomes)
    if by_month:
        lines = lines.select("*", order_month())
    if blocks is None:
        # Unlike repartition, rebalance splits a skewed month across multiple tasks.
        lines = lines.hint("rebalance", "month") if by_month else lines
        rejects = rejects.hint("rebalance")
    is_clustered = blocks is not None and blocks.are_gathered(row_outcomes)
    tables = CleanTables(lines, rejects, changes)
    draft.write(
        **tables._asdict(), partition_by=["month"], blocks=blocks, gathered=is_clustered
    )
    enforce(check_cleanup_constraints(read_clean_tables(draft), master))


def publish_cleanup(draft: Draft, as_of: datetime) -> Version:
    """Commit the draft and point the report schemas at it before expiring older versions."""
    version = draft.commit(as_of=as_of.isoformat())
    redirect_report_schemas(version)
    version.store.retire()
    return version
