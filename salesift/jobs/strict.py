"""A cleanup that is published only if it passes all eleven verification checks."""

from datetime import datetime

from pyspark.sql import DataFrame

from salesift.jobs.cleanup import (
    validate_inputs,
    read_clean_tables,
    publish_cleanup,
    write_clean_tables,
)
from salesift.operators.constraints import enforce
from salesift.plans.cleanup import judge, select_outcomes
from salesift.plans.staging import stage_export
from salesift.plans.verification import (
    hold_back_failures,
    raw_line_total,
    verification_report,
)
from salesift.sources.scratch import materialize, scratch_scope
from salesift.sources.store import Store, Version


@scratch_scope()
def run_strict_cleanup(
    export: DataFrame,
    master: DataFrame,
    store: Store,
    as_of: datetime,
    *,
    by_month: bool = False
) -> Version:
    """Clean an export, also rejecting for manual review any lines that would fail a check.

    The checks then run on the written tables, and their results are published alongside them as
    ``verification``.
    """
    validate_inputs(export, master)
    evaluated = judge(stage_export(export, master), as_of)
    row_outcomes = materialize(
        select_outcomes(evaluated, extra=[raw_line_total()]), "outcomes"
    )
    row_outcomes = materialize(hold_back_failures(row_outcomes), "outcomes")

    draft = store.draft()
    write_clean_tables(draft, row_outcomes, master, by_month=by_month)
    draft.write(
        verification=verification_report(
            export, read_clean_tables(draft), master, as_of
        )
    )
    enforce(draft["verification"].select("check_name", "violations"))
    return publish_cleanup(draft, as_of)
