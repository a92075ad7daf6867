"""Cleanup: validate staged rows and produce the clean lines, rejects and change log.

Every raw row ends up in either the clean lines or the rejects, never both.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesift.functions.reuse import built_once
from salesift.functions.times import format_iso, time_literal
from salesift.operators.constraints import (
    ForeignKey,
    RowConstraint,
    UniqueKey,
    count_violations,
    not_null,
)
from salesift.operators.reshape import union_by_name
from salesift.operators.rules import (
    RejectRule,
    Repair,
    build_change_log_entries,
    first_reject_reason,
)
from salesift.plans.master import is_unknown_sku
from salesift.schemas import LINES, REJECTS, TEXT_COLUMNS
from salesift.vocabulary import STATUSES

DUPLICATE_REASON = "exact duplicate of an earlier row"
FUTURE_DATE_REASON = "order date in the future"
EMAIL_RECOVERY_RULE = "filled from another line of the same order"

# Maps clean line columns to their staged source columns, where the names differ.
_STAGED_COLUMN_MAP = {
    "status": "clean_status",
    "customer_email": "clean_email",
    "customer_name": "clean_name",
    "country": "clean_country",
    "city": "clean_city",
    "product_name": "master_name",
    "category": "master_category",
    "quantity": "clean_quantity",
    "unit_price": "clean_price",
}
_OPTIONAL_COLUMNS = ("customer_name", "city")


class CleanTables(NamedTuple):
    """The output tables of a cleanup."""

    lines: DataFrame
    rejects: DataFrame
    changes: DataFrame


@built_once
def reject_rules(as_of: datetime) -> tuple[RejectRule, ...]:
    """Return the reject rules for staged rows, highest priority first."""
    ordered_at = F.col("ordered_at")
    status = F.col("clean_status")
    quantity = F.col("clean_quantity")
    price = F.col("clean_price")
    total_overflows = (
        quantity.isNotNull() & price.isNotNull() & F.col("line_total").isNull()
    )
    email_missing = F.col("clean_email").isNull()
    return (
        RejectRule(DUPLICATE_REASON, F.col("copy_no") > 1),
        RejectRule("order date not parseable", ordered_at.isNull()),
        RejectRule(FUTURE_DATE_REASON, ordered_at > time_literal(as_of)),
        RejectRule("SKU not in product master", is_unknown_sku()),
        RejectRule("quantity missing or not positive", quantity.isNull()),
        RejectRule("unit price not numeric", price.isNull()),
        RejectRule("status not recognized", ~status.isin(*STATUSES)),
        RejectRule("country not recognized", F.col("clean_country").isNull()),
        RejectRule(
            "customer email missing, not recoverable from the order", email_missing
        ),
        # These rows would otherwise violate a constraint on the clean lines and fail the run.
        RejectRule("status not recognized", status.isNull()),
        RejectRule("line total out of range", total_overflows),
        RejectRule("order id missing", F.col("order_id").isNull()),
    )


@built_once
def repairs() -> tuple[Repair, ...]:
    """Return the repairs recorded in the change log. Trimming customer names is not logged."""
    email_rule = F.when(F.col("email_recovered"), EMAIL_RECOVERY_RULE).otherwise(
        "trim, lowercase"
    )
    price = F.col("clean_price").cast("string")
    return (
        Repair(
            "status", F.col("clean_status"), "trim, lowercase, canceled -> cancelled"
        ),
        Repair("customer_email", F.col("clean_email"), email_rule),
        Repair("country", F.col("clean_country"), "mapped to standard country name"),
        Repair("city", F.col("clean_city"), "blank converted to NULL"),
        Repair(
            "order_date", format_iso(F.col("ordered_at")), "converted to ISO timestamp"
        ),
        Repair("unit_price", price, "removed currency symbol / decimal comma"),
        Repair(
            "product_name", F.col("master_name"), "replaced with product master name"
        ),
        Repair("category", F.col("master_category"), "filled from product master"),
    )


@built_once
def log_entries() -> Column:
    """Return an array column with a staged row's change log entries."""
    return build_change_log_entries(repairs())


def judge(
    staged: DataFrame, as_of: datetime, extra_rules: Sequence[RejectRule] = ()
) -> DataFrame:
    """Validate staged rows and add the reject ``reason``, which is null for valid rows."""
    return staged.withColumn(
        "reason", first_reject_reason([*reject_rules(as_of), *extra_rules])
    )


def is_kept() -> Column:
    return F.col("reason").isNull()


def is_rejected_as_invalid() -> Column:
    """Match rejected rows other than duplicates, since dropping a duplicate loses no data."""
    return F.col("reason").isNotNull() & (F.col("reason") != DUPLICATE_REASON)


@built_once
def line_columns() -> tuple[Column, ...]:
    """Return the staged columns aliased to their names in the clean lines schema."""
    return tuple(
        F.col(_STAGED_COLUMN_MAP.get(name, name)).alias(name) for name in LINES.names
    )


def format_export_columns() -> dict[str, Column]:
    """Return expressions that format a typed line as the export's twelve string columns."""
    return {
        name: (
            format_iso(F.col("ordered_at"))
            if name == "order_date"
            else F.col(name).cast("string")
        )
        for name in TEXT_COLUMNS
    }


def select_outcomes(validated: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Select the columns for all three output tables, so each row is validated only once."""
    changes = F.when(is_kept(), log_entries()).alias("changes")
    return validated.select(*line_columns(), "reason", changes, *extra)


def split_outcomes(outcomes: DataFrame) -> CleanTables:
    """Split the output of :func:`select_outcomes` into lines, rejects and changes."""
    return CleanTables(
        lines=outcomes.filter(is_kept()).select(*LINES.names),
        rejects=reject_rows(outcomes),
        changes=outcomes.select("src_row", F.inline("changes")),
    )


def clean_lines(validated: DataFrame) -> DataFrame:
    """Return the valid rows as typed, repaired lines."""
    return validated.filter(is_kept()).select(*line_columns())


def reject_rows(validated: DataFrame) -> DataFrame:
    """Return (src_row, reason) for every rejected row."""
    return validated.filter(~is_kept()).select(*REJECTS.names)


def change_log(validated: DataFrame) -> DataFrame:
    """Return one change log entry per corrected cell of a valid row."""
    return validated.filter(is_kept()).select("src_row", F.inline(log_entries()))


def check_export_constraints(export: DataFrame) -> DataFrame:
    """Check that ``src_row`` is unique and not null, since all row lineage depends on it."""
    constraints = [
        UniqueKey("export_key", ["src_row"]),
        not_null("export_not_null", ["src_row"]),
    ]
    return count_violations(export, constraints)


def check_cleanup_constraints(tables: CleanTables, master: DataFrame) -> DataFrame:
    """Count violations of the constraints that the output tables must meet to be published."""
    required = [name for name in LINES.names if name not in _OPTIONAL_COLUMNS]
    line_constraints = [
        UniqueKey("lines_key", ["src_row"]),
        not_null("lines_not_null", required),
        RowConstraint("status_domain", F.col("status").isin(*STATUSES)),
        RowConstraint("quantity_positive", F.col("quantity") > 0),
        RowConstraint("price_not_negative", F.col("unit_price") >= 0),
        RowConstraint(
            "line_total_derived", F.expr("line_total = quantity * unit_price")
        ),
        ForeignKey("sku_reference", "sku", master),
    ]
    reject_constraints = [
        UniqueKey("rejects_key", ["src_row"]),
        not_null("rejects_not_null", REJECTS.names),
    ]
    change_constraints = [
        not_null("changes_not_null", ["src_row", "column_name", "rule"])
    ]
    return union_by_name(
        map(
            count_violations,
            tables,
            (line_constraints, reject_constraints, change_constraints),
        )
    )
