"""Data quality audit: count the issues in a raw export before any cleanup.

Every check runs on all rows, including duplicates, and a row can fail multiple checks.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesift.functions.numbers import PLAIN_NUMBER, POSITIVE_INTEGER, percent
from salesift.functions.records import alias_columns
from salesift.functions.reuse import built_once
from salesift.functions.text import is_blank, is_not_in, is_unnormalized_email
from salesift.functions.times import (
    ISO_PATTERN,
    truncate_to_month,
    parse_time,
    time_literal,
)
from salesift.operators.reshape import merge_aggregates
from salesift.operators.rules import (
    Check,
    triggered_checks,
    count_flags,
    build_flag_columns,
)
from salesift.plans.cleanup import format_export_columns, is_kept, line_columns
from salesift.plans.master import is_unknown_sku, join_master
from salesift.plans.staging import mark_duplicates
from salesift.sources.scratch import materialize
from salesift.vocabulary import COUNTRIES, STATUSES

TOTAL_ROWS_CHECK_NO = 1
EXACT_DUPLICATES_CHECK_NO = 2


@built_once
def audit_checks(
    as_of: datetime | str, without: tuple[int, ...] = ()
) -> tuple[Check, ...]:
    """Return the fifteen audit checks, excluding the check numbers in ``without``.

    The checks apply to the output of :func:`add_audit_columns`. ``as_of`` is the cutoff for
    future dates: either a timestamp or the name of a timestamp column.
    """
    cutoff = F.col(as_of) if isinstance(as_of, str) else time_literal(as_of)
    email = F.col("customer_email")
    date = F.col("order_date")
    price = F.col("unit_price")
    quantity = F.col("quantity")
    # Published check names and their conditions. The order determines the check numbers.
    conditions = {
        "total rows in export": F.lit(True),
        "exact duplicate rows (extra copies)": F.col("copy_no") > 1,
        "customer email missing": is_blank(email),
        "customer email not normalized": ~is_blank(email)
        & is_unnormalized_email(email),
        "country not in standard list": is_not_in(F.col("country"), COUNTRIES),
        "city missing": is_blank(F.col("city")),
        "status not in standard list": is_not_in(F.col("status"), STATUSES),
        "order date not parseable": F.col("ordered_at").isNull(),
        "order date not in ISO format": ~date.rlike(ISO_PATTERN),
        "order date in the future": F.col("ordered_at") > cutoff,
        "unit price not a plain number": price.isNull() | ~price.rlike(PLAIN_NUMBER),
        "quantity missing or not positive": quantity.isNull()
        | ~quantity.rlike(POSITIVE_INTEGER),
        "SKU not in product master": is_unknown_sku(),
        "product name differs from master": F.col("product_name")
        != F.col("master_name"),
        "category missing": is_blank(F.col("category")),
    }
    checks = (
        Check(number, name, condition)
        for number, (name, condition) in enumerate(conditions.items(), start=1)
    )
    return tuple(check for check in checks if check.number not in without)


def add_audit_columns(
    export: DataFrame, master: DataFrame, *, copies: bool = True
) -> DataFrame:
    """Add the derived columns that the audit checks need. Staged rows already have them.

    Only duplicate detection, enabled by ``copies``, requires a shuffle.
    """
    df = mark_duplicates(export) if copies else export
    return join_master(df, master).withColumn(
        "ordered_at", parse_time(F.col("order_date"))
    )


def audit_report(export: DataFrame, master: DataFrame, as_of: datetime) -> DataFrame:
    """Return the count and percentage of rows flagged by each check."""
    checks = audit_checks(as_of)
    return summarize_check_flags(
        add_audit_columns(export, master).select(*build_flag_columns(checks)), checks
    )


def summarize_check_flags(flagged: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Build the audit report from rows that already have the check flag columns."""
    return count_flags(flagged, checks).drop("row_count").orderBy("check_no")


def audit_row_flags(export: DataFrame, master: DataFrame, as_of: datetime) -> DataFrame:
    """Return (src_row, check_no) for every check that a row fails."""
    failed = triggered_checks(audit_checks(as_of, without=(TOTAL_ROWS_CHECK_NO,)))
    return add_audit_columns(export, master).select(
        "src_row", F.explode(failed).alias("check_no")
    )


def audit_by_month(export: DataFrame, master: DataFrame, as_of: datetime) -> DataFrame:
    """Run the audit per order month. Rows without a parseable timestamp have a null month."""
    checks = audit_checks(as_of)
    month = truncate_to_month(F.col("ordered_at")).alias("month")
    flagged = add_audit_columns(export, master).select(
        month, *build_flag_columns(checks)
    )
    return count_flags(flagged, checks, by=["month"]).drop("check_name", "row_count")


def detect_audit_spikes(
    monthly_audit: DataFrame, factor: int = 2, sigmas: int = 4
) -> DataFrame:
    """Find the months in :func:`audit_by_month` output where a check's failure count spikes.

    The expected count is based on the failure rate in the other months. A spike is at least
    ``factor`` times that count and, to rule out noise, exceeds it by more than
    ``sigmas * sqrt(expected + 1)``.
    """
    affected = F.col("rows_affected")
    total = F.col("month_rows")
    month_window = Window.partitionBy("month")
    check_window = Window.partitionBy("check_no")
    month_rows = F.max(F.when(F.col("check_no") == TOTAL_ROWS_CHECK_NO, affected)).over(
        month_window
    )
    other_affected, other_total = (
        F.sum(count).over(check_window) - count for count in (affected, total)
    )
    expected = F.try_divide(other_affected, other_total) * total
    is_spike = (affected >= factor * expected) & (
        affected - expected > sigmas * F.sqrt(expected + 1)
    )
    return (
        monthly_audit.dropna(subset="month")
        .withColumn("month_rows", month_rows)
        .withColumns(
            {"usual_pct": percent(other_affected, other_total), "is_spike": is_spike}
        )
        .filter("is_spike")
        .drop("month_rows", "is_spike")
    )


def sampled_audit(
    export: DataFrame,
    master: DataFrame,
    as_of: datetime,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Estimate each check's failure rate from a sample.

    The duplicate check is skipped because it can't be evaluated on a sample. Rows are sampled by
    a hash of ``src_row``, so the sample doesn't depend on the file layout.
    """
    checks = audit_checks(
        as_of, without=(TOTAL_ROWS_CHECK_NO, EXACT_DUPLICATES_CHECK_NO)
    )
    normalized_hash = F.xxhash64("src_row", F.lit(seed)) / 2.0**64 + 0.5
    sample = add_audit_columns(
        export.filter(normalized_hash < fraction), master, copies=False
    )
    return count_flags(sample.select(*build_flag_columns(checks)), checks).select(
        "check_no",
        F.col("row_count").alias("sampled_rows"),
        F.try_divide("rows_affected", "row_count").alias("estimated_share"),
    )


def audit_before_after(
    validated: DataFrame, master: DataFrame, as_of: datetime
) -> DataFrame:
    """Count each check's flagged raw rows, the rejects among them and flagged clean lines."""
    checks = audit_checks(as_of)
    before = materialize(
        validated.select(*line_columns(), "reason", *build_flag_columns(checks)),
        "audited",
    )
    cleaned = before.filter(is_kept()).select(
        "src_row", *alias_columns(**format_export_columns())
    )
    flagged_by_metric = {
        "rows_before": before,
        "rows_rejected": before.filter(~is_kept()),
        "rows_after": add_audit_columns(cleaned, master).select(
            *build_flag_columns(checks)
        ),
    }
    counts = [
        count_flags(flagged, checks).select(
            "check_no", F.col("rows_affected").alias(metric)
        )
        for metric, flagged in flagged_by_metric.items()
    ]
    return merge_aggregates(*counts, by=["check_no"])
