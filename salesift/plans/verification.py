"""Reconcile stored cleanup output with its raw export: eleven checks, with row-level details.

The checks read only persisted tables, so they work on the output of any tool.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesift.functions.numbers import (
    parse_quantity,
    parse_unrounded_price,
    sum_or_zero,
)
from salesift.functions.records import alias_columns, make_struct, conditional_array
from salesift.functions.text import is_unnormalized_email
from salesift.functions.times import format_iso, truncate_to_month, time_literal
from salesift.operators.consensus import disagrees
from salesift.operators.joins import lookup_join, semi_join
from salesift.operators.reshape import merge_aggregates, union_by_name
from salesift.operators.skew import with_group_aggregates
from salesift.plans.cleanup import (
    CleanTables,
    format_export_columns,
    is_kept,
    line_columns,
    repairs,
)
from salesift.plans.master import join_master
from salesift.schemas import CONTROL_TOTAL, MONEY, TEXT_COLUMNS
from salesift.sources.scratch import materialize
from salesift.vocabulary import COUNTRIES

# Attributes that must be consistent within an order, and the key that identifies a sale.
ORDER_ATTRIBUTES = ("ordered_at", "status", "customer_email")
SALE_KEY_COLUMNS = ("order_id", *ORDER_ATTRIBUTES, "sku", "quantity", "unit_price")
_CHECK_NO_BY_COLUMN = {
    "customer_email": 4,
    "country": 5,
    "ordered_at": 6,
    "product_name": 7,
    "category": 7,
}


def verification_report(
    export: DataFrame, tables: CleanTables, master: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per check, passing on 0 violations. Control totals fail if no lines exist."""
    metrics = merge_aggregates(
        _row_check_metrics(export, tables),
        _order_check_metrics(tables.lines),
        _value_check_metrics(tables.lines, master, as_of),
    )
    # Maps published check names to metric columns; the order determines ``check_no``.
    checks = {
        "row count: raw = clean + rejected": "unbalanced_rows",
        "no row is both clean and rejected": "clean_and_rejected",
        "no duplicate lines in clean data": "repeated_sales",
        "emails are trimmed and lowercase": "untidy_emails",
        "country is in the standard list": "unknown_countries",
        "no order dates in the future": "future_lines",
        "product name and category match the product master": "misdescribed_lines",
        "one email, status and date per order": "inconsistent_orders",
        "every change log entry points to a clean row": "stray_entries",
        "control total: clean revenue = revenue recomputed from raw text": "revenue_gap",
        "control total: sum by month = sum by category = grand total": "rollup_gap",
    }
    check_structs = [
        make_struct(
            check_no=check_no,
            check_name=name,
            violations=F.abs(metric).cast(CONTROL_TOTAL),
        )
        for check_no, (name, metric) in enumerate(checks.items(), start=1)
    ]
    result = F.when(F.col("violations") == 0, "PASS").otherwise("FAIL")
    return metrics.select(F.inline(F.array(*check_structs))).withColumn(
        "result", result
    )


def find_unreconciled_rows(export: DataFrame, tables: CleanTables) -> DataFrame:
    """Return rows that are not in the export, double-counted, lost, or logged but not clean."""
    in_lines = F.col("in_lines")
    in_rejects = F.col("in_rejects")
    problem = (
        F.when(~F.col("in_export"), "not in export")
        .when(in_lines & in_rejects, "both clean and rejected")
        .when(~in_lines & ~in_rejects, "neither clean nor rejected")
        .when(~in_lines & (F.col("log_entries") > 0), "logged but not clean")
    )
    presence = _count_row_occurrences(export, tables).select(
        "src_row",
        *[
            (F.col(table) > 0).alias(f"in_{table}")
            for table in ("export", "lines", "rejects")
        ],
        F.col("changes").alias("log_entries"),
    )
    return presence.withColumn("problem", problem).dropna(subset="problem")


def find_duplicate_sales(lines: DataFrame) -> DataFrame:
    """Return each group of lines with a duplicate sale key, and the overcounted amount."""
    excess_total = F.sum("line_total") - F.min_by("line_total", "src_row")
    groups = lines.groupBy(*SALE_KEY_COLUMNS).agg(
        *alias_columns(
            first_src_row=F.min("src_row"),
            last_src_row=F.max("src_row"),
            line_count=F.count("*"),
            excess_total=excess_total.cast(MONEY),
        )
    )
    return groups.filter(F.col("line_count") > 1).select(
        "first_src_row", "last_src_row", "order_id", "sku", "line_count", "excess_total"
    )


def find_invalid_cells(
    lines: DataFrame, master: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the cells that fail checks 4 to 7."""
    conditions = _violation_conditions(as_of)

    def build_violation(column: str) -> Column:
        value = format_iso(F.col(column)) if column == "ordered_at" else F.col(column)
        return make_struct(
            column_name=column, check_no=_CHECK_NO_BY_COLUMN[column], found_value=value
        )

    violations = conditional_array(
        (condition, build_violation(column)) for column, condition in conditions.items()
    )
    return join_master(lines, master).select("src_row", F.inline(violations))


def find_inconsistent_orders(lines: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return orders with conflicting emails, statuses or timestamps, ignoring nulls.

    Such orders are rare, so the expensive distinct counts run only after filtering to them.
    ``extra_aggs`` are additional aggregates to compute per order.
    """
    inconsistent_ids = materialize(
        _find_inconsistent_order_ids(lines), "inconsistent-orders", sparse=True
    )
    return (
        semi_join(lines, inconsistent_ids, spread_by="src_row")
        .groupBy("order_id")
        .agg(
            *alias_columns(
                line_count=F.count("*"),
                emails=F.count_distinct("customer_email"),
                statuses=F.count_distinct("status"),
                times=F.count_distinct("ordered_at"),
                **extra_aggs,
            )
        )
    )


def find_revenue_mismatches(lines: DataFrame, export: DataFrame) -> DataFrame:
    """Return lines whose total differs from the raw quantity times the unrounded raw price."""
    raw = export.select("src_row", raw_line_total())
    stored = lines.select("src_row", "line_total")
    return (
        stored.join(raw, "src_row", "left")
        .withColumn("gap", _line_total_diff())
        .filter("gap != 0")
    )


def find_change_log_mismatches(
    export: DataFrame, lines: DataFrame, changes: DataFrame
) -> DataFrame:
    """Replay the change log over the raw values and return the stored cells that don't match."""
    logged_columns = [repair.column for repair in repairs()]
    raw = export.select("src_row", F.array(*logged_columns).alias("raw"))
    stored = lines.select(
        "src_row",
        F.array(*map(format_export_columns().get, logged_columns)).alias("stored"),
    )
    entry = F.struct("old_value", "new_value")
    # Aggregate entries per cell first, so each map holds at most one item per logged column.
    change_log = (
        changes.filter(F.col("column_name").isin(logged_columns))
        .groupBy("src_row", "column_name")
        .agg(make_struct(entry=F.min(entry), conflict=disagrees(entry)).alias("cell"))
        .groupBy("src_row")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("column_name", "cell"))).alias(
                "log"
            )
        )
    )
    position, cell = F.col("position"), F.col("cell")
    raw_value = F.col("raw")[position]
    stored_value = F.col("stored")[position]
    problem = (
        F.when(
            cell.isNull(),
            F.when(~raw_value.eqNullSafe(stored_value), "unlogged change"),
        )
        .when(cell["conflict"], "conflicting entries")
        .when(~cell["entry"]["old_value"].eqNullSafe(raw_value), "wrong old value")
        .when(~cell["entry"]["new_value"].eqNullSafe(stored_value), "wrong new value")
    )
    mismatch_columns = alias_columns(
        raw_value=raw_value, stored_value=stored_value, problem=problem
    )
    return (
        raw.join(stored, "src_row")
        .join(change_log, "src_row", "left")
        .filter(F.col("log").isNotNull() | (F.col("raw") != F.col("stored")))
        .select(
            "*", F.posexplode(F.lit(logged_columns)).alias("position", "column_name")
        )
        .withColumn("cell", F.try_element_at("log", "column_name"))
        .select("src_row", "column_name", *mismatch_columns)
        .dropna(subset="problem")
    )


def diff_cleanups(stored: CleanTables, validated: DataFrame) -> DataFrame:
    """Diff stored cleanup output against the same export processed with the current rules.

    A row whose ``outcome`` differs (``kept``, a reject reason, both, or null for neither) is listed
    once. For rows kept on both sides, every differing cell is listed.
    """
    values = F.array(*format_export_columns().values())
    stored_lines = stored.lines.select(
        "src_row", F.lit("kept").alias("kept"), values.alias("stored")
    )
    baseline = stored_lines.join(stored.rejects, "src_row", "full").select(
        "src_row",
        "stored",
        F.concat_ws(" and ", "kept", "reason").alias("stored_outcome"),
    )
    recomputed = validated.select(*line_columns(), "reason").select(
        "src_row",
        *alias_columns(fresh=values, fresh_outcome=F.coalesce("reason", F.lit("kept"))),
    )
    same_outcome = F.col("stored_outcome").eqNullSafe(F.col("fresh_outcome"))

    def get_diff_values(side: str) -> Column:
        return F.when(same_outcome, F.col(side)).otherwise(F.array(f"{side}_outcome"))

    column_names = F.when(same_outcome, F.lit(list(TEXT_COLUMNS))).otherwise(
        F.lit(["outcome"])
    )
    cells = F.arrays_zip(
        column_names, get_diff_values("stored"), get_diff_values("fresh")
    )
    return (
        baseline.join(recomputed, "src_row", "full")
        .filter(~same_outcome | (F.col("stored") != F.col("fresh")))
        .select(
            "src_row",
            F.inline(cells).alias("column_name", "stored_value", "fresh_value"),
        )
        .filter(~F.col("stored_value").eqNullSafe(F.col("fresh_value")))
    )


def raw_line_total() -> Column:
    """Return a raw row's quantity times its unrounded price."""
    total = parse_unrounded_price(F.col("unit_price")) * parse_quantity(
        F.col("quantity")
    )
    return total.cast(CONTROL_TOTAL).alias("raw_total")


def hold_back_failures(row_outcomes: DataFrame) -> DataFrame:
    """Reject clean rows that would fail check 3, 8 or 10, and drop their change log entries.

    ``row_outcomes`` holds the cleanup outcomes plus the :func:`raw_line_total` column. All three
    checks run on every clean row, and the first failure sets the reject reason. Cleanup output
    can't fail any other check.
    """
    clean_rows = row_outcomes.filter(is_kept()).select("src_row", *SALE_KEY_COLUMNS)
    with_first_row = with_group_aggregates(
        clean_rows, SALE_KEY_COLUMNS, first=F.min("src_row")
    )
    duplicates = with_first_row.filter("src_row > first").select(
        "src_row", F.lit(True).alias("repeats")
    )
    inconsistent_ids = _find_inconsistent_order_ids(clean_rows).withColumn(
        "is_torn", F.lit(True)
    )
    flagged = row_outcomes.join(
        materialize(duplicates, "repeats", sparse=True), "src_row", "left"
    )
    flagged = lookup_join(
        flagged,
        materialize(inconsistent_ids, "torn", sparse=True),
        "order_id",
        spread_by="src_row",
    )
    reason = (
        F.when(~is_kept(), F.col("reason"))
        .when(F.col("repeats"), "failed check 3")
        .when(F.col("is_torn"), "failed check 8")
        .when(_line_total_diff() != 0, "failed check 10")
    )
    updated = flagged.withColumn("reason", reason)
    return updated.withColumn("changes", F.when(is_kept(), F.col("changes"))).select(
        *row_outcomes.columns
    )


def _count_row_occurrences(export: DataFrame, tables: CleanTables) -> DataFrame:
    """Return per-table counts and totals for each ``src_row``, using one shuffle and no joins."""
    sources = {"export": export, **tables._asdict()}
    amount_columns = {"export": [raw_line_total()], "lines": ["line_total"]}
    tagged = union_by_name(
        df.select(
            "src_row", F.lit(index).alias("source"), *amount_columns.get(name, [])
        )
        for index, (name, df) in enumerate(sources.items())
    )
    counts = {
        name: F.count_if(F.col("source") == index) for index, name in enumerate(sources)
    }
    totals = {"raw_total": F.max("raw_total"), "line_total": F.sum("line_total")}
    return tagged.groupBy("src_row").agg(*alias_columns(**counts, **totals))


def _violation_conditions(as_of: datetime) -> dict[str, Column]:
    """Return the violation predicate per column. Product master comparisons skip unknown SKUs."""
    return {
        "customer_email": is_unnormalized_email(F.col("customer_email")),
        "country": ~F.col("country").isin(*COUNTRIES),
        "ordered_at": F.col("ordered_at") > time_literal(as_of),
        "product_name": F.col("product_name") != F.col("master_name"),
        "category": F.col("category") != F.col("master_category"),
    }


def _has_order_conflict() -> Column:
    return F.greatest(*map(disagrees, ORDER_ATTRIBUTES))


def _find_inconsistent_order_ids(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy("order_id")
        .agg(_has_order_conflict().alias("torn"))
        .filter("torn")
        .select("order_id")
    )


def _line_total_diff() -> Column:
    return (F.col("line_total") - F.coalesce("raw_total", F.lit(0))).cast(CONTROL_TOTAL)


def _row_check_metrics(export: DataFrame, tables: CleanTables) -> DataFrame:
    """Compute the metrics for checks 1, 2, 9 and 10."""
    line_count = F.col("lines")
    reject_count = F.col("rejects")
    return _count_row_occurrences(export, tables).agg(
        *alias_columns(
            unbalanced_rows=sum_or_zero(F.col("export") - line_count - reject_count),
            clean_and_rejected=F.count_if((line_count > 0) & (reject_count > 0)),
            stray_entries=sum_or_zero(F.when(line_count == 0, F.col("changes"))),
            revenue_gap=F.sum(F.when(line_count > 0, _line_total_diff())),
        )
    )


def _order_check_metrics(lines: DataFrame) -> DataFrame:
    """Compute the metrics for checks 3 and 8."""
    orders = lines.groupBy(*SALE_KEY_COLUMNS).count().groupBy("order_id")
    return orders.agg(
        *alias_columns(
            repeated=F.count_if(F.col("count") > 1), torn=_has_order_conflict()
        )
    ).agg(
        *alias_columns(
            repeated_sales=sum_or_zero("repeated"),
            inconsistent_orders=F.count_if("torn"),
        )
    )


def _value_check_metrics(
    lines: DataFrame, master: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the metrics for checks 4 to 7 and 11 from one aggregation by month and category."""
    conditions = _violation_conditions(as_of)
    counts = {
        "untidy_emails": F.count_if(conditions["customer_email"]),
        "unknown_countries": F.count_if(conditions["country"]),
        "future_lines": F.count_if(conditions["ordered_at"]),
        "misdescribed_lines": F.count_if(
            conditions["product_name"] | conditions["category"]
        ),
    }
    aggregated = (
        join_master(lines, master)
        .groupBy(truncate_to_month(F.col("ordered_at")).alias("month"), "category")
        .agg(*alias_columns(**counts, total=F.sum("line_total")))
    )
    sums = {name: F.sum(name) for name in counts}
    subtotals = aggregated.groupingSets(
        [["month"], ["category"], []], "month", "category"
    ).agg(
        *alias_columns(**sums, total=F.sum("total").cast(MONEY), level=F.grouping_id())
    )
    by_month, by_category, overall = (
        F.col("level") == level for level in (0b01, 0b10, 0b11)
    )

    def sum_totals(level_filter: Column) -> Column:
        return F.sum(F.when(level_filter, F.col("total")))

    rollup_diff = F.abs(sum_totals(by_month) - sum_totals(overall)) + F.abs(
        sum_totals(by_category) - sum_totals(overall)
    )
    violation_totals = {
        name: sum_or_zero(F.when(overall, F.col(name))) for name in counts
    }
    return subtotals.agg(*alias_columns(**violation_totals, rollup_gap=rollup_diff))
