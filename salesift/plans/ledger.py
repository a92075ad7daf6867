"""Cleanup reconciliation: the rows kept, rejected and changed, and the impact on revenue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesift.functions.numbers import money_sum, percent
from salesift.functions.records import alias_columns, make_struct
from salesift.operators.reshape import merge_aggregates, union_by_name
from salesift.plans.cleanup import (
    EMAIL_RECOVERY_RULE,
    CleanTables,
    is_kept,
    is_rejected_as_invalid,
    log_entries,
)
from salesift.vocabulary import CANCELLED

# Positions in the cleanup summary: the offsets of its two breakdowns, and its last row.
_BEFORE_REASONS = 10
_BEFORE_COLUMNS = 30
_RECOVERED_EMAILS = 50


def summarize_load(export: DataFrame, master: DataFrame) -> DataFrame:
    """Return one row with the counts of products, export rows and distinct orders."""
    return merge_aggregates(
        master.agg(F.count("*").alias("products")),
        export.agg(
            *alias_columns(
                export_rows=F.count("*"), orders=F.count_distinct("order_id")
            )
        ),
    )


def summarize_cleanup(export: DataFrame, tables: CleanTables) -> DataFrame:
    """Summarize a cleanup as (position, metric, value) rows.

    The row count reconciliation comes first, then rejects by reason and changes by column.
    """
    row_count = F.count("*")
    counts = merge_aggregates(
        export.agg(row_count.alias("raw")),
        tables.lines.agg(row_count.alias("clean")),
        tables.rejects.agg(row_count.alias("rejected")),
        tables.changes.agg(
            *alias_columns(
                logged=row_count,
                recovered=F.count_if(F.col("rule") == EMAIL_RECOVERY_RULE),
            )
        ),
    )
    raw = F.col("raw")
    clean = F.col("clean")
    rejected = F.col("rejected")
    fixed_metrics = [
        (1, "raw rows", raw),
        (2, "clean rows", clean),
        (3, "rejected rows", rejected),
        (4, "raw - clean - rejected (must be 0)", raw - clean - rejected),
        (5, "change log entries", F.col("logged")),
        (_RECOVERED_EMAILS, "emails recovered from same order", F.col("recovered")),
    ]
    entries = [
        make_struct(position=position, metric=metric, value=value)
        for position, metric, value in fixed_metrics
    ]
    sections = [
        counts.select(F.inline(F.array(*entries))),
        _ranked_counts(tables.rejects, "rejected: ", "reason", _BEFORE_REASONS),
        _ranked_counts(tables.changes, "changed: ", "column_name", _BEFORE_COLUMNS),
    ]
    return union_by_name(sections).orderBy("position")


def _ranked_counts(
    df: DataFrame, prefix: str, group_column: str, offset: int
) -> DataFrame:
    """Count rows per ``group_column`` and rank the groups by descending count.

    The unpartitioned window is safe because its input has only one row per cleanup rule.
    """
    counts = df.groupBy(group_column).agg(F.count("*").alias("value"))
    rank = F.row_number().over(Window.orderBy(F.desc("value"), group_column))
    metric = F.concat(F.lit(prefix), group_column)
    return counts.select(*alias_columns(position=rank + offset, metric=metric), "value")


def reject_breakdown(validated: DataFrame) -> DataFrame:
    """Count rejected rows per reason, most frequent first, with their percentage of all rows."""
    per_reason = validated.groupBy("reason").agg(F.count("*").alias("row_count"))
    pct = percent(F.col("row_count"), _grand_total("row_count"))
    with_pct = per_reason.withColumn("pct_of_rows", pct)
    return with_pct.filter(~is_kept()).orderBy(F.desc("row_count"), "reason")


def change_breakdown(validated: DataFrame) -> DataFrame:
    """Count corrected cells per column and rule, with their percentage of the valid rows."""
    entries = validated.filter(is_kept()).select(
        F.posexplode_outer(log_entries()).alias("index", "entry")
    )
    is_first_entry = F.coalesce("index", F.lit(0)) == 0
    per_rule = entries.groupBy("entry.column_name", "entry.rule").agg(
        *alias_columns(cells=F.count("*"), rows=F.count_if(is_first_entry))
    )
    return (
        per_rule.withColumn(
            "pct_of_clean_rows", percent(F.col("cells"), _grand_total("rows"))
        )
        .filter(F.col("column_name").isNotNull())
        .drop("rows")
    )


def _grand_total(column: str) -> Column:
    """Sum a column over an unpartitioned window, for tables with one row per cleanup rule."""
    return F.sum(column).over(Window.partitionBy())


def _aggregate_by_order(df: DataFrame, **extra_aggs: Column) -> DataFrame:
    aggs = alias_columns(
        kept_lines=F.count_if(is_kept()),
        lost_lines=F.count_if(is_rejected_as_invalid()),
        **extra_aggs,
    )
    return df.dropna(subset="order_id").groupBy("order_id").agg(*aggs)


def find_understated_orders(validated: DataFrame) -> DataFrame:
    """Return orders that have invalid lines, with kept and rejected line counts and amounts."""
    total = F.col("line_total")
    orders = _aggregate_by_order(
        validated,
        unpriced_lines=F.count_if(is_rejected_as_invalid() & total.isNull()),
        kept_total=money_sum(F.when(is_kept(), total)),
        lost_total=money_sum(F.when(is_rejected_as_invalid(), total)),
    )
    return orders.filter(F.col("lost_lines") > 0)


def rejection_impact(df: DataFrame) -> DataFrame:
    """Return one row counting the orders with some, all or no lines rejected as invalid.

    ``df`` holds validated rows, or an export left-joined with its published rejects.
    """
    kept_lines = F.col("kept_lines")
    lost_lines = F.col("lost_lines")
    return _aggregate_by_order(df).agg(
        *alias_columns(
            partial_orders=F.count_if((kept_lines > 0) & (lost_lines > 0)),
            lost_orders=F.count_if(kept_lines == 0),
            intact_orders=F.count_if(lost_lines == 0),
        )
    )


def revenue_bridge(validated: DataFrame) -> DataFrame:
    """Return row counts and amounts per outcome: ``revenue``, ``cancelled`` or a reject reason."""
    valid_outcome = F.when(F.col("clean_status") == CANCELLED, CANCELLED).otherwise(
        "revenue"
    )
    return validated.groupBy(F.coalesce("reason", valid_outcome).alias("outcome")).agg(
        *alias_columns(
            row_count=F.count("*"),
            priced_rows=F.count("line_total"),
            amount=money_sum("line_total"),
        )
    )


def get_row_states(
    tables: CleanTables,
    columns: Sequence[str] = ("status", "customer_email", "line_total"),
) -> DataFrame:
    """Return each raw row's reject reason, or its clean ``columns`` and changed cell count."""
    change_counts = tables.changes.groupBy("src_row").agg(
        F.count("*").cast("int").alias("changed_cells")
    )
    lines = tables.lines.select("src_row", *columns)
    all_rows = union_by_name([tables.rejects, lines])
    return all_rows.join(change_counts, "src_row", "left").fillna({"changed_cells": 0})


def flag_released_rows(old: CleanTables, new: CleanTables) -> DataFrame:
    """Return :func:`get_row_states` for ``new``, flagging valid rows that ``old`` rejected."""
    states = get_row_states(
        new, ("ordered_at", "status", "customer_email", "line_total")
    )
    old_rejects = old.rejects.select("src_row", F.lit(True).alias("released"))
    is_released = F.col("released").isNotNull() & is_kept()
    return states.join(old_rejects, "src_row", "left").withColumn(
        "released", is_released
    )


def find_product_changes(old: CleanTables, new: CleanTables) -> DataFrame:
    """Return rows whose reject reason, product name or category differs between two cleanups."""
    compared_columns = ("reason", "product_name", "category")

    def select_for_comparison(tables: CleanTables, alias: str) -> DataFrame:
        all_rows = union_by_name([tables.rejects, tables.lines])
        return all_rows.select("src_row", F.struct(*compared_columns).alias(alias))

    joined = select_for_comparison(old, "old").join(
        select_for_comparison(new, "new"), "src_row", "full"
    )
    return joined.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        "src_row",
        *[
            F.col(side)[name].alias(f"{side}_{name}")
            for name in compared_columns
            for side in ("old", "new")
        ],
    )
