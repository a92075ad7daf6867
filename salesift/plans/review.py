"""Manual review lists for issues that the cleanup detects but must not resolve automatically."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesift.functions.records import alias_columns
from salesift.functions.text import is_blank
from salesift.functions.times import format_iso_minute, parse_time, time_literal
from salesift.operators.components import find_connected_components
from salesift.operators.joins import lookup_join
from salesift.operators.medians import lower_medians
from salesift.operators.rules import all_reject_reasons, first_reject_reason
from salesift.operators.skew import with_group_aggregates
from salesift.plans.cleanup import (
    FUTURE_DATE_REASON,
    clean_lines,
    is_kept,
    is_rejected_as_invalid,
    judge,
    reject_rules,
)
from salesift.plans.staging import own_email, stage_rowwise, stage_subset
from salesift.schemas import TEXT_COLUMNS
from salesift.sources.scratch import materialize

# Each bucket holds at most 10,000 distinct prices, and a million buckets cover the price range.
_PRICE_BUCKET_WIDTH = 100


def build_reject_review_list(
    export: DataFrame, master: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each invalid row's raw values and all reject reasons, so it can be fixed in one pass.

    Cross-row context can make an invalid row valid but never the reverse, so only rows that fail
    row-level validation are shuffled.
    """
    row_level_failures = judge(stage_rowwise(export, master), as_of).filter(~is_kept())
    candidates = materialize(
        row_level_failures.select(*export.columns), "suspects", sparse=True
    )
    reasons = F.col("faults")
    return (
        judge(stage_subset(candidates, export, master), as_of)
        .filter(is_rejected_as_invalid())
        .withColumn("faults", all_reject_reasons(reject_rules(as_of)))
        .select(
            "src_row",
            "reason",
            *alias_columns(
                all_reasons=F.array_join(reasons, " | "), fault_count=F.size(reasons)
            ),
            *TEXT_COLUMNS,
        )
    )


def release_future_rows(
    export: DataFrame, master: DataFrame, as_of: datetime, new_as_of: datetime
) -> DataFrame:
    """Revalidate future-dated rejects against a later cutoff; ``new_reason`` is null if valid."""
    is_future_dated = parse_time(F.col("order_date")) > time_literal(as_of)
    future_rows = materialize(
        export.filter(is_future_dated), "future-rows", sparse=True
    )
    new_reason = first_reject_reason(reject_rules(new_as_of)).alias("new_reason")
    return (
        judge(stage_subset(future_rows, export, master), as_of)
        .filter(F.col("reason") == FUTURE_DATE_REASON)
        .select("src_row", "ordered_at", "line_total", new_reason)
    )


def find_near_duplicate_lines(validated: DataFrame) -> DataFrame:
    """Return clean lines that duplicate an earlier sale apart from formatting.

    Order IDs are compared ignoring case and padding. Timestamps are compared at minute precision
    because the dotted date format has no seconds.
    """
    dedup_keys = [
        "order_id",
        "minute",
        "status",
        "customer_email",
        "sku",
        "quantity",
        "unit_price",
    ]
    lines = clean_lines(validated).withColumns(
        {
            "order_id": F.upper(F.trim("order_id")),
            "minute": format_iso_minute(F.col("ordered_at")),
        }
    )
    lines = materialize(lines.select("src_row", "line_total", *dedup_keys), "sales")
    return (
        with_group_aggregates(lines, dedup_keys, first_src_row=F.min("src_row"))
        .filter(F.col("src_row") != F.col("first_src_row"))
        .select("src_row", "first_src_row", "line_total")
    )


def find_price_outliers(validated: DataFrame, factor: int = 10) -> DataFrame:
    """Return clean lines priced at least ``factor`` times above or below their product's median.

    A misparsed comma produces such outliers. The control total can't detect them because it
    parses prices the same way.
    """
    prices = validated.filter(is_kept()).select(
        "src_row",
        "sku",
        *alias_columns(raw_price=F.col("unit_price"), unit_price=F.col("clean_price")),
    )
    prices = materialize(prices, "prices")
    medians = lower_medians(prices, "sku", "unit_price", _PRICE_BUCKET_WIDTH).toDF(
        "sku", "median_price"
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    medians = materialize(medians.filter(median > 0), "medians")
    return (
        lookup_join(prices, medians, "sku", spread_by="src_row", how="inner")
        .filter((price >= median * factor) | (price * factor <= median))
        .select(*prices.columns, "median_price")
    )


def resolve_customer_identities(export: DataFrame) -> DataFrame:
    """Group emails transitively linked by shared orders; reports still count them separately."""
    order_id = F.col("order_id")
    edges = export.select(
        *alias_columns(
            customer_email=own_email(), order=F.when(~is_blank(order_id), order_id)
        )
    )
    components = find_connected_components(
        edges.dropna(subset="customer_email"), "customer_email", "order"
    )
    return components.toDF("customer_email", "group_email", "group_size")
