"""Staging adds cleaned, typed candidate values to every raw row. No rows are dropped here.

A staged row keeps its raw columns under their original names and gains ``copy_no``,
``ordered_at``, ``line_total``, ``email_recovered``, the columns from ``join_master`` and a
``clean_*`` column for each repaired value.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesift.functions.numbers import line_total, parse_price, parse_quantity
from salesift.functions.reuse import built_once
from salesift.functions.text import (
    blank_to_null,
    normalize_email,
    normalize_status,
    standardize_country,
)
from salesift.functions.times import parse_time
from salesift.operators.consensus import consensus_value, group_consensus
from salesift.operators.duplicates import LANE, number_duplicates
from salesift.operators.joins import lookup_join, semi_join
from salesift.operators.reshape import with_expensive_columns
from salesift.operators.skew import HotKeys, find_hot_key_sets
from salesift.plans.master import join_master
from salesift.schemas import TEXT_COLUMNS

# Exact duplicates always match on these columns, and other rows rarely do. Using them to detect
# hot duplicate groups avoids a second read of the whole export.
_DISCRIMINATING_COLUMNS = ("order_id", "order_date", "sku")


@built_once
def own_email() -> Column:
    """Return the raw row's normalized email, or null if it is missing."""
    return normalize_email(F.col("customer_email"))


def get_order_emails(export: DataFrame) -> DataFrame:
    """Return (order_id, order_email) for orders with one distinct email, counting rejected rows."""
    return group_consensus(export, "order_id", own_email(), "order_email")


def mark_duplicates(export: DataFrame) -> DataFrame:
    """Add ``copy_no``, ``first_copy`` and ``copies``, matching rows on all twelve text columns."""
    return _repartition_by_order(export)[0].drop(LANE)


def stage_export(export: DataFrame, master: DataFrame) -> DataFrame:
    """Stage a full export with a single shuffle.

    Only duplicate detection and email recovery depend on other rows. Duplicates share an order ID,
    so partitioning by order supports both. To avoid skew, hot orders are instead distributed across
    all tasks by their raw values, and their emails come from a separate aggregation.
    """
    df, hot_orders = _repartition_by_order(export)
    # Parse before the second window so later filters can't inline and re-evaluate the expressions.
    df = df.withColumns(_row_level_candidates())

    # Using only first occurrences doesn't change the result, but it stops Spark from reordering
    # the two windows, which would require a second sort.
    candidate_email = F.when(F.col("copy_no") == 1, F.col("own_email"))
    order_email = consensus_value(candidate_email, Window.partitionBy(LANE, "order_id"))
    df = df.withColumn(
        "order_email", F.when(_is_order_colocated(hot_orders), order_email)
    )
    if hot_orders:
        # Safe to broadcast: one row per hot order, and fewer than two per shuffle partition.
        hot_emails = get_order_emails(hot_orders.pick(export)).toDF(
            "order_id", "hot_email"
        )
        df = (
            df.join(F.broadcast(hot_emails), "order_id", "left")
            .withColumn("order_email", F.coalesce("order_email", "hot_email"))
            .drop("hot_email")
        )
    return _finalize_staged_rows(df, master)


def stage_subset(subset: DataFrame, export: DataFrame, master: DataFrame) -> DataFrame:
    """Stage part of an export as :func:`stage_export` would, without shuffling the other rows.

    ``subset`` must include the first occurrence of each of its rows and should be cheap to scan.
    ``copy_no`` counts only the duplicates within ``subset``.
    """
    orders_missing_email = subset.filter(own_email().isNull()).select("order_id")
    emails = get_order_emails(
        semi_join(export, orders_missing_email, spread_by="src_row")
    )
    return stage_with_emails(subset, emails, master)


def stage_with_emails(
    subset: DataFrame, emails: DataFrame, master: DataFrame
) -> DataFrame:
    """Stage rows like :func:`stage_subset`, given ``order_email`` for each order that needs it."""
    numbered = with_expensive_columns(
        mark_duplicates(subset), **_row_level_candidates()
    )
    emails = emails.select("order_id", "order_email")
    return _finalize_staged_rows(
        lookup_join(numbered, emails, "order_id", spread_by="src_row"), master
    )


def stage_rowwise(export: DataFrame, master: DataFrame) -> DataFrame:
    """Stage each row independently, without a shuffle."""
    defaults = {"copy_no": F.lit(1), "order_email": F.lit(None).cast("string")}
    return _finalize_staged_rows(
        with_expensive_columns(export, **_row_level_candidates()).withColumns(defaults),
        master,
    )


def _repartition_by_order(export: DataFrame) -> tuple[DataFrame, HotKeys]:
    """Return the export with duplicates numbered, and the hot orders split across partitions."""
    hot_orders, hot_duplicates = find_hot_key_sets(
        export, ["order_id"], _DISCRIMINATING_COLUMNS
    )
    partition_key = F.when(_is_order_colocated(hot_orders), F.xxhash64("order_id"))
    return (
        number_duplicates(
            export, TEXT_COLUMNS, "src_row", hot=hot_duplicates, lane=partition_key
        ),
        hot_orders,
    )


def _is_order_colocated(hot_orders: HotKeys) -> Column:
    return F.col("order_id").isNotNull() & ~hot_orders.has_row


@built_once
def _row_level_candidates() -> dict[str, Column]:
    """Return expressions for the candidate values that don't depend on other rows."""
    return {
        "ordered_at": parse_time(F.col("order_date")),
        "own_email": own_email(),
        "clean_status": normalize_status(F.col("status")),
        "clean_name": F.trim("customer_name"),
        "clean_country": standardize_country(F.col("country")),
        "clean_city": blank_to_null(F.col("city")),
        "clean_quantity": parse_quantity(F.col("quantity")),
        "clean_price": parse_price(F.col("unit_price")),
    }


def _finalize_staged_rows(df: DataFrame, master: DataFrame) -> DataFrame:
    derived_columns = {
        "clean_email": F.coalesce("own_email", "order_email"),
        "email_recovered": F.col("own_email").isNull()
        & F.col("order_email").isNotNull(),
        "line_total": line_total(F.col("clean_quantity"), F.col("clean_price")),
    }
    return (
        join_master(df, master)
        .withColumns(derived_columns)
        .drop(LANE, "own_email", "order_email")
    )
