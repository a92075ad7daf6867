"""Queries that flag records for manual review without applying corrections."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from salesift.models import categories, linkage
from salesift.plans import master, review
from salesift.queries.inputs import (
    CUTOFF,
    load_export_and_master,
    load_validated_export,
    open_output_store,
    table,
)

_NEXT_CUTOFF = datetime(2027, 1, 1)


def reject_review_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each invalid row with its raw values and all of its validation errors."""
    draft = open_output_store(spark, output).draft()
    draft.write(
        review_list=review.build_reject_review_list(
            *load_export_and_master(spark, data_dir), CUTOFF
        )
    )
    return draft.publish()["review_list"]


def release_future_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the outcome of future-dated rows when the cutoff advances by one quarter."""
    return review.release_future_rows(
        *load_export_and_master(spark, data_dir), CUTOFF, _NEXT_CUTOFF
    )


def near_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted lines that duplicate a sale with different spelling or formatting."""
    return review.find_near_duplicate_lines(load_validated_export(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accepted prices that differ from their product's median by a factor of ten."""
    return review.find_price_outliers(load_validated_export(spark, data_dir))


def suggest_sku_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest match in the product master for each unknown SKU."""
    return master.suggest_sku_matches(*load_export_and_master(spark, data_dir))


def suggest_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each product sold under an unknown SKU."""
    return categories.suggest_category(*load_export_and_master(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer identities by grouping emails linked through shared orders."""
    return review.resolve_customer_identities(table(spark, data_dir, "sales_export"))


def link_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match variants of a customer's name, email and city using a record linkage model."""
    return linkage.link_similar_customers(table(spark, data_dir, "sales_export"))
