"""Queries that validate the shop database and generate test exports from it."""

from pyspark.sql import DataFrame, SparkSession

from salesift.jobs.loading import write_export
from salesift.plans import defects, shop
from salesift.plans.cleanup import judge
from salesift.plans.staging import stage_export
from salesift.queries.inputs import CUTOFF, open_output_store, load_shop_tables, table
from salesift.sources.scratch import materialize


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key, range and referential integrity violations in the shop database."""
    return shop.check_shop_constraints(load_shop_tables(spark, data_dir))


def one_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order lines, keeping the first per order and product."""
    return shop.deduplicate_order_lines(table(spark, data_dir, "shop_order_lines"))


def flatten_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize orders, customers and products into one priced, numbered row per order line."""
    return shop.flatten_sales(load_shop_tables(spark, data_dir))


def assign_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically pseudonymize each customer's email and location."""
    return shop.pseudonymize_customers(table(spark, data_dir, "shop_customers"))


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the flattened lines as strings and inject defects into known cells."""
    return defects.inject_defects(flatten_sales(spark, data_dir))


def build_test_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a reordered export with known defects and duplicates for testing cleanup rules."""
    export = defects.build_dirty_export(flatten_sales(spark, data_dir))
    return write_export(export, open_output_store(spark, output))["export"]


def defect_recovery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many original values the cleanup recovers from a test export."""
    flat_sales = flatten_sales(spark, data_dir)
    export = materialize(defects.build_dirty_export(flat_sales), "dirty-export")
    staged = stage_export(export, table(spark, data_dir, "product_master"))
    return defects.measure_defect_recovery(flat_sales, judge(staged, CUTOFF))
