"""Cutoff timestamp, input loaders and output helpers shared by the queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from salesift import schemas
from salesift.plans.cleanup import CleanTables, judge
from salesift.plans.reports import filter_valid_sales
from salesift.plans.shop import ShopTables
from salesift.plans.staging import stage_export
from salesift.sources.scratch import create_scratch_folder
from salesift.sources.store import Store
from salesift.sources.tables import read_table

# Orders after this time are future-dated. It is fixed so results don't depend on the run date.
CUTOFF = datetime(2026, 10, 1)

INPUT_SCHEMAS = {
    "sales_export": schemas.EXPORT,
    "export_feed": schemas.FEED,
    "export_csv_lines": schemas.FILE_LINES,
    "product_master": schemas.MASTER,
    "product_updates": schemas.MASTER_UPDATES,
    "archive_export": schemas.EXPORT,
    "archive_lines": schemas.LINES,
    "archive_rejects": schemas.REJECTS,
    "archive_changes": schemas.CHANGES,
    "shop_customers": schemas.SHOP_CUSTOMERS,
    "shop_orders": schemas.SHOP_ORDERS,
    "shop_order_lines": schemas.SHOP_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name), INPUT_SCHEMAS[name])


def load_export_and_master(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "sales_export"), table(
        spark, data_dir, "product_master"
    )


def load_validated_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return judge(stage_export(*load_export_and_master(spark, data_dir)), CUTOFF)


def load_archive(spark: SparkSession, data_dir: str) -> CleanTables:
    return CleanTables(
        *(table(spark, data_dir, f"archive_{name}") for name in CleanTables._fields)
    )


def load_archived_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_sales(table(spark, data_dir, "archive_lines"))


def load_shop_tables(spark: SparkSession, data_dir: str) -> ShopTables:
    table_names = (
        "shop_order_lines",
        "shop_orders",
        "shop_customers",
        "product_master",
    )
    return ShopTables(*(table(spark, data_dir, name) for name in table_names))


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    return output or create_scratch_folder(spark, "output")


def open_output_store(spark: SparkSession, output: str | None) -> Store:
    return Store(spark, resolve_output_dir(spark, output))
