"""Queries that incrementally apply feed messages and product updates to stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from salesift.jobs import appending, feed, incremental, loading
from salesift.jobs.cleanup import read_clean_tables
from salesift.plans import ledger, reports
from salesift.plans.feed import split_into_batches
from salesift.plans.ingest import split_into_file_batches
from salesift.plans.master import compare_masters, apply_master_updates
from salesift.queries.inputs import (
    CUTOFF,
    load_export_and_master,
    open_output_store,
    table,
)
from salesift.schemas import TEXT_COLUMNS

_LATER_CUTOFF = datetime(2027, 1, 1)


def master_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert product updates into the stored master and report how each SKU changed."""
    store = open_output_store(spark, output)
    old = loading.load_master(table(spark, data_dir, "product_master"), store)
    new = loading.upsert_master(table(spark, data_dir, "product_updates"), store)
    return compare_masters(old["master"], new["master"])


def reclean_after_master_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reprocess a published cleanup against the updated master and list the changed rows."""
    store = open_output_store(spark, output)
    old = incremental.start_cleanup(
        *load_export_and_master(spark, data_dir), store, CUTOFF
    )
    master = apply_master_updates(
        old["master"], table(spark, data_dir, "product_updates")
    )
    new = incremental.apply_master(master, store)
    return ledger.find_product_changes(read_clean_tables(old), read_clean_tables(new))


def upsert_export_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into a stored copy of the export, keeping each row's latest version."""
    store = open_output_store(spark, output)
    feed.initialize_export(table(spark, data_dir, "sales_export"), store)
    merged = feed.upsert_messages(table(spark, data_dir, "export_feed"), store)
    return merged["export"].select("src_row", "message_id", *TEXT_COLUMNS)


def incremental_cleanup(
    spark: SparkSession, data_dir: str, output: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Publish the cleanup, merge the feed into it in batches, and return each row's state."""
    store = open_output_store(spark, output)
    incremental.start_cleanup(*load_export_and_master(spark, data_dir), store, CUTOFF)
    for batch in split_into_batches(table(spark, data_dir, "export_feed"), deliveries):
        incremental.apply_delivery(batch, store)
    return ledger.get_row_states(read_clean_tables(store.current()))


def restate_monthly_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored monthly KPI report from the feed and list the restated months."""
    store = open_output_store(spark, output)
    export, master = load_export_and_master(spark, data_dir)
    old = incremental.start_cleanup(export, master, store, CUTOFF, monthly=True)
    new = incremental.apply_delivery(table(spark, data_dir, "export_feed"), store)
    return reports.find_restated_months(old["monthly_kpis"], new["monthly_kpis"])


def move_cut_off(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reprocess a published cleanup with a later cutoff and flag the released rows."""
    store = open_output_store(spark, output)
    old = incremental.start_cleanup(
        *load_export_and_master(spark, data_dir), store, CUTOFF
    )
    new = incremental.move_cut_off(_LATER_CUTOFF, store)
    return ledger.flag_released_rows(read_clean_tables(old), read_clean_tables(new))


def append_csv_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Idempotently append the CSV files to a published cleanup and return each row's state."""
    store = open_output_store(spark, output)
    csv_lines = table(spark, data_dir, "export_csv_lines")
    incremental.start_cleanup(*load_export_and_master(spark, data_dir), store, CUTOFF)
    for batch in (*split_into_file_batches(csv_lines, deliveries), csv_lines):
        version = appending.append_csv_lines(batch, store)
    states = ledger.get_row_states(
        read_clean_tables(version), ("customer_email", "line_total")
    )
    return version["origins"].join(states, "src_row", "right")
