"""Data ingestion queries."""

from pyspark.sql import DataFrame, SparkSession

from salesift.jobs import loading
from salesift.plans import ingest, ledger
from salesift.queries.inputs import load_export_and_master, open_output_store, table


def load_raw_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the export and product master into raw tables and return the load counts."""
    raw = loading.load_raw_tables(
        *load_export_and_master(spark, data_dir), open_output_store(spark, output)
    )
    return ledger.summarize_load(raw["export"], raw["master"])


def ingest_export_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw CSV lines into an export with row numbers, quarantining malformed lines."""
    csv_lines = table(spark, data_dir, "export_csv_lines")
    return loading.ingest_csv_lines(csv_lines, open_output_store(spark, output))[
        "export"
    ]


def csv_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the line counts of each source CSV file."""
    return ingest.summarize_files(table(spark, data_dir, "export_csv_lines"))


def csv_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the export as CSV files and read it back."""
    export = table(spark, data_dir, "sales_export")
    return loading.write_export(export, open_output_store(spark, output), "csv")[
        "export"
    ]
