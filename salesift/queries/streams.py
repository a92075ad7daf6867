"""Streaming queries that process all available feed data and return the sink table.

When rerun with the same ``output``, they resume from the checkpoint and read only new data.
"""

from pyspark.sql import DataFrame, SparkSession

from salesift.jobs.cleanup import read_clean_tables
from salesift.plans.ledger import get_row_states
from salesift.queries.inputs import CUTOFF, resolve_output_dir, table, table_path
from salesift.streaming import monitoring, revising
from salesift.streaming.runtime import StreamTarget, read_feed


def stream_distinct_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the feed into a table, dropping exact duplicates as they arrive."""
    feed, target = _open_feed_and_target(spark, data_dir, output)
    monitoring.start_dedup_stream(feed, target).awaitTermination()
    return monitoring.read_committed_lines(target)


def stream_daily_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running audit counts per export date."""
    feed, target = _open_feed_and_target(spark, data_dir, output)
    master = table(spark, data_dir, "product_master")
    monitoring.start_daily_audit_stream(feed, master, target, CUTOFF).awaitTermination()
    return target.store.current()["daily_audit"]


def stream_order_conflicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of orders whose current rows have conflicting values."""
    feed, target = _open_feed_and_target(spark, data_dir, output)
    revising.start_order_conflicts_stream(feed, target).awaitTermination()
    return target.store.current()["conflicts"].drop("src_row")


def stream_cleanup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the feed as a stream, updating earlier results, and return each row's state."""
    feed, target = _open_feed_and_target(spark, data_dir, output)
    master = table(spark, data_dir, "product_master")
    revising.start_cleanup_stream(feed, master, target, CUTOFF).awaitTermination()
    return get_row_states(read_clean_tables(target.store.current()))


def stream_monthly_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the monthly KPI report, retracting revenue for cancellations and corrections."""
    feed, target = _open_feed_and_target(spark, data_dir, output)
    master = table(spark, data_dir, "product_master")
    revising.start_cleanup_stream(
        feed, master, target, CUTOFF, monthly=True
    ).awaitTermination()
    return target.store.current()["monthly_kpis"]


def _open_feed_and_target(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[DataFrame, StreamTarget]:
    feed = read_feed(spark, table_path(data_dir, "export_feed"))
    return feed, StreamTarget(spark, resolve_output_dir(spark, output))
