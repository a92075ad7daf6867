"""Check physical plan properties that affect performance on a large cluster."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesift.queries.catalog import QUERIES
from salesift.schemas import TEXT_COLUMNS
from salesift.sources.scratch import materialize
from tests.support import file_scans, largest_partition_share, physical_plan, recording


def collect_query_plans(build_query):
    """Return the physical plans of a query's intermediate steps and final result as one string."""
    with recording() as plans:
        plans.append(physical_plan(build_query()))
    return "\n".join(plans)


@pytest.fixture
def plan_of(spark, input_folders):
    return lambda name: collect_query_plans(
        lambda: QUERIES[name](spark, input_folders["sample"])
    )


def test_collected_plans_include_materialized_steps(spark):
    numbered_df = spark.range(9).withColumn(
        "number", F.row_number().over(Window.orderBy("id"))
    )
    assert "SinglePartition" in collect_query_plans(
        lambda: materialize(numbered_df, "numbered")
    )


def test_hot_key_handling_adds_only_column_pruned_or_filtered_scans(
    cluster_like, input_folders
):
    with recording(file_scans) as scans_by_step:
        lines_df = QUERIES["clean_lines"](cluster_like, input_folders["skewed"])
    sample_scan, *_ = scans_by_step[0]
    assert sample_scan[0] == {"order_id", "order_date", "sku"}
    assert sum(columns >= set(TEXT_COLUMNS) for columns, _ in file_scans(lines_df)) == 1
    assert "ORD-TILL" in " ".join(
        re.findall("PushedFilters: .*", physical_plan(lines_df))
    )


def test_full_run_scans_published_lines_eight_times(spark, input_folders):
    with recording(file_scans) as scans_by_step:
        QUERIES["export_to_reports"](spark, input_folders["sample"])
    assert (
        sum("/data/lines-" in paths for scans in scans_by_step for _, paths in scans)
        == 8
    )


@pytest.mark.parametrize(
    "name", ["clean_lines", "reject_rows", "change_log", "audit_row_flags"]
)
def test_export_is_scanned_shuffled_and_sorted_once(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan parquet [src_row") == 1
    assert len(re.findall(r"\bExchange", plan)) == 1
    assert len(re.findall(r"\bSort \[", plan)) == 1


@pytest.mark.parametrize(
    "name", ["parse_timestamps", "parse_amounts", "verify_line_values"]
)
def test_row_level_queries_do_not_shuffle(plan_of, name):
    assert not re.search(r"\bExchange", plan_of(name))


@pytest.mark.parametrize(
    "name", ["flatten_sales", "build_test_export", "csv_file_ledger"]
)
def test_row_numbering_avoids_single_partition_exchange(plan_of, name):
    assert "SinglePartition" not in plan_of(name)


def test_reports_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("category_sales")
    (scan_output,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    columns = set(re.findall(r"(\w+)#", scan_output))
    assert columns == {"order_id", "status", "category", "quantity", "line_total"}
    assert "Not(EqualTo(status,cancelled))" in plan


def test_master_above_broadcast_threshold_is_not_broadcast(
    cluster_like, input_folders, plan_of
):
    assert "BroadcastHashJoin" in plan_of("verify_line_values")
    result_df = QUERIES["verify_line_values"](cluster_like, input_folders["sample"])
    assert "Broadcast" not in physical_plan(result_df)


@pytest.mark.parametrize("order_id", ["ORD-COPIED", "ORD-TILL"])
def test_staging_spreads_hot_order_across_partitions(
    cluster_like, input_folders, order_id
):
    staged_df = QUERIES["stage_candidates"](cluster_like, input_folders["skewed"])
    assert (
        largest_partition_share(staged_df.filter(staged_df.order_id == order_id)) < 0.5
    )
