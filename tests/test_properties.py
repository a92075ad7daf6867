"""Check cleanup invariants on randomly generated, deliberately corrupted exports."""

import random

import pytest
from pyspark.sql import functions as F

from salesift.functions.records import alias_columns
from salesift.jobs.cleanup import compute_outcomes
from salesift.plans import defects, verification
from salesift.plans.cleanup import (
    DUPLICATE_REASON,
    format_export_columns,
    check_cleanup_constraints,
    judge,
    split_outcomes,
)
from salesift.plans.shop import flatten_sales
from salesift.plans.staging import stage_export
from salesift.queries.inputs import load_shop_tables
from tests.awkward_tables import make_random_dirty_values
from tests.support import AS_OF, bag, make_export_df, make_master_df, raw_row


def clean_export(export):
    return split_outcomes(
        compute_outcomes(export, make_master_df(export.sparkSession), AS_OF)
    )


@pytest.fixture(scope="module")
def export(spark):
    """Build an export from many small batches of dirty rows, each with its own order IDs."""
    rng = random.Random(7)
    rows = [
        raw_row(row_number, **make_random_dirty_values(rng))
        for row_number in range(5000)
    ]
    for row in rows:
        if row["order_id"]:
            row["order_id"] += f"/{row['src_row'] // 200}"
    return make_export_df(spark, rows)


@pytest.fixture(scope="module")
def tables(export):
    return clean_export(export)


def test_every_row_is_accounted_for_exactly_once(export, tables):
    assert min(df.count() for df in tables) > 500
    assert verification.find_unreconciled_rows(export, tables).isEmpty()


def test_change_log_reconciles_raw_and_clean_values(export, tables):
    assert verification.find_change_log_mismatches(
        export, tables.lines, tables.changes
    ).isEmpty()


def test_cleanup_output_satisfies_constraints(spark, tables):
    assert (
        check_cleanup_constraints(tables, make_master_df(spark))
        .filter("violations > 0")
        .isEmpty()
    )


def test_cleanup_is_independent_of_input_order_and_partitioning(export, tables):
    reordered_df = export.repartition(5, "city").sortWithinPartitions(F.desc("src_row"))
    assert list(map(bag, clean_export(reordered_df))) == list(map(bag, tables))


def test_recleaning_clean_lines_changes_no_values(tables):
    recleaned = clean_export(
        tables.lines.select("src_row", *alias_columns(**format_export_columns()))
    )
    assert recleaned.changes.isEmpty()
    assert set(bag(recleaned.rejects.select("reason"))) <= {(DUPLICATE_REASON,)}


def test_injected_defects_are_repaired_except_for_lost_seconds_and_cities(
    spark, input_folders
):
    shop = load_shop_tables(spark, input_folders["larger sample"])
    flat_df = flatten_sales(shop)
    validated_df = judge(
        stage_export(defects.build_dirty_export(flat_df), shop.master), AS_OF
    )
    unrecovered_df = defects.measure_defect_recovery(flat_df, validated_df).filter(
        "different_rows > 0"
    )
    assert {row.column_name for row in unrecovered_df.collect()} == {
        "ordered_at",
        "city",
    }
