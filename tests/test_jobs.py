"""Test batch job outputs and the constraint checks that block publishing."""

import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesift import schemas
from salesift.jobs import cleanup, full_run, loading, strict
from salesift.operators.constraints import ConstraintViolation
from salesift.plans.ingest import HEADER
from salesift.sources.store import Store
from tests.awkward_tables import make_single_defect_rows, product_updates
from tests.support import (
    AS_OF,
    PRODUCTS,
    bag,
    make_export_df,
    make_df,
    make_clean_line,
    make_master_df,
    physical_plan,
    raw_row,
)


def test_raw_tables_equal_their_inputs(spark, store):
    export_df = make_export_df(spark, make_single_defect_rows())
    master_df = make_master_df(spark)
    raw = loading.load_raw_tables(export_df, master_df, store)
    assert (bag(raw["export"]), bag(raw["master"])) == (bag(export_df), bag(master_df))


def test_inputs_with_key_violations_are_not_loaded(spark, store):
    export_df = make_export_df(spark, [raw_row(1), raw_row(1), raw_row(None)])
    master_df = make_master_df(spark, [*PRODUCTS, PRODUCTS[0] | {"category": None}])
    with pytest.raises(ConstraintViolation) as exc_info:
        loading.load_raw_tables(export_df, master_df, store)
    violated_constraints = [
        "export_key",
        "export_not_null",
        "master_key",
        "master_not_null",
    ]
    assert exc_info.value.violations == dict.fromkeys(violated_constraints, 1)
    assert store.is_empty()


def test_malformed_lines_are_quarantined_unchanged(spark, store):
    lines = [
        ("a.csv", 0, HEADER),
        ("a.csv", 200, "," * 11),
        ("a.csv", 300, "cut,short\r"),
    ]
    ingested = loading.ingest_csv_lines(
        make_df(spark, lines, schemas.FILE_LINES), store
    )
    assert ingested["quarantine"].collect() == [lines[2]]
    assert ingested["export"].select("src_row", "byte_offset").collect() == [(1, 200)]


def test_master_upsert_quarantines_incomplete_rows_and_is_idempotent(spark, store):
    updates_df = make_df(spark, product_updates(), schemas.MASTER_UPDATES)
    loading.load_master(make_master_df(spark), store)
    first_run = loading.upsert_master(updates_df, store)
    second_run = loading.upsert_master(updates_df, store)
    assert set(bag(first_run["quarantine"].select("update_id"))) == {(3,), (8,)}
    assert bag(first_run["master"]) == bag(second_run["master"])


def test_cleanup_with_key_violation_keeps_previous_version(spark, store):
    export_df = make_export_df(spark, [raw_row(1)])
    cleanup.run_cleanup(export_df, make_master_df(spark), store, AS_OF)
    with pytest.raises(ConstraintViolation, match="master_key"):
        cleanup.run_cleanup(
            export_df, make_master_df(spark, PRODUCTS * 2), store, datetime(2030, 1, 1)
        )
    assert (
        store.current()["lines"].count(),
        cleanup.get_cutoff_time(store.current()),
    ) == (1, AS_OF)


@pytest.mark.parametrize(
    ("rows", "products", "broken"),
    [
        ([raw_row(1), raw_row(1, quantity="0")], PRODUCTS, "export_key"),
        ([raw_row(None)], PRODUCTS, "export_not_null"),
        ([raw_row(1)], [*PRODUCTS, PRODUCTS[1]], "master_key"),
        ([raw_row(1)], [PRODUCTS[0] | {"list_price": None}], "master_not_null"),
    ],
)
def test_jobs_write_nothing_when_inputs_violate_constraints(
    spark, store, tmp_path, rows, products, broken
):
    inputs = make_export_df(spark, rows), make_master_df(spark, products)
    destinations = {
        full_run.run_all: [str(tmp_path / "run")],
        full_run.run_audit: [],
        cleanup.run_cleanup: [store],
        strict.run_strict_cleanup: [store],
    }
    for job, destination in destinations.items():
        with pytest.raises(ConstraintViolation) as exc_info:
            job(*inputs, *destination, AS_OF)
        assert exc_info.value.violations == {broken: 1}
    assert list(tmp_path.iterdir()) == []


def test_strict_cleanup_publishes_only_when_all_checks_pass(spark, store, monkeypatch):
    rows = [
        raw_row(1),
        raw_row(2, order_id="ORD-1", status="PAID"),
        raw_row(3, unit_price="1.005"),
    ]
    rows += [raw_row(4), raw_row(5, order_id="ORD-4", status="new")]
    args = (make_export_df(spark, rows), make_master_df(spark), store, AS_OF)
    published = strict.run_strict_cleanup(*args)
    failed_checks = {2: 3, 3: 10, 4: 8, 5: 8}
    assert dict(published["rejects"].collect()) == {
        n: f"failed check {failed_checks[n]}" for n in failed_checks
    }
    assert bag(published["verification"].select("result")) == {("PASS",): 11}

    monkeypatch.setattr(strict, "hold_back_failures", lambda outcomes_df: outcomes_df)
    with pytest.raises(ConstraintViolation, match="no duplicate lines"):
        strict.run_strict_cleanup(*args)
    assert store.current() == published


def test_lines_partitioned_by_month_support_partition_pruning(spark, store):
    export_df = make_export_df(
        spark, [raw_row(1), raw_row(2, order_date="09.04.2025 08:00")]
    )
    lines_df = cleanup.run_cleanup(
        export_df, make_master_df(spark), store, AS_OF, by_month=True
    )["lines"]
    march_df = lines_df.filter("month = DATE '2025-03-01'")
    assert re.search(
        r"PartitionFilters: \[.*month#\d+ = 2025-03-01", physical_plan(march_df)
    )
    assert [row.asDict() for row in march_df.drop("month").collect()] == [
        make_clean_line(1)
    ]
    assert lines_df.count() == 2


def test_invalid_values_are_caught_before_publishing(spark, store):
    master_df = make_master_df(spark)
    outcomes_df = cleanup.compute_outcomes(
        make_export_df(spark, [raw_row(1)]), master_df, AS_OF
    )
    invalid_values = {
        "status": "lost",
        "quantity": 0,
        "unit_price": Decimal(-1),
        "sku": "?",
    }
    invalid_df = outcomes_df.withColumns(
        {name: F.lit(value) for name, value in invalid_values.items()}
    )
    invalid_df = invalid_df.withColumn("country", F.lit(None).cast("string"))
    with pytest.raises(ConstraintViolation) as exc_info:
        cleanup.write_clean_tables(store.draft(), invalid_df, master_df)
    assert set(exc_info.value.violations) == {
        "lines_not_null",
        "status_domain",
        "quantity_positive",
        "price_not_negative",
        "line_total_derived",
        "sku_reference",
    }


def test_failed_full_run_completes_on_retry(spark, tmp_path, monkeypatch):
    near_duplicate = raw_row(2, order_id="ORD-1", status="PAID")
    export_df = make_export_df(spark, [raw_row(1), near_duplicate, raw_row(3, sku="?")])
    args = (export_df, make_master_df(spark), str(tmp_path), AS_OF)

    def crash(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="made-up failure"
    ):
        patched.setattr(full_run, "verification_report", crash)
        full_run.run_all(*args)
    assert Store(spark, str(tmp_path / "reports")).is_empty()

    run = full_run.run_all(*args)
    findings_df = (
        run.audit["audit"]
        .filter("rows_affected > 0")
        .select("check_no", "rows_affected")
    )
    assert dict(findings_df.collect()) == {1: 3, 7: 1, 13: 1}
    assert [table.count() for table in cleanup.read_clean_tables(run.clean)] == [
        2,
        1,
        1,
    ]
    assert run.reports.settings["clean_version"] == run.clean.number
    failed_checks_df = (
        run.reports["verification"].filter("result = 'FAIL'").select("check_no")
    )
    assert failed_checks_df.collect() == [(3,)]
    assert run.reports["summary"].filter("metric = 'rejected rows'").first().value == 1
    assert run.reports["headline"].filter("position = 1").first().value == 40
    assert spark.sql("SELECT revenue FROM monthly_kpis").collect() == [(40,)]
