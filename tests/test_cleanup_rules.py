"""Test the audit and cleanup business rules against hand-written expected results."""

from decimal import Decimal

from pyspark.sql import functions as F

from salesift.operators.rules import RejectRule
from salesift.plans import audit, cleanup
from salesift.plans.staging import stage_export, stage_subset
from tests.awkward_tables import make_edge_case_tables
from tests.support import (
    AS_OF,
    bag,
    make_export_df,
    make_clean_line,
    make_master_df,
    raw_row,
)

MISSING_EMAIL_REASON = "customer email missing, not recoverable from the order"


def validate_raw_rows(spark, *rows, extra_rules=()):
    return cleanup.judge(
        stage_export(make_export_df(spark, rows), make_master_df(spark)),
        AS_OF,
        extra_rules,
    )


def get_reject_reasons(spark, *rows, **options):
    return dict(
        validate_raw_rows(spark, *rows, **options).select("src_row", "reason").collect()
    )


def test_valid_row_is_kept_without_a_change_log_entry(spark):
    validated_df = validate_raw_rows(spark, raw_row(1))
    assert [row.asDict() for row in cleanup.clean_lines(validated_df).collect()] == [
        make_clean_line(1)
    ]
    assert cleanup.change_log(validated_df).isEmpty()


def test_first_failed_rule_determines_reject_reason(spark):
    cases = [
        ("order date in the future", {"order_date": "2026-10-01 00:00:01"}),
        ("SKU not in product master", {"sku": "sku-1"}),
        ("quantity missing or not positive", {"quantity": "0"}),
        ("unit price not numeric", {"unit_price": "free"}),
        ("status not recognized", {"status": "lost"}),
        ("country not recognized", {"country": "France"}),
        (MISSING_EMAIL_REASON, {"customer_email": " "}),
        ("status not recognized", {"status": None}),
        ("line total out of range", {"quantity": "2000000000"}),
        ("order id missing", {"order_id": None}),
        (None, {"order_date": "2026-10-01 00:00:00"}),
    ]
    rows, cumulative_overrides = [], {}
    for src_row, (_, overrides) in reversed(list(enumerate(cases))):
        cumulative_overrides |= overrides
        rows.append(raw_row(src_row, **cumulative_overrides))
    assert get_reject_reasons(spark, *rows) == {
        src_row: reason for src_row, (reason, _) in enumerate(cases)
    }


def test_only_rows_with_identical_raw_values_are_duplicates(spark):
    shared_values = {"order_id": "A", "city": None}
    assert get_reject_reasons(
        spark,
        raw_row(9, **shared_values),
        raw_row(2, **shared_values),
        raw_row(3, **shared_values, status="Paid"),
        raw_row(4, order_id="A", city=""),
        raw_row(5, **shared_values, order_date="n/a"),
        raw_row(6, **shared_values, order_date="n/a"),
    ) == {
        **dict.fromkeys([2, 3, 4]),
        5: "order date not parseable",
        6: cleanup.DUPLICATE_REASON,
        9: cleanup.DUPLICATE_REASON,
    }


def test_missing_email_is_filled_only_when_order_has_one_distinct_email(spark):
    validated_df = validate_raw_rows(
        spark,
        raw_row(1, order_id="rejected lender", customer_email=""),
        raw_row(
            2,
            order_id="rejected lender",
            customer_email="BO@example.com ",
            quantity="0",
        ),
        raw_row(3, order_id="disputed", customer_email=None),
        raw_row(4, order_id="disputed"),
        raw_row(5, order_id="disputed", customer_email="bo@example.com"),
        raw_row(6, order_id=None, customer_email=""),
        raw_row(7, order_id=None),
    )
    missing_email_df = validated_df.filter("src_row IN (1, 3, 6)").select(
        "src_row", "clean_email", "reason"
    )
    assert set(bag(missing_email_df)) == {
        (1, "bo@example.com", None),
        (3, None, MISSING_EMAIL_REASON),
        (6, None, MISSING_EMAIL_REASON),
    }


def test_logs_all_corrections_except_customer_name(spark):
    corrections = {
        "status": ("CANCELED ", "cancelled", "trim, lowercase, canceled -> cancelled"),
        "customer_email": ("Ada@example.com", "ada@example.com", "trim, lowercase"),
        "country": ("pl", "Poland", "mapped to standard country name"),
        "city": (" ", None, "blank converted to NULL"),
        "order_date": (
            "04.03.2025 10:20",
            "2025-03-04 10:20:00",
            "converted to ISO timestamp",
        ),
        "unit_price": ("12.5", "12.50", "removed currency symbol / decimal comma"),
        "product_name": (None, "Kettle", "replaced with product master name"),
        "category": ("Garden", "Kitchen", "filled from product master"),
    }
    raw_values = {column: old for column, (old, _, _) in corrections.items()}
    validated_df = validate_raw_rows(
        spark,
        raw_row(1, customer_name=" Ada ", **raw_values),
        raw_row(2, sku="?", **raw_values),
    )
    expected_entries = {(1, column, *entry) for column, entry in corrections.items()}
    assert set(bag(cleanup.change_log(validated_df))) == expected_entries
    clean_df = cleanup.clean_lines(validated_df).select("customer_name", "line_total")
    assert clean_df.collect() == [("Ada", Decimal("25.00"))]


def test_extra_rules_apply_after_standard_rules(spark):
    bulk_rule = RejectRule("bulk order", F.col("clean_quantity") > 100)
    rows = [
        raw_row(1),
        raw_row(2, quantity="101"),
        raw_row(3, quantity="101", country="?"),
    ]
    assert get_reject_reasons(spark, *rows, extra_rules=[bulk_rule]) == {
        1: None,
        2: "bulk order",
        3: "country not recognized",
    }


def test_nulls_fail_only_some_audit_checks(spark):
    nulls = {column: None for column in raw_row(1) if column != "src_row"}
    export_df = make_export_df(
        spark, [raw_row(1, **nulls), raw_row(2, quantity="3000000000")]
    )
    failed_checks_df = audit.audit_row_flags(export_df, make_master_df(spark), AS_OF)
    assert set(bag(failed_checks_df)) == {
        (1, check) for check in (3, 5, 6, 7, 8, 11, 12, 13, 15)
    }


def test_stage_subset_matches_filtered_full_staging(spark):
    export_df = make_export_df(spark, make_edge_case_tables()["sales_export"])
    master_df = make_master_df(spark)
    is_email_missing = F.coalesce("customer_email", F.lit("")) == ""
    expected_df = stage_export(export_df, master_df).filter(is_email_missing)
    actual_df = stage_subset(export_df.filter(is_email_missing), export_df, master_df)
    assert bag(actual_df.select(expected_df.columns)) == bag(expected_df)
