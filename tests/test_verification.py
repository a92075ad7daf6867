"""Run verification against corrupted tables to confirm that every check can fail."""

from datetime import datetime
from decimal import Decimal

import pytest

from salesift import schemas
from salesift.plans.cleanup import CleanTables
from salesift.plans.verification import verification_report
from tests.support import (
    AS_OF,
    make_export_df,
    make_df,
    make_clean_line,
    make_master_df,
    raw_row,
    run_concurrently,
)

FIRST_LINE = make_clean_line(1)
SECOND_LINE = make_clean_line(2, order_id="ORD-1", quantity=1, unit_price="20.00")
VALID_TABLES = {
    "export": [
        raw_row(1, status="Paid"),
        raw_row(2, order_id="ORD-1", quantity="1", unit_price="20.00"),
        raw_row(3, quantity="0"),
    ],
    "lines": [FIRST_LINE, SECOND_LINE],
    "rejects": [(3, "quantity missing or not positive")],
    "changes": [
        (1, "status", "Paid", "paid", "trim, lowercase, canceled -> cancelled")
    ],
}


def override_both_lines(**overrides):
    return {"lines": [FIRST_LINE | overrides, SECOND_LINE | overrides]}


CORRUPTION_CASES = {
    "none": ({}, {}),
    "reject deleted": ({"rejects": []}, {1: 1}),
    "clean row also rejected": ({"rejects": [(1, "?")]}, {2: 1}),
    "sale stored twice": ({"lines": [FIRST_LINE, FIRST_LINE | {"src_row": 2}]}, {3: 1}),
    "upper-case email": (override_both_lines(customer_email="ADA@example.com"), {4: 2}),
    "country code": (override_both_lines(country="PL"), {5: 2}),
    "future order": (
        override_both_lines(ordered_at=datetime(2026, 10, 1, 0, 0, 1)),
        {6: 2},
    ),
    "other name and category": (
        override_both_lines(product_name="?", category="?"),
        {7: 2},
    ),
    "one line's status": (
        {"lines": [FIRST_LINE, SECOND_LINE | {"status": "new"}]},
        {8: 1},
    ),
    "entry for a rejected row": ({"changes": [(3, "city", "", None, "?")] * 2}, {9: 2}),
    "a cent less": (
        {"lines": [FIRST_LINE, SECOND_LINE | {"line_total": Decimal("19.99")}]},
        {10: Decimal("0.01")},
    ),
    "price finer than cents": (
        {"export": [raw_row(1, unit_price="10,004"), *VALID_TABLES["export"][1:]]},
        {10: Decimal("0.008")},
    ),
    "no lines": ({"lines": [], "changes": []}, {1: 2, 10: None, 11: None}),
}


@pytest.fixture(scope="module")
def reports(spark):
    def run_verification(case):
        tables = VALID_TABLES | CORRUPTION_CASES[case][0]
        clean_tables = CleanTables(
            make_df(spark, tables["lines"], schemas.LINES),
            make_df(spark, tables["rejects"], schemas.REJECTS),
            make_df(spark, tables["changes"], schemas.CHANGES),
        )
        export_df = make_export_df(spark, tables["export"])
        return verification_report(
            export_df, clean_tables, make_master_df(spark), AS_OF
        ).collect()

    return run_concurrently(run_verification, CORRUPTION_CASES)


@pytest.mark.parametrize("case", CORRUPTION_CASES)
def test_corruption_fails_only_expected_checks(reports, case):
    checks = reports[case].result()
    assert [check.check_no for check in checks] == list(range(1, 12))
    failed = {
        check.check_no: check.violations for check in checks if check.result == "FAIL"
    }
    assert failed == CORRUPTION_CASES[case][1]
