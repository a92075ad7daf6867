"""Test that approximate queries stay within their error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from salesift.plans.audit import sampled_audit
from salesift.queries import audit, expected, reports
from salesift.queries.inputs import load_export_and_master
from salesift.schemas import TEXT_COLUMNS
from tests.support import AS_OF, bag, read_rows, run_sql


@pytest.fixture(params=["larger sample", "skewed", "empty"])
def data_dir(request, input_folders):
    return input_folders[request.param]


def read_non_cancelled_lines(data_dir):
    return [
        row
        for row in read_rows(data_dir, "archive_lines")
        if row["status"] != "cancelled"
    ]


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    rows_by_period = defaultdict(list)
    for row in read_non_cancelled_lines(data_dir):
        for period in (f"{row['ordered_at']:%Y-%m}", f"{row['ordered_at']:%Y}", "all"):
            rows_by_period[period].append(row)
    estimates = reports.approx_customer_counts(spark, data_dir).collect()
    assert {e.period: e.line_count for e in estimates} == {
        p: len(v) for p, v in rows_by_period.items()
    }
    for estimate in estimates:
        for metric, column in (("customers", "customer_email"), ("orders", "order_id")):
            exact = len({row[column] for row in rows_by_period[estimate.period]})
            assert estimate[metric] == pytest.approx(exact, rel=0.05, abs=2)


def test_quantiles_are_actual_order_values_within_one_percent_rank_error(
    spark, data_dir
):
    order_totals = defaultdict(Counter)
    for row in read_non_cancelled_lines(data_dir):
        order_totals[row["country"]][row["order_id"]] += row["line_total"]
    estimates = reports.approx_order_value_quantiles(spark, data_dir).collect()
    assert Counter(estimate.country for estimate in estimates) == dict.fromkeys(
        order_totals, 5
    )
    for country, percentile, count, value in estimates:
        values = sorted(order_totals[country].values())
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        tolerance = 0.01 * count + 1
        assert count == len(values)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_reports_all_frequent_values_and_no_rare_values(spark, data_dir):
    rows = read_rows(data_dir, "sales_export")
    exact_counts = Counter(
        (c, row[c]) for row in rows for c in TEXT_COLUMNS if row[c] is not None
    )
    estimates = audit.approx_frequent_values(spark, data_dir).collect()
    approx_counts = {(column, value): count for column, value, count in estimates}
    assert set(approx_counts) >= {
        key for key, count in exact_counts.items() if count >= 0.01 * len(rows)
    }
    for key, estimate in approx_counts.items():
        assert exact_counts[key] >= 0.005 * len(rows)
        assert abs(estimate - exact_counts[key]) <= 0.005 * len(rows)


def test_sampled_audit_is_within_sampling_error(spark, data_dir):
    report = run_sql(expected.sql("audit_report"), data_dir).to_pylist()
    exact_counts = {row["check_no"]: row["rows_affected"] for row in report}
    total_rows = exact_counts[1]
    estimates = audit.sampled_audit(spark, data_dir).collect()
    assert [estimate.check_no for estimate in estimates] == list(range(3, 16))
    for check_no, sample_size, estimate in estimates:
        assert abs(sample_size - total_rows / 10) <= 1.5 * math.sqrt(total_rows) + 1
        if sample_size == 0:
            assert estimate is None
        else:
            rate = exact_counts[check_no] / total_rows
            assert (
                abs(estimate - rate)
                <= 5 * math.sqrt(rate * (1 - rate) / sample_size) + 5 / sample_size
            )


def test_sample_is_independent_of_partitioning(spark, input_folders):
    export_df, master_df = load_export_and_master(spark, input_folders["sample"])
    repartitioned_audit_df = sampled_audit(
        export_df.repartition(3, "sku"), master_df, AS_OF
    )
    assert bag(repartitioned_audit_df) == bag(
        sampled_audit(export_df, master_df, AS_OF)
    )
