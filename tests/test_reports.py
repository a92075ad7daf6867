"""Check report edge cases against manually calculated values."""

from datetime import date, datetime
from decimal import Decimal
from itertools import count

from pyspark.sql import functions as F

from salesift import schemas
from salesift.jobs.cleanup import run_cleanup
from salesift.jobs.incremental import start_cleanup
from salesift.jobs.reporting import publish_report_schema, register_reports
from salesift.plans import reports
from salesift.queries.inputs import table
from salesift.sources.store import Store
from tests.support import (
    AS_OF,
    bag,
    make_export_df,
    make_df,
    make_clean_line,
    make_master_df,
    raw_row,
)


def create_valid_sales_df(spark, lines):
    return reports.filter_valid_sales(make_df(spark, lines, schemas.LINES))


def test_growth_skips_missing_months_and_is_null_after_zero_revenue(spark):
    price_by_month = {1: "10.00", 4: "12.34", 5: "0.00", 6: "5.00"}
    lines = [
        make_clean_line(m, unit_price=p, ordered_at=datetime(2025, m, 9))
        for m, p in price_by_month.items()
    ]
    lines.append(
        make_clean_line(2, status="cancelled", ordered_at=datetime(2025, 2, 9))
    )
    growth_df = reports.monthly_kpis(create_valid_sales_df(spark, lines)).select(
        "month", "mom_growth_pct"
    )
    assert dict(growth_df.collect()) == {
        date(2025, 1, 1): None,
        date(2025, 4, 1): Decimal("23.4"),
        date(2025, 5, 1): Decimal("-100.0"),
        date(2025, 6, 1): None,
    }


def test_average_order_value_rounds_half_up(spark):
    lines = [
        make_clean_line(n, quantity=1, unit_price="1.00" if n else "2.00")
        for n in range(200)
    ]
    assert reports.country_sales(
        create_valid_sales_df(spark, lines)
    ).first().avg_order_value == Decimal("1.01")


def test_products_with_equal_revenue_share_a_rank(spark):
    lines = [
        make_clean_line(1, sku="A"),
        make_clean_line(2, sku="B"),
        make_clean_line(3, sku="C", quantity=1),
    ]
    ranking_df = reports.product_ranking(create_valid_sales_df(spark, lines))
    result_df = ranking_df.select("sku", "rank_in_category", "share_of_category_pct")
    assert sorted(result_df.collect()) == [("A", 1, 40), ("B", 1, 40), ("C", 2, 20)]


def test_segments_change_after_one_and_after_five_orders(spark):
    row_numbers = count()
    lines = [
        make_clean_line(next(row_numbers), customer_email=str(n))
        for n in (1, 2, 5, 6)
        for _ in range(n)
    ]
    lines.append(
        make_clean_line(next(row_numbers), customer_email="gone", status="cancelled")
    )
    segments_df = reports.customer_summary(create_valid_sales_df(spark, lines)).select(
        "customer_email", "segment"
    )
    assert dict(segments_df.collect()) == {
        "1": "1 one-time",
        "2": "2 repeat (2-5 orders)",
        "5": "2 repeat (2-5 orders)",
        "6": "3 loyal (6+ orders)",
    }


def test_register_reports_replaces_existing_views(spark):
    session = spark.newSession()
    register_reports(make_df(session, [make_clean_line(1)], schemas.LINES))
    register_reports(
        make_df(session, [make_clean_line(1), make_clean_line(2)], schemas.LINES)
    )
    assert len(session.sql("SHOW VIEWS").collect()) == 7
    assert session.sql("SELECT revenue FROM customer_segments").collect() == [(40,)]


def test_kpi_summary_shows_revenue_discrepancy_per_report(spark):
    lines_df = make_df(spark, [make_clean_line(1), make_clean_line(2)], schemas.LINES)
    corrupted_reports = reports.build_standard_reports(lines_df)
    revenue_deltas = {
        "monthly_kpis": 1,
        "category_sales": -2,
        "country_sales": 3,
        "customer_segments": -4,
    }
    for name, delta in revenue_deltas.items():
        corrupted_reports[name] = corrupted_reports[name].withColumn(
            "revenue", F.col("revenue") + delta
        )
    checks_df = (
        reports.build_kpi_summary(lines_df, corrupted_reports)
        .filter("position > 7")
        .orderBy("position")
    )
    assert [row.value for row in checks_df.collect()] == list(revenue_deltas.values())


def test_published_views_match_reports_and_track_current_store_version(
    spark, input_folders, tmp_path
):
    lines_df = table(spark, input_folders["awkward"], "archive_lines")
    lines_df = lines_df.union(table(spark, input_folders["sample"], "archive_lines"))
    first_store, second_store = (
        Store(spark, str(tmp_path / name), 1) for name in ("first", "it's second")
    )
    draft = first_store.draft()
    draft.write(lines=lines_df)
    draft.publish()
    assert len(publish_report_schema(first_store, "shop")) == 7
    reader_session = spark.newSession()
    for name, report_df in reports.build_standard_reports(lines_df).items():
        view_df = reader_session.table(f"shop.{name}")
        assert (view_df.dtypes, bag(view_df)) == (report_df.dtypes, bag(report_df))

    spark.sql("CREATE VIEW shop.other AS SELECT 1 AS one")
    run_cleanup(
        make_export_df(spark, []),
        make_master_df(spark),
        second_store,
        AS_OF,
        by_month=True,
    )
    publish_report_schema(second_store, "shop")
    assert reader_session.table("shop.monthly_kpis").count() == 0
    start_cleanup(
        make_export_df(spark, [raw_row(1)]),
        make_master_df(spark),
        second_store,
        AS_OF,
        monthly=True,
    )
    run_cleanup(make_export_df(spark, []), make_master_df(spark), first_store, AS_OF)
    assert reader_session.sql("SELECT revenue FROM shop.monthly_kpis").collect() == [
        (20,)
    ]
    assert reader_session.table("shop.other").collect() == [(1,)]
