"""Evaluate the models on held-out data and degenerate input."""

import random
from collections import Counter
from datetime import date, datetime
from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesift import schemas
from salesift.models.cancellations import cancellation_risk
from salesift.models.categories import categorize
from salesift.models.clusters import customer_clusters
from salesift.models.forecast import revenue_forecast
from salesift.models.linkage import IDENTITY_COLUMNS, link_similar_customers
from salesift.queries.catalog import QUERIES
from salesift.queries.inputs import load_archived_sales, table
from tests.support import (
    PRODUCTS,
    bag,
    make_export_df,
    make_df,
    make_clean_line,
    make_master_df,
    raw_row,
    run_concurrently,
    run_sql,
)

TRAIN_TEST_SPLIT_DATE = datetime(2023, 7, 1)
QUARTER_START = date(2023, 10, 1)
PREDICTION_CONSTRAINTS = {
    "suggest_category": "confidence BETWEEN 0 AND 1 AND suggested_category IS NOT NULL",
    "cancellation_risk": "risk BETWEEN 0 AND 1",
    "customer_clusters": "cluster IN (1, 2, 3)",
    "revenue_forecast": "forecast_revenue BETWEEN 0 AND 1e300",
    "link_similar_customers": "customer_no IS NOT NULL AND spellings > 0",
}


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.mark.parametrize(
    ("kind", "verdicts"), [("awkward", {(True,)}), ("empty", set())]
)
def test_predictions_are_valid_on_edge_case_input(spark, input_folders, kind, verdicts):
    def evaluate_constraint(name):
        return set(
            bag(
                QUERIES[name](spark, input_folders[kind]).selectExpr(
                    PREDICTION_CONSTRAINTS[name]
                )
            )
        )

    results = {
        name: future.result()
        for name, future in run_concurrently(
            evaluate_constraint, PREDICTION_CONSTRAINTS
        ).items()
    }
    assert results == dict.fromkeys(PREDICTION_CONSTRAINTS, verdicts)


def test_categorizes_held_out_products_case_insensitively(spark, large_dir):
    master_df = table(spark, large_dir, "product_master")
    is_held_out = F.hash("sku") % 5 == 0
    uppercased_df = master_df.where(is_held_out).withColumn(
        "product_name", F.upper("product_name")
    )
    suggestions = categorize(uppercased_df, master_df.where(~is_held_out)).collect()
    assert (
        np.mean([row.suggested_category == row.category for row in suggestions]) > 0.9
    )


def assert_columns_match_sql(result, statement, data_dir):
    expected = run_sql(statement, data_dir)
    assert bag(result.select(expected.column_names)) == bag(expected)


def test_category_suggestions_cover_unknown_products_and_meet_accuracy_threshold(
    spark, large_dir
):
    unknown_products_sql = """FROM sales_export ANTI JOIN product_master USING (sku)
                 WHERE trim(product_name, ' ') <> ''"""
    result = QUERIES["suggest_category"](spark, large_dir).toArrow()
    assert_columns_match_sql(
        result,
        f"SELECT product_name, count(*) AS row_count {unknown_products_sql} GROUP BY 1",
        large_dir,
    )
    suggestion_by_name = {
        row["product_name"]: row["suggested_category"] for row in result.to_pylist()
    }
    labeled_rows = run_sql(
        f"{unknown_products_sql} AND category IN (SELECT category FROM product_master)",
        large_dir,
    )
    matches = [
        suggestion_by_name[row["product_name"]] == row["category"]
        for row in labeled_rows.to_pylist()
    ]
    assert np.mean(matches) > 0.7


def test_risk_and_cluster_aggregates_match_sql(spark, input_folders):
    data_dir = input_folders["larger sample"]
    statements = {
        "cancellation_risk": f"""
            SELECT order_id, sum(line_total) AS order_value,
                   bool_or(status = 'cancelled') AS cancelled
            FROM archive_lines GROUP BY 1 HAVING min(ordered_at) >= '{TRAIN_TEST_SPLIT_DATE}'""",
        "customer_clusters": """
            SELECT customer_email, count(DISTINCT order_id) AS orders, sum(line_total) AS revenue,
                   max(ordered_at::DATE) - min(ordered_at::DATE) AS active_days
            FROM archive_lines WHERE status <> 'cancelled' GROUP BY 1""",
    }
    for name, statement in statements.items():
        assert_columns_match_sql(QUERIES[name](spark, data_dir), statement, data_dir)


def test_clustering_raises_when_not_converged(spark, input_folders, monkeypatch):
    monkeypatch.setattr("salesift.models.clusters._MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        customer_clusters(load_archived_sales(spark, input_folders["sample"]))


def test_single_category_master_always_suggests_that_category(spark):
    names_df = spark.createDataFrame([("Spade",), ("???",)], "product_name string")
    suggestions_df = categorize(names_df, make_master_df(spark, PRODUCTS[:1])).drop(
        "product_name"
    )
    assert bag(suggestions_df) == {("Kitchen", 1.0): 2}


def test_risk_meets_auc_threshold_without_label_leakage(spark, large_dir):
    lines_df = table(spark, large_dir, "archive_lines")
    scored_pdf = (
        cancellation_risk(lines_df, TRAIN_TEST_SPLIT_DATE)
        .toPandas()
        .set_index("order_id")
        .sort_index()
    )
    num_positive = scored_pdf.cancelled.sum()
    num_negative = (~scored_pdf.cancelled).sum()
    concordant_pairs = (
        scored_pdf.risk.rank()[scored_pdf.cancelled].sum()
        - num_positive * (num_positive + 1) / 2
    )
    assert concordant_pairs / (num_positive * num_negative) > 0.62
    assert scored_pdf.risk.mean() == pytest.approx(
        scored_pdf.cancelled.mean(), abs=0.02
    )

    is_held_out = F.expr(
        f"min(ordered_at) OVER (PARTITION BY order_id) >= TIMESTAMP_NTZ '{TRAIN_TEST_SPLIT_DATE}'"
    )
    masked_df = lines_df.withColumn(
        "status", F.when(is_held_out, "cancelled").otherwise(F.col("status"))
    )
    rescored_pdf = (
        cancellation_risk(masked_df, TRAIN_TEST_SPLIT_DATE)
        .toPandas()
        .set_index("order_id")
        .sort_index()
    )
    assert list(rescored_pdf.risk) == pytest.approx(list(scored_pdf.risk), abs=2e-6)


def test_risk_falls_back_to_base_rate_without_cancellations(spark):
    train_lines = [
        make_clean_line(n, ordered_at=datetime(2022, 1, 1)) for n in range(8)
    ]
    scored_df = cancellation_risk(
        make_df(spark, [*train_lines, make_clean_line(9)], schemas.LINES),
        TRAIN_TEST_SPLIT_DATE,
    )
    assert scored_df.select("order_id", "risk").collect() == [("ORD-9", 0.1)]


def test_clustering_assigns_nearest_centroid_regardless_of_partitioning(
    spark, input_folders
):
    sales_df = load_archived_sales(spark, input_folders["larger sample"])
    result_df = customer_clusters(sales_df)
    customers_pdf = result_df.toPandas().astype({"revenue": float})
    log_features = np.log1p(
        customers_pdf[["orders", "revenue", "active_days"]].clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers_pdf.cluster).mean()
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [1, 2, 3]
    assert (distances.argmin(axis=1) + 1 == customers_pdf.cluster).mean() >= 0.98
    assert customers_pdf.groupby("cluster").revenue.mean().is_monotonic_increasing
    assert bag(customer_clusters(sales_df.repartition(3, "sku"))) == bag(result_df)


@pytest.mark.parametrize("kinds", [1, 2, 3])
def test_customers_with_identical_features_share_a_cluster(spark, kinds):
    quantities = [*[1] * 50, *range(2, kinds + 1)]
    lines = [
        make_clean_line(n, quantity=q, customer_email=str(n))
        for n, q in enumerate(quantities)
    ]
    clusters_df = customer_clusters(make_df(spark, lines, schemas.LINES))
    assert bag(clusters_df.select("revenue", "cluster")) == Counter(
        (10 * q, q) for q in quantities
    )


def test_forecast_is_accurate_and_ignores_future_data(spark, large_dir):
    sales_df = load_archived_sales(spark, large_dir)
    forecast_df = revenue_forecast(sales_df, QUARTER_START)
    rows = forecast_df.collect()
    total_abs_error = sum(
        abs(float(row.actual_revenue) - row.forecast_revenue) for row in rows
    )
    assert total_abs_error / float(sum(row.actual_revenue for row in rows)) < 0.25
    history_only_forecast_df = revenue_forecast(
        sales_df.where(F.to_date("ordered_at") < QUARTER_START), QUARTER_START
    )
    assert bag(history_only_forecast_df.drop("actual_revenue")) == bag(
        forecast_df.drop("actual_revenue")
    )


def test_forecast_learns_trend_and_seasonality(spark):
    def compute_revenue(n):
        return (1000 + 20 * n) * (2 if n % 12 == 11 else 1)

    lines = [
        make_clean_line(
            n,
            1,
            str(compute_revenue(n)),
            ordered_at=datetime(2021 + n // 12, n % 12 + 1, 5),
        )
        for n in range(36)
    ]
    lines.append(make_clean_line(99, category="New", ordered_at=datetime(2023, 9, 30)))
    rows = revenue_forecast(
        make_df(spark, lines, schemas.LINES), QUARTER_START
    ).collect()
    assert Counter(row.category for row in rows) == {"Kitchen": 3, "New": 3}
    for row in rows:
        if row.category == "Kitchen":
            assert row.forecast_revenue == pytest.approx(
                float(row.actual_revenue), rel=0.03
            )


def test_forecast_uses_history_from_five_years_earlier(spark):
    def forecast_december(december_2018_price):
        months = [datetime(2017 + n // 12, n % 12 + 1, 5) for n in range(81)]
        prices = [
            december_2018_price if month == datetime(2018, 12, 5) else "1000"
            for month in months
        ]
        lines = [
            make_clean_line(n, 1, prices[n], ordered_at=month)
            for n, month in enumerate(months)
        ]
        forecast_df = revenue_forecast(
            make_df(spark, lines, schemas.LINES), QUARTER_START
        )
        return forecast_df.where("month(month) = 12").first().forecast_revenue

    assert forecast_december("1000") == 1000
    assert forecast_december("700") < 975


def assert_linkage_clusters(spark, expected_clusters):
    """Assert that each list of identity variants links to its own customer and return the rows."""
    variants = [variant for cluster in expected_clusters for variant in cluster]
    rows = [
        raw_row(n, **dict(zip(IDENTITY_COLUMNS, variant)))
        for n, variant in enumerate(variants)
    ]
    linked_rows = link_similar_customers(make_export_df(spark, rows)).collect()
    assert {row[:3]: row.customer_no for row in linked_rows} == {
        variant: variants.index(cluster[0])
        for cluster in expected_clusters
        for variant in cluster
    }
    return linked_rows


def test_linkage_precision_and_recall_with_shared_names(spark):
    # 3,000 synthetic customers share 400 names, 30 cities and one relay email address.
    rng = random.Random(5)
    words = ["".join(rng.choices(ascii_lowercase, k=7)) for _ in range(70)]
    person_by_variant = {}
    people = rng.sample(list(product(words[:20], words[20:40], words[40:])), 3000)
    for person_id, (first, last, city) in enumerate(people):
        local_part = rng.choice(["info", f"{first}.{last}", f"{first}{person_id}"])
        person_by_variant[
            f"{first} {last}", f"{local_part}@home{person_id}.example", city
        ] = person_id
        person_by_variant[
            f"{first[0]}. {last}", f"{local_part}@home{person_id}.example", None
        ] = person_id
        if local_part[-1].isdigit():
            person_by_variant[
                f"{last}, {first}", f"{local_part}@work.example", city
            ] = person_id
        person_by_variant[
            f"{first} {last}", "relay@market.example", f"{city} // door {person_id}"
        ] = person_id
    rows = [
        raw_row(n, **dict(zip(IDENTITY_COLUMNS, variant)))
        for n, variant in enumerate(person_by_variant)
    ]
    linked_rows = link_similar_customers(make_export_df(spark, rows)).collect()

    def count_pairs(labels):
        return sum(size * (size - 1) // 2 for size in Counter(labels).values())

    true_positives = count_pairs(
        (row.customer_no, person_by_variant[row[:3]]) for row in linked_rows
    )
    assert true_positives / count_pairs(row.customer_no for row in linked_rows) > 0.999
    assert (
        true_positives
        / count_pairs(
            person_by_variant[v]
            for v in person_by_variant
            if not v[1].startswith("relay")
        )
        > 0.99
    )


def test_linkage_merges_variants_and_keeps_distinct_customers_separate(spark):
    # Synthetic data: each inner list holds the identity variants of one customer.
    expected_clusters = [
        [
            ("Zofia Wróbel", "zofia.wrobel7@post.example", "Łódź"),
            ("Zofia Wróbel", "ZOFIA.WROBEL7+shop@post.example ", None),
            ("Z. Wróbel", "zofia.wrobel7@post.example", ""),
            ("Zofja Wrobel", "zofia.wrobel7@post.example", "Brno"),
            (None, "zofia.wrobel7@post.example", None),
            ('Zofia "Zosia" Wrobel', "zofia.wrobell7@work.example", None),
            ("WROBEL, ZOFIA", "zw@firm.example", "Lodz // ring twice"),
            ("zofia wrobel", "relay@market.example", "Lodzz"),
        ],
        [("Marek Wróbel", "zofia.wrobel7@post.example", "Łódź")],
        [("Zofia Wróbel", "zofia.wrobel8@post.example", "Gdansk")],
        [("Jan Nowak", "jan1@post.example", "Warsaw")],
        [("Jan Nowak", "jan2@post.example", "Warsaw")],
        [("M. Wróbel", "zofia.wrobel7@post.example", None)],
        [("Jan Nowak", "relay@market.example", "Gdansk")],
        [("Jan Nowak", "relay@market.example", "Madrid")],
        [("Jan Nowak", "info@firm-a.example", "Brno")],
        [("Jan Nowak", "info@firm-b.example", "Berlin")],
        [("李 明", "lm88@post.example", "津"), ("明 李", "ming@work.example", "津")],
        [("王 芳", "lm88@post.example", "津")],
        *(
            [
                (name, f"{'ab' * 100:.{size}}{typo}@post.example", None)
                for typo in ("", "x")
            ]
            for name, size in [("Ola Short", 65), ("Ola Long", 200)]
        ),
        [("", "relay@market.example", None)],
        [(None, None, None)],
    ]
    rng = random.Random(1)
    for i in range(300):
        word = "".join(rng.choices(ascii_lowercase, k=9))
        name = f"Jan {word}" if i % 2 else f"{word} Nowak"
        email = f"{word}@post.example" if i % 10 else "relay@market.example"
        expected_clusters.append([(name, email, "Warsaw")])

    linked_rows = assert_linkage_clusters(spark, expected_clusters)
    first_customer = {
        (r.spellings, r.main_name, r.main_email)
        for r in linked_rows
        if r.customer_no == 0
    }
    assert first_customer == {(8, "Zofia Wróbel", "zofia.wrobel7@post.example")}
