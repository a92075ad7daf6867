"""Order cancellation risk, predicted by logistic regression on historical orders."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesift.functions.records import alias_columns
from salesift.functions.times import time_literal
from salesift.operators.skew import with_group_aggregates
from salesift.plans.reports import is_valid_sale
from salesift.sources.scratch import materialize

# Smoothing prior: at this many orders, a customer's rate has the same weight as the base rate.
_PRIOR_ORDERS = 10
_COUNTRY_BUCKETS = 256
_NUMERIC_FEATURES = ("log_value", "log_lines", "customer_excess")


def cancellation_risk(order_lines: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Return (order_id, order_value, cancelled, risk) for orders at or after ``train_cutoff``.

    Features are the order's value, line count and country, and the customer's cancellation rate
    before the cutoff. Later statuses are included for evaluation but never used for training.
    """
    orders = materialize(_aggregate_orders(order_lines, train_cutoff), "orders")
    label = F.col("label")
    n_labelled, n_cancelled = orders.agg(F.count(label), F.count_if(label == 1)).first()
    base_rate = (n_cancelled + 1) / (n_labelled + 2)
    output_cols = ("order_id", "order_value", "cancelled")
    if n_cancelled in (0, n_labelled):
        return orders.filter(label.isNull()).select(
            *output_cols, F.lit(base_rate).alias("risk")
        )

    orders = materialize(_with_customer_history(orders, base_rate), "order-features")
    stages = [
        FeatureHasher(
            inputCols=["country"], outputCol="countries", numFeatures=_COUNTRY_BUCKETS
        ),
        VectorAssembler(
            inputCols=[*_NUMERIC_FEATURES, "countries"], outputCol="features"
        ),
        LogisticRegression(regParam=0.001, tol=1e-4),
    ]
    model = Pipeline(stages=stages).fit(orders.filter(label.isNotNull()))
    risk = F.round(vector_to_array(F.col("probability"))[1], 6)
    return model.transform(orders.filter(label.isNull())).select(
        *output_cols, risk.alias("risk")
    )


def _aggregate_orders(order_lines: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Aggregate to one row per order. Only training orders have a non-null ``label``."""
    is_cancelled = F.bool_or(~is_valid_sale())
    is_training = F.min("ordered_at") < time_literal(train_cutoff)
    return order_lines.groupBy("order_id").agg(
        *alias_columns(
            order_value=F.sum("line_total"),
            cancelled=is_cancelled,
            label=F.when(is_training, is_cancelled.cast("int")),
            customer=F.min("customer_email"),
            country=F.min("country"),
            log_value=F.log1p(F.abs(F.sum("line_total"))),
            log_lines=F.log(F.count("*")),
        )
    )


def _with_customer_history(orders: DataFrame, base_rate: float) -> DataFrame:
    """Add the customer's smoothed leave-one-out cancellation rate minus the base rate."""
    label = F.col("label")
    with_counts = with_group_aggregates(
        orders, ["customer"], seen=F.count(label), lost=F.count_if(label == 1)
    )
    n_other_orders = F.col("seen") - label.isNotNull().cast("int")
    n_other_cancelled = F.col("lost") - F.coalesce(label, F.lit(0))
    excess_rate = (n_other_cancelled - n_other_orders * base_rate) / (
        n_other_orders + _PRIOR_ORDERS
    )
    return with_counts.withColumn("customer_excess", excess_rate).drop(
        "customer", "seen", "lost"
    )
