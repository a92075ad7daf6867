"""Monthly revenue forecasts using a linear trend per category with multiplicative seasonality.

A few years of history give only two or three samples per calendar month, so each category's
seasonal index is shrunk towards the shop-wide index. Revenue from outlier order lines can also be
redistributed across all months so that a single bulk order isn't mistaken for a seasonal peak. The
outlier share is tuned by rolling-origin backtesting: each candidate forecasts the four quarters
before the start date, training only on the months before each quarter.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesift.functions.numbers import money_sum
from salesift.functions.records import alias_columns, make_struct
from salesift.plans.reports import get_measures, order_month
from salesift.sources.scratch import materialize, scratch_scope

# Candidate values for the share of a category's order lines, largest first, treated as outliers.
_BULK_SHARES = (0.0, 0.005, 0.02, 0.05)
_BACKTEST_QUARTERS = 4
# With less history, trend and seasonality can't be separated, so the trend is assumed to be flat.
_MONTHS_FOR_A_SLOPE = 12
# Weight of the shop-wide seasonal index, in years of category history.
_SHOP_INDEX_WEIGHT = 2
_FITTING_PASSES = 3
# Identifies a trial, i.e. a single forecast. Multiple trials are fitted in the same DataFrame.
_TRIAL_KEY = ("start", "bulk_share")


def revenue_forecast(
    sales: DataFrame, first_month: date, horizon: int = 3
) -> DataFrame:
    """Forecast revenue per category for ``horizon`` months, starting at ``first_month``.

    Returns (category, month, actual_revenue, forecast_revenue). The model is trained on the full
    history before ``first_month`` only, and covers the categories with sales in that period.
    """
    start = first_month.replace(day=1)
    magnitude = F.ceil(F.log2(F.greatest("line_total", F.lit(1)))).alias("magnitude")
    totals = sales.groupBy("category", order_month(), magnitude).agg(
        *get_measures("revenue"), F.count("*").alias("lines")
    )
    totals = materialize(totals, "monthly-totals")
    return _run_forecast_trials(
        totals, start, [0], [_tune_bulk_share(totals, start)], horizon
    ).drop(*_TRIAL_KEY)


@scratch_scope()
def _tune_bulk_share(totals: DataFrame, start: date) -> float:
    """Return the bulk share with the lowest absolute backtest error, or 0 without any history."""
    months_back = [3 * quarter for quarter in range(1, _BACKTEST_QUARTERS + 1)]
    backtests = _run_forecast_trials(totals, start, months_back, _BULK_SHARES, 3)
    abs_error = F.round(
        F.sum(F.abs(F.col("actual_revenue") - F.col("forecast_revenue")))
    )
    errors = backtests.groupBy("bulk_share").agg(abs_error.alias("error"))
    best = errors.orderBy("error", "bulk_share").first()
    return best.bulk_share if best else 0.0


def _run_forecast_trials(
    totals: DataFrame,
    start: date,
    months_back: Sequence[int],
    bulk_shares: Sequence[float],
    horizon: int,
) -> DataFrame:
    """Return forecast and actual revenue for each combination of start offset and bulk share."""
    trials = [
        make_struct(start=F.add_months(F.lit(start), -offset), bulk_share=share)
        for offset in months_back
        for share in bulk_shares
    ]
    history = _smooth_revenue(
        totals.select("*", F.inline(F.array(*trials))).filter("month < start")
    )
    actuals = totals.groupBy("category", "month").agg(
        money_sum("revenue").alias("actual_revenue")
    )
    return (
        _with_forecast(materialize(_build_monthly_series(history, horizon), "series"))
        .filter("month >= start")
        .join(actuals, ["category", "month"], "left")
        .fillna(0, "actual_revenue")
        .select(*_TRIAL_KEY, "category", "month", "actual_revenue", "forecast_revenue")
    )


def _smooth_revenue(totals: DataFrame) -> DataFrame:
    """Return monthly revenue excluding outlier lines, rescaled to preserve each category's total."""
    category_window = Window.partitionBy(*_TRIAL_KEY, "category")
    cumulative_lines = F.sum("lines").over(category_window.orderBy(F.desc("magnitude")))
    is_inlier = cumulative_lines > F.sum("lines").over(category_window) * F.col(
        "bulk_share"
    )
    scale = F.try_divide(
        F.sum("revenue").over(category_window), F.sum("ordinary").over(category_window)
    )
    return (
        totals.withColumn("ordinary", F.when(is_inlier, F.col("revenue")))
        .withColumn("smoothed", F.col("ordinary") * F.coalesce(scale, F.lit(1)))
        .groupBy(*_TRIAL_KEY, "category", "month")
        .agg(F.sum("smoothed").cast("double").alias("revenue"))
    )


def _build_monthly_series(history: DataFrame, horizon: int) -> DataFrame:
    """Build a dense monthly series per category, from its first month to the end of the horizon.

    ``step`` 0 is the forecast start. For past months without sales, ``observed`` is zero, or null
    if the whole shop had no revenue that month.
    """
    steps = F.sequence(
        F.months_between(F.min("month"), "start").cast("int"), F.lit(horizon - 1)
    )
    shop_activity = history.groupBy(*_TRIAL_KEY, "month").agg(
        *alias_columns(was_open=F.max("revenue") > 0)
    )
    return (
        history.groupBy(*_TRIAL_KEY, "category")
        .agg(steps.alias("steps"))
        .select(*_TRIAL_KEY, "category", F.explode("steps").alias("step"))
        .withColumn("month", F.add_months("start", F.col("step")))
        .join(history, [*_TRIAL_KEY, "category", "month"], "left")
        .join(shop_activity, [*_TRIAL_KEY, "month"], "left")
        .withColumn(
            "observed", F.when(F.col("was_open"), F.greatest("revenue", F.lit(0.0)))
        )
    )


def _with_trend(series: DataFrame) -> DataFrame:
    """Add a least-squares trend per category, fitted to revenue deseasonalized by ``shop_index``."""
    category_window = Window.partitionBy(*_TRIAL_KEY, "category")
    deseasonalized = F.try_divide("observed", "shop_index")
    step = F.col("step")
    has_history = F.count(deseasonalized).over(category_window) >= _MONTHS_FOR_A_SLOPE
    slope = F.when(
        has_history, F.regr_slope(deseasonalized, step).over(category_window)
    ).otherwise(0.0)
    mean_step = F.regr_avgx(deseasonalized, step).over(category_window)
    trend = F.avg(deseasonalized).over(category_window) + slope * (step - mean_step)
    return series.withColumn("trend", F.greatest(trend, F.lit(0.0)))


def _with_forecast(series: DataFrame) -> DataFrame:
    """Alternately fit the trends and shop-wide seasonal indices, then add ``forecast_revenue``."""
    actual = F.sum("observed")
    fitted = F.sum(F.when(F.col("observed").isNotNull(), F.col("trend")))
    shop_window = Window.partitionBy(*_TRIAL_KEY, F.month("month"))
    updated_index = F.coalesce(
        F.try_divide(actual.over(shop_window), fitted.over(shop_window)), F.lit(1.0)
    )
    series = series.withColumn("shop_index", F.lit(1.0))
    for _ in range(_FITTING_PASSES):
        series = _with_trend(series).withColumn("shop_index", updated_index)

    season_window = Window.partitionBy(*_TRIAL_KEY, "category", F.month("month"))
    n_years = F.count("observed").over(season_window)
    shop_index = F.col("shop_index")
    category_index = F.coalesce(
        F.try_divide(actual.over(season_window), fitted.over(season_window)), shop_index
    )
    seasonal_index = (category_index * n_years + shop_index * _SHOP_INDEX_WEIGHT) / (
        n_years + _SHOP_INDEX_WEIGHT
    )
    return _with_trend(series).withColumn(
        "forecast_revenue", F.round(F.col("trend") * seasonal_index, 2)
    )
