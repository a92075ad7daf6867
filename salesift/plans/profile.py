"""Profile a raw export: its values, their formats, and how the cleanup will parse them."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesift.functions.numbers import (
    line_total,
    parse_price,
    parse_quantity,
    sum_or_zero,
)
from salesift.functions.records import alias_columns
from salesift.functions.text import (
    normalize_status,
    mask_characters,
    standardize_country,
)
from salesift.functions.times import parse_time, detect_time_format, time_literal
from salesift.operators.consensus import consensus_value
from salesift.operators.reshape import union_by_name
from salesift.plans.staging import mark_duplicates, own_email
from salesift.schemas import TEXT_COLUMNS
from salesift.sources.scratch import materialize
from salesift.vocabulary import STATUSES

FORMATTED_COLUMNS = ("order_id", "order_date", "sku", "quantity", "unit_price")


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into (column_name, value) rows, including nulls."""
    return df.unpivot(list(keep), list(columns), "column_name", "value")


def profile_columns(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Return each text column's null, blank, padded and distinct counts, max length and mode."""
    value, count = F.col("value"), F.col("count")
    value_counts = unpivot_columns(df, columns).groupBy("column_name", "value").count()
    placeholder_rows = df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    is_blank = F.trim(value) == ""
    mode_sort_key = F.struct((-count).alias("negated_count"), value)
    profile = (
        union_by_name([value_counts, placeholder_rows])
        .groupBy("column_name")
        .agg(
            *alias_columns(
                null_rows=sum_or_zero(F.when(value.isNull(), count)),
                blank_rows=sum_or_zero(F.when(is_blank, count)),
                padded_rows=sum_or_zero(
                    F.when(~is_blank & (value != F.trim(value)), count)
                ),
                distinct_values=F.count(value),
                max_length=F.max(F.length(value)),
                top=F.min(F.when(value.isNotNull(), mode_sort_key)),
            )
        )
    )
    top_rows = F.coalesce(-F.col("top.negated_count"), F.lit(0))
    return profile.withColumns(
        {"top_value": F.col("top.value"), "top_rows": top_rows}
    ).drop("top")


def profile_value_patterns(
    export: DataFrame, columns: Sequence[str] = FORMATTED_COLUMNS
) -> DataFrame:
    """Count value patterns, such as ``99.99.9999 99:99``, and return the first example of each.

    Examples are joined in afterwards because aggregating strings would make Spark sort every cell.
    """
    patterns = (
        unpivot_columns(export, columns, keep=["src_row"])
        .dropna(subset="value")
        .groupBy("column_name", mask_characters(F.col("value")).alias("shape"))
        .agg(*alias_columns(row_count=F.count("*"), first_src_row=F.min("src_row")))
    )
    example = F.coalesce(
        *[F.when(F.col("column_name") == name, F.col(name)) for name in columns]
    )
    return (
        materialize(patterns, "shapes")
        .join(export, F.col("first_src_row") == F.col("src_row"))
        .select(*patterns.columns, example.alias("example"))
    )


def get_value_mappings(export: DataFrame) -> DataFrame:
    """Map each raw status and country value to its standard value, or null if it has none."""
    raw_value = F.col("value")
    status = normalize_status(raw_value)
    standard_value = F.when(
        F.col("column_name") == "country", standardize_country(raw_value)
    ).when(status.isin(*STATUSES), status)
    value_counts = (
        unpivot_columns(export, ["status", "country"])
        .groupBy("column_name", "value")
        .count()
    )
    return value_counts.select(
        "column_name",
        *alias_columns(
            raw_value=raw_value, standard_value=standard_value, row_count=F.col("count")
        )
    )


def parse_order_timestamps(export: DataFrame, as_of: datetime) -> DataFrame:
    """Return each row's date format, its parsed timestamp and whether that is after ``as_of``."""
    order_date = F.col("order_date")
    in_future = F.coalesce(F.col("ordered_at") > time_literal(as_of), F.lit(False))
    parsed_columns = alias_columns(
        date_format=detect_time_format(order_date), ordered_at=parse_time(order_date)
    )
    return export.select("src_row", *parsed_columns).withColumn("in_future", in_future)


def read_amounts(export: DataFrame) -> DataFrame:
    """Parse each row's quantity and price and compute its line total; invalid values are null."""
    parsed = export.select(
        "src_row",
        parse_quantity(F.col("quantity")).alias("quantity"),
        parse_price(F.col("unit_price")).alias("unit_price"),
    )
    return parsed.withColumn(
        "line_total", line_total(F.col("quantity"), F.col("unit_price"))
    )


def find_exact_duplicates(export: DataFrame) -> DataFrame:
    """Return all duplicated rows with the ``src_row`` of the first occurrence, which is kept."""
    return (
        mark_duplicates(export)
        .filter(F.col("copies") > 1)
        .select(
            "src_row", "copy_no", F.col("first_copy").alias("first_src_row"), "copies"
        )
    )


def order_email_consensus(export: DataFrame) -> DataFrame:
    """Return each order's email counts, consensus email and number of recoverable lines."""
    email, count = F.col("email"), F.col("count")
    email_counts = (
        export.dropna(subset="order_id")
        .groupBy("order_id", own_email().alias("email"))
        .count()
    )
    orders = email_counts.groupBy("order_id").agg(
        *alias_columns(
            line_count=F.sum(count),
            missing_lines=sum_or_zero(F.when(email.isNull(), count)),
            distinct_emails=F.count(email),
            order_email=consensus_value(email),
        )
    )
    recovered_lines = F.when(F.col("order_email").isNull(), 0).otherwise(
        F.col("missing_lines")
    )
    return orders.withColumn("recovered_lines", recovered_lines)
