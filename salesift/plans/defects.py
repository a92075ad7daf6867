"""Generate test exports with known defects and measure how well the cleanup repairs them.

Defects are derived deterministically from row keys, so the same tables always produce the
same export on any cluster.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesift.functions.records import alias_columns, make_struct
from salesift.functions.reuse import built_once
from salesift.functions.text import map_value
from salesift.functions.times import format_dmy, format_iso
from salesift.operators.numbering import number_in_blocks
from salesift.plans.cleanup import format_export_columns, is_kept, line_columns
from salesift.sizing import get_shuffle_partitions
from salesift.vocabulary import CANCELLED, COUNTRY_CODES

# Every n-th line is exported twice.
DUPLICATE_INTERVAL = 83
RESTORABLE_COLUMNS = (
    "ordered_at",
    "status",
    "customer_email",
    "country",
    "city",
    "product_name",
    "category",
    "quantity",
    "unit_price",
)


@dataclass(frozen=True)
class Defect:
    """A rule that sets ``column`` to ``text`` in the rows matching ``hits``.

    If several defects match for the same column, the first takes precedence.
    """

    column: str
    hits: Column
    text: Column | str | None


@built_once
def standard_defects() -> tuple[Defect, ...]:
    """Return typical shop export defects, each affecting every n-th order, customer or line."""

    def every_nth(key: str) -> Callable[[int], Column]:
        return lambda n: F.col(key) % n == 0

    def add_suffix(column: Column | str, suffix: str) -> Column:
        return F.concat(column, F.lit(suffix))

    nth_order = every_nth("order_no")
    nth_customer = every_nth("customer_id")
    nth_line = every_nth("line_no")
    years_ahead = F.when(nth_order(4999), 3).otherwise(0)
    timestamp = F.col("ordered_at") + F.make_ym_interval(years_ahead)
    price = F.col("unit_price").cast("string")
    return (
        Defect("order_date", nth_order(19), format_dmy(timestamp)),
        Defect("order_date", years_ahead > 0, format_iso(timestamp)),
        Defect("status", nth_order(5) & (F.col("status") == CANCELLED), "canceled"),
        Defect("status", nth_order(17), F.initcap("status")),
        Defect("status", nth_order(43), add_suffix(F.upper("status"), " ")),
        Defect("customer_email", nth_line(211), ""),
        Defect("customer_email", nth_line(37), F.upper("customer_email")),
        Defect("customer_email", nth_line(41), add_suffix("customer_email", " ")),
        Defect("country", nth_order(23), map_value(F.col("country"), COUNTRY_CODES)),
        Defect("country", nth_order(29), F.lower("country")),
        Defect("country", nth_order(31), add_suffix(F.upper("country"), " ")),
        Defect("city", nth_customer(20), None),
        Defect("city", nth_customer(53), ""),
        Defect(
            "sku", nth_line(487), F.format_string("SKU-9%03d", F.col("line_no") % 900)
        ),
        Defect("product_name", nth_line(45), F.lower("product_name")),
        Defect("product_name", nth_line(61), add_suffix("product_name", " (old)")),
        Defect("category", nth_line(73), ""),
        Defect("quantity", nth_line(331), "0"),
        Defect("quantity", nth_line(997), "-1"),
        Defect("quantity", nth_line(1499), ""),
        Defect("unit_price", nth_line(33), F.translate(price, ".", ",")),
        Defect("unit_price", nth_line(97), F.concat(F.lit("$"), price)),
    )


def inject_defects(
    flat_lines: DataFrame, defects: Sequence[Defect] | None = None
) -> DataFrame:
    """Return ``line_no`` and the twelve export columns of each line, with defects applied."""
    export_columns = format_export_columns()
    for defect in reversed(standard_defects() if defects is None else defects):
        fallback = export_columns[defect.column]
        export_columns[defect.column] = F.when(defect.hits, defect.text).otherwise(
            fallback
        )
    return flat_lines.select("line_no", *alias_columns(**export_columns))


def inject_duplicates(df: DataFrame, interval: int = DUPLICATE_INTERVAL) -> DataFrame:
    """Duplicate every n-th line and add ``copy_no``."""
    copy_numbers = F.when(F.col("line_no") % interval == 0, F.lit([1, 2])).otherwise(
        F.lit([1])
    )
    other_columns = [name for name in df.columns if name != "line_no"]
    return df.select(
        "line_no", F.explode(copy_numbers).alias("copy_no"), *other_columns
    )


def hash_shuffle(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign ``src_row`` in a pseudorandom order that depends only on ``keys``."""
    digest = F.md5(F.concat_ws("-", *keys))
    # Digests are uniform, so their prefixes split the rows evenly into 16 or more blocks per task.
    prefix_length = 1 + math.ceil(math.log(get_shuffle_partitions(df.sparkSession), 16))
    return number_in_blocks(
        df, digest.substr(1, prefix_length), [digest, *keys], "src_row"
    )


def build_dirty_export(
    flat_lines: DataFrame, defects: Sequence[Defect] | None = None
) -> DataFrame:
    """Build a shuffled export with defects and duplicates; ``line_no`` links to the source line."""
    df = inject_duplicates(inject_defects(flat_lines, defects))
    return hash_shuffle(df, ["line_no", "copy_no"])


def measure_defect_recovery(flat_lines: DataFrame, validated: DataFrame) -> DataFrame:
    """Count, per column, the valid rows whose cleaned value matches the original.

    ``validated`` holds the validated rows of an export from :func:`build_dirty_export`.
    """
    clean_lines = validated.filter(is_kept()).select("line_no", *line_columns())
    values = F.struct(
        *[
            format_iso(F.col(name)).alias(name) if name == "ordered_at" else name
            for name in RESTORABLE_COLUMNS
        ]
    )
    joined = clean_lines.select("line_no", values.alias("clean")).join(
        flat_lines.select("line_no", values.alias("tidy")), "line_no"
    )

    def build_column_stats(name: str) -> Column:
        is_restored = F.col("clean")[name].eqNullSafe(F.col("tidy")[name])
        return make_struct(
            column_name=name, kept_rows=F.count("*"), equal_rows=F.count_if(is_restored)
        )

    counts = joined.agg(
        F.array(*map(build_column_stats, RESTORABLE_COLUMNS)).alias("entries")
    )
    different_rows = F.col("kept_rows") - F.col("equal_rows")
    return counts.select(F.inline("entries")).withColumn(
        "different_rows", different_rows
    )
