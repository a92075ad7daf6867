"""Validate the shop's typed source tables and denormalize them into order lines."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesift.functions.records import alias_columns
from salesift.operators.constraints import (
    ForeignKey,
    RowConstraint,
    UniqueKey,
    count_violations,
    not_null,
)
from salesift.operators.duplicates import deduplicate_by_key
from salesift.operators.joins import lookup_join
from salesift.operators.numbering import number_rows
from salesift.operators.reshape import union_by_name
from salesift.schemas import LINE_TOTAL
from salesift.vocabulary import STATUSES

# An order ID is this prefix followed by the order number, zero-padded to at least this width.
_ORDER_ID_PREFIX, _ORDER_ID_DIGITS = "ORD-", 6
# Step between the location indexes assigned to consecutive customer IDs.
_LOCATION_STRIDE = 7


class ShopTables(NamedTuple):
    """The source tables of a shop database."""

    lines: DataFrame
    orders: DataFrame
    customers: DataFrame
    master: DataFrame


def check_shop_constraints(shop: ShopTables) -> DataFrame:
    """Count violations of the shop's unique, not-null, check and foreign key constraints."""
    line_constraints = [
        UniqueKey("line_key", ["order_no", "sku"]),
        not_null("line_not_null", ["sku", "quantity", "price_factor"]),
        RowConstraint("quantity_positive", F.col("quantity") > 0),
        RowConstraint("price_not_negative", F.col("price_factor") >= 0),
        ForeignKey("sku_reference", "sku", shop.master),
        ForeignKey("order_reference", "order_no", shop.orders),
    ]
    order_constraints = [
        not_null("order_not_null", ["ordered_at", "customer_id", "status"]),
        RowConstraint("status_domain", F.col("status").isin(*STATUSES)),
        ForeignKey("customer_reference", "customer_id", shop.customers),
    ]
    return union_by_name(
        [
            count_violations(shop.lines, line_constraints),
            count_violations(shop.orders, order_constraints),
            count_violations(shop.customers, [UniqueKey("email_key", ["email"])]),
        ]
    )


def deduplicate_order_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by order and SKU, keeping the lowest ``line_id``."""
    return deduplicate_by_key(lines, ["order_no", "sku"], ["line_id"])


def flatten_sales(shop: ShopTables) -> DataFrame:
    """Return one priced row per order line that has a matching order, customer and product.

    ``line_no`` numbers the rows by order and SKU.
    """
    orders = lookup_join(
        shop.orders, shop.customers, "customer_id", spread_by="order_no", how="inner"
    )
    matched_lines = lookup_join(
        shop.lines, shop.master.select("sku"), "sku", spread_by="line_id", how="inner"
    )
    # Deduplication leaves each order at most one line per master product, which bounds join skew.
    lines = deduplicate_order_lines(matched_lines).join(orders, "order_no")
    numbered = number_rows(lines, ["order_no", "sku"], "line_no")
    digits = F.col("order_no").cast("string")
    padded = F.lpad(digits, F.greatest(F.length(digits), F.lit(_ORDER_ID_DIGITS)), "0")
    price = F.round(F.col("list_price") * F.col("price_factor"), 2).cast(LINE_TOTAL)
    return lookup_join(numbered, shop.master, "sku", spread_by="line_no").select(
        "line_no",
        "order_no",
        F.concat(F.lit(_ORDER_ID_PREFIX), padded).alias("order_id"),
        "ordered_at",
        "status",
        "customer_id",
        F.col("email").alias("customer_email"),
        "customer_name",
        "country",
        "city",
        "sku",
        "product_name",
        "category",
        "quantity",
        price.alias("unit_price"),
    )


def pseudonymize_customers(customers: DataFrame) -> DataFrame:
    """Assign each customer a synthetic email and location based only on the ID, exposing no PII.

    Locations are drawn from those in the table. If there are none, country and city are null.
    """
    distinct_locations = customers.select("country", "city").dropna().distinct()
    locations = number_rows(distinct_locations, ["country", "city"], "place")
    num_locations = max(locations.count(), 1)
    # Apply the modulo before multiplying to avoid overflow.
    location_index = (
        F.pmod(F.pmod("customer_id", num_locations) * _LOCATION_STRIDE, num_locations)
        + 1
    )
    email = F.concat(
        F.lit("customer"), F.col("customer_id").cast("string"), F.lit("@example.com")
    )
    pseudonymized = customers.select(
        "customer_id", *alias_columns(email=email, place=location_index)
    )
    return lookup_join(pseudonymized, locations, "place", spread_by="customer_id").drop(
        "place"
    )
