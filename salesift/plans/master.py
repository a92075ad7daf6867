"""Product master lookups, conformance checks and updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesift.functions.records import alias_columns
from salesift.functions.text import is_blank
from salesift.operators.constraints import UniqueKey, count_violations, not_null
from salesift.operators.duplicates import deduplicate_by_key
from salesift.operators.edit_distance import edit_distance_join
from salesift.operators.joins import lookup_join
from salesift.schemas import MASTER
from salesift.sources.scratch import materialize


def join_master(df: DataFrame, master: DataFrame) -> DataFrame:
    """Add ``master_name`` and ``master_category``, null unless the SKU matches exactly."""
    products = master.select(
        "sku",
        *alias_columns(
            master_name=F.col("product_name"), master_category=F.col("category")
        ),
    )
    return lookup_join(df, products, "sku", spread_by="src_row")


def is_unknown_sku() -> Column:
    """Match rows from :func:`join_master` whose SKU is null or not in the master."""
    return F.col("master_name").isNull()


def check_master_constraints(master: DataFrame) -> DataFrame:
    """Check that the master has no nulls and one row per SKU."""
    return count_violations(
        master,
        [UniqueKey("master_key", ["sku"]), not_null("master_not_null", MASTER.names)],
    )


def master_conformance(export: DataFrame, master: DataFrame) -> DataFrame:
    """Count export rows and name and category mismatches for each SKU in either table."""

    def count_mismatches(column: str, master_column: str) -> Column:
        return F.count_if(
            ~is_unknown_sku() & ~F.col(column).eqNullSafe(F.col(master_column))
        )

    counts = {
        "row_count": F.count("*"),
        "name_differs": count_mismatches("product_name", "master_name"),
        "category_differs": count_mismatches("category", "master_category"),
    }
    per_sku = join_master(export, master).groupBy("sku").agg(*alias_columns(**counts))
    return per_sku.join(master, "sku", "full").select(
        "sku",
        F.col("product_name").isNotNull().alias("in_master"),
        "product_name",
        "category",
        *[F.coalesce(name, F.lit(0)).alias(name) for name in counts],
    )


def suggest_sku_matches(
    export: DataFrame, master: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Match each unknown SKU to the nearest master SKU by edit distance, ignoring case and padding.

    ``candidates`` counts the master SKUs tied at that distance; the smallest is suggested.
    """
    unknown_skus = (
        export.filter(~is_blank(F.col("sku")))
        .groupBy("sku")
        .agg(F.count("*").alias("row_count"))
        .join(master, "sku", "left_anti")
    )
    unknown_skus = materialize(unknown_skus, "unknown-skus")
    normalized_sku = F.upper(F.trim("sku")).alias("text")
    matches = edit_distance_join(
        unknown_skus.select("sku", normalized_sku),
        master.select(F.col("sku").alias("suggested_sku"), normalized_sku),
        max_edits,
    )
    per_distance = matches.groupBy("sku", "distance").agg(
        *alias_columns(suggested_sku=F.min("suggested_sku"), candidates=F.count("*"))
    )
    nearest = deduplicate_by_key(per_distance, ["sku"], ["distance"])
    return (
        unknown_skus.join(nearest, "sku", "left")
        .fillna({"candidates": 0})
        .select("sku", "row_count", "suggested_sku", "distance", "candidates")
    )


def is_valid_update() -> Column:
    """Match updates that have a non-null value for every master column."""
    return not_null("update_not_null", MASTER.names).holds


def apply_master_updates(master: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each SKU's latest valid update into the master, breaking ties by highest ID."""
    valid_updates = updates.filter(is_valid_update())
    latest = deduplicate_by_key(
        valid_updates, ["sku"], ["changed_at", "update_id"], last=True
    )
    return master.join(latest, "sku", "left_anti").unionByName(
        latest.select(*MASTER.names)
    )


def compare_masters(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the new master with a ``change`` column: inserted, updated or unchanged."""
    product = F.struct(*MASTER.names)
    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("old") != product, "updated")
        .otherwise("unchanged")
    )
    joined = new.join(old.select("sku", product.alias("old")), "sku", "left")
    return joined.select(*MASTER.names, change_type.alias("change"))


def find_changed_skus(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the SKUs that were added, removed, renamed or recategorized.

    Price changes are ignored because they don't affect the cleanup.
    """
    version_counts = (
        old.unionByName(new).groupBy("sku", "product_name", "category").count()
    )
    return version_counts.filter(F.col("count") == 1).select("sku").distinct()
