"""Change feed: messages that upsert rows into an export, keeping the latest version of each.

The upsert is idempotent and independent of arrival order, which makes every job on the feed
safe to rerun.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesift.functions.times import parse_time
from salesift.operators.duplicates import deduplicate_by_key
from salesift.operators.joins import semi_join
from salesift.plans.staging import own_email
from salesift.schemas import FEED, TEXT_COLUMNS

_VERSION_COLUMNS = ("exported_at", "message_id")


def to_storage_schema(df: DataFrame) -> DataFrame:
    """Convert export rows or messages to the storage schema of an updatable export.

    This is the feed schema plus three narrow columns for finding related rows without reading
    their text columns. A row without a version is treated as older than any message.
    """
    return df.to(FEED).withColumns(
        {
            "text_hash": F.xxhash64(*TEXT_COLUMNS),
            "borrows_email": own_email().isNull() & F.col("order_id").isNotNull(),
            "ordered_at": parse_time(F.col("order_date")),
        }
    )


def get_latest_versions(messages: DataFrame) -> DataFrame:
    """Return the latest message per row by ``exported_at``, breaking ties by highest ID."""
    return deduplicate_by_key(messages, ["src_row"], _VERSION_COLUMNS, last=True)


def get_row_changes(export: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the messages that insert or update export rows, and the stored rows they replace.

    ``is_stored`` distinguishes the two. Messages no newer than the stored row are ignored.
    """
    stored = semi_join(export, messages.select("src_row"), spread_by="order_id")
    versions = stored.withColumn("is_stored", F.lit(True)).unionByName(
        to_storage_schema(get_latest_versions(messages)).withColumn(
            "is_stored", F.lit(False)
        )
    )
    stored_is_latest = F.max_by("is_stored", F.struct(*_VERSION_COLUMNS, "is_stored"))
    return (
        versions.withColumn(
            "stored_wins", stored_is_latest.over(Window.partitionBy("src_row"))
        )
        .filter(~F.col("stored_wins"))
        .drop("stored_wins")
    )


def split_into_batches(messages: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split messages by ID range into ``num_batches`` batches of roughly equal size."""
    message_id = F.col("message_id")
    quantiles = F.percentile_approx(
        message_id, [step / num_batches for step in range(1, num_batches + 1)]
    )
    bounds = (messages.agg(quantiles).first()[0] or [])[:-1]
    batch_index = sum(((message_id > bound).cast("int") for bound in bounds), F.lit(0))
    return [messages.filter(batch_index == index) for index in range(num_batches)]
