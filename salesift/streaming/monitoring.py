"""Streaming jobs that process every message, including those superseded by a later version."""

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from salesift.operators.rules import count_flags, build_flag_columns
from salesift.plans.audit import (
    EXACT_DUPLICATES_CHECK_NO,
    audit_checks,
    add_audit_columns,
)
from salesift.schemas import FEED, TEXT_COLUMNS
from salesift.sources.tables import read_table
from salesift.streaming.runtime import StreamTarget


def start_dedup_stream(feed: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Append lines deduplicated on the twelve text columns, however late the duplicates arrive.

    Deduplication state is never evicted, so it stores a hash of each line instead of its values.
    """
    text_df = _deduplicate_within_batches(feed.select(*TEXT_COLUMNS))
    lines = (
        text_df.withColumn("digest", _row_hash())
        .dropDuplicates(["digest"])
        .drop("digest")
    )
    return target.start(
        lines.writeStream.format("parquet").option("path", _lines_path(target))
    )


def read_committed_lines(target: StreamTarget) -> DataFrame:
    """Read the rows from the committed micro-batches of :func:`start_dedup_stream`."""
    schema = StructType([FEED[name] for name in TEXT_COLUMNS])
    return read_table(target.spark, _lines_path(target), schema)


def start_daily_audit_stream(
    feed: DataFrame,
    product_master: DataFrame,
    target: StreamTarget,
    as_of: datetime | None = None,
) -> StreamingQuery:
    """Maintain ``daily_audit``: audit counts per export day, deduplicated by message ID.

    Without a fixed ``as_of``, an order is future-dated if it is later than its ``exported_at``.
    """
    checks = audit_checks(as_of or "exported_at", without=(EXACT_DUPLICATES_CHECK_NO,))
    export_day = F.col("exported_at").cast("date").alias("export_day")
    flagged = add_audit_columns(feed, product_master, copies=False).select(
        "message_id", export_day, *build_flag_columns(checks)
    )
    deduplicated = _deduplicate_within_batches(flagged).dropDuplicates(["message_id"])
    counts = count_flags(deduplicated, checks, by=["export_day"])

    def publish_counts(daily_counts: DataFrame) -> None:
        draft = target.store.draft()
        draft.write(daily_audit=daily_counts.drop("check_name", "row_count"))
        draft.publish()

    return target.start_batches(counts, publish_counts, output_mode="complete")


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Unlike the batch version, streaming ``dropDuplicates`` does no partial aggregation before the
    shuffle, so a heavily duplicated row would otherwise skew a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def _row_hash() -> Column:
    """Hash the text columns with SHA-256. Lengths encode column boundaries and null vs. empty."""
    lengths = [
        F.coalesce(F.octet_length(name), F.lit(-1)).cast("string")
        for name in TEXT_COLUMNS
    ]
    return F.unhex(F.sha2(F.concat_ws(",", *lengths, *TEXT_COLUMNS), 256))


def _lines_path(target: StreamTarget) -> str:
    return f"{target.folder}/lines"
