"""Append new CSV files to an incremental cleanup.

Adds three tables to the store: ``files`` tracks loaded files, ``origins`` holds each record's
source file and byte offset, and ``quarantine`` holds malformed lines. They are published atomically
with the export and the cleanup tables, so a batch appears in all of them or in none.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesift.jobs.cleanup import get_cutoff_time
from salesift.jobs.feed import RowChanges
from salesift.jobs.incremental import propagate_changes
from salesift.operators.joins import lookup_join
from salesift.plans.feed import to_storage_schema
from salesift.plans.ingest import parse_export_records, get_malformed_lines
from salesift.sources.csv import read_file_lines
from salesift.sources.scratch import materialize, scratch_scope
from salesift.sources.store import BlockPartitioning, Draft, Store, Version

_DELIVERY_BLOCKS = BlockPartitioning("delivery", 1)


@scratch_scope()
def append_csv_files(path: str, store: Store) -> Version:
    """Run :func:`append_csv_lines` on a file, directory or glob pattern."""
    return append_csv_lines(
        materialize(read_file_lines(store.spark, path), "file-lines"), store
    )


@scratch_scope()
def append_csv_lines(file_lines: DataFrame, store: Store) -> Version:
    """Append records from complete files to the end of the export and update the cleanup tables.

    File names that are already loaded are skipped, so an interrupted load is safe to retry.
    """
    draft = store.amend()
    if "files" in draft:
        loaded_files = draft["files"].select("file_name")
        file_lines = lookup_join(
            file_lines, loaded_files, "file_name", spread_by="byte_offset", how="anti"
        )
        if file_lines.isEmpty():
            return store.current()

    src_row = F.col("src_row") + (draft.greatest_key("export") or 0)
    records = materialize(
        parse_export_records(file_lines).withColumn("src_row", src_row), "records"
    )
    new_rows = to_storage_schema(records)
    draft.patch(export=new_rows)
    origins = records.select("src_row", "file_name", "byte_offset")
    _add(draft, draft.files["export"].blocks, origins=origins)

    delivery_id = F.lit(draft.number).alias("delivery")
    files = file_lines.groupBy("file_name").agg(
        F.count("*").alias("line_count"), delivery_id
    )
    quarantine = get_malformed_lines(file_lines).select("*", delivery_id)
    _add(draft, _DELIVERY_BLOCKS, files=files, quarantine=quarantine)
    return propagate_changes(
        draft, RowChanges(new_rows.limit(0), new_rows), get_cutoff_time(draft)
    )


def _add(draft: Draft, blocks: BlockPartitioning, **tables: DataFrame) -> None:
    if all(name in draft for name in tables):
        draft.patch(**tables)
    else:
        draft.write(blocks=blocks, **tables)
