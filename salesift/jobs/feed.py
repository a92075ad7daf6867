"""Keep a stored ``export`` table in sync with the change feed."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesift.operators.joins import semi_join
from salesift.plans.feed import get_row_changes, to_storage_schema
from salesift.sources.scratch import materialize, scratch_scope
from salesift.sources.store import BlockPartitioning, Draft, Store, Version


class RowChanges(NamedTuple):
    """Row versions removed from and added to an export by a merge."""

    removed: DataFrame
    added: DataFrame


def initialize_export(export: DataFrame, store: Store) -> Version:
    """Publish an initial copy of the export as the merge target for feed messages."""
    draft = store.draft()
    write_partitioned_export(draft, export)
    return draft.publish()


def write_partitioned_export(
    draft: Draft, export: DataFrame, **extra_tables: DataFrame
) -> BlockPartitioning:
    """Write ``export`` in ``src_row`` blocks and return the partitioning for downstream tables."""
    blocks = BlockPartitioning.fitting(export, "src_row")
    draft.write(
        export=to_storage_schema(export),
        **extra_tables,
        blocks=blocks,
        gathered=blocks.are_gathered(export),
        searched_by=["order_id"],
    )
    return blocks


@scratch_scope()
def upsert_messages(messages: DataFrame, store: Store) -> Version:
    """Upsert messages into the stored export. Publish a new version only if rows changed."""
    draft = store.amend()
    return (
        store.current() if merge_messages(draft, messages) is None else draft.publish()
    )


def merge_messages(draft: Draft, messages: DataFrame) -> RowChanges | None:
    """Merge messages into the affected export blocks. Return the changes, or None for a no-op."""
    changed_rows = materialize(
        get_row_changes(draft.near("export", messages), messages), "row-changes"
    )
    if changed_rows.isEmpty():
        return None
    is_stored = F.col("is_stored")
    changes = RowChanges(
        *(
            changed_rows.filter(condition).drop("is_stored")
            for condition in (is_stored, ~is_stored)
        )
    )
    draft.patch(changes.removed, export=changes.added)
    return changes


def fetch_rows(version: Version, lookup_df: DataFrame) -> DataFrame:
    """Fetch full export rows by the ``src_row`` keys in ``lookup_df``, reading only their blocks."""
    keys = materialize(lookup_df.select("src_row"), "wanted", sparse=True)
    return semi_join(version.near("export", keys), keys, spread_by="text_hash")
