"""Streaming jobs that track the latest version of each row and retract outdated results.

One message can change any number of earlier results, and one order can be too large for a single
state store entry. The stored export therefore serves as the state and is updated by batch jobs.
Each micro-batch publishes at most one version, and replaying a batch after a restart is idempotent.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesift.functions.records import alias_columns
from salesift.functions.text import blank_to_null, normalize_status
from salesift.functions.times import parse_time
from salesift.jobs.feed import fetch_rows, merge_messages, write_partitioned_export
from salesift.jobs.incremental import apply_delivery, start_cleanup
from salesift.operators.joins import semi_join, scan_with_key_pushdown
from salesift.operators.reshape import union_by_name
from salesift.plans.feed import get_latest_versions
from salesift.plans.staging import own_email
from salesift.plans.verification import find_inconsistent_orders
from salesift.sources.scratch import materialize, scratch_scope
from salesift.streaming.runtime import StreamTarget


def start_cleanup_stream(
    feed: DataFrame,
    product_master: DataFrame,
    target: StreamTarget,
    as_of: datetime | None = None,
    *,
    monthly: bool = False,
) -> StreamingQuery:
    """Maintain ``lines``, ``rejects``, ``changes`` and, if ``monthly`` is set, ``monthly_kpis``.

    Without a fixed ``as_of``, each micro-batch uses its processing time as the cutoff. If the
    target already contains cleanup output, from an earlier run or from ``start_cleanup``, the
    stream resumes from it using the product master stored there.
    """
    store = target.store

    def process_batch(messages: DataFrame) -> None:
        cutoff_time = as_of or datetime.now()
        if store.is_empty():
            start_cleanup(
                get_latest_versions(messages),
                product_master,
                store,
                cutoff_time,
                monthly=monthly,
            )
        else:
            apply_delivery(messages, store, cutoff_time)

    return target.start_batches(feed, process_batch)


def start_order_conflicts_stream(
    feed: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Maintain ``conflicts``: orders whose current rows differ in email, status or timestamp.

    Each conflict is keyed by the order's minimum ``src_row``.
    """
    store = target.store

    @scratch_scope()
    def process_batch(messages: DataFrame) -> None:
        if store.is_empty():
            draft = store.draft()
            blocks = write_partitioned_export(draft, get_latest_versions(messages))
            draft.write(conflicts=_find_order_conflicts(draft["export"]), blocks=blocks)
        else:
            draft = store.amend()
            if (changes := merge_messages(draft, messages)) is None:
                return
            order_ids = union_by_name(changes).select("order_id").dropna()
            affected_rows, stale_conflicts = (
                semi_join(
                    scan_with_key_pushdown(draft[name], order_ids),
                    order_ids,
                    spread_by="src_row",
                )
                for name in ("export", "conflicts")
            )
            conflicts = materialize(
                _find_order_conflicts(fetch_rows(draft, affected_rows)), "conflicts"
            )
            draft.patch(stale_conflicts, conflicts=conflicts)
        draft.publish()

    return target.start_batches(feed, process_batch)


def _find_order_conflicts(export: DataFrame) -> DataFrame:
    """Find orders with conflicting normalized values, ignoring missing or unparseable ones."""
    normalized_cols = alias_columns(
        ordered_at=parse_time(F.col("order_date")),
        status=normalize_status(blank_to_null(F.col("status"))),
        customer_email=own_email(),
    )
    normalized_df = export.select("src_row", "order_id", *normalized_cols)
    return find_inconsistent_orders(normalized_df, src_row=F.min("src_row"))
