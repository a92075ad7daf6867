"""Incremental maintenance of the cleanup tables, as an alternative to a full rebuild.

The store holds the cleanup's inputs (``export``, ``master``, the cutoff) alongside its three output
tables and, optionally, ``monthly_kpis``. When an input changes, the potentially affected rows are
identified from a narrow projection of the export. Only their blocks are then read in full and
rewritten, and the result is published as a single version equivalent to a full rebuild.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesift.functions.records import alias_columns
from salesift.functions.times import time_literal
from salesift.jobs.cleanup import (
    validate_inputs,
    compute_outcomes,
    get_cutoff_time,
    publish_cleanup,
    write_clean_tables,
)
from salesift.jobs.feed import (
    RowChanges,
    fetch_rows,
    merge_messages,
    write_partitioned_export,
)
from salesift.operators.consensus import consensus_value
from salesift.operators.constraints import enforce
from salesift.operators.joins import (
    filter_bloom_matches,
    semi_join,
    scan_with_key_pushdown,
    filter_bloom_misses,
)
from salesift.operators.reshape import union_by_name
from salesift.plans import reports
from salesift.plans.cleanup import (
    check_cleanup_constraints,
    judge,
    select_outcomes,
    split_outcomes,
)
from salesift.plans.master import check_master_constraints, find_changed_skus
from salesift.plans.staging import (
    own_email,
    stage_rowwise,
    stage_subset,
    stage_with_emails,
)
from salesift.schemas import EXPORT, TEXT_COLUMNS
from salesift.sizing import fits_single_partition, sortable_splits
from salesift.sources.scratch import materialize, scratch_scope
from salesift.sources.store import BlockPartitioning, Draft, Store, Version


@scratch_scope()
def start_cleanup(
    export: DataFrame,
    master: DataFrame,
    store: Store,
    as_of: datetime,
    *,
    monthly: bool = False
) -> Version:
    """Run a full cleanup and publish it together with its inputs.

    ``monthly`` adds the monthly report and partitions each block of lines by ``month`` for it.
    """
    draft = store.draft()
    blocks = write_partitioned_export(draft, export, master=master)
    export = draft["export"].select(*EXPORT.names)
    master = draft["master"]
    validate_inputs(export, master)
    if fits_single_partition(draft["export"]):
        row_outcomes = compute_outcomes(export, master, as_of)
    else:
        row_outcomes = _compute_outcomes_by_block(
            draft["export"], master, as_of, blocks
        )
    write_clean_tables(draft, row_outcomes, master, by_month=monthly, blocks=blocks)
    if monthly:
        draft.write(
            monthly_kpis=reports.monthly_kpis(
                reports.filter_valid_sales(draft["lines"])
            )
        )
    return publish_cleanup(draft, as_of)


def _compute_outcomes_by_block(
    export: DataFrame, master: DataFrame, as_of: datetime, blocks: BlockPartitioning
) -> DataFrame:
    """Like :func:`compute_outcomes`, but avoids shuffling most rows of a stored export."""
    dependent, independent = _split_dependent_rows(export)
    staged = stage_subset(dependent, export, master), stage_rowwise(independent, master)
    shuffled, unshuffled = (select_outcomes(judge(df, as_of)) for df in staged)
    with sortable_splits(export.sparkSession):
        return materialize(unshuffled.unionByName(blocks.gather(shuffled)), "outcomes")


def _split_dependent_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into those whose outcome may depend on other rows, and the rest.

    A row depends on others only if it has a duplicate or inherits its email from its order. Hashes
    are used only for routing: duplicates always land on the same side, where their full text is
    compared.
    """
    dependency_weight = F.sum(F.when(F.col("borrows_email"), 2).otherwise(1)).alias(
        "ties"
    )
    dependent_groups = (
        df.groupBy("text_hash").agg(dependency_weight).filter(F.col("ties") > 1)
    )
    hashes = materialize(dependent_groups.select("text_hash"), "tied")
    dependent = filter_bloom_matches(df, hashes).select(*EXPORT.names)
    return materialize(dependent, "related"), filter_bloom_misses(df, hashes).select(
        *EXPORT.names
    )


@scratch_scope()
def apply_delivery(
    messages: DataFrame, store: Store, as_of: datetime | None = None
) -> Version:
    """Merge messages into the export and update the cleanup tables. Idempotent.

    ``as_of`` moves the cutoff in the same step; it defaults to the stored cutoff.
    """
    draft = store.amend()
    as_of = as_of or get_cutoff_time(draft)
    changes = merge_messages(draft, messages)
    return (
        move_cut_off(as_of, store)
        if changes is None
        else propagate_changes(draft, changes, as_of)
    )


def propagate_changes(draft: Draft, changes: RowChanges, as_of: datetime) -> Version:
    """Update the cleanup tables for changes already applied to the draft's export, and publish.

    Both the old and the new version of a changed row can be the first of a set of duplicates, and
    the row can supply or conflict with the email that other rows in its order inherit. It therefore
    emits two join keys (``signal``): its text hash and its order hash. Candidate rows join on their
    order hash if they inherit an email, and on their text hash otherwise, so duplicates always
    share a join key. A hash collision only adds extra candidates.
    """
    changed = union_by_name(changes)
    order_hash = F.xxhash64("order_id")
    changed_keys = changed.select(order_hash.alias("signal")).union(
        changed.select("text_hash")
    )
    join_key = F.when(F.col("borrows_email"), order_hash).otherwise(F.col("text_hash"))
    order_rows = scan_with_key_pushdown(draft["export"], changed.select("order_id"))
    keyed_rows = _select_candidates(order_rows, certain=False).withColumn(
        "signal", join_key
    )
    candidates = semi_join(keyed_rows, changed_keys, spread_by="src_row").drop("signal")
    if as_of != get_cutoff_time(draft):
        candidates = candidates.unionByName(_find_rows_between_cutoffs(draft, as_of))
    return _reprocess_affected_rows(
        draft, candidates.join(changes.added, "src_row", "left_anti"), as_of, changes
    )


@scratch_scope()
def apply_master(master: DataFrame, store: Store) -> Version:
    """Replace the master and reprocess the rows whose SKU was added, changed or removed."""
    draft = store.amend()
    old_master = draft["master"]
    draft.write(master=master)
    enforce(check_master_constraints(draft["master"]))
    changed_skus = find_changed_skus(old_master, draft["master"])
    affected = semi_join(draft["export"], changed_skus, spread_by="src_row")
    return _reprocess_affected_rows(
        draft, _select_candidates(affected, certain=True), get_cutoff_time(draft)
    )


@scratch_scope()
def move_cut_off(as_of: datetime, store: Store) -> Version:
    """Move the future-date cutoff and reprocess the rows dated between the old and new cutoffs."""
    draft = store.amend()
    if as_of == get_cutoff_time(draft):
        return store.current()
    return _reprocess_affected_rows(
        draft, _find_rows_between_cutoffs(draft, as_of), as_of
    )


def _select_candidates(export: DataFrame, *, certain: bool) -> DataFrame:
    """Select the columns that determine whether to reprocess a row; ``certain`` forces it."""
    candidates = export.select("src_row", "order_id", "text_hash", "borrows_email")
    return candidates.withColumn("certain", F.lit(certain))


def _find_rows_between_cutoffs(version: Version, as_of: datetime) -> DataFrame:
    bounds = map(time_literal, sorted([get_cutoff_time(version), as_of]))
    return _select_candidates(
        version["export"].filter(F.col("ordered_at").between(*bounds)), certain=True
    )


def _reprocess_affected_rows(
    draft: Draft,
    candidates: DataFrame,
    as_of: datetime,
    changes: RowChanges | None = None,
) -> Version:
    """Reprocess the changed rows and the unchanged rows they affect, then publish the draft.

    Only the first of a set of unchanged duplicates is evaluated; the rest stay duplicates anyway.
    """
    changes = changes or RowChanges(*[draft["export"].limit(0)] * 2)
    candidates = materialize(candidates, "suspects", sparse=True)
    emails = materialize(
        _resolve_order_emails(draft["export"], candidates, changes), "emails"
    )
    changed_emails = emails.filter(
        ~F.col("order_email").eqNullSafe(F.col("earlier_email"))
    )
    affected_subsets = [
        candidates.filter("certain"),
        semi_join(
            candidates, union_by_name(changes).select("text_hash"), spread_by="src_row"
        ),
        semi_join(candidates, changed_emails.select("order_id"), spread_by="src_row"),
    ]
    derived_cols = "text_hash", "borrows_email", "ordered_at"
    duplicate_groups = fetch_rows(draft, union_by_name(affected_subsets)).groupBy(
        *TEXT_COLUMNS, *derived_cols
    )
    affected = materialize(
        duplicate_groups.agg(F.min("src_row").alias("src_row")), "affected"
    )
    before = union_by_name([affected, changes.removed])
    after = union_by_name([affected, changes.added])

    staged = _stage_affected_rows(after, emails, draft["master"])
    updates = split_outcomes(
        materialize(select_outcomes(judge(staged, as_of)), "outcomes")
    )
    enforce(check_cleanup_constraints(updates, draft["master"]))
    if "monthly_kpis" in draft:
        updates = updates._replace(
            lines=updates.lines.select("*", reports.order_month())
        )
    draft.patch(before, **updates._asdict())
    if "monthly_kpis" in draft:
        _refresh_months(draft, union_by_name([before, after]))
    return publish_cleanup(draft, as_of)


def _stage_affected_rows(
    df: DataFrame, emails: DataFrame, master: DataFrame
) -> DataFrame:
    """Stage the rows to reprocess. For large inputs, only the dependent rows are shuffled."""
    if fits_single_partition(df):
        return stage_with_emails(df.select(*EXPORT.names), emails, master)
    dependent, independent = _split_dependent_rows(df)
    return union_by_name(
        [
            stage_with_emails(dependent, emails, master),
            stage_rowwise(independent, master),
        ]
    )


def _resolve_order_emails(
    export: DataFrame, candidates: DataFrame, changes: RowChanges
) -> DataFrame:
    """Return the current and previous consensus email of each order in which a row inherits one."""

    def weight_emails(
        df: DataFrame, current_weight: int, previous_weight: int
    ) -> DataFrame:
        weights = alias_columns(
            email=own_email(), now=F.lit(current_weight), earlier=F.lit(previous_weight)
        )
        return df.select("order_id", *weights)

    def consensus_email(weight_col: str) -> Column:
        return consensus_value(F.when(F.col(weight_col) > 0, F.col("email")))

    order_ids = (
        union_by_name([candidates, changes.added])
        .filter("borrows_email")
        .select("order_id")
    )
    order_rows = semi_join(
        scan_with_key_pushdown(export, order_ids), order_ids, spread_by="src_row"
    )
    weighted = union_by_name(
        [
            weight_emails(order_rows, 1, 1),
            weight_emails(changes.added, 0, -1),
            weight_emails(changes.removed, 0, 1),
        ]
    )
    return (
        weighted.dropna()
        .groupBy("order_id", "email")
        .agg(*alias_columns(now=F.sum("now"), earlier=F.sum("earlier")))
        .groupBy("order_id")
        .agg(
            *alias_columns(
                order_email=consensus_email("now"),
                earlier_email=consensus_email("earlier"),
            )
        )
    )


def _refresh_months(draft: Draft, df: DataFrame) -> None:
    """Reaggregate the months in ``df``. Growth links adjacent months, so recompute it for all."""
    # Safe to collect, as the calendar bounds the number of months. Collecting them as strings lets
    # even dates in year 1 round-trip to Spark.
    months = (
        df.select(reports.order_month().cast("string")).dropna().distinct().collect()
    )
    is_affected = F.col("month").isin(
        [F.lit(month).cast("date") for (month,) in months]
    )
    recomputed = reports.aggregate_monthly_metrics(
        reports.filter_valid_sales(draft["lines"].filter(is_affected))
    )
    unchanged = draft["monthly_kpis"].filter(~is_affected).select(*recomputed.columns)
    draft.write(
        monthly_kpis=reports.with_monthly_ratios(unchanged.unionByName(recomputed))
    )
