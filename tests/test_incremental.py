"""Test that stored tables match a full rebuild after each kind of incremental update."""

import random
import re
from datetime import datetime

import pytest

from salesift import schemas
from salesift.jobs import appending, feed, incremental
from salesift.plans.cleanup import DUPLICATE_REASON, FUTURE_DATE_REASON
from salesift.sources.store import Draft, Store
from tests.awkward_tables import make_edge_case_tables
from tests.support import (
    AS_OF,
    PRODUCTS,
    assert_equals_rebuild,
    make_export_df,
    file_scans,
    make_df,
    make_master_df,
    make_message,
    physical_plan,
    raw_row,
    recording,
)


def start(spark, store, rows, **options):
    export_df = make_export_df(spark, rows)
    return incremental.start_cleanup(
        export_df, make_master_df(spark), store, AS_OF, **options
    )


def apply_messages(spark, store, *messages, as_of=None):
    return incremental.apply_delivery(
        make_df(spark, messages, schemas.FEED), store, as_of
    )


def crash(*_, **__):
    raise OSError("made-up failure")


def get_rewritten_blocks(before, after, table):
    new_folders = set(after.files[table].folders) - set(before.files[table].folders)
    return {int(folder.rpartition("=")[2]) for folder in new_folders}


def test_delivery_updates_related_rows_outside_the_batch(spark, store):
    before = start(
        spark,
        store,
        [
            raw_row(1, order_id="waits", customer_email=""),
            raw_row(2, order_id="borrows", customer_email=""),
            raw_row(3, order_id="borrows"),
            raw_row(4, order_id="copied"),
            raw_row(5, order_id="copied"),
            raw_row(7, order_id="overtaken"),
        ],
    )
    assert set(dict(before["rejects"].collect())) == {1, 5}
    after = apply_messages(
        spark,
        store,
        make_message(1, 10, order_id="waits"),
        make_message(2, 11, order_id="borrows", customer_email="bo@example.com"),
        make_message(3, 4, order_id="moved away"),
        make_message(4, 6, order_id="overtaken"),
    )
    assert dict(after["rejects"].collect()) == {
        2: "customer email missing, not recoverable from the order",
        7: DUPLICATE_REASON,
    }
    assert after["changes"].select("src_row", "new_value").collect() == [
        (1, "ada@example.com")
    ]


def test_new_duplicate_does_not_rewrite_all_existing_duplicates(spark, store):
    before = start(
        spark, store, [raw_row(n, order_id="copied") for n in range(10, 5000)]
    )
    after = apply_messages(spark, store, make_message(1, 5, order_id="copied"))
    assert after["lines"].select("src_row").collect() == [(5,)]
    assert after["rejects"].count() == 4990
    assert get_rewritten_blocks(before, after, "rejects") == {0}


def test_delivery_limits_text_column_scans_and_rewrites_to_affected_blocks(
    cluster_like, tmp_path
):
    store = Store(cluster_like, str(tmp_path / "store"))
    skewed_order = {"order_id": "till", "order_date": "2025-01-02 10:00:00"}
    rows = [
        raw_row(n) if n % 10 else raw_row(n, quantity=str(n), **skewed_order)
        for n in range(30_000)
    ]
    rows[20_000]["customer_email"] = ""
    rows[5001] = raw_row(5001, order_id="waits", customer_email="", status="PAID")
    messages = [
        make_message(1, 7, order_id="waits"),
        make_message(2, 30_000, **skewed_order),
    ]
    before = start(cluster_like, store, rows, monthly=True)
    assert len(before.files["export"].folders) == 6

    with recording(lambda df: (file_scans(df), physical_plan(df))) as steps:
        after = apply_messages(cluster_like, store, *messages)
    assert get_rewritten_blocks(before, after, "export") == {0, 5}
    assert get_rewritten_blocks(before, after, "lines") == {0, 2, 5}
    wide_scan_paths = " ".join(
        paths for scans, _ in steps for columns, paths in scans if "city" in columns
    )
    assert set(re.findall(r"block=(\d+)", wide_scan_paths)) == {"0", "2", "5"}
    assert re.search(r"PartitionFilters: \[month#\d+ IN \(", steps[-1][1])
    assert_equals_rebuild(after, tmp_path, rows, messages)


def test_csv_append_is_idempotent_and_row_numbers_are_stable_after_failure(
    spark, store, monkeypatch
):
    def append_files(*file_names):
        record = ",".join(raw_row(1)[column] for column in schemas.TEXT_COLUMNS)
        lines = [
            (name, *line)
            for name in file_names
            for line in [(0, record), (200, "cut,short")]
        ]
        return appending.append_csv_lines(
            make_df(spark, lines, schemas.FILE_LINES), store
        )

    start(spark, store, [raw_row(40)])
    append_files("b.csv")
    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="made-up failure"
    ):
        patched.setattr(Draft, "commit", crash)
        append_files("a.csv", "b.csv")
    final_version = append_files("a.csv", "b.csv")
    assert append_files("a.csv") == final_version
    assert sorted(final_version["origins"].collect()) == [
        (41, "b.csv", 0),
        (42, "a.csv", 0),
    ]
    assert final_version["rejects"].collect() == [(42, DUPLICATE_REASON)]
    quarantined_df = final_version["quarantine"].select("file_name", "byte_offset")
    assert sorted(quarantined_df.collect()) == [("a.csv", 200), ("b.csv", 200)]


def test_sequence_of_incremental_updates_matches_full_rebuild(spark, store, tmp_path):
    tables = make_edge_case_tables()
    rows = tables["sales_export"]
    messages = tables["export_feed"]
    random.Random(1).shuffle(messages)
    renamed_product = PRODUCTS[0] | {"product_name": "Kettle II"}
    products = [renamed_product, PRODUCTS[1] | {"sku": "SKU-9"}, *PRODUCTS[2:]]

    start(spark, store, rows, monthly=True)
    apply_messages(spark, store, *messages[:100])
    assert_equals_rebuild(store.current(), tmp_path, rows, messages[:100])

    incremental.move_cut_off(datetime(2025, 1, 1), store)
    assert store.current()["lines"].filter("year(ordered_at) >= 2025").isEmpty()
    apply_messages(spark, store, *messages[80:], as_of=AS_OF)
    assert_equals_rebuild(store.current(), tmp_path, rows, messages)

    incremental.apply_master(make_master_df(spark, products), store)
    assert_equals_rebuild(store.current(), tmp_path, rows, messages, products)


def test_advancing_cutoff_accepts_rows_that_are_no_longer_future_dated(spark, store):
    dates = ["2026-10-01 00:00:01", "01.01.2027 00:00", "2027-01-01 00:00:01"]
    start(spark, store, [raw_row(n, order_date=date) for n, date in enumerate(dates)])
    version = incremental.move_cut_off(datetime(2027, 1, 1), store)
    assert sorted(version["lines"].select("src_row").collect()) == [(0,), (1,)]
    assert version["rejects"].collect() == [(2, FUTURE_DATE_REASON)]


def test_failed_delivery_is_not_published_and_retry_is_idempotent(
    spark, store, tmp_path, monkeypatch
):
    rows = [raw_row(1), raw_row(2, order_date="2025-04-01 00:00:00")]
    date_update = make_message(1, 1, order_date="2025-05-01 00:00:00")
    before = start(spark, store, rows, monthly=True)

    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="made-up failure"
    ):
        patched.setattr(Draft, "commit", crash)
        apply_messages(spark, store, date_update)
    assert store.current() == before

    after = apply_messages(spark, store, date_update)
    assert_equals_rebuild(after, tmp_path, rows, [date_update])
    assert apply_messages(spark, store, date_update) == after


def test_older_message_never_overwrites_newer_message(spark, store):
    def upsert(*messages):
        version = feed.upsert_messages(make_df(spark, messages, schemas.FEED), store)
        return version["export"].select("message_id", "city").collect()

    feed.initialize_export(make_export_df(spark, [raw_row(1)]), store)
    assert upsert(make_message(5, 1, minute=10, city=None)) == [(5, None)]
    assert upsert(make_message(9, 1, minute=9), make_message(4, 1, minute=10)) == [
        (5, None)
    ]
    assert upsert(make_message(6, 1, minute=10, city="Brno")) == [(6, "Brno")]
