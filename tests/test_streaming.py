"""Test that streaming results are independent of arrival order, batch boundaries and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from salesift import schemas
from salesift.queries.catalog import QUERIES
from salesift.queries.inputs import table_path
from salesift.streaming.monitoring import (
    start_daily_audit_stream,
    start_dedup_stream,
    read_committed_lines,
)
from salesift.streaming.revising import start_order_conflicts_stream
from salesift.streaming.runtime import StreamTarget, read_feed
from tests.awkward_tables import make_edge_case_tables
from tests.support import (
    PRODUCTS,
    make_arrow_table,
    assert_matches_sql,
    make_master_df,
    make_message,
    run_concurrently,
    write_inputs,
)

STREAMING_QUERIES = [name for name in QUERIES if name.startswith("stream_")]


def write_feed_file(feed_dir, name, messages):
    Path(feed_dir).mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(messages, schemas.FEED), f"{feed_dir}/{name}.parquet"
    )


def remove_last_checkpoint_commit(output_dir):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def messages():
    shuffled = make_edge_case_tables()["export_feed"]
    random.Random(2).shuffle(shuffled)
    initially_conflicting = [
        make_message(901, 9001, order_id="settled"),
        make_message(902, 9002, order_id="settled", status="new"),
    ]
    return [
        *initially_conflicting,
        *shuffled,
        make_message(903, 9002, order_id="settled", status="PAID"),
    ]


@pytest.fixture(scope="module")
def after_restarts(spark, messages, tmp_path_factory):
    data_dirs = {name: tmp_path_factory.mktemp(name) for name in STREAMING_QUERIES}

    def run_with_restarts(name):
        data_dir = data_dirs[name]
        output_dir = data_dirs[name] / "output"
        feed_dir = table_path(data_dir, "export_feed")
        session = spark.newSession()
        master = make_arrow_table(PRODUCTS, schemas.MASTER)
        pq.write_table(master, table_path(data_dir, "product_master"))

        def run_query():
            return QUERIES[name](session, str(data_dir), str(output_dir)).toArrow()

        write_feed_file(feed_dir, "empty", [])
        assert run_query().num_rows == 0
        write_feed_file(feed_dir, "first", messages[:100])
        run_query()
        write_feed_file(feed_dir, "second", messages[90:200])
        run_query()
        remove_last_checkpoint_commit(output_dir)
        write_feed_file(feed_dir, "third", messages[200:] + messages[:10])
        return run_query()

    return run_concurrently(run_with_restarts, STREAMING_QUERIES)


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_restarted_stream_matches_batch_result(
    after_restarts, messages, tmp_path, name
):
    data_dir = write_inputs(tmp_path, export_feed=messages, product_master=PRODUCTS)
    assert_matches_sql(after_restarts[name].result(), name, data_dir)


def test_running_stream_picks_up_new_files_and_preserves_session_config(
    spark, tmp_path
):
    feed_dir = str(tmp_path / "feed")
    original_conf = spark.conf.getAll
    target = StreamTarget(spark, str(tmp_path / "output"), interval="100 milliseconds")
    write_feed_file(feed_dir, "first", [make_message(1, 1)])
    query = start_dedup_stream(read_feed(spark, feed_dir, files_per_batch=1), target)
    try:
        query.processAllAvailable()
        write_feed_file(tmp_path, "second", [make_message(2, 1), make_message(3, 2)])
        (tmp_path / "second.parquet").rename(f"{feed_dir}/second.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(row.order_id for row in read_committed_lines(target).collect()) == [
        "ORD-1",
        "ORD-2",
    ]
    assert spark.conf.getAll == original_conf


def test_future_order_check_uses_message_timestamp_without_cutoff(spark, tmp_path):
    dates = {1: "2026-08-01 00:00:30", 2: "2026-08-01 12:00:00"}
    write_feed_file(
        tmp_path / "feed",
        "only",
        [make_message(n, n, order_date=dates[n]) for n in dates],
    )
    target = StreamTarget(spark, str(tmp_path / "output"))
    feed_df = read_feed(spark, str(tmp_path / "feed"))
    start_daily_audit_stream(feed_df, make_master_df(spark), target).awaitTermination()
    assert (
        target.store.current()["daily_audit"]
        .filter("check_no = 10")
        .first()
        .rows_affected
        == 1
    )


def test_stream_retains_only_latest_versions(spark, tmp_path):
    for n in range(4):
        write_feed_file(
            tmp_path / "feed",
            str(n),
            [make_message(n, n, order_id="torn", status=str(n))],
        )
    target = StreamTarget(spark, str(tmp_path / "output"), keep_versions=2)
    start_order_conflicts_stream(
        read_feed(spark, str(tmp_path / "feed"), 1), target
    ).awaitTermination()
    assert target.store.version_numbers() == [3, 4]
    assert len(target.store.data.names()) == 4
    assert target.store.current()["conflicts"].first().statuses == 4


def test_most_duplicates_are_dropped_before_state_store(spark, tmp_path):
    write_feed_file(tmp_path / "feed", "flood", [make_message(1, 1)] * 50_000)
    target = StreamTarget(spark, str(tmp_path / "output"))
    query = start_dedup_stream(read_feed(spark, str(tmp_path / "feed")), target)
    query.awaitTermination()
    (state_operator,) = query.recentProgress[0].stateOperators
    assert state_operator.numRowsUpdated == 1
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 10
