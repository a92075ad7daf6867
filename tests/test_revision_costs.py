"""Check that writes to incrementally updated tables shuffle only the necessary rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesift import schemas
from salesift.jobs import appending, feed, incremental
from salesift.operators.duplicates import LANE
from salesift.plans.cleanup import DUPLICATE_REASON
from salesift.sources.store import BlockPartitioning, Store
from tests.awkward_tables import make_edge_case_tables
from tests.support import (
    AS_OF,
    assert_equals_rebuild,
    bag,
    make_export_df,
    make_df,
    make_master_df,
    raw_row,
    recording,
    count_repartitioned_rows,
)


@pytest.fixture(scope="module")
def at_size(spark):
    """Return a session that skips small-table optimizations but still broadcasts the master."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    return session


def record_shuffled_row_counts(column):
    return recording(lambda step: count_repartitioned_rows(step, column))


def create_edition_df(session, edition, *range_args):
    return session.range(*range_args).withColumn("edition", F.lit(edition))


@pytest.mark.parametrize("kind", ["at_size", "cluster_like"])
def test_patch_does_not_shuffle_unchanged_rows(request, tmp_path, kind):
    session = request.getfixturevalue(kind)
    original_split_size = session.conf.get("spark.sql.files.maxPartitionBytes")
    draft = Store(session, str(tmp_path)).draft()
    null_key_df = session.sql("SELECT NULL::long AS id, 0 AS edition")
    draft.write(
        table=create_edition_df(session, 0, 1000).union(null_key_df),
        blocks=BlockPartitioning("id", 100),
    )
    delete_keys_df = session.range(0, 1000, 50).select(F.col("id").cast("int"))
    with record_shuffled_row_counts("edition") as shuffled_counts:
        draft.patch(delete_keys_df, table=create_edition_df(session, 1, 0, 1000, 100))
    assert sum(shuffled_counts) == 10
    unchanged_rows = [(None, 0), *((key, 0) for key in range(1000) if key % 50)]
    assert bag(draft["table"]) == Counter(
        unchanged_rows + [(key, 1) for key in range(0, 1000, 100)]
    )
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == original_split_size


def test_small_patches_to_large_block_do_not_accumulate_files(spark, store):
    def create_noise_df(*range_args):
        return spark.range(*range_args).withColumn("noise", F.xxhash64("id"))

    draft = store.draft()
    draft.write(table=create_noise_df(500_000), blocks=BlockPartitioning("id", 10**6))
    with record_shuffled_row_counts("noise") as shuffled_counts:
        for key in range(500_000, 500_003):
            draft.patch(table=create_noise_df(key, key + 1))
    assert sum(shuffled_counts) == 1 + 2 + 3
    assert (draft["table"].count(), len(draft["table"].inputFiles())) == (500_003, 2)


def test_lines_are_partitioned_by_block_and_month_in_one_shuffle(spark, store):
    export_df = make_export_df(spark, [raw_row(n) for n in range(20)])
    with record_shuffled_row_counts("month") as shuffled_counts:
        incremental.start_cleanup(
            export_df, make_master_df(spark), store, AS_OF, monthly=True
        )
    assert sum(shuffled_counts) == 20


def test_initial_cleanup_shuffles_only_duplicates_and_rows_needing_backfill(
    at_size, tmp_path
):
    edge_case_rows = make_edge_case_tables()["sales_export"]
    used_row_numbers = {row["src_row"] for row in edge_case_rows}
    rows = edge_case_rows + [
        raw_row(n) for n in range(20_000) if n not in used_row_numbers
    ]
    inputs = (
        make_export_df(at_size, rows),
        make_master_df(at_size),
        Store(at_size, str(tmp_path / "store")),
    )
    with record_shuffled_row_counts("line_total") as shuffled_counts:
        version = incremental.start_cleanup(*inputs, AS_OF, monthly=True)
    assert 0 < sum(shuffled_counts) <= len(edge_case_rows)
    assert_equals_rebuild(version, tmp_path, rows, [])


def test_append_shuffles_only_related_records_for_validation(at_size, tmp_path):
    store = Store(at_size, str(tmp_path))
    incremental.start_cleanup(
        make_export_df(at_size, [raw_row(0)]), make_master_df(at_size), store, AS_OF
    )
    rows = [raw_row(0), raw_row(0, customer_email=""), *map(raw_row, range(1, 200))]
    csv_records = (
        ",".join(row[column] for column in schemas.TEXT_COLUMNS) for row in rows
    )
    file_lines = [("a.csv", 200 * n, record) for n, record in enumerate(csv_records)]
    with record_shuffled_row_counts(LANE) as shuffled_counts:
        version = appending.append_csv_lines(
            make_df(at_size, file_lines, schemas.FILE_LINES), store
        )
    assert max(shuffled_counts) == 3
    assert version["rejects"].collect() == [(1, DUPLICATE_REASON)]
    assert version["changes"].select("src_row", "new_value").collect() == [
        (2, "ada@example.com")
    ]
    assert version["lines"].count() == 201


@pytest.mark.parametrize(
    "layout, moved", [("repartitionByRange", 0), ("repartition", 100_000)]
)
def test_export_is_shuffled_into_blocks_unless_range_partitioned(
    at_size, tmp_path, layout, moved
):
    literal_columns = {name: F.lit(raw_row(1)[name]) for name in schemas.TEXT_COLUMNS}
    source_df = at_size.range(100_000).toDF("src_row").withColumns(literal_columns)
    getattr(source_df, layout)(8, "src_row").write.parquet(str(tmp_path / "export"))
    session = at_size.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    session.conf.set("spark.sql.files.minPartitionNum", "8")
    export_df = session.read.parquet(str(tmp_path / "export"))
    with record_shuffled_row_counts("city") as shuffled_counts:
        stored_df = feed.initialize_export(
            export_df, Store(session, str(tmp_path / "store"))
        )["export"]
    assert sum(shuffled_counts) == moved
    assert len(stored_df.inputFiles()) < 20
    assert bag(stored_df.select(*export_df.columns)) == bag(export_df)
