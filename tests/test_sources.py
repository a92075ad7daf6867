"""Test versioned stores, scratch folders and CSV I/O."""

from collections import Counter
from itertools import accumulate, product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from salesift.jobs.loading import write_export
from salesift.schemas import MASTER, TEXT_COLUMNS
from salesift.sources import scratch
from salesift.sources.csv import read_file_lines, read_ordinary_csv
from salesift.sources.store import (
    BlockPartitioning,
    NothingPublished,
    PublishConflictError,
    Store,
)
from tests.support import bag, make_export_df, raw_row


def publish(store, **tables):
    draft = store.draft()
    draft.write(**tables)
    return draft.publish()


def test_draft_is_not_visible_until_published(spark, store):
    draft = store.draft()
    draft.write(numbers=spark.range(3))
    with pytest.raises(NothingPublished):
        store.current()
    draft.publish(note="first")
    reopened = Store(spark, store.root.uri).current()
    assert (reopened["numbers"].count(), reopened.settings) == (3, {"note": "first"})


def test_failed_write_leaves_all_tables_unchanged(spark, store):
    publish(store, left=spark.range(1), right=spark.range(1))
    failing_df = spark.range(2).select(
        F.raise_error("made-up failure").cast("long").alias("id")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        publish(store, left=spark.range(2), right=failing_df)
    assert [store.current()[name].count() for name in ("left", "right")] == [1, 1]


def test_reader_keeps_snapshot_when_new_version_is_published(spark, store):
    old_version = publish(store, numbers=spark.range(1))
    publish(store, numbers=spark.range(2))
    assert (old_version["numbers"].count(), store.current()["numbers"].count()) == (
        1,
        2,
    )
    assert store.unused_paths() == []


def test_current_returns_latest_version(store):
    for edition in range(1, 13):
        store.draft().publish(edition=edition)
    assert store.version_numbers() == [11, 12]
    assert store.current().settings == {"edition": 12}


def test_publishing_stale_draft_raises_conflict(spark, store):
    stale_draft = store.draft()
    for _ in range(3):
        publish(store, numbers=spark.range(1))
    with pytest.raises(PublishConflictError):
        stale_draft.publish()
    assert "numbers" in store.current()


def test_publish_deletes_only_its_own_expired_versions_and_drafts(spark, tmp_path):
    store = Store(spark, str(tmp_path), keep_versions=1)
    publish(store, numbers=spark.range(1))
    unmanaged_files = [
        tmp_path / "notes.txt",
        tmp_path / "data" / "numbers-0123456789abcdef",
    ]
    for file in unmanaged_files:
        file.write_text("not ours")
    store.draft().write(numbers=spark.range(2))
    current_version = publish(store, numbers=spark.range(3))
    assert store.version_numbers() == [2]
    assert set(store.data.names()) == {
        unmanaged_files[1].name,
        *current_version.files["numbers"].folders,
    }
    assert all(file.exists() for file in unmanaged_files)


def test_files_from_previous_process_are_listed_as_unused_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path), keep_versions=1)
    old_version = publish(store, numbers=spark.range(1))
    monkeypatch.setattr("salesift.sources.store._written", {})
    for size in (2, 3):
        publish(store, numbers=spark.range(size))
    assert (store.version_numbers(), old_version["numbers"].count()) == ([1, 3], 1)
    (folder,) = old_version.files["numbers"].folders
    assert store.unused_paths() == [store.manifest(1).uri, (store.data / folder).uri]


def test_patches_rewrite_only_affected_blocks_and_delete_obsolete_blocks(
    cluster_like, tmp_path
):
    def create_range_df(start, end, edition):
        return cluster_like.range(start, end).select(
            F.lit(edition).alias("edition"), "id"
        )

    store = Store(cluster_like, str(tmp_path), keep_versions=1)
    draft = store.draft()
    draft.write(table=create_range_df(-5, 100, 0), blocks=BlockPartitioning("id", 4))
    version, expected = draft.publish(), dict.fromkeys(range(-5, 100), 0)
    for edition, (start, end, num_rewritten) in enumerate(
        [(-9, 2, 1), (15, 17, 2), (99, 150, 3)], 1
    ):
        draft = store.amend()
        previous_folders = set(version.files["table"].folders)
        draft.patch(
            cluster_like.range(start, end),
            table=create_range_df(start + 1, end, edition),
        )
        version = draft.publish()
        expected |= dict.fromkeys(range(start, end), edition)
        del expected[start]
        assert bag(store.current()["table"]) == Counter(
            (e, key) for key, e in expected.items()
        )
        assert (
            len(set(version.files["table"].folders) - previous_folders) == num_rewritten
        )
    assert len(list(tmp_path.glob("data/*/block=*"))) == 7
    assert version.greatest_key("table") == 149


def test_sparse_keys_do_not_create_one_block_per_row(spark):
    sparse_df = spark.range(5000).select(F.xxhash64("id").alias("id"))
    assert len(BlockPartitioning.fitting(sparse_df, "id").touched_by(sparse_df)) <= 3


def test_iterate_keeps_only_final_iteration_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path))
    result_df = scratch.iterate(
        spark.range(8),
        lambda df: df.limit(df.count() // 2),
        lambda df: df.count() == 1,
        "pass",
    )
    assert (result_df.count(), len(list(tmp_path.iterdir()))) == (1, 1)


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_dir = Path(scratch.create_scratch_folder(spark, "outside"))
    with scratch.scratch_scope():
        scoped_dir = Path(scratch.create_scratch_folder(spark, "inside"))
        assert scoped_dir.is_dir()
    assert (unscoped_dir.is_dir(), scoped_dir.is_dir()) == (True, False)


def mock_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_root_uses_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert scratch.shared_root(session) == "hdfs:///shared"


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(mock_cluster_session({}))


def test_csv_round_trip_preserves_values_across_file_splits(spark, tmp_path):
    # Synthetic strings that tend to break CSV parsing, tested alone and in pairs.
    tokens = [
        "",
        " ",
        "\t",
        ",",
        '"',
        "\\",
        "\\N",
        "NULL",
        "%",
        "0A",
        "null",
        "#",
        "\n",
        "\r",
    ]
    tokens += ["\0", "\x01", "\x85", "\u2028", "\ufeff", "\uffff", "02", "🌻"]
    values = [None, "x" * 100_000, *(a + b for a, b in product(tokens, repeat=2))]
    rows = [
        raw_row(n, **dict.fromkeys(TEXT_COLUMNS, value))
        for n, value in enumerate(values)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    export_df = make_export_df(session, rows)
    store = Store(session, str(tmp_path))
    write_export(make_export_df(session, [raw_row(-1)]), store, "csv")
    write_export(export_df, store, "csv")
    assert bag(store.current()["export"]) == bag(export_df)
    assert len({file.parent for file in tmp_path.rglob("*.csv")}) == 1


def test_external_csv_is_read_unchanged(spark, tmp_path):
    names = [
        "Cotton 100%25cm",
        "5%0A",
        "%null",
        "two\nlines",
        'Lamp 12", red',
        " pad ",
        "\\",
        "",
    ]
    records = [f'S,"{name.replace(chr(34), 2 * chr(34))}",,1' for name in names]
    (tmp_path / "master.csv").write_text("\n".join([",".join(MASTER.names), *records]))
    result_df = read_ordinary_csv(spark, str(tmp_path / "master.csv"), MASTER)
    assert bag(result_df) == Counter(("S", name, None, 1) for name in names)


def test_read_file_lines_returns_correct_byte_offsets(spark, tmp_path):
    lines = [f"{n},żółć{'x' * (n % 7)}\r" if n % 9 else "" for n in range(1, 200)]
    expected = Counter()
    for bom, trailing_newline in product(["", "\ufeff"], ["", "\n"]):
        file_name = f"{len(bom)}{len(trailing_newline)}.csv"
        (tmp_path / file_name).write_bytes(
            (bom + "\n".join(lines) + trailing_newline).encode()
        )
        byte_lengths = [len(text.encode()) + 1 for text in [bom + lines[0], *lines[1:]]]
        expected.update(
            (file_name, *pair)
            for pair in zip(accumulate(byte_lengths, initial=0), lines)
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    result_df = read_file_lines(session, str(tmp_path))
    assert (
        bag(result_df.withColumn("file_name", F.substring_index("file_name", "/", -1)))
        == expected
    )
