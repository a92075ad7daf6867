"""Versioned table store with atomic multi-table commits.

Spark commits one directory at a time. A job therefore writes its tables to new directories under
``data/`` and then adds a small manifest to ``versions/`` that lists them. Readers use the latest
manifest, so they never see a partial write, and a restart needs no recovery step.

Tables that receive updates are range-partitioned by key into blocks. An update rewrites only the
affected blocks, and its manifest references the others at their existing paths. Rows that are
already clustered by block are copied from file to file; only the rest are shuffled.

Files are never overwritten. A process deletes only the files it wrote itself, and only once they
are superseded. A store supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesift.operators.joins import filter_bloom_matches, filter_bloom_misses
from salesift.operators.reshape import union_by_name
from salesift.sizing import (
    SORTABLE_BYTES,
    can_broadcast,
    fits_single_partition,
    in_small_file,
    sortable_splits,
)
from salesift.sources.files import Location, OwnLocation, make_unique_name
from salesift.sources.tables import read_table, write_table

_BLOCK_COLUMN = "block"
# Block n starts at approximately row _FIRST_BLOCK_ROWS * n**2.
_FIRST_BLOCK_ROWS = 1024
# Data sorted by key produces one file per block plus one per task. A shuffle pays off once the
# file count exceeds that baseline by about this factor.
_FILE_ALLOWANCE = 3
# Updates compact files that are smaller than 1 / _FILES_PER_BLOCK of a block.
_FILES_PER_BLOCK = 8
_BLOCK_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": SORTABLE_BYTES}


class NothingPublished(LookupError):
    """Raised when the store has no published version yet."""


class PublishConflictError(RuntimeError):
    """Raised when another writer published while this draft was being written."""


class BlockPartitioning(NamedTuple):
    """Range partitioning on an integer ``key``, with wider ranges for larger keys.

    Block count and block size both grow with the square root of the row count, so the layout never
    needs to change: a million rows produce about 30 blocks, and a trillion about 30,000.
    """

    key: str
    scale: int

    @classmethod
    def fitting(cls, df: DataFrame, key: str) -> BlockPartitioning:
        """Create a partitioning scaled to the average gap between the keys in ``df``."""
        min_key, max_key, count = df.agg(F.min(key), F.max(key), F.count(key)).first()
        avg_gap = max(1, (max_key - min_key) // count) if count else 1
        return cls(key, _FIRST_BLOCK_ROWS * avg_gap)

    def number(self) -> Column:
        return F.floor(F.sqrt(F.greatest(self.key, F.lit(0)) / float(self.scale)))

    def touched_by(self, *tables: DataFrame) -> set[str]:
        """Return the partition names of the blocks that the keys in ``tables`` map to."""
        block_ids = union_by_name(
            df.select(self.number().alias(_BLOCK_COLUMN)) for df in tables
        ).distinct()
        return {f"{_BLOCK_COLUMN}={block_id}" for (block_id,) in block_ids.collect()}

    def gather(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Rebalance rows by block, splitting blocks that are too large for one task."""
        with_block = df.withColumn(_BLOCK_COLUMN, self.number())
        return with_block.hint("rebalance", _BLOCK_COLUMN, *partition_cols).drop(
            _BLOCK_COLUMN
        )

    def are_gathered(self, df: DataFrame) -> bool:
        """Return whether a large table is already clustered by block. Scans the key column."""
        if fits_single_partition(df):
            return False
        task_blocks = df.select(
            F.spark_partition_id().alias("task"), self.number().alias(_BLOCK_COLUMN)
        )
        counts = F.count("*"), F.count_distinct("task"), F.count_distinct(_BLOCK_COLUMN)
        with sortable_splits(df.sparkSession):
            num_files, num_tasks, num_blocks = (
                task_blocks.distinct().agg(*counts).first()
            )
        return num_files <= _FILE_ALLOWANCE * (num_tasks + num_blocks)


@dataclass(frozen=True)
class TableFiles:
    """A table's layout and location under ``data/``: a single directory, or one per block."""

    schema: dict
    file_format: str
    partition_by: list[str]
    searched_by: list[str]
    blocks: BlockPartitioning | None
    folders: list[str] = field(default_factory=list)

    def folders_of(self, blocks: set[str]) -> list[str]:
        return [
            folder for folder in self.folders if folder.rpartition("/")[2] in blocks
        ]


@dataclass
class _WriteHistory:
    """The paths and versions this process has written to a store, starting at version ``since``."""

    since: int
    data: set[str] = field(default_factory=set)
    versions: set[int] = field(default_factory=set)


_written: dict[str, _WriteHistory] = {}


class Store:
    """A directory containing the published versions of a set of tables.

    Publishing expires all but the latest ``keep_versions``. The default retains the previous
    version for readers that are still using it.
    """

    def __init__(self, spark: SparkSession, path: str, keep_versions: int = 2) -> None:
        if keep_versions < 1:
            raise ValueError("at least the current version must be kept")
        self.spark = spark
        self.keep_versions = keep_versions
        self.root = Location(spark, path)
        self.data = self.root / "data"
        self._manifests = self.root / "versions"

    def keeping(self, keep_versions: int) -> Store:
        """Return a store at the same path with a different version retention count."""
        return Store(self.spark, self.root.uri, keep_versions)

    def version_numbers(self, last: int | None = None) -> list[int]:
        """List published version numbers, oldest first, optionally only the latest ``last``."""
        return [int(name.removesuffix(".json")) for name in self._manifests.names(last)]

    def is_empty(self) -> bool:
        return not self.version_numbers(last=1)

    def version(self, number: int) -> Version:
        manifest = json.loads(self.manifest(number).read_text())
        files = {
            name: TableFiles(
                **entry
                | {"blocks": entry["blocks"] and BlockPartitioning(*entry["blocks"])}
            )
            for name, entry in manifest["tables"].items()
        }
        return Version(self, number, files, manifest["settings"])

    def current(self) -> Version:
        """Return the latest version. Its tables remain unchanged until it expires."""
        numbers = self.version_numbers(last=1)
        if not numbers:
            raise NothingPublished(f"nothing has been published at {self.root.uri}")
        return self.version(numbers[-1])

    def draft(self) -> Draft:
        """Create an empty draft of the next version."""
        return Draft(self, max(self.version_numbers(last=1), default=0) + 1)

    def amend(self) -> Draft:
        """Create a draft of the next version from the current tables and settings."""
        current = self.current()
        return Draft(self, current.number + 1, current.files, current.settings)

    def retire(self) -> None:
        """Delete the expired versions and abandoned drafts that this process wrote.

        Manifests are deleted before their data, so a crash leaves every remaining version intact.
        """
        if (history := _written.get(self.root.qualified)) is None:
            return
        for number in history.versions.intersection(
            self.version_numbers()[: -self.keep_versions]
        ):
            OwnLocation(self.spark, self.manifest(number).uri).remove()
            history.versions.remove(number)
        referenced = self._used(
            [number for number in self.version_numbers() if number >= history.since]
        )
        for name in history.data - referenced:
            OwnLocation(self.spark, (self.data / name).uri).remove()
            history.data.remove(name)

    def unused_paths(self) -> list[str]:
        """List paths left by earlier processes that no retained version uses, for a retention job."""
        numbers = self.version_numbers()
        referenced = self._used(numbers[-self.keep_versions :])
        names = self.data.names()
        for parent in {name.rpartition("/")[0] for name in referenced} - {""}:
            names += _list_block_folders(self.data, parent)
        old_manifests = [
            self.manifest(number).uri for number in numbers[: -self.keep_versions]
        ]
        return old_manifests + [
            (self.data / name).uri for name in sorted(set(names) - referenced)
        ]

    def manifest(self, number: int) -> Location:
        return self._manifests / f"{number:010d}.json"

    def _used(self, numbers: Sequence[int]) -> set[str]:
        """Return the directories these versions reference, including the parents of their blocks."""
        tables = (
            files for number in numbers for files in self.version(number).files.values()
        )
        folders = {folder for files in tables for folder in files.folders}
        return folders | {folder.partition("/")[0] for folder in folders}


@dataclass
class Version:
    """A consistent snapshot of a set of tables and the settings used to produce them."""

    store: Store
    number: int
    files: dict[str, TableFiles] = field(default_factory=dict)
    settings: dict[str, str | int] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.files

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(self.files[name], self.files[name].folders)

    def near(self, name: str, keys: DataFrame) -> DataFrame:
        """Read a table, pruned to the blocks that could contain ``keys``."""
        files = self.files[name]
        return self._read(files, files.folders_of(files.blocks.touched_by(keys)))

    def greatest_key(self, name: str) -> int | None:
        """Return a table's maximum key, scanning only its last block."""
        files = self.files[name]
        last_block = sorted(
            files.folders, key=lambda folder: int(folder.rpartition("=")[2])
        )[-1:]
        return self._read(files, last_block).agg(F.max(files.blocks.key)).first()[0]

    def paths(self, name: str) -> list[str]:
        """Return a table's directory paths, for tools that don't read manifests."""
        return [
            f"{self.store.data.qualified}/{folder}"
            for folder in self.files[name].folders
        ]

    def _read(self, files: TableFiles, folders: list[str]) -> DataFrame:
        spark = self.store.spark
        schema = StructType.fromJson(files.schema)
        paths = [(self.store.data / folder).uri for folder in folders]
        if files.blocks is None:
            return read_table(spark, *paths, schema, files.file_format)
        reader = spark.read.schema(schema)
        reader = reader.option("basePath", self.store.data.uri) if paths else reader
        return reader.parquet(*paths).select(*schema.names)


class Draft(Version):
    """A staged version that its writer can read and validate, hidden from others until published."""

    def write(
        self,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        searched_by: Sequence[str] = (),
        blocks: BlockPartitioning | None = None,
        gathered: bool = False,
        **tables: DataFrame,
    ) -> None:
        """Add or replace whole tables, ignoring any layout columns that a table doesn't have.

        Set ``gathered`` to skip the shuffle when the rows are already clustered by block.
        """

        def stage_table(name: str, df: DataFrame) -> TableFiles:
            files = TableFiles(
                df.schema.jsonValue(),
                file_format,
                [column for column in partition_by if column in df.columns],
                [column for column in searched_by if column in df.columns],
                blocks if blocks and blocks.key in df.columns else None,
            )
            if files.blocks and not gathered:
                df = files.blocks.gather(df, *files.partition_by)
            return replace(files, folders=self._save(name, df, files))

        with sortable_splits(self.store.spark) if gathered else nullcontext():
            self._update(tables, stage_table)

    def patch(self, deletes: DataFrame | None = None, **tables: DataFrame) -> None:
        """Delete the keys in ``deletes`` and insert rows in tables that share a block partitioning.

        Only the affected blocks are read and rewritten, regardless of table size.
        """
        (blocks,) = {self.files[name].blocks for name in tables}
        affected_blocks = blocks.touched_by(
            *tables.values(), *([] if deletes is None else [deletes])
        )

        def patch_table(name: str, inserts: DataFrame) -> TableFiles:
            files = self.files[name]
            old_folders = files.folders_of(affected_blocks)
            existing_df = self._read(files, old_folders)
            merged_df = _merge_rows(
                existing_df, deletes, inserts, replace(files, folders=old_folders)
            )
            new_folders = self._save(name, merged_df, files)
            return replace(
                files, folders=sorted({*files.folders, *new_folders} - {*old_folders})
            )

        if affected_blocks:
            with sortable_splits(self.store.spark):
                self._update(tables, patch_table)

    def publish(self, **settings: str | int) -> Version:
        """Atomically commit all tables in the draft, then expire old versions."""
        version = self.commit(**settings)
        self.store.retire()
        return version

    def commit(self, **settings: str | int) -> Version:
        """Like :meth:`publish`, but skip expiration, for jobs with work between the two steps."""
        settings = {**self.settings, **settings}
        tables = {name: asdict(files) for name, files in self.files.items()}
        pending = self._claim(make_unique_name("manifest"))
        manifest = self.store.manifest(self.number)
        pending.write_text(
            json.dumps({"settings": settings, "tables": tables}, indent=1)
        )
        if self.store.draft().number != self.number or not pending.rename(manifest):
            raise PublishConflictError(
                f"version {self.number} of {self.store.root.uri} was taken"
            )
        self._own().versions.add(self.number)
        return Version(self.store, self.number, dict(self.files), settings)

    def _update(
        self,
        tables: dict[str, DataFrame],
        write_fn: Callable[[str, DataFrame], TableFiles],
    ) -> None:
        """Write the tables concurrently so that a small one doesn't leave the cluster idle."""
        with ThreadPoolExecutor(len(tables)) as pool:
            futures = {
                name: pool.submit(
                    inheritable_thread_target(self.store.spark)(write_fn), name, df
                )
                for name, df in tables.items()
            }
        self.files.update({name: future.result() for name, future in futures.items()})

    def _save(self, name: str, df: DataFrame, files: TableFiles) -> list[str]:
        write = partial(
            write_table, file_format=files.file_format, searched_by=files.searched_by
        )
        if files.blocks is None:
            folder = make_unique_name(name)
            write(df, self._claim(folder).uri, partition_by=files.partition_by)
            return [folder]
        # Use a Hive-style partition name so Spark reads blocks from different writes in one scan.
        folder = make_unique_name(f"write={name}")
        partition_cols = [_BLOCK_COLUMN, *files.partition_by]
        with_block = df.withColumn(_BLOCK_COLUMN, files.blocks.number())
        sorted_df = with_block.sortWithinPartitions(*partition_cols, files.blocks.key)
        write(
            sorted_df,
            self._claim(folder).uri,
            partition_by=partition_cols,
            options=_BLOCK_WRITE_OPTIONS,
        )
        block_folders = _list_block_folders(self.store.data, folder)
        for block_folder in block_folders:
            self._claim(block_folder)
        return block_folders

    def _claim(self, name: str) -> Location:
        """Register a new file or directory of this draft for later cleanup."""
        self._own().data.add(name)
        return self.store.data / name

    def _own(self) -> _WriteHistory:
        history = _written.setdefault(
            self.store.root.qualified, _WriteHistory(self.number)
        )
        history.since = min(history.since, self.number)
        return history


def _merge_rows(
    existing_df: DataFrame,
    deletes: DataFrame | None,
    inserts: DataFrame,
    files: TableFiles,
) -> DataFrame:
    """Apply deletes and inserts to the existing rows and return the result clustered by block.

    Rows from small files are shuffled along with the inserts, so small files never accumulate.
    """
    key = files.blocks.key
    to_shuffle = existing_df
    clustered = existing_df.limit(0)
    if not fits_single_partition(existing_df):
        needs_compaction = in_small_file(
            existing_df, _FILES_PER_BLOCK * len(files.folders)
        )
        to_shuffle = existing_df.filter(needs_compaction)
        clustered = existing_df.filter(~needs_compaction)
    if deletes is not None:
        # Equal keys only produce the same hash if they have the same type.
        keys = deletes.select(
            F.col(key).try_cast(existing_df.schema[key].dataType).alias(key)
        )
        subsets = to_shuffle, clustered
        if can_broadcast(keys):
            to_shuffle, clustered = (
                df.join(F.broadcast(keys), key, "left_anti") for df in subsets
            )
        else:
            to_shuffle, clustered = (filter_bloom_misses(df, keys) for df in subsets)
            to_shuffle = to_shuffle.unionByName(
                filter_bloom_matches(existing_df, keys).join(keys, key, "left_anti")
            )
    shuffled = files.blocks.gather(to_shuffle.unionByName(inserts), *files.partition_by)
    return clustered.unionByName(shuffled).select(*existing_df.columns)


def _list_block_folders(data_dir: Location, folder: str) -> list[str]:
    return [
        f"{folder}/{name}"
        for name in (data_dir / folder).names()
        if name.startswith(_BLOCK_COLUMN)
    ]
