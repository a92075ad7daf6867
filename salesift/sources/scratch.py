"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage, and gives the optimizer accurate
size statistics.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from salesift.sources.files import Location, TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch", default=None
)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder accessible to all executors and return its URI.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise at application exit.
    """
    return _create_temp_folder(spark, label).uri


def materialize(rows: DataFrame, label: str, *, sparse: bool = False) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads from it.

    Set ``sparse`` when the rows are a small subset of a large input. They are then rebalanced into
    reasonably sized files instead of one nearly empty file per task.
    """
    folder = _create_temp_folder(rows.sparkSession, label)
    return _written(rows.hint("rebalance") if sparse else rows, folder)


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build``, then delete its intermediate scratch tables."""
    folder = _create_temp_folder(spark, label)
    with scratch_scope():
        return _written(build(), folder)


def iterate(
    start: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
    label: str,
) -> DataFrame:
    """Apply ``step`` until ``is_done`` is true, deleting each iteration's output once the next is written."""
    folder = _create_temp_folder(start.sparkSession, label)
    df = _written(start, folder)
    while not is_done(df):
        previous_folder = folder
        folder = _create_temp_folder(start.sparkSession, label)
        df = _written(step(df), folder)
        previous_folder.remove()
    return df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this scope on exit. Use for jobs that publish results elsewhere."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to the temp directory in local mode only."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    folder = TemporaryFolder(Location(spark, shared_root(spark)), f"salesift-{label}")
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    return folder


def _written(rows: DataFrame, folder: TemporaryFolder) -> DataFrame:
    rows.write.mode("append").parquet(folder.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)
