"""Utilities for shuffling many small records and processing groups of rows in large batches.

Spark's per-row overhead exceeds the cost of a hash or a count. Each task therefore packs its
records for one bucket into a single row, a *cell*, with one binary value per field.
"""

from collections.abc import Callable, Iterable, Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesift.llm.arrays import find_run_starts
from salesift.llm.words import flatten_to_bytes
from salesift.sizing import get_shuffle_partitions

_BUFFER_RECORDS = 2**21
_GROUPED_ROWS = 20_000
# A buffer distributed over this many buckets still yields tens of records per cell.
_MAX_DIRECT_BUCKETS = 2**15


def rebatch_arrays(
    chunks: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate tuples of equal-length arrays, by field, into batches of about 2M records."""
    buffer, num_records = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_records += len(chunk[0])
        if num_records >= _BUFFER_RECORDS:
            batch = tuple(map(np.concatenate, zip(*buffer)))
            buffer = []
            num_records = 0
            yield batch
    if num_records:
        yield tuple(map(np.concatenate, zip(*buffer)))


def pack(buckets: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
    """Pack one cell per non-empty bucket, with ``bucket long`` and a binary column per field."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = find_run_starts(buckets[order])
    cells = {"bucket": buckets[order[starts]]}
    for name, values in fields.items():
        offsets = (np.append(starts, len(order)) * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values[order])]
        cells[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch(cells)


def unpack(cells: pa.Table, field: str, dtype: type) -> np.ndarray:
    """Unpack one field of all records in the cells into a flat array."""
    return flatten_to_bytes(cells[field].combine_chunks())[0].view(dtype)


class ShuffleRouter:
    """Routes records with the given fields to ``num_buckets`` buckets.

    The number of buckets grows with the corpus while a task's buffer is fixed, so eventually each
    cell would hold a single record. Above a threshold, a cell therefore covers ``stride`` buckets
    (the square root of the bucket count), and :func:`delivered` redistributes its records in a
    second stage.
    """

    def __init__(self, num_buckets: int, **fields: type) -> None:
        self.buckets = num_buckets
        self.stride = (
            ceil(sqrt(num_buckets)) if num_buckets > _MAX_DIRECT_BUCKETS else 1
        )
        self.fields = fields

    @property
    def schema(self) -> str:
        """The schema of the cells produced by :meth:`pack`."""
        return _build_packed_schema(
            self.fields if self.stride == 1 else [*self.fields, "target"]
        )

    def pack(self, buckets: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
        """Pack records, given as one array per field, into cells for their target buckets."""
        fields = dict(zip(self.fields, map(np.asarray, values, self.fields.values())))
        if self.stride == 1:
            return pack(buckets, **fields)
        return pack(buckets // self.stride, **fields, target=buckets.astype(np.uint32))

    def unpack(self, cells: pa.Table) -> tuple[np.ndarray, ...]:
        """Return one array per field. Records packed together keep their order within a bucket."""
        return tuple(unpack(cells, name, dtype) for name, dtype in self.fields.items())


def delivered(cells: DataFrame, router: ShuffleRouter) -> DataFrame:
    """Repack the router's cells, if needed, so that each holds records for a single bucket."""
    if router.stride == 1:
        return cells

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = map(pa.table, batches)
        chunks = (
            (unpack(table, "target", np.uint32), *router.unpack(table))
            for table in tables
        )
        for buckets, *values in rebatch_arrays(chunks):
            yield pack(buckets.astype(np.int64), **dict(zip(router.fields, values)))

    # There can be fewer bucket ranges than tasks, so salt by source partition to spread each range.
    num_salts = ceil(4 * get_shuffle_partitions(cells.sparkSession) / router.stride)
    salted = cells.withColumn("relay", F.spark_partition_id() % num_salts)
    sorted_cells = salted.repartition("bucket", "relay").sortWithinPartitions("bucket")
    return sorted_cells.mapInArrow(repack, _build_packed_schema(router.fields))


def _build_packed_schema(fields: Iterable[str]) -> str:
    return ", ".join(["bucket long", *(f"{name} binary" for name in fields)])


def map_groups(
    rows: DataFrame,
    order: list[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_group: int,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, grouped by ``key`` and sorted by ``order``.

    Use this when groups are too numerous and too small for one call each. A group with more than
    ``max_group`` rows may be split across calls, with each chunk starting with its first row.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            if len(buffer) < _GROUPED_ROWS:
                continue
            if last_group_start := find_run_starts(buffer["key"].to_numpy())[-1]:
                yield func(buffer[:last_group_start])
                buffer = buffer[last_group_start:]
            elif len(buffer) > max_group:
                yield func(buffer)
                buffer = buffer[:1]
        if buffer:
            yield func(buffer)

    return (
        rows.repartition("key")
        .sortWithinPartitions("key", *order)
        .mapInArrow(process_partition, schema)
    )
