"""Sharding on a consistent-hash ring with virtual nodes and bounded loads (Mirrokni et al., 2018).

A row is assigned to the first virtual node clockwise from its key's hash. If that node's shard is
full, the row overflows to the next node, and so on. All rows between two adjacent nodes (an *arc*)
follow the same probe sequence, so overflow is computed from per-arc counts and rows only look up
the result. All row-level processing uses built-in Spark expressions.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from hashlib import blake2b
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesift.llm.frames import unnest_rows, nest_rows
from salesift.operators.numbering import number_rows


class _RingSegment(NamedTuple):
    """A contiguous range of rows on the ring, mapped to consecutive slots in one shard."""

    first_rank: int
    shard: int
    first_slot: int


@dataclass(frozen=True)
class HashRing:
    """A hash ring over shards 0 to ``shards - 1``, each capped at ``1 + slack`` times the mean load.

    With no slack, row counts differ by at most one. Adding a shard reassigns that shard's share of
    the rows plus some overflow rows; more slack or more virtual nodes reduce the overflow.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self) -> None:
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "shards and virtual_nodes must be positive, and slack not negative"
            )

    def assign(self, docs: DataFrame, key: str = "doc_id") -> DataFrame:
        """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

        Every row gets a unique slot regardless of its text. Rows with an equal or null key share a
        ring position and overflow normally, ordered by a hash of their columns. The result is
        independent of input partitioning. Empty input produces empty output.
        """
        rows = nest_rows(docs, place=F.xxhash64(key)).withColumns(
            # Identical rows are interchangeable, so the partition id can safely split a hot key.
            {
                "tie": F.xxhash64(F.col("row").cast("string")),
                "split": F.spark_partition_id(),
            }
        )
        ranked = number_rows(rows, ["place", "tie", "split"], "rank")
        arc = _count_below([position for position, _ in self.nodes], F.col("place"))
        segments = self._place_arcs(dict(ranked.groupBy(arc).count().collect()))

        first_ranks, shards, first_slots = zip(*segments or [_RingSegment(0, 0, 0)])
        segmented = ranked.withColumn(
            "run", _count_below(first_ranks, F.col("rank")) - 1
        )
        segment = F.col("run")
        slot = (
            _array_literal(first_slots)[segment]
            + F.col("rank")
            - 1
            - _array_literal(first_ranks)[segment]
        )
        return unnest_rows(
            segmented, shard=_array_literal(shards)[segment].cast("int"), slot=slot
        )

    @cached_property
    def nodes(self) -> list[tuple[int, int]]:
        """Sorted (position, shard) of each virtual node. Positions don't depend on shard count."""
        return sorted(
            (_hash_virtual_node(shard, node), shard)
            for shard in range(self.shards)
            for node in range(self.virtual_nodes)
        )

    def _capacities(self, n_rows: int) -> list[int]:
        if self.slack:
            return [ceil((1 + self.slack) * n_rows / self.shards)] * self.shards
        base_capacity, remainder = divmod(n_rows, self.shards)
        return [base_capacity + (shard < remainder) for shard in range(self.shards)]

    def _place_arcs(self, arc_sizes: Mapping[int, int]) -> list[_RingSegment]:
        """Assign each arc to its primary node, then pass overflow clockwise one node per round."""
        pending, rank = [], 0
        for arc, size in sorted(arc_sizes.items()):
            pending.append((arc, rank, size))
            rank += size
        capacities = self._capacities(rank)
        loads = [0] * self.shards
        segments = []
        while pending:
            overflow = []
            for node, rank, size in pending:
                _, shard = self.nodes[node % len(self.nodes)]
                if n_assigned := min(size, capacities[shard] - loads[shard]):
                    segments.append(_RingSegment(rank, shard, loads[shard]))
                    loads[shard] += n_assigned
                if n_assigned < size:
                    overflow.append((node + 1, rank + n_assigned, size - n_assigned))
            pending = overflow
        return sorted(segments)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard and sorted by slot."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _hash_virtual_node(shard: int, node: int) -> int:
    return int.from_bytes(
        blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(), signed=True
    )


def _array_literal(values: Sequence[int]) -> Column:
    """Build a constant array from JSON, which is far cheaper to plan than one literal per value."""
    return F.from_json(F.lit(json.dumps(values)), "array<long>")


def _count_below(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the elements of ``sorted_values`` less than ``value`` using binary search."""
    sorted_array = _array_literal(sorted_values)
    steps = F.lit([2**bit for bit in reversed(range(len(sorted_values).bit_length()))])

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)
