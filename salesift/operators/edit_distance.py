"""An exact edit-distance join that avoids a cross join.

Both sides are indexed by blocking keys that any two strings within the distance must share, and
only pairs that share a key are compared. Short strings are indexed by their deletion variants
(Mor and Fraenkel, 1982), which stay selective when all strings have a common prefix. Long strings
would have too many variants, so they are split into more segments than the edits can affect, and
at least one segment must match exactly (Li et al., 2011).

A hot segment shared by many targets, such as a common prefix, is not selective. Removing a matching
segment preserves the distance, so it is removed and the remainder is indexed in the same way.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesift.functions.records import alias_columns, make_struct
from salesift.operators.joins import lookup_join
from salesift.operators.reshape import union_by_name
from salesift.sources.scratch import materialize

_MAX_SHORT_TEXT_LENGTH = 24
_MAX_TARGETS_PER_SEGMENT = 32


def edit_distance_join(
    probes: DataFrame, targets: DataFrame, max_edits: int
) -> DataFrame:
    """Return all probe-target pairs whose ``text`` columns are at most ``max_edits`` edits apart.

    The other columns of the two tables identify their rows, and are returned with ``distance``.
    """
    distance = F.levenshtein("probe.text", "target.text", max_edits).alias("distance")
    pairs = find_candidate_pairs(probes, targets, max_edits).select(
        "probe.*", "target.*", distance
    )
    return pairs.filter(F.col("distance").between(0, max_edits)).drop("text").distinct()


def find_candidate_pairs(
    probes: DataFrame, targets: DataFrame, max_edits: int
) -> DataFrame:
    """Return candidate pairs as ``probe`` and ``target`` structs, once per shared blocking key."""
    initial_cols = alias_columns(
        row=F.struct("*"), rest=F.col("text"), scope=F.lit(0).cast("long")
    )
    probes = probes.select(*initial_cols)
    targets = targets.select(*initial_cols)
    pairs = []
    while True:
        left = probes.select("row", "rest", F.inline(_probe_keys(max_edits)))
        right = targets.select("row", "rest", F.inline(_target_keys(max_edits)))
        segment_counts = (
            right.filter(F.length("rest") > _MAX_SHORT_TEXT_LENGTH)
            .groupBy("key")
            .count()
        )
        hot_segments = segment_counts.filter(
            F.col("count") > _MAX_TARGETS_PER_SEGMENT
        ).select("key")
        hot_segments = materialize(hot_segments, "crowded-pieces", sparse=True)
        if hot_segments.isEmpty():
            return union_by_name([*pairs, _join_on_blocking_key(left, right)])
        sides = (left, right)
        selective = (
            lookup_join(side, hot_segments, "key", spread_by="rest", how="anti")
            for side in sides
        )
        pairs.append(_join_on_blocking_key(*selective))
        probes, targets = (_remove_hot_segment(side, hot_segments) for side in sides)


def _join_on_blocking_key(left: DataFrame, right: DataFrame) -> DataFrame:
    probes = left.select("key", F.col("row").alias("probe"))
    targets = right.select("key", F.col("row").alias("target"))
    # The optimizer underestimates exploded tables and would broadcast one that is too large.
    return probes.join(targets.hint("merge"), "key").drop("key")


def _remove_hot_segment(keyed_df: DataFrame, hot_segments: DataFrame) -> DataFrame:
    """Return the strings that contain a hot segment, with that segment removed.

    Each remainder is scoped by the segment's key, so it only matches others with the same segment.
    """
    remainder = F.overlay("rest", F.lit(""), "start", "size")
    matched = lookup_join(keyed_df, hot_segments, "key", spread_by="rest", how="semi")
    shortened = matched.select(
        "row", *alias_columns(rest=remainder, scope=F.col("key"))
    )
    return materialize(shortened.distinct(), "shortened")


def _probe_keys(max_edits: int) -> Column:
    excess_length = F.length("rest") - _MAX_SHORT_TEXT_LENGTH
    return F.concat(
        F.when(excess_length <= max_edits, _deletion_keys(max_edits)).otherwise(
            F.array()
        ),
        F.when(excess_length > -max_edits, _shifted_segment_keys(max_edits)).otherwise(
            F.array()
        ),
    )


def _target_keys(max_edits: int) -> Column:
    length = F.length("rest")
    segments = _segment_keys(length, F.lit(0), max_edits)
    return F.when(
        length <= _MAX_SHORT_TEXT_LENGTH, _deletion_keys(max_edits)
    ).otherwise(segments)


def _deletion_keys(max_edits: int) -> Column:
    """Return a key for each distinct variant with up to ``max_edits`` characters deleted."""

    def single_deletions(text: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.length(text) + 1),
            lambda position: F.overlay(text, F.lit(""), position, 1),
        )

    variants = F.array("rest")
    for _ in range(max_edits):
        variants = F.array_distinct(F.flatten(F.transform(variants, single_deletions)))
    return F.transform(
        variants,
        lambda text: make_struct(key=F.xxhash64("scope", text), start=0, size=0),
    )


def _segment_keys(target_length: Column, shift: Column, max_edits: int) -> Column:
    """Return segment keys using the boundaries for ``target_length``, offset by ``shift``."""
    size = F.floor(target_length / (max_edits + 1)).cast("int")

    def build_segment(index: int) -> Column:
        start = size * index + 1 + shift
        key = F.xxhash64(
            "scope", target_length, F.lit(index), F.substring("rest", start, size)
        )
        return make_struct(key=key, start=start, size=size)

    return F.array(*map(build_segment, range(max_edits + 1)))


def _shifted_segment_keys(max_edits: int) -> Column:
    """Return segment keys for every target length and offset reachable within ``max_edits``."""
    deltas = F.sequence(F.lit(-max_edits), F.lit(max_edits))

    def keys_for_length(length_delta: Column) -> Column:
        length = F.length("rest") + length_delta
        return F.flatten(
            F.transform(deltas, lambda shift: _segment_keys(length, shift, max_edits))
        )

    segments = F.flatten(F.transform(deltas, keys_for_length))
    return F.filter(segments, lambda segment: segment["start"] > 0)
