"""Helpers for merging half-open byte or word spans and finding the gaps between them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesift.functions.records import alias_columns, make_struct
from salesift.llm.frames import ROW_KEY, ROW_KEY_SCHEMA

SPAN_SCHEMA = f"{ROW_KEY_SCHEMA}, start int, end int"
EMPTY_SPANS = "cast(array() as array<struct<start: int, end: int>>)"


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted ``spans`` array per text.

    With starts and ends sorted independently, a new merged span begins exactly where a start is
    greater than the previous end.
    """
    distinct_spans = spans.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("found")
    )
    endpoints = distinct_spans.select(
        *ROW_KEY,
        *alias_columns(
            starts=F.sort_array("found.start"), ends=F.sort_array("found.end")
        ),
    )
    merged_starts = F.filter(
        "starts", lambda start, i: (i == 0) | (start > F.get("ends", i - 1))
    )
    merged_ends = F.filter(
        "ends", lambda end, i: F.coalesce(F.get("starts", i + 1) > end, F.lit(True))
    )
    merged = F.zip_with(
        merged_starts, merged_ends, lambda start, end: make_struct(start=start, end=end)
    )
    return endpoints.select(*ROW_KEY, merged.alias("spans"))


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of disjoint spans."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def find_gaps(spans: Column, length: Column) -> Column:
    """Return the parts of ``[0, length)`` not covered by the sorted, disjoint ``spans``.

    Each gap is a struct of ``first`` (1-based) and ``size``.
    """
    starts = F.array_prepend(spans["end"], F.lit(0))
    ends = F.array_append(spans["start"], length)
    return F.zip_with(
        starts, ends, lambda start, end: make_struct(first=start + 1, size=end - start)
    )
