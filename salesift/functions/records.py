"""Helpers to alias columns and build structs and arrays that ``inline`` explodes into rows."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression with its keyword name, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def make_struct(**fields: Column | str | int) -> Column:
    """Build a struct from the given fields. Plain Python values are literals, not column names."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def conditional_array(entries: Iterable[tuple[Column, Column]]) -> Column:
    """Build an array from (condition, value) pairs, keeping values whose condition is true.

    ``filter`` is equivalent, but Spark evaluates lambda functions in interpreted mode, row by row.
    """
    return F.concat(
        *[
            F.when(condition, F.array(value)).otherwise(F.array())
            for condition, value in entries
        ]
    )
