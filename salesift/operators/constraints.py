"""Unique, not-null, range and foreign-key constraints for file formats that don't enforce them."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesift.functions.numbers import sum_or_zero
from salesift.functions.records import alias_columns, make_struct
from salesift.operators.reshape import union_by_name


class ConstraintViolation(ValueError):
    """Raised when data violates constraints. ``violations`` maps each one to its count."""

    def __init__(self, violations: dict[str, int]) -> None:
        summary = ", ".join(
            f"{name} ({count})" for name, count in sorted(violations.items())
        )
        super().__init__(f"constraints violated: {summary}")
        self.violations = violations


@dataclass(frozen=True)
class RowConstraint:
    """A check constraint violated by each row where ``holds`` is false. As in SQL, null passes."""

    name: str
    holds: Column


@dataclass(frozen=True)
class UniqueKey:
    """Violated once per duplicated value of ``columns``. Keys containing a null pass."""

    name: str
    columns: Sequence[str]

    def count(self, rows: DataFrame) -> DataFrame:
        key_counts = rows.select(*self.columns).dropna().groupBy(*self.columns).count()
        return _aggregate_violation_counts(
            key_counts.filter(F.col("count") > 1), {self.name: F.count("*")}
        )


@dataclass(frozen=True)
class ForeignKey:
    """Violated by each row whose non-null ``column`` isn't in the same column of ``parent``."""

    name: str
    column: str
    parent: DataFrame

    def count(self, rows: DataFrame, row_aggs: Mapping[str, Column]) -> DataFrame:
        """Count orphaned rows, and evaluate the row-level counts ``row_aggs`` in the same scan."""
        # Pre-aggregate to one row per key so the join can't be skewed.
        key_counts = rows.groupBy(self.column).agg(
            *alias_columns(_rows=F.count(self.column), **row_aggs)
        )
        parent_keys = self.parent.select(
            self.column, F.lit(True).alias("_known")
        ).distinct()
        orphan_count = sum_or_zero(F.when(F.col("_known").isNull(), F.col("_rows")))
        counts = {self.name: orphan_count} | {
            name: sum_or_zero(name) for name in row_aggs
        }
        return _aggregate_violation_counts(
            key_counts.join(parent_keys, self.column, "left"), counts
        )


Constraint = RowConstraint | UniqueKey | ForeignKey


def not_null(name: str, columns: Sequence[str]) -> RowConstraint:
    """Build a constraint violated once by each row with a null in any of ``columns``."""
    conditions = [F.col(column).isNotNull() for column in columns]
    return RowConstraint(name, reduce(operator.and_, conditions))


def count_violations(rows: DataFrame, constraints: Sequence[Constraint]) -> DataFrame:
    """Return (constraint_name, violations) per constraint. All row constraints share one scan."""
    row_aggs = {
        c.name: F.count_if(~c.holds)
        for c in constraints
        if isinstance(c, RowConstraint)
    }
    counts = [c.count(rows) for c in constraints if isinstance(c, UniqueKey)]
    for foreign_key in (c for c in constraints if isinstance(c, ForeignKey)):
        counts.append(foreign_key.count(rows, row_aggs))
        row_aggs = {}
    if row_aggs:
        counts.append(_aggregate_violation_counts(rows, row_aggs))
    return union_by_name(counts)


def enforce(*violations: DataFrame) -> None:
    """Raise :class:`ConstraintViolation` if any count from :func:`count_violations` is nonzero."""
    if failed := dict(
        union_by_name(violations).filter(F.col("violations") > 0).collect()
    ):
        raise ConstraintViolation(failed)


def _aggregate_violation_counts(
    rows: DataFrame, counts: dict[str, Column]
) -> DataFrame:
    entries = [
        make_struct(constraint_name=name, violations=count)
        for name, count in counts.items()
    ]
    return rows.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))
