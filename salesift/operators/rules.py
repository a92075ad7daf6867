"""Declarative audit checks, reject rules and repairs, with helpers to apply them.

A rule holds ordinary column expressions, so any number of rules is evaluated in one pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesift.functions.numbers import percent
from salesift.functions.records import alias_columns, make_struct, conditional_array


@dataclass(frozen=True)
class Check:
    """A numbered data quality check that flags the rows where ``hits`` is true."""

    number: int
    name: str
    hits: Column

    @property
    def flag(self) -> str:
        return f"check_{self.number}"


@dataclass(frozen=True)
class RejectRule:
    """A rule that rejects the rows where ``applies`` is true."""

    reason: str
    applies: Column


@dataclass(frozen=True)
class Repair:
    """Replaces the text in ``column`` with ``new_value``; ``rule`` is the change log's reason."""

    column: str
    new_value: Column
    rule: Column | str


def build_flag_columns(checks: Sequence[Check]) -> list[Column]:
    """Return one boolean column per check, which is all :func:`count_flags` needs from a row."""
    return [check.hits.alias(check.flag) for check in checks]


def count_flags(
    flagged_df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return check_no, check_name, rows_affected, row_count and pct_of_rows per group and check."""
    counts = [
        make_struct(
            check_no=check.number,
            check_name=check.name,
            rows_affected=F.count_if(check.flag),
        )
        for check in checks
    ]
    return (
        flagged_df.groupBy(*by)
        .agg(*alias_columns(counts=F.array(*counts), row_count=F.count("*")))
        .select(*by, F.inline("counts"), "row_count")
        .withColumn("pct_of_rows", percent(F.col("rows_affected"), F.col("row_count")))
    )


def triggered_checks(checks: Sequence[Check]) -> Column:
    """Return the numbers of the checks that flag the row."""
    return conditional_array((check.hits, F.lit(check.number)) for check in checks)


def first_reject_reason(rules: Sequence[RejectRule]) -> Column:
    """Return the reason of the first matching rule, or null for a valid row."""
    return F.coalesce(*[F.when(rule.applies, rule.reason) for rule in rules])


def all_reject_reasons(rules: Sequence[RejectRule]) -> Column:
    """Return the reasons of all matching rules, in rule order."""
    return conditional_array((rule.applies, F.lit(rule.reason)) for rule in rules)


def build_change_log_entries(repairs: Sequence[Repair]) -> Column:
    """Return one log entry per repair that changes a value in the row, using null-safe equality."""
    return conditional_array(
        (
            ~F.col(repair.column).eqNullSafe(repair.new_value),
            make_struct(
                column_name=repair.column,
                old_value=F.col(repair.column),
                new_value=repair.new_value,
                rule=repair.rule,
            ),
        )
        for repair in repairs
    )
