"""Declarative data quality checks. A check passes if no rows violate it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from tallyhouse.functions.columns import any_null, any_of
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.keys import summarize_keys


@dataclass(frozen=True)
class NotNull:
    """Check that `column` is not null, optionally only in rows matching the SQL condition `where`."""

    column: str
    where: str | None = None
    name: str = "not_null"

    def offends(self) -> Column:
        """Return a predicate matching rows that violate the check."""
        is_null = col(self.column).isNull()
        return is_null & expr(self.where) if self.where else is_null

    def violations(self, rows: DataFrame) -> DataFrame:
        """Return the rows that violate the check."""
        return rows.filter(self.offends())


@dataclass(frozen=True)
class Unique:
    """Check that `column` has no duplicate values. Nulls are ignored."""

    column: str
    name: str = "unique"

    def violations(self, rows: DataFrame) -> DataFrame:
        """Return the duplicate values with their counts in `occurrences`."""
        counts = (
            rows.filter(col(self.column).isNotNull())
            .groupBy(self.column)
            .agg(F.count("*").alias("occurrences"))
        )
        return counts.filter(col("occurrences") > 1)


@dataclass(frozen=True)
class AllowedValues:
    """Check that `column` exactly matches one of `values`. Null is a violation."""

    column: str
    values: tuple[str, ...]
    name: str = "allowed_values"

    def offends(self) -> Column:
        """Return a predicate matching rows that violate the check."""
        return col(self.column).isNull() | ~col(self.column).isin(*self.values)

    def violations(self, rows: DataFrame) -> DataFrame:
        """Return the invalid values with their counts in `occurrences`."""
        return (
            rows.filter(self.offends())
            .groupBy(self.column)
            .agg(F.count("*").alias("occurrences"))
        )


Check = NotNull | Unique | AllowedValues


def count_failures(rows: DataFrame, checks: Sequence[Check]) -> dict[Check, int]:
    """Count the violations of each check, using a single query unless an integer key has duplicates.

    The not-null checks share one scan, whose filter lets Parquet skip the row groups that have no nulls. Integer
    keys are checked with bitmaps, falling back to a count per value only if duplicates are found.
    """
    not_null_checks = [check for check in checks if isinstance(check, NotNull)]
    integer_key_checks = [
        check
        for check in checks
        if isinstance(check, Unique)
        and isinstance(rows.schema[check.column].dataType, IntegralType)
    ]

    def tag_count(check: Check, count: Column | str) -> Column:
        return array(lit(checks.index(check)), count).alias("tally")

    count_dfs = [
        summarize_keys(rows, check.column).select(tag_count(check, "repeats"))
        for check in integer_key_checks
    ]
    count_dfs += [
        check.violations(rows).agg(tag_count(check, F.count("*")))
        for check in checks
        if check not in not_null_checks + integer_key_checks
    ]
    if not_null_checks:
        predicates = {check: check.offends() for check in not_null_checks}
        counts = array(
            *(
                tag_count(check, count_if(predicate))
                for check, predicate in predicates.items()
            )
        )
        count_dfs.append(
            rows.filter(any_of(predicates.values())).agg(explode(counts).alias("tally"))
        )
    counts_by_index = (
        dict(row.tally for row in union_all(count_dfs).collect()) if count_dfs else {}
    )
    failures = {check: counts_by_index[checks.index(check)] for check in checks}
    return failures | {
        check: check.violations(rows).count()
        for check in integer_key_checks
        if failures[check]
    }


def find_violations(rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each row once per check it violates, labelled with `column_name` and `check_name`.

    Uniqueness checks report every occurrence of a duplicate value, including the first. Other checks share one scan.
    """

    def build_label(check: Check) -> Column:
        return struct(
            lit(check.column).alias("column_name"), lit(check.name).alias("check_name")
        )

    violation_dfs = [
        rows.join(check.violations(rows), check.column, "left_semi").select(
            "*", inline(array(build_label(check)))
        )
        for check in checks
        if isinstance(check, Unique)
    ]
    if predicates := {
        check: check.offends() for check in checks if not isinstance(check, Unique)
    }:
        labels = array_compact(
            array(
                *(
                    when(predicate, build_label(check))
                    for check, predicate in predicates.items()
                )
            )
        )
        violation_dfs.append(
            rows.filter(any_of(predicates.values())).select("*", inline(labels))
        )
    return union_all(violation_dfs)


def find_missing_values(
    rows: DataFrame, required: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Return one row per distinct combination of `id_columns` and null required column, named in `column_name`."""
    null_columns = array_compact(
        array(*(when(col(name).isNull(), name) for name in required))
    )
    return (
        rows.filter(any_null(required))
        .select(*id_columns, explode(null_columns).alias("column_name"))
        .distinct()
    )
