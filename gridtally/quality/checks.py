"""Declarative data quality checks, evaluated in a single pass over a table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from gridtally.functions.metrics import null_to_zero
from gridtally.operators.align import union_all


@dataclass(frozen=True)
class NotNull:
    """A column must not contain nulls."""

    column: str
    name: ClassVar[str] = "not_null"

    def violated(self) -> Column:
        return col(self.column).isNull()

    def value(self) -> Column:
        return lit(None)


@dataclass(frozen=True)
class InRange:
    """A column's values must lie within inclusive bounds, after optional rounding. Nulls pass."""

    column: str
    low: float
    high: float
    decimals: int | None = None
    name: ClassVar[str] = "range"

    def violated(self) -> Column:
        return ~self.value().between(self.low, self.high)

    def value(self) -> Column:
        return (
            col(self.column)
            if self.decimals is None
            else F.round(self.column, self.decimals)
        )


@dataclass(frozen=True)
class Checks:
    """A table's row-level rules and unique key constraint."""

    rules: Sequence[NotNull | InRange] = ()
    unique: Sequence[str] = ()

    def run(self, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return one row per check with `check_name`, `column_name`, `violations` and `passed`.

        Rules count failing rows; the uniqueness check counts duplicate keys, treating nulls as
        equal. Results are grouped by `by`, which must be a subset of the unique key columns.
        """
        violation_counts = [count_if(rule.violated()) for rule in self.rules]
        labels = [(rule.name, rule.column) for rule in self.rules]
        if self.unique:
            per_key_counts = [
                count.alias(f"_broken_{n}") for n, count in enumerate(violation_counts)
            ]
            rows = rows.groupBy(*self.unique).agg(
                F.count("*").alias("_rows"), *per_key_counts
            )
            violation_counts = [
                null_to_zero(F.sum(f"_broken_{n}")) for n in range(len(self.rules))
            ]
            violation_counts.append(count_if(col("_rows") > 1))
            labels.append(("unique", "*"))
        results = [
            struct(
                lit(name).alias("check_name"),
                lit(column).alias("column_name"),
                count.alias("violations"),
                (count == 0).alias("passed"),
            )
            for (name, column), count in zip(labels, violation_counts, strict=True)
        ]
        return (
            rows.groupBy(*by)
            .agg(array(*results).alias("_all"))
            .select(*by, inline("_all"))
        )

    def offenders(self, rows: DataFrame, context_cols: Sequence[str]) -> DataFrame:
        """Return each violation counted by `run`, with its check, `context_cols` and `value`.

        `value` holds the out-of-range value, or the row count of a duplicate key.
        """

        def build_output_cols(name: str, column: str, value: Column) -> list[Column]:
            check_cols = [
                lit(name).alias("check_name"),
                lit(column).alias("column_name"),
            ]
            return [
                *check_cols,
                *map(col, context_cols),
                value.cast("double").alias("value"),
            ]

        violation_structs = [
            when(
                rule.violated(),
                struct(*build_output_cols(rule.name, rule.column, rule.value())),
            )
            for rule in self.rules
        ]
        violation_dfs = []
        if self.rules:
            invalid_df = rows.where(
                reduce(or_, [rule.violated() for rule in self.rules])
            )
            violation_dfs.append(
                invalid_df.select(inline(array_compact(array(*violation_structs))))
            )
        if self.unique:
            duplicates_df = find_duplicate_keys(rows, self.unique)
            violation_dfs.append(
                duplicates_df.select(
                    *build_output_cols("unique", "*", col("row_count"))
                )
            )
        return union_all(violation_dfs)


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `row_count`, treating nulls as equal."""
    return (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .where(col("row_count") > 1)
    )
