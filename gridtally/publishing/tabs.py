"""Published spreadsheet tabs and the logic for upserting fresh mart rows into them.

Tabs accumulate history beyond the retention window of the raw data behind the marts.
Cells are stored as text and may be edited manually.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StructType

from gridtally.functions.metrics import null_to_zero
from gridtally.functions.parsing import empty_to_null, to_number
from gridtally.operators.align import conform_to_schema
from gridtally.operators.merge import upsert
from gridtally.operators.totals import left_join_null_safe
from gridtally.sources.schemas import (
    DAY,
    INPUT_SCHEMAS,
    LONG,
    MART_SCHEMAS,
    NAME,
    PERIOD,
    TEXT,
    columns,
)
from gridtally.sources.stores import read_if_present
from gridtally.sources.tables import table_path

# Non-string mart columns that are published as text.
_PUBLISHED_AS_TEXT = (DAY, "is_physical_generator")


@dataclass(frozen=True)
class Tab:
    """A published tab, named after its source mart."""

    name: str
    keys: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        """The schema used to parse the tab's cells."""
        mart_types = {field.name: field.dataType for field in MART_SCHEMAS[self.name]}
        return columns(
            **{n: TEXT if n in _PUBLISHED_AS_TEXT else t for n, t in mart_types.items()}
        )

    def sheet(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the previously published cells from the `sheet_<name>` table, if it exists."""
        table = f"sheet_{self.name}"
        return read_if_present(spark, table_path(data_dir, table), INPUT_SCHEMAS[table])


OPERATOR_DAILY = Tab("operator_daily", (DAY, NAME))
FUEL_MIX = Tab("fuel_mix", (DAY, PERIOD, NAME, "fuel_type"))
TABS = (OPERATOR_DAILY, FUEL_MIX)


def cast_to_tab_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast sheet or mart rows to a tab's schema, converting empty strings to null."""
    text_cols = [field.name for field in schema if field.dataType == TEXT]
    return conform_to_schema(df, schema).withColumns(
        {name: empty_to_null(col(name)) for name in text_cols}
    )


def merge(tab: Tab, sheet_df: DataFrame, mart_df: DataFrame) -> DataFrame:
    """Upsert the mart into the sheet: one row per key, with `stored_rows` and `fresh_rows` counts.

    Mart rows replace existing rows. Existing duplicates resolve to the highest `row_no`.
    """
    existing_df = cast_to_tab_schema(sheet_df, columns(tab.schema, row_no=LONG))
    return upsert(
        existing_df, cast_to_tab_schema(mart_df, tab.schema), tab.keys, ["row_no"]
    )


def merge_metric_aggregates() -> list[Column]:
    """Return aggregate expressions for a merge's row counts, key counts and date range."""
    was_stored = col("stored_rows") > 0
    is_fresh = col("fresh_rows") > 0
    return [
        null_to_zero(F.sum("stored_rows")).alias("existing_rows"),
        null_to_zero(F.sum("fresh_rows")).alias("fresh_rows"),
        F.count("*").alias("combined_rows"),
        count_if(~was_stored).alias("inserted_keys"),
        count_if(was_stored & is_fresh).alias("replaced_keys"),
        count_if(~is_fresh).alias("kept_keys"),
        F.min(DAY).alias("first_date"),
        F.max(DAY).alias("last_date"),
    ]


def combine_merge_metrics(
    merged: Collection[Mapping], untouched: Collection[Mapping]
) -> dict:
    """Combine per-partition `merge_metric_aggregates` results into metrics for the whole tab.

    Each `untouched` partition must provide `rows`, `first_date` and `last_date`.
    """
    untouched_count = sum(part["rows"] for part in untouched)
    untouched_metrics = {
        "existing_rows": untouched_count,
        "fresh_rows": 0,
        "combined_rows": untouched_count,
        "inserted_keys": 0,
        "replaced_keys": 0,
        "kept_keys": untouched_count,
    }
    dated_parts = [
        part for part in (*merged, *untouched) if part["first_date"] is not None
    ]
    return {
        name: count + sum(part[name] for part in merged)
        for name, count in untouched_metrics.items()
    } | {
        "first_date": min((part["first_date"] for part in dated_parts), default=None),
        "last_date": max((part["last_date"] for part in dated_parts), default=None),
    }


def find_changed_values(
    tab: Tab, sheet_df: DataFrame, mart_df: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Return the key, column, and old and new value of each published number a merge would change.

    Values within the relative `tolerance` are treated as equal.
    """
    numeric_cols = [
        f.name for f in tab.schema if f.dataType != TEXT and f.name not in tab.keys
    ]

    def pack_values(merged_df: DataFrame, alias: str) -> DataFrame:
        return merged_df.select(
            *tab.keys, array(*numeric_cols).cast("array<double>").alias(alias)
        )

    joined_df = left_join_null_safe(
        pack_values(merge(tab, sheet_df, mart_df.limit(0)), "published"),
        pack_values(merge(tab, sheet_df.limit(0), mart_df), "fresh"),
        tab.keys,
    ).where(isnotnull("fresh"))
    old, new = col("published"), col("fresh")
    is_unchanged = coalesce(
        F.abs(new - old) <= tolerance * F.abs(old), old.eqNullSafe(new)
    )
    value_pairs = inline(arrays_zip("column_name", "published", "fresh"))
    return (
        joined_df.withColumn("column_name", lit(numeric_cols))
        .select(*tab.keys, value_pairs)
        .where(~is_unchanged)
    )


def audit_cells(tab: Tab, sheet_df: DataFrame) -> DataFrame:
    """Count the valid, blank and unparseable cells in each numeric column."""
    numeric_cols = [
        f.name for f in tab.schema if f.dataType != TEXT and f.name in sheet_df.columns
    ]

    def build_column_stats(name: str) -> Column:
        parsed_value = col(f"{name}_value")
        is_blank = trim(name) == ""
        is_unparseable = parsed_value.isNull() & ~is_blank
        return struct(
            lit(name).alias("column_name"),
            F.count(parsed_value).alias("numbers"),
            count_if(is_blank).alias("blanks"),
            count_if(is_unparseable).alias("unreadable"),
            F.min(parsed_value).alias("min_value"),
            F.max(parsed_value).alias("max_value"),
            F.min(when(is_unparseable, col("row_no"))).alias("first_bad_row"),
        )

    parsed_df = sheet_df.withColumns(
        {f"{name}_value": to_number(col(name)) for name in numeric_cols}
    )
    return parsed_df.agg(
        array(*map(build_column_stats, numeric_cols)).alias("all")
    ).select(inline("all"))
