"""Upsert incoming rows into existing rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from gridtally.operators.align import union_all


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    target_order_by: Sequence[str],
) -> DataFrame:
    """Return one row per key in either table, with the columns of `source`. Null keys match.

    A source row fully replaces matching target rows. Duplicate target rows resolve to the greatest
    by `target_order_by`, and duplicate source rows to the greatest, compared column by column.
    `stored_rows` and `fresh_rows` count the key's target and source rows. This is a single
    aggregation, so hot keys are reduced map-side.
    """
    value_cols = [name for name in source.columns if name not in keys]
    is_source = col("_is_fresh")
    combined = union_all(
        [
            source.withColumn("_is_fresh", lit(True)),
            target.withColumn("_is_fresh", lit(False)),
        ]
    )
    merged = combined.groupBy(*keys).agg(
        F.max(struct(is_source, *target_order_by, *value_cols)).alias("_row"),
        count_if(~is_source).alias("stored_rows"),
        count_if(is_source).alias("fresh_rows"),
    )
    output_cols = [name if name in keys else f"_row.{name}" for name in source.columns]
    return merged.select(*output_cols, "stored_rows", "fresh_rows")
