"""Compute exact medians for groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    explode,
    shiftright,
    width_bucket,
)

from gridtally.operators.totals import left_join_null_safe
from gridtally.sources.scratch import materialize


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sort_limit: int = 100_000,
    buckets: int = 4096,
) -> DataFrame:
    """Return each group's `median` of finite values, averaging the middle two for an even count.

    Repeatedly builds a histogram and narrows the search to the bucket containing a middle rank,
    until that bucket has at most `sort_limit` rows or one distinct value. Each pass scans `df` and
    shuffles only counts, so `df` should be materialized. A trillion uniformly distributed values
    take two passes before the final sort.
    """
    values = df.select(*keys, col(value_col).alias("_value")).where(
        col("_value").isNotNull()
    )
    size = col("_size")
    low = col("_low")
    high = col("_high")
    middle_ranks = array_distinct(
        array(shiftright(size + 1, 1), shiftright(size, 1) + 1)
    )
    search_ranges = materialize(
        values.groupBy(*keys)
        .agg(*_range_aggregates())
        .withColumn("_middle", explode(middle_ranks))
        .withColumn("_position", col("_middle"))
    )
    while not search_ranges.where((size > sort_limit) & (low < high)).isEmpty():
        bucket = width_bucket("_value", low, high, buckets)
        search_ranges = materialize(
            _narrow_search_ranges(values, search_ranges, keys, bucket)
        )
    middle_values = _narrow_search_ranges(values, search_ranges, keys, col("_value"))
    return middle_values.groupBy(*keys).agg(avg(low).alias("median"))


def _range_aggregates() -> list[Column]:
    return [
        count("*").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    ]


def _narrow_search_ranges(
    values: DataFrame, search_ranges: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    """Narrow each range to the bucket containing its target rank, and rebase the rank to it."""
    candidates = left_join_null_safe(values, search_ranges, keys).where(
        col("_value").between(col("_low"), col("_high"))
    )
    by_bucket = candidates.groupBy(
        *keys, "_middle", "_position", bucket.alias("_bucket")
    )
    window = Window.partitionBy(*keys, "_middle").orderBy("_bucket")
    preceding_count = F.sum("_size").over(window) - col("_size")
    return (
        by_bucket.agg(*_range_aggregates())
        .withColumn("_position", col("_position") - preceding_count)
        .where(col("_position").between(1, col("_size")))
        .drop("_bucket")
    )
