"""Detect consecutive runs (gaps and islands) and changes in per-key time series.

These operators sort each key's rows in one task. Deduplicate to one row per key and position first,
so that a key's row count is bounded by the number of positions, however often it was sent. A series
of pull timestamps has no such bound, so it is split into hourly buckets that are sorted separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    unix_seconds,
)

from gridtally.operators.totals import left_join_null_safe

_TIME_BUCKET_SECONDS = 3600


def summarize_runs(
    df: DataFrame, keys: Sequence[str], position_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate each maximal run of consecutive integer positions per key."""
    window = Window.partitionBy(*keys).orderBy(position_col)
    run_id = col(position_col).cast("long") - row_number().over(window)
    return (
        df.withColumn("_run", run_id)
        .groupBy(*keys, "_run")
        .agg(*aggregates)
        .drop("_run")
    )


def time_bucket(time_col: str) -> Column:
    """Return a timestamp's hourly bucket index. The time range bounds the number of buckets."""
    return floor(unix_seconds(time_col) / _TIME_BUCKET_SECONDS)


def with_change_flags(
    df: DataFrame, keys: Sequence[str], time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Compare `tracked_cols` with the previous row for the same key, using null-safe equality.

    Adds `is_first` and `is_change`. `is_change` is false for a key's first row.
    """
    values = struct(*tracked_cols)
    prev_bucket_values = (
        lag(max_by(values, time_col))
        .over(_cross_bucket_window(keys))
        .alias("_handed_on")
    )
    previous = coalesce(
        lag(values).over(_within_bucket_window(keys, time_col)), "_handed_on"
    )
    is_change = previous.isNotNull() & ~values.eqNullSafe(previous)
    bucketed = _with_bucket_aggregates(df, keys, time_col, prev_bucket_values)
    bucketed = bucketed.withColumns(
        {"is_first": previous.isNull(), "is_change": is_change}
    )
    return bucketed.drop("_span", "_handed_on")


def with_row_number_and_next_time(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add a 1-based row `number` and the next timestamp, `next_moment`, per key in time order."""
    across_buckets = _cross_bucket_window(keys)
    within_bucket = _within_bucket_window(keys, time_col)
    row_offset = (F.sum(count("*")).over(across_buckets) - count("*")).alias("_earlier")
    next_bucket_time = lead(F.min(time_col)).over(across_buckets).alias("_later")
    new_cols = {
        "number": col("_earlier") + row_number().over(within_bucket),
        "next_moment": coalesce(lead(time_col).over(within_bucket), "_later"),
    }
    bucketed = _with_bucket_aggregates(df, keys, time_col, row_offset, next_bucket_time)
    return bucketed.withColumns(new_cols).drop("_span", "_earlier", "_later")


def _with_bucket_aggregates(
    df: DataFrame, keys: Sequence[str], time_col: str, *aggregates: Column
) -> DataFrame:
    bucketed = df.withColumn("_span", time_bucket(time_col))
    bucket_keys = [*keys, "_span"]
    return left_join_null_safe(
        bucketed, bucketed.groupBy(*bucket_keys).agg(*aggregates), bucket_keys
    )


def _cross_bucket_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("_span")


def _within_bucket_window(keys: Sequence[str], time_col: str) -> WindowSpec:
    return Window.partitionBy(*keys, "_span").orderBy(time_col)
