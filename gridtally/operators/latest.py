"""Deduplicate to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, struct, xxhash64

# Sorting this many readings takes about 160 MB.
ROWS_PER_TASK = 1_000_000

_BUCKETS = 16_384
# A bucket is skewed if it exceeds twice the mean size (capped at 1% of all rows) by this many rows.
_EXCESS_ROWS = 100_000
_MIN_SPLITS = 100


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`, with nulls lowest. Null keys group together.

    Ties are broken by the remaining columns in schema order, so the result is deterministic
    regardless of partitioning or task retries. This uses an aggregate rather than a ranking window,
    so each input partition shuffles one row per key, however many duplicates it has.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(F.max(struct(*order_by, *other_cols)).alias("_row"))
    return latest.select(
        [name if name in keys else f"_row.{name}" for name in df.columns]
    )


def get_latest_by_key_repartitioned(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], partition_col: str
) -> DataFrame:
    """Return the same rows as `get_latest_by_key`, optimized for large tables with few duplicates.

    On such tables, map-side aggregation would sort and spill whole input partitions for little
    gain. Instead, rows are first repartitioned by `partition_col`, one of the keys, into partitions
    small enough to sort in memory. The result stays partitioned and sorted by that column, ready
    for a join on it.

    Eagerly runs a job to count rows in a fixed number of hash buckets of `partition_col`. Skewed
    buckets are still deduplicated before repartitioning, so a hot key does not overload a task.
    """
    bucket = pmod(xxhash64(partition_col), lit(_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    mean_size = total_rows / max(len(bucket_sizes), _MIN_SPLITS)
    skewed_buckets = [
        i for i, size in bucket_sizes.items() if size > 2 * mean_size + _EXCESS_ROWS
    ]
    if skewed_buckets:
        deduplicated = get_latest_by_key(
            df.where(bucket.isin(skewed_buckets)), keys, order_by
        )
        df = df.where(~bucket.isin(skewed_buckets)).unionByName(deduplicated)
    num_partitions = max(
        ceil(total_rows / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    sort_keys = [partition_col, *(name for name in keys if name != partition_col)]
    return get_latest_by_key(
        df.repartition(num_partitions, partition_col), sort_keys, order_by
    )
