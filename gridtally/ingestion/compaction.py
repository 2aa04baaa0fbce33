"""Compact the raw readings history by keeping only the latest pull for each date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, when

from gridtally.functions.bits import bit, word
from gridtally.functions.metrics import null_to_zero
from gridtally.sources.schemas import DAY
from gridtally.sources.scratch import materialize
from gridtally.sources.stores import DatePartitionedTable, collect_distinct_dates


def compact(store: DatePartitionedTable) -> DataFrame:
    """Rewrite partitions that contain multiple pulls and report what was dropped per date.

    `keys_lost` counts readings found only in earlier pulls, which staging would have retained.
    """
    store.recover()
    before_df = materialize(_summarise_pulls_per_date(store.read()))
    dates_to_compact = collect_distinct_dates(before_df.where(col("pulls") > 1))
    latest_df = before_df.select(DAY, col("kept_ingested_at").alias("ingested_at"))
    dropped_counts_df = materialize(
        _count_dropped_keys(store.read(dates_to_compact), before_df)
    )
    store.rewrite_dates(
        dates_to_compact, lambda df: df.join(latest_df, latest_df.columns, "left_semi")
    )
    after_df = store.read().groupBy(DAY).agg(count("*").alias("rows_kept"))
    return (
        before_df.join(after_df, DAY)
        .join(dropped_counts_df, DAY, "left")
        .select(
            DAY,
            "pulls",
            "kept_ingested_at",
            "rows_kept",
            (col("rows_before") - col("rows_kept")).alias("rows_dropped"),
            null_to_zero(col("keys_lost")).alias("keys_lost"),
        )
    )


def _summarise_pulls_per_date(stored_df: DataFrame) -> DataFrame:
    rows_per_pull_df = stored_df.groupBy(DAY, "ingested_at").count()
    return rows_per_pull_df.groupBy(DAY).agg(
        count("*").alias("pulls"),
        F.max("ingested_at").alias("kept_ingested_at"),
        F.sum("count").alias("rows_before"),
    )


def _count_dropped_keys(
    stored_df: DataFrame, pulls_per_date_df: DataFrame
) -> DataFrame:
    period = col("settlementPeriod")
    group_keys = (DAY, "bmUnit", "word")
    retained_mask = bit_or(
        when(col("ingested_at") == col("kept_ingested_at"), col("periods"))
    )
    return (
        stored_df.withColumn("word", word(period))
        .groupBy(*group_keys, "ingested_at")
        .agg(bit_or(bit(period)).alias("periods"))
        .join(pulls_per_date_df, DAY)
        .groupBy(*group_keys)
        .agg(
            bit_count(bit_or("periods").bitwiseXOR(null_to_zero(retained_mask))).alias(
                "lost"
            )
        )
        .groupBy(DAY)
        .agg(F.sum("lost").alias("keys_lost"))
    )
