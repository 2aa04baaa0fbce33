"""Restatements: readings whose value was revised by a later pull.

The inputs are blocks, which hold one value per reading and pull. A reading's history is
therefore bounded by the number of pulls, regardless of duplicates within a pull.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnull,
    max_by,
    min_by,
    when,
)

from gridtally.functions.calendar import utc_date
from gridtally.functions.metrics import positive_part, metered
from gridtally.plans import blocks
from gridtally.plans.staging import attribute_readings
from gridtally.sources.schemas import DAY, NAME, READING_KEY


def build_revision_log(pull_blocks_df: DataFrame) -> DataFrame:
    """Return one row per change to a reading between pulls, with the old and new values."""
    revised_df = _compare_with_previous_pull(pull_blocks_df, need_settled=False).where(
        "is_change"
    )
    return revised_df.select(
        *READING_KEY,
        col("ingested_at").alias("revised_at"),
        "previous_at",
        col("previous_mwh").alias("old_mwh"),
        col("quantity_mwh").alias("new_mwh"),
    )


def find_restated_readings(pull_blocks_df: DataFrame) -> DataFrame:
    """Return one row per revised reading, even if it later reverted to its original value."""
    first_mwh, latest_mwh = (
        agg_fn("quantity_mwh", "ingested_at") for agg_fn in (min_by, max_by)
    )
    return (
        _compare_with_previous_pull(pull_blocks_df, need_settled=False)
        .groupBy(*READING_KEY)
        .agg(
            count("*").alias("pulls"),
            count_if("is_change").alias("revisions"),
            first_mwh.alias("first_mwh"),
            latest_mwh.alias("latest_mwh"),
            (latest_mwh - first_mwh).alias("delta_mwh"),
            F.max(when(col("is_change"), col("ingested_at"))).alias("last_revised_at"),
        )
        .where(col("revisions") > 0)
    )


def compute_impact_by_operator(
    pull_blocks_df: DataFrame, units_df: DataFrame
) -> DataFrame:
    """Compare first-reported and current generation for each operator and date with changes."""
    first_mwh = positive_part(col("first_mwh"))
    current_mwh = positive_part(col("quantity_mwh"))
    return (
        blocks.explode_blocks(
            attribute_readings(blocks.current(pull_blocks_df, "first_mwh"), units_df)
        )
        .groupBy(DAY, NAME)
        .agg(
            count_if(first_mwh != current_mwh).alias("changed_readings"),
            F.sum(first_mwh).alias("first_mwh"),
            F.sum(current_mwh).alias("current_mwh"),
            metered(F.sum(current_mwh - first_mwh)).alias("delta_mwh"),
        )
        .where(col("changed_readings") > 0)
    )


def publication_lag(pull_blocks_df: DataFrame) -> DataFrame:
    """Measure how late each date's readings arrived and how long they kept changing."""
    lag_days = col("lag_days")
    key_count = F.sum("new_keys")
    return (
        _count_changes_per_pull(pull_blocks_df)
        .groupBy(DAY)
        .agg(
            count("*").alias("pulls"),
            F.min(lag_days).alias("first_lag_days"),
            F.max(lag_days).alias("last_lag_days"),
            key_count.alias("key_count"),
            (key_count - min_by("keys", "ingested_at")).alias("late_keys"),
            (key_count - max_by("keys", "ingested_at")).alias("withdrawn_keys"),
            F.max(when(col("new_keys") + col("revised_keys") > 0, lag_days)).alias(
                "last_change_lag_days"
            ),
        )
    )


def summarise_changes_by_lag(pull_blocks_df: DataFrame) -> DataFrame:
    """Summarise new readings, revised readings and revised energy by pull lag in days.

    Once `news_share` drops to zero, a longer lookback only re-fetches unchanged data.
    """
    change_count = F.sum("new_keys") + F.sum("revised_keys")
    return (
        _count_changes_per_pull(pull_blocks_df)
        .groupBy("lag_days")
        .agg(
            count("*").alias("pulls"),
            F.sum("keys").alias("readings"),
            F.sum("new_keys").alias("new_readings"),
            F.sum("revised_keys").alias("revised_readings"),
            metered(F.sum("revised_mwh")).alias("revised_mwh"),
            (change_count / F.sum("keys")).alias("news_share"),
        )
    )


def _compare_with_previous_pull(
    pull_blocks_df: DataFrame, need_settled: bool = True
) -> DataFrame:
    """Return each pull's readings with their previous values and `is_first` and `is_change` flags.

    The comparison is null-safe. If `need_settled` is false, never-revised readings may be omitted.
    """
    is_first = isnull("previous_at")
    value_changed = ~col("quantity_mwh").eqNullSafe(col("previous_mwh"))
    candidates_df = (
        pull_blocks_df
        if need_settled
        else blocks.find_conflicting_blocks(pull_blocks_df)
    )
    readings_df = blocks.explode_blocks(blocks.with_previous_pull(candidates_df))
    return readings_df.withColumns(
        {"is_first": is_first, "is_change": ~is_first & value_changed}
    )


def _count_changes_per_pull(pull_blocks_df: DataFrame) -> DataFrame:
    delta_mwh = positive_part(col("quantity_mwh")) - positive_part(col("previous_mwh"))
    return (
        _compare_with_previous_pull(pull_blocks_df)
        .groupBy(DAY, "ingested_at")
        .agg(
            count("*").alias("keys"),
            count_if("is_first").alias("new_keys"),
            count_if("is_change").alias("revised_keys"),
            F.sum(when(col("is_change"), F.abs(delta_mwh)).otherwise(0.0)).alias(
                "revised_mwh"
            ),
        )
        .withColumn("lag_days", datediff(utc_date(col("ingested_at")), DAY))
    )
