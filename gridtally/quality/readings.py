"""Audits of raw reading values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    row_number,
    stack,
    struct,
    when,
)

from gridtally.functions import calendar
from gridtally.functions.metrics import metered
from gridtally.functions.parsing import to_epoch_seconds
from gridtally.plans import blocks
from gridtally.sources.schemas import DAY, PERIOD, READING_KEY, UNIT

HOUR_SECONDS = 3600


def profile_nulls(raw_df: DataFrame) -> DataFrame:
    """Compute the null count and rate for each column of a raw table, by UTC ingestion date."""
    null_counts = [
        struct(
            lit(name).alias("column_name"), count_if(isnull(name)).alias("null_rows")
        )
        for name in raw_df.columns
    ]
    daily_df = raw_df.groupBy(
        calendar.utc_date(col("ingested_at")).alias("ingest_date")
    ).agg(count("*").alias("row_count"), array(*null_counts).alias("nulls"))
    return daily_df.select("*", inline("nulls")).select(
        "ingest_date",
        "column_name",
        "row_count",
        "null_rows",
        (col("null_rows") / col("row_count")).alias("null_share"),
    )


def reconcile_volumes(raw_readings: DataFrame, raw_units: DataFrame) -> DataFrame:
    """Aggregate raw row counts and energy by date and processing outcome (`fate`).

    For each quantity, the superseded count is the raw count minus the current count. This avoids
    ranking the raw rows, and subtracting only counts avoids losing precision to very large values.
    """
    quantity = col("quantity_mwh")
    row_count = col("rows")
    current_df = raw_readings.groupBy(*READING_KEY).agg(
        F.max(struct("ingested_at", quantity))["quantity_mwh"].alias("quantity_mwh")
    )
    registered_df = raw_units.select(
        col("elexon_bm_unit").alias(UNIT), lit(True).alias("known")
    )
    outcome = (
        when(col("known").isNull(), "unregistered")
        .when(quantity.isNull(), "null_quantity")
        .when(quantity <= 0, "not_positive")
        .otherwise("generation")
    )
    superseded = lit("superseded")
    count_deltas = stack(lit(2), outcome, lit(1), superseded, lit(-1)).alias(
        "fate", "rows"
    )
    return (
        current_df.join(registered_df.distinct(), UNIT, "left")
        .select(DAY, quantity, count_deltas)
        .union(raw_readings.select(DAY, quantity, superseded, lit(1)))
        .groupBy(DAY, "fate", quantity)
        .agg(F.sum(row_count).alias("rows"))
        .where(row_count > 0)
        .groupBy(DAY, "fate")
        .agg(
            F.sum(row_count).alias("row_count"),
            metered(F.sum(quantity * row_count)).alias("quantity_mwh"),
        )
    )


def classify_end_times(raw_readings: DataFrame) -> DataFrame:
    """Compare reported and expected period end times, counting rows and units by date and result."""
    day = col(DAY)
    period = col(PERIOD)
    reported_end = col("half_hour_end_time")
    expected_end = (
        calendar.half_hour_number(day, period) + 1
    ) * calendar.PERIOD_SECONDS
    offset_seconds = col("seconds_ahead")
    status = (
        when(~calendar.is_valid_period(day, period), "bad_period")
        .when(reported_end.isNull(), "missing")
        .when(offset_seconds.isNull(), "unreadable")
        .when(offset_seconds == 0, "match")
        .when(offset_seconds == HOUR_SECONDS, "hour_ahead")
        .otherwise("other")
    )
    return (
        raw_readings.withColumn(
            "seconds_ahead", to_epoch_seconds(reported_end) - expected_end
        )
        .groupBy(DAY, status.alias("verdict"))
        .agg(count("*").alias("row_count"), count_distinct(UNIT).alias("unit_count"))
    )


def detect_spikes(
    current_blocks: DataFrame,
    factor: float = 5,
    percentile: int = 95,
    min_readings: int = 48,
) -> DataFrame:
    """Return current readings above `factor` times a percentile of their unit's positive output.

    Staging deduplicates to one row per unit and half hour, so the date range bounds window size.
    """
    quantity = col("quantity_mwh")
    rank_window = Window.partitionBy(UNIT).orderBy(quantity)
    unit_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_percentile_row = col("position") == ceil(col("size") * percentile / 100)
    return (
        blocks.explode_blocks(current_blocks.repartition(UNIT))
        .where(quantity > 0)
        .withColumns(
            {
                "position": row_number().over(rank_window),
                "size": count("*").over(unit_window),
            }
        )
        .withColumn(
            "usual_mwh", F.max(when(is_percentile_row, quantity)).over(unit_window)
        )
        .where((col("size") >= min_readings) & (quantity > factor * col("usual_mwh")))
        .select(
            *READING_KEY,
            quantity,
            "usual_mwh",
            (quantity / col("usual_mwh")).alias("ratio"),
        )
    )
