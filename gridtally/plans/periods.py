"""The grid of settlement periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from gridtally.functions import calendar
from gridtally.sources.schemas import DAY, PERIOD, PERIOD_KEY


def get_date_bounds(df: DataFrame) -> DataFrame:
    """Return one row with the minimum and maximum settlement dates."""
    return df.agg(F.min(DAY), F.max(DAY))


def build_period_grid(bounds_df: DataFrame) -> DataFrame:
    """Generate every period from the first date column of `bounds_df` to the second, inclusive."""
    days = calendar.dates_between(col("first"), col("last"))
    periods = sequence(lit(1), calendar.periods_in_day(col(DAY)))
    dates_df = bounds_df.toDF("first", "last").select(explode(days).alias(DAY))
    return dates_df.withColumn(PERIOD, explode(periods))


def with_period_times(grid_df: DataFrame) -> DataFrame:
    """Return each period's start and end times, London local start and its day's period count."""
    half_hour_index = calendar.half_hour_number(col(DAY), col(PERIOD))
    return grid_df.select(
        *PERIOD_KEY,
        calendar.half_hour_start(half_hour_index).alias("start_time"),
        calendar.half_hour_start(half_hour_index + 1).alias("end_time"),
        calendar.local_clock(calendar.half_hour_start(half_hour_index)).alias(
            "local_start"
        ),
        calendar.periods_in_day(col(DAY)).alias("periods_in_day"),
    )


def with_half_hour_index(df: DataFrame) -> DataFrame:
    """Add `half_hour`, an index continuous across days, and drop periods invalid for their date."""
    day, period = col(DAY), col(PERIOD)
    valid_df = df.where(calendar.is_valid_period(day, period))
    return valid_df.withColumn("half_hour", calendar.half_hour_number(day, period))
