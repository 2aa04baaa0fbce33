"""Unit-level operating metrics.

All functions take current readings, with one row per unit and settlement period. Window partition
sizes are therefore bounded by the calendar, even under heavy skew, such as one unit accounting for
a third of the raw table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from gridtally.functions.calendar import half_hour_start
from gridtally.functions.metrics import (
    LOAD_FACTOR_LIMIT,
    RATIO_DECIMALS,
    positive_part,
    average_mw,
    negative_part,
    capacity_ratio,
    load_factor,
    sum_where,
)
from gridtally.operators.sequences import summarize_runs
from gridtally.plans import blocks
from gridtally.plans.periods import with_half_hour_index
from gridtally.sources.schemas import DAY, NAME, UNIT


def compute_daily_utilisation(
    readings: DataFrame, limit: float = LOAD_FACTOR_LIMIT
) -> DataFrame:
    """Compute each unit's daily load factor over running periods and over all metered periods."""
    quantity = col("quantity_mwh")

    def compute_load_factor(period_count_col: str) -> Column:
        total_capacity = col("capacity_mw") * col(period_count_col)
        ratio = capacity_ratio(average_mw(col("output_mwh")), total_capacity)
        return when(F.round(ratio, RATIO_DECIMALS) <= limit, ratio)

    daily_totals = (
        readings.where(quantity.isNotNull())
        .groupBy(UNIT, DAY)
        .agg(
            count("*").alias("metered_periods"),
            count_if(quantity > 0).alias("running_periods"),
            F.sum(positive_part(quantity)).alias("output_mwh"),
            F.max("generation_capacity").alias("capacity_mw"),
        )
    )
    return daily_totals.withColumns(
        {
            "running_load_factor": compute_load_factor("running_periods"),
            "overall_load_factor": compute_load_factor("metered_periods"),
        }
    )


def find_capacity_shortfalls(
    generation: DataFrame, limit: float = LOAD_FACTOR_LIMIT
) -> DataFrame:
    """Find units whose output is inconsistent with their registered capacity.

    An `unexplained_share` near 1 suggests a problem in the unit register, as with aggregators.
    A very small share suggests a meter fault.
    """
    quantity = col("quantity_mwh")
    is_unexplained = load_factor(
        average_mw(quantity), col("generation_capacity"), limit
    ).isNull()
    return (
        generation.groupBy(UNIT, NAME, col("fuel").alias("fuel_type"))
        .agg(
            F.max("generation_capacity").alias("capacity_mw"),
            average_mw(F.max(quantity)).alias("peak_mw"),
            count("*").alias("running_periods"),
            count_if(is_unexplained).alias("unexplained_periods"),
            sum_where(is_unexplained, quantity).alias("unexplained_mwh"),
            avg(is_unexplained.cast("int")).alias("unexplained_share"),
        )
        .where(col("unexplained_periods") > 0)
    )


def find_continuous_runs(current_blocks: DataFrame) -> DataFrame:
    """Find each unit's continuous runs of output, which may span midnight and DST changes."""
    readings = blocks.explode_blocks(current_blocks.repartition(UNIT))
    return summarize_runs(
        with_half_hour_index(readings).where(col("quantity_mwh") > 0),
        [UNIT],
        "half_hour",
        half_hour_start(F.min("half_hour")).alias("start_time"),
        half_hour_start(F.max("half_hour") + 1).alias("end_time"),
        count("*").alias("periods"),
        F.sum("quantity_mwh").alias("output_mwh"),
        average_mw(F.max("quantity_mwh")).alias("peak_mw"),
    )


def compute_ramp_rates(current_blocks: DataFrame) -> DataFrame:
    """Compute each unit's ramp rates between consecutive periods and its number of starts."""
    current_mwh = col("quantity_mwh")
    previous_mwh = col("previous_mwh")
    ramp = average_mw(current_mwh) - average_mw(previous_mwh)
    steps = blocks.explode_blocks(blocks.with_previous_period(current_blocks)).where(
        ramp.isNotNull()
    )
    return steps.groupBy(UNIT).agg(
        count("*").alias("step_count"),
        F.max(positive_part(ramp)).alias("max_up_mw"),
        F.max(negative_part(ramp)).alias("max_down_mw"),
        avg(F.abs(ramp)).alias("mean_abs_ramp_mw"),
        count_if((previous_mwh <= 0) & (current_mwh > 0)).alias("starts"),
    )
