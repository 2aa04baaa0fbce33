"""Transformations that build the five marts.

Every rollup is a hash aggregate with map-side partial aggregation, which limits skew: an operator
with a third of all units is pre-aggregated across the cluster before it reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    count_distinct,
    lit,
    try_divide,
    when,
)

from gridtally.functions.fuels import is_physical
from gridtally.functions.metrics import (
    LOAD_FACTOR_LIMIT,
    average_mw,
    herfindahl,
    load_factor,
    null_to_zero,
)
from gridtally.plans.blocks import aggregate_generation
from gridtally.sources.schemas import DAY, MART_SCHEMAS, NAME, PARTY, PERIOD_KEY

# The column that holds each mart's energy.
ENERGY_COLUMNS = {
    "operator_period": "total_output_mwh",
    "fuel_mix": "fuel_output_mwh",
    "national_period": "national_output_mwh",
    "operator_revenue": "total_output_mwh",
    "operator_daily": "daily_output_mwh",
}


def operator_period(
    attributed_blocks: DataFrame, limit: float = LOAD_FACTOR_LIMIT
) -> DataFrame:
    """Compute output, active units, running capacity and load factor per operator and half hour.

    A unit has one current reading per half hour, so counting readings counts distinct units.
    """
    totals_df = aggregate_generation(
        attributed_blocks,
        NAME,
        PARTY,
        units="count(*)",
        capacity="sum(generation_capacity)",
    )
    energy = col("quantity_mwh")
    capacity = col("capacity")
    return totals_df.select(
        *PERIOD_KEY,
        NAME,
        PARTY,
        energy.alias("total_output_mwh"),
        average_mw(energy).alias("total_output_mw"),
        col("units").alias("active_units"),
        capacity.alias("running_capacity_mw"),
        load_factor(average_mw(energy), capacity, limit).alias("load_factor"),
    )


def fuel_mix(attributed_blocks: DataFrame) -> DataFrame:
    """Compute output and active units per operator name, fuel and half hour."""
    totals_df = aggregate_generation(
        attributed_blocks, NAME, "fuel", active_units="count(*)"
    )
    return totals_df.withColumnsRenamed(
        {"fuel": "fuel_type", "quantity_mwh": "fuel_output_mwh"}
    )


def national_period(operator_period: DataFrame) -> DataFrame:
    """Compute national output, active operators and the Herfindahl index (0 to 1) per half hour."""
    output = col("total_output_mwh")
    return operator_period.groupBy(*PERIOD_KEY).agg(
        F.sum(output).alias("national_output_mwh"),
        count_distinct(NAME).alias("active_operators"),
        herfindahl(F.sum(output), F.sum(output * output)).alias("hhi"),
    )


def operator_revenue(operator_period: DataFrame, prices: DataFrame) -> DataFrame:
    """Value half-hourly output at the market index price, dropping periods with no price row.

    This is the output's spot market value, not the operator's actual earnings.
    """
    return operator_period.join(prices, list(PERIOD_KEY)).select(
        *PERIOD_KEY,
        NAME,
        "total_output_mwh",
        "price_gbp_per_mwh",
        (col("total_output_mwh") * col("price_gbp_per_mwh")).alias(
            "estimated_revenue_gbp"
        ),
    )


def operator_daily(
    operator_period: DataFrame, prices: DataFrame, plant_days_df: DataFrame
) -> DataFrame:
    """Compute daily output, utilisation, market value and achieved price per operator.

    Revenue matches the operator name's total in the revenue mart. That mart has one row per price
    row, so prices are summed; computing revenue here avoids a second half-hourly pass. Party ids
    sharing a name all report their combined revenue, so each window partition holds one row per
    party id for a single name and date.
    """
    price_sums_df = prices.groupBy(*PERIOD_KEY).agg(
        F.sum("price_gbp_per_mwh").alias("price_sum")
    )
    daily_df = (
        operator_period.join(price_sums_df, list(PERIOD_KEY), "left")
        .groupBy(DAY, NAME, PARTY)
        .agg(
            F.sum("total_output_mwh").alias("daily_output_mwh"),
            F.max("active_units").alias("peak_active_units"),
            F.max("running_capacity_mw").alias("peak_capacity_mw"),
            avg("load_factor").alias("avg_load_factor"),
            F.max("load_factor").alias("peak_load_factor"),
            count("*").alias("active_periods"),
            F.sum(col("total_output_mwh") * col("price_sum")).alias("value_gbp"),
        )
    )
    has_name = col(NAME).isNotNull()
    name_window = Window.partitionBy(DAY, NAME, when(~has_name, col(PARTY)))
    revenue_df = daily_df.withColumn(
        "daily_revenue_gbp", when(has_name, F.sum("value_gbp").over(name_window))
    )
    achieved_price = try_divide("daily_revenue_gbp", "daily_output_mwh")
    flagged_df = flag_generators(
        revenue_df.withColumn("avg_price_achieved", achieved_price), plant_days_df
    )
    return flagged_df.select(MART_SCHEMAS["operator_daily"].names)


def plant_days(attributed_blocks: DataFrame) -> DataFrame:
    """Return the dates on which each operator name generated from domestic plant."""
    has_physical_output = is_physical(col("fuel")) & (array_max("quantity_mwh") > 0)
    return attributed_blocks.where(has_physical_output).select(DAY, NAME).distinct()


def flag_generators(
    df: DataFrame, plant_days_df: DataFrame, flag_column: str = "is_physical_generator"
) -> DataFrame:
    """Set `flag_column` to 1 for operator names in `plant_days_df` on any date, otherwise 0."""
    generators_df = (
        plant_days_df.select(NAME).distinct().withColumn("_owns_plant", lit(1))
    )
    joined_df = df.join(generators_df, NAME, "left")
    return joined_df.withColumn(flag_column, null_to_zero(col("_owns_plant"))).drop(
        "_owns_plant"
    )
