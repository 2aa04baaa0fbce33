"""Generation rollups at the grains shared by several reports, aggregated across party ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridtally.plans.blocks import aggregate_generation
from gridtally.sources.schemas import DAY, NAME, PERIOD_KEY


def sum_output_by_period(generation: DataFrame) -> DataFrame:
    """Return total `output_mwh` per half hour."""
    return _sum_output_by(generation, *PERIOD_KEY)


def sum_output_by_fuel_period(generation: DataFrame) -> DataFrame:
    """Return total `output_mwh` per half hour and `fuel_type` (the fuel or its bucket)."""
    return _sum_output_by(generation, *PERIOD_KEY, col("fuel").alias("fuel_type"))


def sum_output_by_operator_period(attributed_blocks: DataFrame) -> DataFrame:
    """Return total `output_mwh` per half hour and operator name."""
    return aggregate_generation(attributed_blocks, NAME).withColumnRenamed(
        "quantity_mwh", "output_mwh"
    )


def sum_output_by_operator_day(generation: DataFrame) -> DataFrame:
    """Return total `output_mwh` per date and operator name."""
    return _sum_output_by(generation, DAY, NAME)


def _sum_output_by(generation: DataFrame, *keys: str | Column) -> DataFrame:
    return generation.groupBy(*keys).agg(F.sum("quantity_mwh").alias("output_mwh"))
