"""Query entry points for the staging models of a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.plans.models import Models
from gridtally.sources.schemas import NAME, PARTY, READING_KEY


def stage_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each date, period and unit, with restatements resolved."""
    return Models(spark, data_dir).stage_readings


def stage_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest register row for each unit, with numeric capacities."""
    return Models(spark, data_dir).stage_units


def stage_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market index prices from the active provider."""
    return Models(spark, data_dir).stage_prices


def attribute_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest readings of registered units, enriched with operator, fuel and capacity."""
    return Models(spark, data_dir).attribute_readings.select(
        *READING_KEY,
        "national_grid_bm_unit",
        "quantity_mwh",
        "half_hour_end_time",
        NAME,
        PARTY,
        "fuel_type",
        "bm_unit_type",
        "generation_capacity",
        "interconnector_id",
        "ingested_at",
    )
