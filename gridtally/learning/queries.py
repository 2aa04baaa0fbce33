"""Machine learning queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.learning import bands, fuel_types, nowcast, price_fill, shapes
from gridtally.plans.models import Models
from gridtally.plans.rollups import sum_output_by_fuel_period
from gridtally.warehouse.reports import mart_report


@mart_report
def business_model_bands(models: Models) -> DataFrame:
    """Classify operators as peaking, wind, flexible or baseload by load factor."""
    return bands.assign_load_factor_bands(models.operator_period)


@mart_report
def operator_shape_clusters(models: Models) -> DataFrame:
    """Group operators into four clusters by daily profile, such as flat or evening-peak."""
    return shapes.cluster_profiles(shapes.build_daily_profiles(models.output))


def fuel_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a fuel type for every unit, including those registered without one."""
    models = Models(spark, data_dir)
    return fuel_types.infer_fuels(
        fuel_types.build_unit_features(
            models.quantities, models.stage_units, models.period_prices
        )
    )


@mart_report
def fuel_output_nowcast(models: Models) -> DataFrame:
    """Predict output per fuel for the last seven dates, with their readings held out."""
    return nowcast.backtest(
        sum_output_by_fuel_period(models.output), models.period_prices
    )


def fuel_output_unpublished(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict output per fuel for the periods that have a price but no readings yet."""
    models = Models(spark, data_dir)
    output = sum_output_by_fuel_period(models.output)
    return nowcast.predict_unpublished_periods(
        output, models.raw_readings, models.period_prices
    )


@mart_report
def price_gap_fill(models: Models) -> DataFrame:
    """Estimate a price from the generation mix for every period, priced or not."""
    return price_fill.estimate_prices(
        sum_output_by_fuel_period(models.output), models.period_prices
    )


@mart_report
def operator_value_gap_filled(models: Models) -> DataFrame:
    """Return daily market value per operator, imputing prices where the feed has gaps."""
    prices = price_fill.estimate_prices(
        sum_output_by_fuel_period(models.output), models.period_prices
    )
    return price_fill.estimate_daily_market_value(models.output, prices)
