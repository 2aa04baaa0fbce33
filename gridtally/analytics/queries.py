"""Analytics report queries that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridtally.analytics import activity, fuels, operators, peers, units, value
from gridtally.functions.fuels import is_interconnector
from gridtally.plans import rollups
from gridtally.plans.models import Models
from gridtally.plans.staging import select_unit_attributes
from gridtally.sources.schemas import NAME, PERIOD_KEY, UNIT
from gridtally.sources.scratch import materialize, create_scratch_folder
from gridtally.warehouse.reports import mart_report


@mart_report
def operator_league_table(models: Models) -> DataFrame:
    """Compare all operators on volume, share, utilisation, market value and achieved price."""
    return operators.build_league_table(models.operator_period, models.period_prices)


@mart_report
def operator_share(models: Models) -> DataFrame:
    """Return each operator's share of national output per settlement period."""
    return operators.compute_period_shares(models.operator_period)


@mart_report
def top_operators_daily(models: Models) -> DataFrame:
    """Return the top ten operators per day and their cumulative market share."""
    return operators.get_daily_top_operators(
        rollups.sum_output_by_operator_day(models.output)
    )


@mart_report
def operator_head_to_head(models: Models) -> DataFrame:
    """Compare the top ten operators pairwise on relative output and output correlation."""
    return operators.compare_top_operators(models.output)


@mart_report
def time_of_day_profile(models: Models) -> DataFrame:
    """Return each operator's output profile by time of day."""
    return operators.time_of_day_profile(models.output)


@mart_report
def concentration_by_time_of_day(models: Models) -> DataFrame:
    """Return market concentration by time of day."""
    return operators.concentration_by_time_of_day(models.national_period)


@mart_report
def rolling_operator_output(models: Models) -> DataFrame:
    """Return each operator's rolling 7-day output and share, and daily output a week earlier."""
    return operators.compute_rolling_output(
        rollups.sum_output_by_operator_day(models.output)
    )


def fuel_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fuel's daily share of national output and its operator concentration."""
    return fuels.compute_daily_shares(Models(spark, data_dir).generation)


@mart_report
def operator_fuel_portfolio(models: Models) -> DataFrame:
    """Return each operator's main fuel, domestic generation share and fuel mix concentration."""
    return fuels.summarise_operator_portfolios(models.output)


@mart_report
def physical_fuel_view(models: Models) -> DataFrame:
    """Return half-hourly domestic generation by fuel, excluding imports and trading volume."""
    return fuels.build_physical_stack(rollups.sum_output_by_fuel_period(models.output))


def output_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly output with subtotals by fuel and by operator."""
    return fuels.build_weekly_drilldown(Models(spark, data_dir).generation)


def load_factor_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare load factors across fuel types."""
    return fuels.summarise_load_factors(Models(spark, data_dir).generation)


def approx_load_factor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unit load factor quantiles per fuel and time of day."""
    return fuels.estimate_load_factor_quantiles(Models(spark, data_dir).generation)


def interconnector_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily imports and exports per interconnector."""
    models = Models(spark, data_dir)
    # Few units are interconnectors, so filter to them before resolving restatements.
    interconnectors = select_unit_attributes(models.stage_units).where(
        is_interconnector(col("fuel"))
    )
    models.raw_readings = models.raw_readings.join(
        materialize(interconnectors), UNIT, "left_semi"
    )
    return fuels.interconnector_flows(models.attributed_quantities)


def operator_peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each operator's output against peers with the same fuel in the same periods."""
    models = Models(spark, data_dir)
    return peers.benchmark(models.attributed_quantities, models.period_prices)


def unit_daily_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's daily load factor, both excluding and including idle periods."""
    return units.compute_daily_utilisation(
        Models(spark, data_dir).attributed_quantities
    )


def unit_capacity_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units with null load factors because output is inconsistent with registered capacity."""
    return units.find_capacity_shortfalls(Models(spark, data_dir).generation)


def unit_run_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each unit's history into continuous runs of output."""
    return units.find_continuous_runs(Models(spark, data_dir).current_blocks)


def unit_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's ramp rates between consecutive periods, as a measure of flexibility."""
    return units.compute_ramp_rates(Models(spark, data_dir).current_blocks)


@mart_report
def achieved_price_priced_only(models: Models) -> DataFrame:
    """Return daily market value and achieved price, unbiased by missing or duplicate prices."""
    return value.compute_achieved_prices(models.output, models.period_prices)


@mart_report
def fuel_capture_price(models: Models) -> DataFrame:
    """Compare each fuel's capture price with the average market price."""
    return value.compute_capture_prices(
        rollups.sum_output_by_fuel_period(models.output), models.period_prices
    )


@mart_report
def negative_price_exposure(models: Models) -> DataFrame:
    """Return the exposure of operators that generate during negative-price periods."""
    return value.compute_negative_price_exposure(models.output, models.period_prices)


def negative_price_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive negative-price periods and its total output."""
    models = Models(spark, data_dir)
    # Few periods have negative prices, so filter to them before resolving restatements.
    negative_periods = value.negative_periods(models.period_prices)
    models.raw_readings = models.raw_readings.join(
        negative_periods, list(PERIOD_KEY), "left_semi"
    )
    return value.find_negative_price_episodes(
        rollups.sum_output_by_period(models.generation), models.period_prices
    )


@mart_report
def operator_price_response(models: Models) -> DataFrame:
    """Estimate the sensitivity of each operator's output to the market price."""
    grouped = models.operator_period.groupBy(*PERIOD_KEY, NAME)
    operator_output = grouped.agg(F.sum("total_output_mwh").alias("output_mwh"))
    return value.fit_price_response(operator_output, models.period_prices)


def approx_active_units(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Update the stored HLL sketches and estimate active units per day, per week and overall."""
    sketches = activity.update_sketches(
        spark, data_dir, out_dir or create_scratch_folder(spark, "sketches")
    )
    return activity.estimate_active_units_by_level(sketches)
