"""Data quality reports for a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridtally.operators.align import union_with_label
from gridtally.plans import periods
from gridtally.plans.models import Models
from gridtally.quality import coverage, prices, readings, suite
from gridtally.sources.responses import FEEDS
from gridtally.sources.schemas import DAY
from gridtally.sources.scratch import create_scratch_folder
from gridtally.sources.tables import read_table
from gridtally.warehouse.reports import mart_report


def check_failures_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dates on which each check fails, to help locate bad data."""
    models = Models(spark, data_dir).compute_once(
        "attributed_blocks", "operator_period"
    )
    results_df = suite.run_checks(models.pick(suite.CHECKS), by=[DAY])
    return results_df.where(~col("passed")).drop("passed")


def check_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and keys that fail each check so they can be corrected."""
    models = Models(spark, data_dir).compute_once(
        "attributed_blocks", "operator_period"
    )
    return suite.offenders(models.compute_once("fuel_mix").pick(suite.CHECKS))


def grain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in live prices and operator marts, which inflate market value."""
    models = Models(spark, data_dir).compute_once("operator_period")
    return suite.grain_violations(models.pick(suite.VALUE_GRAINS))


@mart_report
def load_factor_suppression(models: Models) -> DataFrame:
    """Report suppressed load factors by operator and reason. Range checks cannot detect these."""
    return suite.load_factor_suppression(models.operator_period)


def price_quarantine(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write clean and quarantined live prices separately and return all rows with a `verdict`."""
    out_dir = out_dir or create_scratch_folder(spark, "prices")
    return prices.quarantine_prices(Models(spark, data_dir).stage_prices, out_dir)


def price_provider_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which price providers are live on each date and which send only zeros."""
    return prices.summarize_provider_health(Models(spark, data_dir).raw_prices)


def raw_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls by raw column and ingestion date to detect when a feed drops a field."""
    raw_tables = {feed.name: read_table(spark, data_dir, feed.name) for feed in FEEDS}
    return union_with_label(
        {name: readings.profile_nulls(df) for name, df in raw_tables.items()},
        "table_name",
    )


def volume_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and energy volumes between the raw readings and the marts."""
    models = Models(spark, data_dir)
    return readings.reconcile_volumes(models.raw_readings, models.raw_units)


def end_time_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check reported end times against their settlement periods, including across DST changes."""
    return readings.classify_end_times(Models(spark, data_dir).raw_readings)


def reading_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings that are high outliers relative to their unit's history."""
    return readings.detect_spikes(Models(spark, data_dir).current_blocks)


def join_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two unit ID columns as join keys to the unit register."""
    return coverage.join_key_coverage(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "units")
    )


def settlement_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every expected settlement period in the readings' date range, with its timestamps."""
    date_bounds = periods.get_date_bounds(Models(spark, data_dir).raw_readings)
    return periods.with_period_times(periods.build_period_grid(date_bounds))


def settlement_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report settlement periods with no output readings or no live price."""
    models = Models(spark, data_dir)
    return coverage.settlement_gaps(models.raw_readings, models.period_prices)


def unit_reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs of periods that are missing for a unit but present for other units."""
    return coverage.find_unit_reading_gaps(Models(spark, data_dir).raw_readings)
