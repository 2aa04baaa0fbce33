"""Report queries on how a data folder's readings and unit register changed over time."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gridtally.history import register
from gridtally.history import restatements as revisions
from gridtally.plans.models import Models


def restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List readings whose settled value changed between pulls, with the size of the change."""
    return revisions.find_restated_readings(Models(spark, data_dir).pull_blocks)


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each operator's restated daily output with the output first reported."""
    models = Models(spark, data_dir)
    return revisions.compute_impact_by_operator(models.pull_blocks, models.stage_units)


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late each date's readings arrive and how long they keep changing."""
    return revisions.publication_lag(Models(spark, data_dir).pull_blocks)


def lookback_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise new and revised readings by pull lag, to help size the lookback window."""
    return revisions.summarise_changes_by_lag(Models(spark, data_dir).pull_blocks)


def operator_period_as_known(
    spark: SparkSession,
    data_dir: str,
    *,
    moment: datetime = datetime(2026, 10, 28, tzinfo=UTC),
) -> DataFrame:
    """Return the half-hourly operator mart as of a past point in time."""
    return Models(spark, data_dir, known_before=moment).operator_period


def unit_register_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each unit's owner, fuel and capacity."""
    return register.build_unit_versions(Models(spark, data_dir).units_per_pull)


def operator_output_as_owned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute daily output both to each unit's owner at the time and to its current owner."""
    models = Models(spark, data_dir)
    return register.attribute_output_to_owners(models.quantities, models.units_per_pull)


def unit_register_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile readings with the register, flagging unregistered and non-reporting units."""
    models = Models(spark, data_dir)
    return register.reconcile_units(models.quantities, models.stage_units)
