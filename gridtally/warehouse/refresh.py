"""Incremental mart refresh that rebuilds only the date partitions whose raw data has changed."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from gridtally.plans.marts import flag_generators
from gridtally.plans.models import Models
from gridtally.session import run_concurrently
from gridtally.sources.stores import collect_distinct_dates
from gridtally.sources.tables import Dates
from gridtally.warehouse import applied
from gridtally.warehouse.store import Warehouse

logger = logging.getLogger(__name__)


def refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    readings_before: datetime | None = None,
) -> set[date | None]:
    """Incrementally update the marts to match a full build and return the rebuilt dates.

    A raw store partition is read only if its files have changed or its dates are being rebuilt.
    Readings ingested at or after `readings_before` are deferred to a later refresh.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    units_df = Models(spark, data_dir).stage_units
    previous_manifest = applied.read_applied_manifest(warehouse)
    current_manifest, unit_change_dates = run_concurrently(
        spark,
        lambda: applied.build_current_manifest(
            spark, data_dir, previous_manifest, readings_before
        ),
        lambda: (
            applied.find_dates_with_unit_changes(units_df, warehouse)
            if previous_manifest
            else warehouse.dates()
        ),
    )
    register_unchanged = unit_change_dates is None
    affected_dates = (
        applied.changed_dates(current_manifest, previous_manifest)
        if previous_manifest
        else current_manifest.dates("readings")
    )
    if not register_unchanged:
        affected_dates |= unit_change_dates
    logger.info("Rebuilding %d date(s)", len(affected_dates))
    if affected_dates or not previous_manifest:
        models = Models(
            spark,
            data_dir,
            affected_dates,
            filed_under=current_manifest.folders(affected_dates),
        )
        models.stage_units = units_df
        if readings_before is not None:
            is_before_cutoff = col("ingested_at") < lit(readings_before)
            models.raw_readings = models.raw_readings.where(is_before_cutoff)
        applied.mark_dirty(warehouse, affected_dates)
        warehouse.store_all(models, affected_dates)
        _backfill_generator_flags(warehouse, affected_dates)
    applied.record(
        current_manifest, None if register_unchanged else units_df, warehouse
    )
    return affected_dates


def _backfill_generator_flags(warehouse: Warehouse, rebuilt_dates: Dates) -> None:
    """Update stale generator flags outside `rebuilt_dates`, since the flag depends on all dates."""
    daily_table = warehouse.mart("operator_daily")
    remaining_dates = daily_table.dates().difference(rebuilt_dates)
    if not remaining_dates:
        return
    plant_days_df = warehouse.plant_days.read()
    flagged_df = flag_generators(
        daily_table.read(remaining_dates), plant_days_df, "flag_now"
    )
    stale_dates = collect_distinct_dates(
        flagged_df.where(col("flag_now") != col("is_physical_generator"))
    )
    if stale_dates:
        daily_table.rewrite_dates(
            stale_dates, lambda df: flag_generators(df, plant_days_df)
        )
