"""Query entry points that build the marts from a data directory.

Each accepts an optional `warehouse_dir`. If it is omitted, a new scratch directory is used for the
lifetime of the application.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gridtally.plans.models import Models
from gridtally.quality.suite import CHECKS
from gridtally.sources.scratch import create_scratch_folder
from gridtally.sources.stores import in_settlement_dates
from gridtally.warehouse import applied
from gridtally.warehouse.build import build, check, summarize_marts
from gridtally.warehouse.gated import build_gated
from gridtally.warehouse.refresh import refresh
from gridtally.warehouse.store import Warehouse


def operator_period(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return output, active units, capacity and load factor per operator and period."""
    return _build_mart(
        "operator_period", data_dir, _open_warehouse(spark, warehouse_dir)
    )


def fuel_mix(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return generation per operator, fuel and period."""
    return _build_mart("fuel_mix", data_dir, _open_warehouse(spark, warehouse_dir))


def national_period(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return national output, active operators and concentration per period."""
    return _build_mart(
        "national_period", data_dir, _open_warehouse(spark, warehouse_dir)
    )


def operator_revenue(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return each operator's half-hourly output valued at the market index price."""
    return _build_mart(
        "operator_revenue", data_dir, _open_warehouse(spark, warehouse_dir)
    )


def operator_daily(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return each operator's daily output, utilisation, value and achieved price."""
    return _build_mart(
        "operator_daily", data_dir, _open_warehouse(spark, warehouse_dir)
    )


def warehouse_build(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Build, write and check all five marts, and return a summary per mart and date."""
    warehouse = _open_warehouse(spark, warehouse_dir)
    check_report = build(spark, data_dir, warehouse.folder)
    return summarize_marts(warehouse.read(), check_report)


def quality_report(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all declared checks without overwriting any mart, then write and return the report."""
    models = Models(spark, data_dir).compute_once(
        "attributed_blocks", "operator_period"
    )
    return check(models.pick(CHECKS), _open_warehouse(spark, warehouse_dir)).report


def gated_build(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the models, skipping those downstream of a failed check, and report each status."""
    return build_gated(
        spark, data_dir, _open_warehouse(spark, warehouse_dir).folder
    ).report


def incremental_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    first_build_at: datetime = datetime(2026, 11, 4, tzinfo=UTC),
) -> DataFrame:
    """Build from readings ingested before `first_build_at`, refresh, and return `operator_daily`."""
    warehouse = _open_warehouse(spark, warehouse_dir)
    refresh(spark, data_dir, warehouse.folder, readings_before=first_build_at)
    refreshed_dates = refresh(spark, data_dir, warehouse.folder)
    return (
        warehouse.mart("operator_daily")
        .read()
        .withColumn("refreshed", in_settlement_dates(refreshed_dates))
    )


def _open_warehouse(spark: SparkSession, warehouse_dir: str | None) -> Warehouse:
    return Warehouse(spark, warehouse_dir or create_scratch_folder(spark, "warehouse"))


def _build_mart(name: str, data_dir: str, warehouse: Warehouse) -> DataFrame:
    models = Models(warehouse.spark, data_dir)
    applied.mark_dirty(warehouse)
    warehouse.store(models, name)
    return getattr(models, name)
