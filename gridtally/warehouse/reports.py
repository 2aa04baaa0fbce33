"""Helpers for reports that can run against either the stored marts or the raw readings."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridtally.plans.models import Models
from gridtally.sources.dates import DateRange
from gridtally.warehouse.store import Warehouse


def load_report_models(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    from_date: date | None,
    to_date: date | None,
) -> Models:
    """Load the models for an optional date range, using stored marts if `warehouse_dir` is set."""
    dates = (
        DateRange.chosen(from_date, to_date).dates() if from_date or to_date else None
    )
    models = Models(spark, data_dir, dates)
    if warehouse_dir is not None:
        for name, df in Warehouse(spark, warehouse_dir).read(dates=dates).items():
            setattr(models, name, df)
        column_mapping = {"fuel_type": "fuel", "fuel_output_mwh": "quantity_mwh"}
        models.output = models.fuel_mix.withColumnsRenamed(column_mapping).drop(
            "active_units"
        )
    return models


def mart_report(report: Callable[[Models], DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a report that uses the marts, `output` and prices as a query on a data directory.

    If `warehouse_dir` is set, the query reads the stored marts instead of the readings. `from_date`
    and `to_date` restrict it to a date range and prune all other partitions.
    """

    def query(
        spark: SparkSession,
        data_dir: str,
        *,
        warehouse_dir: str | None = None,
        from_date: date | None = None,
        to_date: date | None = None,
    ) -> DataFrame:
        return report(
            load_report_models(spark, data_dir, warehouse_dir, from_date, to_date)
        )

    for attribute in ("__module__", "__name__", "__qualname__", "__doc__"):
        setattr(query, attribute, getattr(report, attribute))
    return query
