"""Entry points for the publishing jobs on one data directory.

Jobs that write accept an output directory. It defaults to a new scratch directory that exists for
the lifetime of the application.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.daily import run_daily
from gridtally.operators.align import union_with_label
from gridtally.plans.models import Models
from gridtally.publishing import dashboard, tabs
from gridtally.publishing.editions import PublishedTab
from gridtally.publishing.exports import EXPORTED_MARTS, export_marts
from gridtally.publishing.tabs import FUEL_MIX, OPERATOR_DAILY, TABS, Tab
from gridtally.sources.dates import DateRange
from gridtally.sources.schemas import DAY
from gridtally.sources.scratch import create_scratch_folder
from gridtally.warehouse.store import Warehouse


def export_marts_csv(
    spark: SparkSession, data_dir: str, *, export_dir: str | None = None
) -> DataFrame:
    """Export the four half-hourly marts as CSV, and return a summary of the written files."""
    models = Models(spark, data_dir).compute_once(
        "attributed_blocks", "operator_period"
    )
    marts = models.pick(EXPORTED_MARTS)
    return export_marts(
        spark, marts, export_dir or create_scratch_folder(spark, "exports")
    )


def publish_operator_daily(
    spark: SparkSession, data_dir: str, *, tabs_dir: str | None = None
) -> DataFrame:
    """Upsert the recomputed daily mart into its published tab, and return the tab."""
    return _publish_tab(spark, OPERATOR_DAILY, data_dir, tabs_dir)


def publish_fuel_mix(
    spark: SparkSession, data_dir: str, *, tabs_dir: str | None = None
) -> DataFrame:
    """Upsert the recomputed half-hourly fuel mix into its published tab, and return the tab."""
    return _publish_tab(spark, FUEL_MIX, data_dir, tabs_dir)


def daily_run(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run the daily pipeline, from landed responses to both tabs, and return the daily tab."""
    out_dir = out_dir or create_scratch_folder(spark, "daily")
    raw_dir, warehouse_dir, tabs_dir = (
        f"{out_dir}/{subdir}" for subdir in ("raw", "warehouse", "tabs")
    )
    run_daily(spark, data_dir, raw_dir, warehouse_dir, tabs_dir, sheets_dir=data_dir)
    return PublishedTab(spark, OPERATOR_DAILY, tabs_dir).read()


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    out_dir: str | None = None,
    from_date: date | None = None,
    to_date: date | None = None,
) -> DataFrame:
    """Write and return the dashboard views, by default for the last seven days in the marts."""
    warehouse = Warehouse(
        spark, warehouse_dir or create_scratch_folder(spark, "warehouse")
    )
    if warehouse_dir is None:
        warehouse.store_all(Models(spark, data_dir))
    if to_date is None:
        national_df = warehouse.read(["national_period"])["national_period"]
        to_date = national_df.agg(F.max(DAY)).first()[0] or date.today()
    from_date = from_date or DateRange.ending(to_date, dashboard.DEFAULT_DAYS).first
    out_dir = out_dir or create_scratch_folder(spark, "dashboard")
    return dashboard.refresh_views(spark, warehouse.folder, out_dir, from_date, to_date)


def publish_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tab's existing, incoming and merged row counts and date range. Writes nothing."""
    marts = Models(spark, data_dir).pick(tab.name for tab in TABS)

    def compute_metrics(tab: Tab) -> DataFrame:
        merged_df = tabs.merge(tab, tab.sheet(spark, data_dir), marts[tab.name])
        return merged_df.agg(*tabs.merge_metric_aggregates())

    return union_with_label({tab.name: compute_metrics(tab) for tab in TABS}, "tab")


def publish_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily tab's numeric values that the next publish will change. Writes nothing."""
    existing_df = OPERATOR_DAILY.sheet(spark, data_dir)
    return tabs.find_changed_values(
        OPERATOR_DAILY, existing_df, Models(spark, data_dir).operator_daily
    )


def sheet_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the published cells that become null when parsed as numbers."""
    audits = {
        tab.name: tabs.audit_cells(tab, tab.sheet(spark, data_dir)) for tab in TABS
    }
    return union_with_label(audits, "tab")


def _publish_tab(
    spark: SparkSession, tab: Tab, data_dir: str, tabs_dir: str | None
) -> DataFrame:
    target = PublishedTab(spark, tab, tabs_dir or create_scratch_folder(spark, "tabs"))
    target.publish(
        getattr(Models(spark, data_dir), tab.name), tab.sheet(spark, data_dir)
    )
    return target.read()
