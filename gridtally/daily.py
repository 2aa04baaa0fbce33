"""The daily batch pipeline, from landed responses to published tabs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from gridtally.ingestion.audits import read_all_responses
from gridtally.ingestion.loaders import Load, load_prices, load_readings, load_units
from gridtally.ingestion.runs import RunValidationResult, validate_runs
from gridtally.publishing.editions import publish_tabs
from gridtally.session import run_concurrently
from gridtally.sources.dates import LOOKBACK_DAYS
from gridtally.sources.responses import PRICES, READINGS, Feed, get_last_pull_date
from gridtally.sources.stores import unsorted_writes
from gridtally.warehouse.build import CheckReport, check_stored_marts
from gridtally.warehouse.refresh import refresh
from gridtally.warehouse.store import Warehouse


@dataclass(frozen=True)
class DailyRunResult:
    """Results of the load, refresh, validation and publish stages of a daily run."""

    units: Load
    readings: Load
    prices: Load
    ingestion: RunValidationResult
    rebuilt_dates: set[date | None]
    checks: CheckReport
    tabs: dict[str, dict]


def run_daily(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    warehouse_dir: str,
    tabs_dir: str,
    sheets_dir: str | None = None,
    *,
    lookback_days: int = LOOKBACK_DAYS,
    today: date | None = None,
) -> DailyRunResult:
    """Load the three feeds, refresh and check the marts, and merge their changes into both tabs.

    Rejected pulls, dead feeds and failed checks are reported but do not abort the run. Every stage
    is idempotent, so an interrupted job can be rerun. If `today` is omitted, each feed's lookback
    ends on the date of its latest pull, and the latest run is validated. Tabs that were never
    published are seeded from the tables in `sheets_dir`.
    """

    def get_lookback_kwargs(feed: Feed) -> dict:
        end_date = today or get_last_pull_date(feed.responses(spark, landing_dir))
        return {"lookback_days": lookback_days, "today": end_date}

    responses_df = read_all_responses(spark, landing_dir)
    with unsorted_writes(spark):
        ingestion_results = run_concurrently(
            spark,
            lambda: load_units(spark, landing_dir, data_dir),
            lambda: load_readings(
                spark, landing_dir, data_dir, **get_lookback_kwargs(READINGS)
            ),
            lambda: load_prices(
                spark, landing_dir, data_dir, **get_lookback_kwargs(PRICES)
            ),
            lambda: validate_runs(
                responses_df, data_dir, today or get_last_pull_date(responses_df)
            ),
        )
    rebuilt_dates = refresh(spark, data_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    check_report, published_tabs = run_concurrently(
        spark,
        lambda: check_stored_marts(spark, data_dir, warehouse_dir),
        lambda: publish_tabs(warehouse, tabs_dir, sheets_dir, changed_only=True),
    )
    return DailyRunResult(
        *ingestion_results, rebuilt_dates, check_report, published_tabs
    )
