"""Ingestion jobs that run against a single data directory.

Jobs that write data accept `store_dir`, the directory of the raw stores. It defaults to a new
scratch directory that exists for the lifetime of the application.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from gridtally.ingestion import audits, loaders
from gridtally.ingestion.compaction import compact
from gridtally.ingestion.ledger import IncrementalLoader
from gridtally.ingestion.runs import validate_runs
from gridtally.operators.align import union_with_label
from gridtally.session import run_concurrently
from gridtally.sources import tables
from gridtally.sources.dates import LOOKBACK_DAYS, DateRange
from gridtally.sources.responses import PRICES, READINGS, Feed, get_last_pull_date
from gridtally.sources.schemas import DAY
from gridtally.sources.scratch import create_scratch_folder
from gridtally.sources.stores import in_settlement_dates, unsorted_writes


def ingest_readings_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    from_date: date = date(2026, 10, 17),
    to_date: date = date(2026, 11, 2),
) -> DataFrame:
    """Backfill a date range from landed responses and return the stored readings."""
    store_dir = store_dir or create_scratch_folder(spark, "raw")
    loaders.load_readings(
        spark, data_dir, store_dir, from_date=from_date, to_date=to_date
    )
    return tables.scan_readings(spark, store_dir)


def ingest_readings_lookback(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    today: date | None = None,
) -> DataFrame:
    """Reload the lookback window over the readings history and summarise each stored date."""
    store_dir = store_dir or create_scratch_folder(spark, "raw")
    store = loaders.import_history(spark, data_dir, store_dir, READINGS)
    today = today or get_last_pull_date(READINGS.responses(spark, data_dir))
    load_result = loaders.load_readings(
        spark, data_dir, store_dir, lookback_days=lookback_days, today=today
    )
    return (
        store.read()
        .groupBy(DAY)
        .agg(
            in_settlement_dates(load_result.dates).alias("replaced"),
            count("*").alias("row_count"),
            count_distinct("bmUnit").alias("unit_count"),
            F.sum("quantity").alias("quantity_mwh"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def ingest_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    today: date | None = None,
) -> DataFrame:
    """Reload the lookback window over the price history and return the stored prices."""
    store_dir = store_dir or create_scratch_folder(spark, "raw")
    loaders.import_history(spark, data_dir, store_dir, PRICES)
    today = today or get_last_pull_date(PRICES.responses(spark, data_dir))
    loaders.load_prices(
        spark, data_dir, store_dir, lookback_days=lookback_days, today=today
    )
    return tables.scan_prices(spark, store_dir)


def ingest_units(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Overwrite the unit registry with the latest complete pull and return the stored units."""
    store_dir = store_dir or create_scratch_folder(spark, "raw")
    loaders.load_units(spark, data_dir, store_dir)
    return tables.scan_units(spark, store_dir)


def ingest_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    stop_after_pulls: int = 8,
) -> DataFrame:
    """Load all readings pulls, restarting after the first batch, and report each pull's status."""
    store_dir = store_dir or create_scratch_folder(spark, "raw")
    first_run = IncrementalLoader(spark, data_dir, store_dir).steps(stop_after_pulls)
    next(first_run, None)
    first_run.close()
    second_run = IncrementalLoader(spark, data_dir, store_dir)
    second_run.run()
    return second_run.report()


def ingest_all_fields(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Load readings and prices for all dates and profile every stored field."""
    store_dir = store_dir or create_scratch_folder(spark, "raw")

    def load_feed(feed: Feed) -> tuple[str, DataFrame]:
        loaders.load_dates(
            spark, data_dir, store_dir, feed, DateRange(date.min, date.max)
        )
        return feed.name, loaders.get_raw_store(spark, store_dir, feed).read()

    with unsorted_writes(spark):
        loaded_feeds = run_concurrently(
            spark, lambda: load_feed(READINGS), lambda: load_feed(PRICES)
        )
    return audits.profile_stored_fields(union_with_label(dict(loaded_feeds), "feed"))


def ingest_run_verdict(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write and return the status of each feed per run: ok, empty, broken, dead or absent."""
    responses_df = audits.read_all_responses(spark, data_dir)
    return validate_runs(
        responses_df, store_dir or create_scratch_folder(spark, "raw")
    ).report


def raw_store_compaction(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Partition readings by date, keep only each date's latest pull and report what was dropped."""
    store_dir = store_dir or create_scratch_folder(spark, "raw")
    return compact(loaders.import_history(spark, data_dir, store_dir, READINGS))


def response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed response's outcome, distinguishing bad responses from empty ones."""
    return audits.get_response_outcomes(audits.read_all_responses(spark, data_dir))


def feed_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types observed in each feed to expose schema drift."""
    return audits.build_field_inventory(audits.read_all_responses(spark, data_dir))


def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lookback period with a state showing whether it still needs to be requested."""
    responses_df = READINGS.responses(spark, data_dir)
    return audits.get_request_states(responses_df, get_last_pull_date(responses_df))


def price_spillover_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live prices by settlement date, including summer-time periods daily loads drop."""
    return audits.get_latest_prices_by_record_date(PRICES.responses(spark, data_dir))
