"""Load the three feeds into the raw stores of a data directory.

Each load scans the response bodies twice and never shuffles them: a lightweight pass validates
every pull, then a full pass parses only the selected pulls. Loads are idempotent. Bad responses
from rejected pulls go to the `rejected_<feed>` table, preserving rows for other request dates.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from gridtally.ingestion import pulls
from gridtally.operators.flatten import flatten_records
from gridtally.session import run_concurrently
from gridtally.sources import files
from gridtally.sources.dates import DateRange
from gridtally.sources.drift import read_with_schema_drift
from gridtally.sources.responses import (
    PRICES,
    READINGS,
    UNITS,
    Feed,
    extract_raw_rows,
    allow_duplicate_json_keys,
    parse_responses,
    extract_variant_records,
)
from gridtally.sources.schemas import DAY, INPUT_SCHEMAS, TEXT, columns
from gridtally.sources.scratch import cached
from gridtally.sources.stores import (
    DatePartitionedTable,
    list_partition_dates,
    replace_table,
    replace_table_atomically,
    unsorted_writes,
)
from gridtally.sources.tables import Dates, table_path

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Load:
    """Result of a load: the overwritten dates, rejected pull count and bad responses."""

    dates: list[date]
    rejected_pulls: int
    bad_responses: DataFrame


def get_raw_store(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DatePartitionedTable:
    """Return the readings or prices store: the feed's source columns, partitioned by request date.

    `record` holds all fields as received, and is null for history imported without it.
    """
    path = table_path(data_dir, feed.name)
    # Once a table has partition directories, Spark ignores data files at the table root.
    if any(
        not name.startswith((f"{DAY}=", "_", "."))
        for name in files.list_names(spark, path)
    ):
        raise ValueError(
            f"{path} is not stored by date; import it into a new folder first"
        )
    return DatePartitionedTable(spark, path, feed.stored)


def import_history(
    spark: SparkSession, source_dir: str, data_dir: str, feed: Feed
) -> DatePartitionedTable:
    """Backfill missing dates from the feed's table in `source_dir` and return the raw store."""
    history_df = spark.read.schema(feed.stored).parquet(
        table_path(source_dir, feed.name)
    )
    return _backfill_store(get_raw_store(spark, data_dir, feed), history_df)


def import_store(
    spark: SparkSession, store_dir: str, data_dir: str, feed: Feed
) -> DatePartitionedTable:
    """Backfill a raw store's missing dates from an external store, allowing schema drift."""
    dates = list_partition_dates(spark, store_dir)
    history_df = read_with_schema_drift(
        spark, store_dir, columns(INPUT_SCHEMAS[feed.name], record=TEXT), dates
    )
    return _backfill_store(get_raw_store(spark, data_dir, feed), history_df)


def load_readings(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    *,
    from_date: date | None = None,
    to_date: date | None = None,
    lookback_days: int | None = None,
    today: date | None = None,
) -> Load:
    """Overwrite each date in a range or lookback window with its latest complete readings pull."""
    date_range = DateRange.chosen(from_date, to_date, lookback_days, today)
    return load_dates(spark, landing_dir, data_dir, READINGS, date_range)


def load_prices(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    *,
    from_date: date | None = None,
    to_date: date | None = None,
    lookback_days: int | None = None,
    today: date | None = None,
) -> Load:
    """Overwrite each date in a range or lookback window with its latest complete prices pull."""
    date_range = DateRange.chosen(from_date, to_date, lookback_days, today)
    return load_dates(spark, landing_dir, data_dir, PRICES, date_range)


def load_dates(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    feed: Feed,
    date_range: DateRange,
) -> Load:
    """Overwrite each date in the range with the latest complete pull that has records for it."""
    responses_df = feed.responses(spark, landing_dir).where(
        date_range.holds(col("request_date"))
    )
    with cached(
        pulls.get_response_statuses(_parse_responses(responses_df, feed))
    ) as statuses_df, unsorted_writes(spark):
        # Collects at most one row per date in the range.
        selections = sorted(
            _select_latest_usable_pulls(
                pulls.count_responses(statuses_df), "request_date"
            ).collect()
        )
        selected_pulls = [
            pulls.Pull(day, micros)
            for day, micros, _ in selections
            if micros is not None
        ]
        request_dates = [
            date.fromisoformat(selection.request_date) for selection in selections
        ]
        bad_responses_df, _ = run_concurrently(
            spark,
            lambda: _write_bad_responses(statuses_df, data_dir, feed, request_dates),
            lambda: store_pulls(
                responses_df, selected_pulls, feed, get_raw_store(spark, data_dir, feed)
            ),
        )
    for selection in selections:
        _log_load_result(feed, *selection)
    replaced_dates = [date.fromisoformat(pull.request_date) for pull in selected_pulls]
    return Load(
        replaced_dates,
        sum(selection.rejected for selection in selections),
        bad_responses_df,
    )


def load_units(spark: SparkSession, landing_dir: str, data_dir: str) -> Load:
    """Overwrite the unit registry with its latest complete pull, including undeclared fields."""
    responses_df = UNITS.responses(spark, landing_dir)
    path = table_path(data_dir, UNITS.name)

    def write_units(micros: int | None) -> None:
        if micros is None:
            files.make_folder(spark, path)
            return
        parsed_df = parse_responses(responses_df.where(pulls.pulled_at(micros)))
        with allow_duplicate_json_keys(spark):
            records_df = extract_variant_records(
                parsed_df, col("pulled_at").alias("ingested_at")
            )
            replace_table_atomically(
                flatten_records(records_df, "record", UNITS.record.names), path
            )

    with cached(
        pulls.get_response_statuses(parse_responses(responses_df), ["pulled_at"])
    ) as statuses_df:
        selection = _select_latest_usable_pulls(
            pulls.count_responses(statuses_df, ["pulled_at"])
        ).first()
        bad_responses_df, _ = run_concurrently(
            spark,
            lambda: _write_bad_responses(statuses_df, data_dir, UNITS, None),
            lambda: write_units(selection.micros),
        )
    _log_load_result(UNITS, "the register", selection.micros, selection.rejected)
    return Load([], selection.rejected, bad_responses_df)


def store_pulls(
    responses_df: DataFrame,
    selected_pulls: list[pulls.Pull],
    feed: Feed,
    store: DatePartitionedTable,
    dates_to_clear: Dates = (),
) -> None:
    """Overwrite each selected pull's date partition with its records and empty `dates_to_clear`."""
    raw_df = extract_raw_rows(
        pulls.filter_responses_by_pulls(responses_df, selected_pulls), feed.record
    )
    if feed is PRICES:
        raw_df = raw_df.where(col("settlementDate") == col(DAY).cast("string"))
    store.replace_dates(raw_df, covering=dates_to_clear)


def _backfill_store(
    store: DatePartitionedTable, history_df: DataFrame
) -> DatePartitionedTable:
    store.add_missing_dates(
        history_df.withColumn(DAY, col("settlementDate").cast("date"))
    )
    return store


def _parse_responses(responses_df: DataFrame, feed: Feed) -> DataFrame:
    parsed_df = parse_responses(responses_df)
    if feed is not PRICES:
        return parsed_df
    # Prices are requested by UTC day, which overlaps the next settlement date during summer time.
    matching_records = F.filter(
        "records", lambda price: price["settlementDate"] == col("request_date")
    )
    return parsed_df.withColumn("records", matching_records)


def _select_latest_usable_pulls(
    pull_stats_df: DataFrame, *group_keys: str
) -> DataFrame:
    return pull_stats_df.groupBy(*group_keys).agg(
        F.max(pulls.usable_pull_micros()).alias("micros"),
        count_if(pulls.is_rejected()).alias("rejected"),
    )


def _write_bad_responses(
    statuses_df: DataFrame, data_dir: str, feed: Feed, dates: Dates | None
) -> DataFrame:
    """Write bad responses for the given request dates; `dates` is None for the unit registry."""
    path = table_path(data_dir, f"rejected_{feed.name}")
    bad_responses_df = pulls.bad_responses(statuses_df)
    if dates is None:
        return replace_table(bad_responses_df, path)
    dated_df = bad_responses_df.withColumn(DAY, col("request_date").cast("date"))
    table = DatePartitionedTable(statuses_df.sparkSession, path, dated_df.schema)
    table.replace_dates(dated_df, covering=dates)
    return table.read(dates).drop(DAY)


def _log_load_result(
    feed: Feed, target: str, micros: int | None, rejected_count: int
) -> None:
    if rejected_count:
        logger.warning("%s, %s: %d pull(s) rejected", feed.name, target, rejected_count)
    logger.info(
        "%s, %s: %s", feed.name, target, "unchanged" if micros is None else "replaced"
    )
