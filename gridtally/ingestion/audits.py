"""Audit reports for landed responses and stored data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    isnotnull,
    lit,
    parse_json,
    struct,
    when,
)

from gridtally.functions.calendar import utc_midnight
from gridtally.functions.metrics import metered, sum_where
from gridtally.ingestion import pulls
from gridtally.operators.align import union_with_label
from gridtally.operators.flatten import infer_leaf_fields, explode_leaf_values
from gridtally.plans.periods import build_period_grid
from gridtally.plans.staging import LIVE_PROVIDER
from gridtally.sources.dates import LOOKBACK_DAYS, DateRange
from gridtally.sources.drift import read_with_schema_drift
from gridtally.sources.responses import (
    FEEDS,
    record_count,
    allow_duplicate_json_keys,
    extract_typed_records,
    parse_responses,
    extract_variant_records,
)
from gridtally.sources.schemas import (
    DAY,
    INPUT_SCHEMAS,
    PERIOD,
    PERIOD_KEY,
    PRICE_RECORD_SCHEMA,
)
from gridtally.sources.scratch import materialize
from gridtally.sources.stores import list_partition_dates
from gridtally.sources.tables import rename_reading_columns

_JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?\z"


def read_all_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Union the landed responses of all three feeds, labelled by a `feed` column."""
    return union_with_label(
        {feed.name: feed.responses(spark, landing_dir) for feed in FEEDS}, "feed"
    )


def get_response_outcomes(responses_df: DataFrame) -> DataFrame:
    """Return each response's outcome, with a record count for valid responses."""
    record_count_col = record_count().alias("record_count")
    return parse_responses(responses_df).select(
        "feed", "response_id", "outcome", record_count_col
    )


def build_field_inventory(responses_df: DataFrame) -> DataFrame:
    """Return the record count and first/last seen times per feed, field path and JSON type."""
    with allow_duplicate_json_keys(responses_df.sparkSession):
        leaf_fields_df = infer_leaf_fields(
            extract_variant_records(parse_responses(responses_df), "feed", "pulled_at"),
            "record",
            keys=["feed"],
            measures=[
                count("*").alias("records"),
                F.min("pulled_at").alias("first_seen"),
                F.max("pulled_at").alias("last_seen"),
            ],
        )
    # A dotted key and a nested key can flatten to the same path; count their record only once.
    deduplicated_df = leaf_fields_df.withColumn(
        "path", array_join("path", ".")
    ).distinct()
    return deduplicated_df.groupBy("feed", "path", "json_type").agg(
        F.sum("records").alias("record_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def profile_stored_fields(stored_df: DataFrame) -> DataFrame:
    """Compute the count, sum, min and max of raw store values per feed, date and field path.

    Numbers, quoted or not, are summed. Strings and booleans get a min and max; arrays only a count.

    Spark uses a sort aggregate for string min/max. To reduce its input, values are pre-aggregated
    in a hash aggregate, which leaves one row per distinct string and one for all numbers.
    """
    value, text = col("value"), col("text")
    is_array = isnotnull(value.try_cast("array<variant>"))
    is_number = col("is_number")
    group_keys = ("feed", "request_date", "path")
    records_df = stored_df.select("feed", col(DAY).alias("request_date"), "record")
    with allow_duplicate_json_keys(stored_df.sparkSession):
        return materialize(
            explode_leaf_values(
                records_df.withColumn("record", parse_json("record")), "record"
            )
            .withColumn("text", when(~is_array, value.cast("string")))
            .withColumn("is_number", text.rlike(_JSON_NUMBER_PATTERN))
            .groupBy(*group_keys, when(~is_number, text).alias("other_text"))
            .agg(
                count_if("is_first").alias("value_count"),
                sum_where(is_number, text.try_cast("double")).alias("number_sum"),
            )
            .groupBy(*group_keys)
            .agg(
                F.sum("value_count").alias("value_count"),
                F.sum("number_sum").alias("number_sum"),
                F.min("other_text").alias("min_text"),
                F.max("other_text").alias("max_text"),
            )
        )


def get_request_states(
    responses_df: DataFrame, today: date | None, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the state of today's requests for each period in the lookback window.

    The state is `missing`, `failed`, `empty` or `done`. The result is empty if `today` is None.
    """
    end_date = lit(today).cast("date")
    date_range_df = responses_df.sparkSession.range(1).select(
        date_sub(end_date, lookback_days - 1), end_date
    )
    pulled_at = col("pulled_at")
    today_df = responses_df.where(
        (pulled_at >= utc_midnight(end_date))
        & (pulled_at < utc_midnight(date_add(end_date, 1)))
    ).withColumns(
        {DAY: col("request_date").cast("date"), PERIOD: col("request_period")}
    )
    counts_df = pulls.count_responses(
        pulls.get_response_statuses(parse_responses(today_df), PERIOD_KEY), PERIOD_KEY
    )
    state = (
        when(col("responses") == 0, "missing")
        .when(pulls.is_rejected(), "failed")
        .when(col("records") == 0, "empty")
        .otherwise("done")
    )
    grid_df = (
        build_period_grid(date_range_df)
        .join(counts_df, list(PERIOD_KEY), "left")
        .fillna(0)
    )
    return grid_df.select(*PERIOD_KEY, "responses", "records", state.alias("state"))


def get_latest_prices_by_record_date(
    responses_df: DataFrame, provider: str = LIVE_PROVIDER
) -> DataFrame:
    """Return the latest price for each settlement period, regardless of request date.

    `recovered` flags periods that appear only in responses requested for a different date.
    """
    records_df = extract_typed_records(
        parse_responses(responses_df, PRICE_RECORD_SCHEMA),
        PRICE_RECORD_SCHEMA,
        *pulls.PULL_KEY,
    )
    provider_prices_df = records_df.where(col("dataProvider") == provider)
    latest = F.max(struct("pulled_at", "price"))
    return (
        provider_prices_df.dropna(subset=["settlementDate", "settlementPeriod"])
        .groupBy(
            col("settlementDate").cast("date").alias(DAY),
            col("settlementPeriod").alias(PERIOD),
        )
        .agg(
            latest["price"].alias("price_gbp_per_mwh"),
            latest["pulled_at"].alias("pulled_at"),
            bool_and(col("request_date") != col("settlementDate")).alias("recovered"),
        )
    )


def profile_external_store(
    spark: SparkSession, store_dir: str, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Profile rows, nulls and energy per period for a store's last days, allowing schema drift."""
    end_date = max(
        list_partition_dates(spark, store_dir) - {None}, default=date.today()
    )
    dates = DateRange.ending(end_date, days).dates()
    stored_df = read_with_schema_drift(
        spark, store_dir, INPUT_SCHEMAS["readings"], dates
    )
    return (
        rename_reading_columns(stored_df)
        .groupBy(*PERIOD_KEY)
        .agg(
            count("*").alias("row_count"),
            count_if(col("quantity_mwh").isNull()).alias("null_quantities"),
            count_if(col("psr_type").isNull()).alias("null_psr_types"),
            metered(F.sum("quantity_mwh")).alias("quantity_mwh"),
        )
    )
