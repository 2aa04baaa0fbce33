"""Audits of the market index prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from gridtally.quality.suite import PRICE_RANGE
from gridtally.session import run_concurrently
from gridtally.sources.schemas import DAY, PERIOD, PERIOD_KEY
from gridtally.sources.stores import replace_table
from gridtally.sources.tables import table_path


def split_prices(prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split prices into clean rows and rejected rows.

    The clean row for a period is its latest in-range price, if any. All other rows are rejected
    with a `verdict` of `missing`, `out_of_range` or `repeated`.
    """
    price = col("price_gbp_per_mwh")
    df = prices.select(*PERIOD_KEY, price, "ingested_at")
    latest = F.max(struct("ingested_at", price))
    clean_df = (
        df.where(~PRICE_RANGE.violated())
        .groupBy(*PERIOD_KEY)
        .agg(latest.alias("latest"))
        .select(*PERIOD_KEY, "latest.price_gbp_per_mwh", "latest.ingested_at")
    )
    rejection_reason = (
        when(price.isNull(), "missing")
        .when(PRICE_RANGE.violated(), "out_of_range")
        .otherwise("repeated")
    )
    return clean_df, df.exceptAll(clean_df).withColumn("verdict", rejection_reason)


def quarantine_prices(prices: DataFrame, out_dir: str) -> DataFrame:
    """Write the `clean_prices` and `quarantined_prices` tables and return their union."""
    clean_df, rejected_df = split_prices(prices)
    stored_clean_df, stored_rejected_df = run_concurrently(
        prices.sparkSession,
        lambda: replace_table(clean_df, table_path(out_dir, "clean_prices")),
        lambda: replace_table(rejected_df, table_path(out_dir, "quarantined_prices")),
    )
    return stored_clean_df.withColumn("verdict", lit("clean")).unionByName(
        stored_rejected_df
    )


def summarize_provider_health(raw_prices: DataFrame) -> DataFrame:
    """Summarize prices by date and provider. `is_live` is false if all prices are zero or null."""
    price = col("price_gbp_per_mwh")
    return raw_prices.groupBy(DAY, "data_provider").agg(
        count("*").alias("row_count"),
        count_distinct(PERIOD).alias("periods"),
        count_if(price.isNull()).alias("null_prices"),
        count_if(price == 0).alias("zero_prices"),
        F.sum("traded_volume_mwh").alias("traded_volume_mwh"),
        (count_if(price != 0) > 0).alias("is_live"),
    )
