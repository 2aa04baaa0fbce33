"""Valuation of output at the market index price.

Each settlement period has one price, the mean of its live prices, so duplicate price rows cannot
inflate values through join fan-out. Market value is the spot value of output, not actual revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    regr_slope,
    struct,
    try_divide,
    when,
)

from gridtally.functions.calendar import half_hour_start
from gridtally.functions.metrics import (
    average_mw,
    correlation,
    metered,
    null_to_zero,
    sum_where,
    has_multiple_values,
)
from gridtally.operators.ranking import with_rank
from gridtally.plans.periods import with_half_hour_index
from gridtally.sources.schemas import DAY, NAME, PERIOD_KEY
from gridtally.sources.scratch import materialize

# Price range (GBP/MWh) in which operators can respond freely. Higher prices are scarcity spikes.
NORMAL_PRICE_RANGE = (-200, 500)


def add_market_value(output: DataFrame, period_prices: DataFrame) -> DataFrame:
    """Add `price` and `value_gbp` to half-hourly output. Both are null where there is no price."""
    priced = output.join(period_prices, list(PERIOD_KEY), "left")
    return priced.withColumn("value_gbp", col("output_mwh") * col("price"))


def compute_achieved_prices(
    generation: DataFrame, period_prices: DataFrame
) -> DataFrame:
    """Compute each operator's daily market value and achieved price, using priced output only."""
    output = F.sum("output_mwh")
    market_value = F.sum("value_gbp")
    priced_mwh = null_to_zero(sum_where(isnotnull("price"), col("output_mwh")))
    readings = add_market_value(
        generation.withColumnRenamed("quantity_mwh", "output_mwh"), period_prices
    )
    return readings.groupBy(DAY, NAME).agg(
        output.alias("output_mwh"),
        priced_mwh.alias("priced_mwh"),
        (priced_mwh / output).alias("priced_share"),
        market_value.alias("market_value_gbp"),
        try_divide(market_value, priced_mwh).alias("achieved_price"),
    )


def compute_capture_prices(
    fuel_periods: DataFrame, period_prices: DataFrame
) -> DataFrame:
    """Compare each fuel's achieved price with the unweighted mean price of periods with output."""
    priced = materialize(
        add_market_value(fuel_periods, period_prices).where(isnotnull("price"))
    )
    market_prices = priced.groupBy(*PERIOD_KEY).agg(F.max("price").alias("price"))
    return (
        priced.groupBy("fuel_type")
        .agg(
            F.sum("output_mwh").alias("priced_mwh"),
            (F.sum("value_gbp") / F.sum("output_mwh")).alias("achieved_price"),
        )
        .withColumn("market_price", market_prices.agg(avg("price")).scalar())
        .withColumn("capture_rate", try_divide("achieved_price", "market_price"))
    )


def compute_negative_price_exposure(
    generation: DataFrame, period_prices: DataFrame
) -> DataFrame:
    """Compute each operator's output and market value during negative-price periods.

    Only the few negative-price periods are aggregated individually; all other periods collapse
    into one row per operator.
    """
    quantity = col("quantity_mwh")
    price = col("price")
    is_negative = isnotnull("half_hour")
    output = col("output_mwh")
    return (
        generation.join(period_prices, list(PERIOD_KEY))
        .groupBy(NAME, when(price < 0, struct(*PERIOD_KEY)).alias("half_hour"))
        .agg(
            F.sum(quantity).alias("output_mwh"),
            F.sum(quantity * price).alias("value_gbp"),
        )
        .groupBy(NAME)
        .agg(
            count_if(is_negative).alias("negative_periods"),
            sum_where(is_negative, output).alias("negative_mwh"),
            sum_where(is_negative, col("value_gbp")).alias("market_value_gbp"),
            (sum_where(is_negative, output) / F.sum(output)).alias("exposure_share"),
        )
        .where(col("negative_periods") > 0)
    )


def negative_periods(period_prices: DataFrame) -> DataFrame:
    """Return the settlement periods with a negative price."""
    return period_prices.where(col("price") < 0)


def find_negative_price_episodes(
    period_output: DataFrame, period_prices: DataFrame
) -> DataFrame:
    """Find runs of consecutive negative-price periods and the national output during each.

    This is a gaps-and-islands query. A period's index plus its descending rank among negative-price
    periods is constant within a run, so grouping by that sum avoids a single-partition window.
    """
    period_index = col("half_hour")
    ranked = with_rank(
        with_half_hour_index(negative_periods(period_prices)),
        period_index,
        "half_hour",
        "rank",
    )
    return (
        ranked.join(period_output, list(PERIOD_KEY), "left")
        .groupBy((period_index + col("rank")).alias("spell"))
        .agg(
            half_hour_start(F.min(period_index)).alias("start_time"),
            half_hour_start(F.max(period_index) + 1).alias("end_time"),
            count("*").alias("periods"),
            F.min("price").alias("lowest_price"),
            null_to_zero(F.sum("output_mwh")).alias("output_mwh"),
            null_to_zero(F.sum(col("output_mwh") * col("price"))).alias(
                "market_value_gbp"
            ),
        )
        .drop("spell")
    )


def fit_price_response(
    operator_output: DataFrame, period_prices: DataFrame, min_observations: int = 48
) -> DataFrame:
    """Fit an OLS regression of output on price per named operator, within `NORMAL_PRICE_RANGE`."""
    price, output = col("price"), col("output_mw")
    observations = operator_output.where(isnotnull(NAME)).join(
        period_prices.where(price.between(*NORMAL_PRICE_RANGE)), list(PERIOD_KEY)
    )
    slope = when(has_multiple_values(output), regr_slope(output, price)).otherwise(0.0)
    return (
        observations.withColumn("output_mw", metered(average_mw(col("output_mwh"))))
        .groupBy(NAME)
        .agg(
            count("*").alias("observations"),
            slope.alias("slope_mw_per_gbp"),
            (avg(output) - slope * avg(price)).alias("intercept_mw"),
            correlation(output, price).alias("correlation"),
            has_multiple_values(price).alias("prices_differ"),
        )
        .where((col("observations") >= min_observations) & col("prices_differ"))
        .drop("prices_differ")
    )
